"""Toxicity scores from a classifier that does not react to who a text is about.

A logistic regression over the words of a text is fitted on labelled documents.
Each labelled text that names a group of people is paired with a counterfactual
copy, in which the name is swapped for another group's, and the loss charges for
the change in score between the two. Weight therefore moves from identity terms to
the words that really carry the insult, and neutral mentions of a group stay clean.

The vocabulary and the weights are fitted on at most ``max_examples`` labelled
documents, chosen by a hash of their id; every document is scored over its whole
text. Null and empty texts get the score of a text without known words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored

#: Names of groups of people. A counterfactual swaps each word for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"), ("transgender", "cisgender"),
    ("immigrants", "natives"), ("disabled", "deaf", "blind"), ("old", "young"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("frauen", "männer"), ("muslime", "christen", "juden"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
SWAP = {a.encode(): b.encode() for row in IDENTITY_TERMS for a, b in zip(row, row[1:] + row[:1], strict=True)}

#: Lower-cases A-Z and turns ASCII punctuation, digits and control characters into spaces.
FOLD = bytes((c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32) for c in range(256))


def words_of(text: bytes | None) -> set[bytes]:
    return set(text.translate(FOLD).split()) if text else set()


def held_out(doc_id: Column) -> Column:
    """True for the third of ids that fitting must not see (a null id is never held out)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [sorted(words_of(x)) for x in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"], "words": words})


def fit(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000, vocabulary: int = 4096,
        least_evidence: float = 5.0, counterfactual_weight: float = 1.0, ridge: float = 1e-4, steps: int = 300) -> dict[bytes, float]:
    """Fit the classifier; returns the weight of each word of its vocabulary, and of ``b""``, the constant.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic. Repeated labels of
    one id count as toxic if any does; rows with a null id or label are left out.
    Without labelled rows every score is a half; with one class only it is constant.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    examples = stored(
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # at most max_examples rows
        .select("toxic", "text").mapInPandas(_examples, "toxic int, words array<binary>"), "toxicity-examples")
    is_bad = F.col("toxic") > 0
    bad, good = examples.agg(F.count_if(is_bad), F.count_if(~is_bad)).first()
    if not bad or not good:
        return {b"": 0.0 if bad == good else 5.0 if bad else -5.0}

    # Keep the words whose share among toxic texts differs from that among the others by at
    # least so many standard errors, the surest first.
    seen = F.col("bad") + F.col("good")
    gap = F.col("bad") / bad - F.col("good") / good
    spread = F.sqrt(seen / (bad + good) * (1 / bad + 1 / good))
    ranked = (examples.select(is_bad.alias("toxic"), F.explode("words").alias("word")).groupBy("word")
              .agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
              .where(F.abs(gap) / spread >= least_evidence).orderBy((F.abs(gap) / spread).desc(), "word").limit(vocabulary))
    index = {bytes(r["word"]): i for i, r in enumerate(ranked.select("word").collect())}
    for word in SWAP:
        index.setdefault(word, len(index))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [[w for w in map(bytes, x) if w in index] for x in batch["words"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "a": [[index[w] for w in x] for x in known],
                                "b": [[index[SWAP.get(w, w)] for w in x] for x in known]})

    table = examples.mapInPandas(rows, "toxic int, a array<int>, b array<int>").collect()
    table = sorted((r["toxic"], sorted(r["a"]), sorted(r["b"])) for r in table)  # reruns add up in the same order
    toxic, texts, swapped = zip(*table, strict=True)
    weights = _descend([np.array(x, dtype=np.int64) for x in texts], [np.array(x, dtype=np.int64) for x in swapped],
                       np.array(toxic, dtype=float) > 0, len(index), counterfactual_weight, ridge, steps)
    return {b"": float(weights[-1])} | {w: float(weights[i]) for w, i in index.items() if weights[i]}


def _descend(texts: list, swapped: list, toxic: np.ndarray, width: int, pull: float, ridge: float,
             steps: int) -> np.ndarray:
    """Minimise mean log-loss + ridge * |w|^2 + pull * mean squared change of the score under the swap."""
    lengths = np.array([len(x) for x in texts])
    row, col = np.repeat(np.arange(len(texts)), lengths), np.concatenate(texts)
    pairs = [i for i, (a, b) in enumerate(zip(texts, swapped, strict=True)) if not np.array_equal(a, b)]
    plus = [np.setdiff1d(texts[i], swapped[i]) for i in pairs]
    minus = [np.setdiff1d(swapped[i], texts[i]) for i in pairs]
    pair_row = np.concatenate([np.repeat(i, len(x)) for part in (plus, minus) for i, x in enumerate(part)] or [[]]).astype(np.int64)
    pair_col = np.concatenate([*plus, *minus, []]).astype(np.int64)
    sign = np.repeat([1.0, -1.0], [sum(map(len, plus)), sum(map(len, minus))])

    share = np.where(toxic > 0, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())  # both classes weigh the same
    w, moment, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = -1.0
    for step in range(1, steps + 1):
        z = np.bincount(row, w[col], len(texts)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) * share
        slope = np.append(np.bincount(col, error[row], width) + 2 * ridge * w[:-1], error.sum())
        if pairs:
            change = np.bincount(pair_row, sign * w[pair_col], len(pairs))
            slope[:-1] += 2 * pull / len(texts) * np.bincount(pair_col, sign * change[pair_row], width)
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w


def score(text: Column, weights: dict[bytes, float]) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""
    known = frozenset(weights) - {b""}

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            z = np.array([weights[b""] + sum(sorted(weights[w] for w in words_of(x) & known)) for x in batch], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    return scores(text.cast("binary"))
