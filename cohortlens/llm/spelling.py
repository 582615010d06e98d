"""Group the spelling variants of a corpus: every frequent word with the words one edit away.

Each word's possible neighbours are generated and probed against Bloom filters of the
vocabulary, one for each word length, which all tasks hold. Only what passes is shuffled, to
an exact join with the vocabulary that removes false positives. A pair is generated once:
by replacing a letter with a later one, or by deleting a letter of the longer word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.bloom import build_filters
from cohortlens.llm.tables import stored

# Letters in Latin-1: a to z, and all of U+00C0 to U+00FF.
ALPHABET = np.array([*range(97, 123), *range(192, 256)], dtype=np.uint8)
# Capitals A to Z become small letters, and whatever isn't a letter a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b in ALPHABET.tolist() else 32 for b in range(256))


def runs(text: str) -> bytes:
    """``text`` with one byte for each character: letters in Latin-1, A to Z lower-cased, and spaces."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def word_counts(documents: DataFrame, letters: int = 6, times: int = 5, remembered: int = 500_000) -> DataFrame:
    """Words (runs of letters A-Z and U+00C0-U+00FF, A-Z lower-cased) of at least ``letters``
    letters that occur ``times`` times or more in the column ``text``: word, n. A null text has none.

    Each task adds up its own counts, for ``remembered`` different words at a time, before they are shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def table() -> pd.DataFrame:
            words = pd.Series([w.decode("latin-1") for w in counts], dtype=object)
            return pd.DataFrame({"word": words, "n": list(counts.values())})

        for batch in batches:
            for text in batch["text"].dropna():
                counts.update([word for word in runs(text).split() if len(word) >= letters])
                if len(counts) >= remembered:
                    yield table()
                    counts.clear()
        yield table()

    return (documents.select("text").mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


def _mark(position: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A random-looking number for a letter at a position. A word's hash is the sum of them."""
    x = (position.astype(np.uint64) << np.uint64(8)) + letter.astype(np.uint64) + np.uint64(1)
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _by_length(words: pd.Series, cells: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters (a matrix) of words of equal length, for about ``cells`` letters at a time."""
    length = words.str.len().to_numpy()
    for size in np.unique(length):
        rows = np.flatnonzero(length == size)
        step = max(1, cells // int(size))
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            yield some, np.frombuffer("".join(words.iloc[some]).encode("latin-1"), dtype=np.uint8).reshape(len(some), size)


def _texts(letters: np.ndarray) -> np.ndarray:
    """The rows of a matrix of letters as strings."""
    return letters.astype("<u4").view(f"<U{letters.shape[1]}").ravel() if letters.shape[1] else np.full(len(letters), "")


def near_pairs(vocabulary: DataFrame, limit: int = 256 << 20, cells: int = 20_000) -> DataFrame:
    """All pairs of words of the stored table ``vocabulary`` (word, n) that differ by exactly one inserted,
    deleted or replaced letter, each once: word, n, near, near_n.

    ``limit`` bounds the bytes of the filters; ``cells`` letters are edited at a time.
    """
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, letters in _by_length(batch["word"], cells * 50):
                place = np.arange(letters.shape[1])
                yield pd.DataFrame({"shard": np.int32(letters.shape[1]), "hash": _mark(place, letters).sum(1).view(np.int64)})

    filters = build_filters(stored(vocabulary.mapInPandas(hashed, "shard int, hash long"), "word-hashes"), limit)
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def replaced(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        marks = _mark(np.arange(letters.shape[1]), letters)
        whole = marks.sum(1)
        for first in range(0, letters.shape[1], cells):  # one word may be longer than ``cells``
            some = slice(first, first + cells)
            place = np.arange(letters.shape[1])[some]
            later = ALPHABET > letters[:, some, None]
            hashes = ((whole[:, None] - marks[:, some])[:, :, None] + _mark(place[:, None], ALPHABET))[later]
            row, at, letter = np.nonzero(later)
            passed = shared.value.contains(letters.shape[1], hashes)
            for block in np.array_split(passed, max(1, len(passed) * letters.shape[1] // (50 * cells))):
                texts = letters[row[block]]
                texts[np.arange(len(block)), at[block] + first] = ALPHABET[letter[block]]
                yield row[block], _texts(texts)

    def deleted(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        place = np.arange(letters.shape[1])
        before, after = _mark(place, letters), _mark(np.maximum(place - 1, 0), letters)
        hashes = before.cumsum(1) - before + after.sum(1)[:, None] - after.cumsum(1)
        last = np.ones(letters.shape, dtype=bool)  # of equal letters in a row, only the last one is deleted
        last[:, :-1] = letters[:, :-1] != letters[:, 1:]
        row, at = np.nonzero(last)
        passed = shared.value.contains(letters.shape[1] - 1, hashes[last])
        for block in np.array_split(passed, max(1, len(passed) * letters.shape[1] // (50 * cells))):
            kept = place != at[block][:, None]
            yield row[block], _texts(letters[row[block]][kept].reshape(len(block), letters.shape[1] - 1))

    def edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, letters in _by_length(batch["word"], cells):
                for found in (replaced(letters), deleted(letters)):
                    for row, near in found:
                        yield batch.iloc[rows[row]].assign(near=near)

    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return vocabulary.mapInPandas(edited, "word string, n long, near string").join(known, "near").select("word", "n", "near", "near_n")


def spelling_variants(documents: DataFrame, letters: int = 6, times: int = 5, factor: int = 5) -> DataFrame:
    """The frequent words of the column ``text`` with their likely right spelling.

    Returns for each word of :func:`word_counts`: word, n, n_near (words one edit away), form (the
    most frequent of these, ties to the first in code-point order, if it occurs at least ``factor``
    times as often; else null), form_n, and root (the last word reached by following forms; the
    word itself if it has none). No text gives no rows.
    """
    vocabulary = stored(word_counts(documents, letters, times), "vocabulary")
    pairs = stored(near_pairs(vocabulary), "near-words")
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best)
    likely = -F.col("best.order") >= F.col("n") * factor
    near = stored(near.select("word", "n_near", F.when(likely, F.col("best.near")).alias("form"),
                              F.when(likely, -F.col("best.order")).alias("form_n")), "forms")
    # Counts grow by ``factor`` with each form, so chains are short. Each round doubles the steps taken.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    most = vocabulary.agg(F.max("n")).first()[0] or times
    for _ in range(math.ceil(math.log2(1 + math.log(max(most, 2), max(factor, 2))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return (vocabulary.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
