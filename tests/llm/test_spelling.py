import re
from collections import Counter

import numpy as np
import pytest

from cohortlens.llm.bloom import Filters, build_filters
from cohortlens.llm.spelling import ALPHABET, near_pairs, spelling_variants

LETTERS = [chr(c) for c in ALPHABET]


def expected(texts, letters, times, factor):
    """Every word with its forms, from all its possible edits."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= letters)
    words = {w: n for w, n in words.items() if n >= times}
    near, forms = {}, {}
    for w in words:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))} | {w[:i] + a + w[i + d :] for i in range(len(w) + 1) for a in LETTERS for d in (0, 1)}
        near[w] = sorted((e for e in edits if e in words and e != w), key=lambda e: (-words[e], e))
        forms[w] = next((e for e in near[w][:1] if words[e] >= factor * words[w]), None)

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


# Made-up misspellings: chains of forms, ties, capitals, accents and doubled letters.
TEXTS = (["Balloon balloons, BALLOON; balloon"] * 40 + ["baloon baloon balon"] * 6 + ["ballon balloom Étérnel étérnel"] * 5
         + ["x" * 90, "x" * 89 + "y", "", None, "12 中文 œuvre"])


@pytest.mark.parametrize(("letters", "times", "factor"), [(5, 1, 5), (6, 5, 2), (1, 1, 3)])
def test_forms_match_all_edits(spark, corpus, letters, times, factor):
    texts = TEXTS if letters == 5 else [*TEXTS, *corpus]
    table = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n int, word string")
    found = {tuple(r) for r in spelling_variants(table.repartition(5), letters, times, factor).collect()}
    assert found == expected(texts, letters, times, factor)


def test_very_long_words(spark):
    words = ["x" * 50_000, "x" * 49_999 + "y", "x" * 49_999, "y" + "x" * 49_999]
    found = spelling_variants(spark.createDataFrame([(w,) for w in words], "text string"), 6, 1).collect()
    assert {r["word"]: r["n_near"] for r in found} == dict(zip(words, (3, 2, 3, 2), strict=True))


def test_odd_and_empty_tables(documents, empty):
    assert spelling_variants(documents, 3, 2).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert spelling_variants(empty).count() == 0


def test_full_filters_only_cost_work(spark):
    vocabulary = spark.createDataFrame([("planet", 9), ("planets", 3), ("planed", 2), ("granite", 1)], "word string, n long")
    pairs = [{frozenset((r["word"], r["near"])) for r in near_pairs(vocabulary, limit).collect()} for limit in (64, 1 << 20)]
    assert pairs[0] == pairs[1] == {frozenset(("planet", "planets")), frozenset(("planet", "planed"))}


def test_filters_miss_nothing_and_pass_little(spark):
    keys = np.random.default_rng(2).integers(-(2**63), 2**63, 40_000)
    table = spark.createDataFrame([(int(k) % 2, int(k)) for k in keys[:20_000]], "shard int, hash long")
    filters = build_filters(table, 1 << 20)
    assert isinstance(filters, Filters)
    for shard in (0, 1):
        inside, outside = (part[part % 2 == shard].view(np.uint64) for part in (keys[:20_000], keys[20_000:]))
        assert len(filters.contains(shard, inside)) == len(inside)
        assert len(filters.contains(shard, outside)) < len(outside) / 200
    assert len(filters.contains(7, keys.view(np.uint64))) == 0
