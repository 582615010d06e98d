import hashlib
import random

import numpy as np
import pytest

from cohortlens.llm import repeats
from cohortlens.llm.repeats import Strings, _anchored, remove_repeats


def earlier(texts, length):
    """(text, start) of every stretch that an earlier text holds too."""
    first = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            first.setdefault(text[at : at + length], i)
    return {(i, at) for i, text in enumerate(texts) for at in range(len(text) - length + 1) if first[text[at : at + length]] < i}


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    gone = [[False] * len(t) for t in texts]
    for i, at in earlier(texts, length):
        gone[i][at : at + length] = [True] * length
    out = []
    for i, (text, flags) in enumerate(zip(texts, gone, strict=True)):
        kept = bytes(b for b, f in zip(text, flags, strict=True) if not f)
        spans = sum(f and not before for f, before in zip(flags, [False, *flags], strict=False))
        out.append((i, len(text), sum(flags), spans, hashlib.sha256(kept).hexdigest(), kept))
    return out


def mixed(rng, letters, length, number):
    """Made-up texts that share passages of many lengths."""
    passages = ["".join(rng.choices(letters, k=rng.randint(1, 3 * length))) for _ in range(6)]
    return ["".join(rng.choice(passages) if rng.random() < 0.6 else "".join(rng.choices(letters, k=rng.randint(0, length)))
                    for _ in range(rng.randint(0, 5))) for _ in range(number)]


@pytest.mark.parametrize("block", [7, 1 << 17])
@pytest.mark.parametrize(("length", "letters"), [(50, "ab"), (50, "abcdefgh"), (5, "ab"), (100, "abc"), (2, "abcdefgh")])
def test_induction_finds_every_stretch(monkeypatch, length, letters, block):
    monkeypatch.setattr(repeats, "SLICE", 10 * block)
    monkeypatch.setattr(repeats, "BLOCK", block)  # small blocks: queues are read and written in many pieces
    texts = [t.encode() for t in [*mixed(random.Random(length), letters, length, 15), "", "a" * 3 * length, "a" * 2 * length]]
    data, first, last, anchor, row, *_ = _anchored(texts, length)
    strings = Strings(length)
    strings.add(strings.add_text(data) + anchor, anchor - first, last + length - anchor, row)
    begins = np.cumsum([0, *map(len, texts)])
    found = {(int(i), int(a - back - begins[i])) for a, i, m in zip(anchor, row, strings.marks(), strict=True) for back in range(63) if int(m) >> back & 1}
    assert found == earlier(texts, length)


@pytest.mark.parametrize("group_bytes", [2000, 24 << 20])
@pytest.mark.parametrize("limit", [64, 1 << 20])
def test_removed_bytes_match_a_plain_search(spark, corpus, group_bytes, limit):
    texts = [*corpus, *mixed(random.Random(3), "abcdé ", 50, 60), "é" * 60, "é" * 55, *["a passage that very many documents hold, " * 2] * 30]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, kept string, start int")
    found = remove_repeats(table.repartition(4), 50, limit, group_bytes).collect()
    assert sorted((*row[:5], bytes(row["kept"])) for row in found) == expected(texts, 50)


def test_rows_with_one_id_keep_their_text(spark, documents, empty):
    text = "the same sentence stands in each of these rows, word for word"
    rows = spark.createDataFrame([(2, text), (2, text), (2, text + "!"), (None, text), (5, "new " + text)], "doc_id long, text string")
    assert sorted((row["doc_id"] or 9, row["n_removed"]) for row in remove_repeats(rows).collect()) == [(2, 0)] * 3 + [(5, len(text)), (9, len(text))]
    assert remove_repeats(documents).count() == documents.count()
    assert remove_repeats(empty).count() == 0
