from itertools import combinations

import pytest

from cohortlens.llm.components import connected_components
from cohortlens.llm.neardup import near_duplicates, representatives


def shingles(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups(texts, k, percent):
    """The smallest reachable id of each text, by comparing all pairs."""
    sets, root = [shingles(t, k) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, b in combinations(range(len(texts)), 2):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, corpus, words, percent):
    table = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in near_duplicates(table, words, percent).collect()}
    assert [found[i]["component_id"] for i in range(len(corpus))] == groups(corpus, words, percent)
    assert [found[i]["n_shingles"] for i in range(len(corpus))] == [len(shingles(t, words)) for t in corpus]


def test_large_group_of_near_copies_is_one_group(spark):
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base[:i % 150] + [f"x{i}"] + base[i % 150 + 1 :]) for i in range(700)]  # more than a block
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    assert {r["component_id"] for r in found.collect()} == {0}


def test_one_row_of_each_group_stays(documents, empty):
    kept = representatives(documents, 5, 80)
    assert kept.columns == documents.columns
    groups_ = near_duplicates(documents, 5, 80)
    named = groups_.where("n_shingles > 0 and doc_id is not null").select("component_id").distinct().count()
    rows = kept.where("trim(both ' \t\n' from text) != '' and doc_id is not null")
    assert rows.count() == named == rows.select("doc_id").distinct().count()
    assert representatives(empty).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {101: 100}
