import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.ann import nearest_neighbours
from cohortlens.llm.topk import exact_top_k

ODD = [(9000, None), (9001, []), (9002, [float("nan")] * 16), (9003, [float("inf")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 1.5, (1500, 1))
    rows[200:400] = rows[200]  # many ties
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, rows[5], *((i, v, 1) for i, v in ODD)], "vec_id long, embedding array<double>, block int")


def best(scores, own, k):
    scores = scores.astype(float).copy()
    scores[own] = -np.inf
    return np.lexsort((np.arange(len(scores)), -scores))[:k].tolist()


def test_exact_search_matches_brute_force(table, vectors):
    whole = np.floor(256 * vectors)
    found = exact_top_k(table, "embedding", F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    expected = [(i, n + 1, j, int(whole[i] @ whole[j])) for i in range(0, 1500, 50) for n, j in enumerate(best(whole @ whole[i], i, 5))]
    assert list(map(tuple, found)) == expected


def test_approximate_search_finds_nine_in_ten(table, vectors):
    found = nearest_neighbours(table, "embedding", F.col("vec_id") % 20 == 0).collect()
    pairs = {(r["query_id"], r["vec_id"]) for r in found}
    # Equal vectors tie: compare scores with the true 20th best.
    good = sum(vectors[q] @ vectors[v] >= np.sort(np.delete(vectors @ vectors[q], q))[-20] - 1e-9 for q, v in pairs)
    assert len(pairs) == 75 * 20
    assert good >= 0.9 * len(pairs)
    assert all(r["score"] == pytest.approx(vectors[r["query_id"]] @ vectors[r["vec_id"]]) for r in found)


def test_few_and_no_rows(spark, table):
    few = table.where("vec_id < 4")
    none = table.where("vec_id >= 9000")
    for search in (exact_top_k, nearest_neighbours):
        assert search(few, "embedding", F.col("vec_id") == 0).count() == 3
        assert search(none, "embedding", F.col("vec_id") == 9000).count() == 0


def test_numbers_beyond_doubles_stay_exact(spark):
    rows = [(0, [1.0 * 2**22, 1.0]), (1, [1.0 * 2**22, 1.0]), (2, [1.0 * 2**22, 2.0])]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, e array<double>"), "e", F.col("vec_id") == 0).collect()
    assert [(r["vec_id"], r["score"]) for r in found] == [(2, 2**60 + 2**17), (1, 2**60 + 2**16)]
