"""Exact top-k search by inner product over integer vectors, with branch and bound on columns.

Queries and candidates meet in cells of bounded size, each pair of blocks in one cell. There
candidates lie in vertical layout, and partial products grow by one block of dimensions at a
time. What the remaining dimensions can still add or take away is at most the product of the
two remaining norms. Candidates whose best case stays below the k-th best worst case are
dropped, and the others move together before the next block.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored
from cohortlens.llm.vectors import each, ranked, search_cells, spread, valid_vectors

QUERIES, CANDIDATES, DIMENSIONS = 1024, 4096, 8


def _search(k: int):
    def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray) -> list[tuple]:
        width = candidates.shape[1]
        if width * float(np.abs(queries).max()) * float(np.abs(candidates).max()) >= 2**53:
            return _search_large(k, query_ids, queries, ids, candidates)
        starts = range(0, width, DIMENSIONS)
        columns = [np.ascontiguousarray(candidates[:, s : s + DIMENSIONS].T) for s in starts]
        rest = lambda x: [np.sqrt((x[:, s + DIMENSIONS :] ** 2).sum(axis=1)) for s in starts]
        rest_of_query, rest_of_candidate, found = np.array(rest(queries)), rest(candidates), []
        for i, query in enumerate(queries):
            left = np.flatnonzero(ids != query_ids[i])
            partial = np.zeros(len(left))
            for block, start in enumerate(starts):
                part = columns[block] if len(left) == len(ids) else columns[block][:, left]
                partial += query[start : start + DIMENSIONS] @ part
                if len(left) > k and start + DIMENSIONS < width:
                    margin = rest_of_query[block, i] * rest_of_candidate[block][left] * (1 + 1e-9) + 1e-6
                    sure = np.partition(partial - margin, len(left) - k)[len(left) - k]
                    alive = partial + margin >= sure
                    left, partial = left[alive], partial[alive]
            top = np.lexsort((ids[left], -partial))[:k]
            found += [(int(query_ids[i]), int(ids[left[t]]), int(partial[t])) for t in top]
        return found

    return best


def _search_large(k: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray) -> list[tuple]:
    """The same for numbers that doubles can't add up exactly; scores stay in the range of a long."""
    whole, found = [[int(x) for x in c] for c in candidates], []
    for query_id, query in zip(query_ids, queries, strict=True):
        query = [int(x) for x in query]
        scores = [(-max(-(2**63), min(2**63 - 1, sum(map(int.__mul__, query, c)))), int(i))
                  for i, c in zip(ids, whole, strict=True) if i != query_id]
        found += [(int(query_id), i, -score) for score, i in sorted(scores)[:k]]
    return found


def exact_top_k(table: DataFrame, vector: str, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner product of
    ``floor(scale * component)``: query_id, rank, vec_id, score. Vectors of another length are no candidates."""
    rows = stored(valid_vectors(table, vector, zero=True).withColumn(
        "vector", F.transform("vector", lambda x: F.rint(F.call_function("floor", x * scale).cast("double")))), "vectors")
    queries = rows.where(is_query)
    query_blocks = F.lit(max(1, math.ceil(queries.count() / QUERIES)))
    blocks = F.lit(max(1, math.ceil(rows.count() / CANDIDATES)))
    keys = ["width", "query_block", "block"]
    found = search_cells(
        queries.withColumn("query_block", spread(query_blocks)(F.col("vec_id"))).withColumn("block", each(blocks)),
        rows.withColumn("block", spread(blocks)(F.col("vec_id"))).withColumn("query_block", each(query_blocks)),
        keys, "long", _search(k))
    return ranked(found, k)
