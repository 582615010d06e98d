"""Approximate nearest neighbours by inner product, with adaptive scans of rotated dimensions.

Centres are fitted on a bounded sample, and every vector joins the list of its nearest centre.
A query probes as many lists as sampled queries need to find ``recall`` of their true
neighbours. Inside a list vectors are rotated at random, so that any block of dimensions is
a fair sample of the distance. After each column block a hypothesis test compares the
distance seen so far with the k-th best candidate's, and abandons those that are very
unlikely to get there. Survivors are scored on the original vectors in double precision.
Large lists and frequently probed ones are cut into cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored
from cohortlens.llm.vectors import each, ranked, search_cells, spread, valid_vectors

QUERIES, CANDIDATES, DIMENSIONS = 1024, 4096, 16
#: A candidate is abandoned if its sampled distance exceeds the bound by this many standard errors.
DOUBT = 2.1


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * vectors @ centres.T


def fit_lists(sample: np.ndarray, lists: int, k: int, recall: float) -> tuple[np.ndarray, int]:
    """Centres by k-means, and how many lists a query must probe."""
    random = np.random.default_rng(3)
    centres = sample[random.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(8):
        owner = _nearest(sample, centres).argmin(axis=1)
        filled = np.bincount(owner, minlength=len(centres)) > 0
        total = np.zeros_like(centres)
        np.add.at(total, owner, sample)
        centres = np.where(filled[:, None], total / np.maximum(1, np.bincount(owner, minlength=len(centres)))[:, None], centres)
    owner = _nearest(sample, centres).argmin(axis=1)
    tried = random.choice(len(sample), min(500, len(sample)), replace=False)
    true = np.argsort(-(sample[tried] @ sample.T), axis=1)[:, 1 : k + 1]
    turn = np.argsort(np.argsort(_nearest(sample[tried], centres), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(turn, owner[true], axis=1).ravel())
    return centres, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1 if len(needed) else len(centres)


def _search(k: int):
    def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray) -> list[tuple]:
        width = candidates.shape[1]
        turned = np.linalg.qr(np.random.default_rng(5).normal(size=(width, width)))[0]
        rotated, asked = candidates @ turned, queries @ turned
        starts = range(0, width, DIMENSIONS)
        columns = [np.ascontiguousarray(rotated[:, s : s + DIMENSIONS].T) for s in starts]
        norms, found = (candidates**2).sum(axis=1), []
        first = min(len(ids), 4 * k)  # scored in full, to have a k-th best to compare with
        for i, query in enumerate(queries):
            scores = candidates[:first] @ query
            scores[ids[:first] == query_ids[i]] = -np.inf
            bound = np.partition(scores, first - k)[first - k] if first > k else -np.inf
            left, seen = np.arange(first, len(ids)), np.zeros(len(ids) - first)
            for block, start in enumerate(starts):
                if not len(left) or start + DIMENSIONS >= width:
                    break
                seen += ((columns[block][:, left] - asked[i, start : start + DIMENSIONS, None]) ** 2).sum(axis=0)
                share = start + DIMENSIONS
                least = seen * (width / share) / (1 + DOUBT / np.sqrt(share)) ** 2
                alive = query @ query + norms[left] - least >= 2 * bound
                left, seen = left[alive], seen[alive]
            left = np.concatenate([np.arange(first), left])
            left = left[ids[left] != query_ids[i]]
            scores = candidates[left] @ query
            top = np.lexsort((ids[left], -scores))[:k]
            found += [(int(query_ids[i]), int(ids[left[t]]), float(scores[t])) for t in top]
        return found

    return best


def nearest_neighbours(table: DataFrame, vector: str, is_query: Column, k: int = 20, lists: int = 64,
                       recall: float = 0.97, max_sample: int = 20_000) -> DataFrame:
    """For each row that ``is_query`` selects, about the ``k`` other rows with the largest inner product:
    query_id, rank, vec_id, score. Vectors of zeros, or of another length than most, take no part."""
    rows = valid_vectors(table, vector, zero=False)
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(max_sample).select("vector", "width").toPandas()
    if not len(sample):
        return ranked(rows.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    width = int(sample["width"].mode()[0])
    sample = np.stack(sample["vector"][sample["width"] == width])
    centres, probes = fit_lists(sample, min(lists, 1 + len(sample) // 100), k, recall)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argsort(_nearest(np.stack(batch["vector"]), centres), axis=1)
                yield batch.assign(near=list(near.astype(np.int32)))

    rows = stored(rows.where(F.col("width") == width).select("vec_id", "vector").mapInPandas(
        assign, "vec_id long, vector array<double>, near array<int>"), "lists")
    members = rows.select("vec_id", "vector", F.get("near", F.lit(0)).alias("list"))
    sizes = {r["list"]: r["count"] for r in members.groupBy("list").count().collect()}  # one row for each list
    # The smallest lists together must still hold k candidates besides the query.
    while probes < len(centres) and sum(sorted(sizes.get(i, 0) for i in range(len(centres)))[:probes]) <= k:
        probes += 1
    asked = rows.where(is_query).select("vec_id", "vector", F.explode(F.slice("near", 1, probes)).alias("list"))
    asking = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}
    number = lambda counts, size: F.element_at(F.array(*(
        F.lit(-(-counts.get(i, 1) // size)) for i in range(len(centres)))), F.col("list") + 1)
    blocks, query_blocks = number(sizes, CANDIDATES), number(asking, QUERIES)
    found = search_cells(
        asked.withColumn("query_block", spread(query_blocks)(F.col("vec_id"))).withColumn("block", each(blocks)),
        members.withColumn("block", spread(blocks)(F.col("vec_id"))).withColumn("query_block", each(query_blocks)),
        ["list", "block", "query_block"], "double", _search(k))
    return ranked(found, k)
