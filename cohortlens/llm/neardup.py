"""Near-duplicate documents by an inverted join of MinHash signatures.

Every text becomes its set of word shingles and a signature of 16 coordinates, each the
smallest hash of the set under one hash function. Two sets agree in a coordinate with the
probability of their Jaccard similarity.

* Texts with equal sets are one content from here on, however many copies there are.
* Each content is posted under its coordinate-value pairs. Similar contents agree in at
  least ``MATCHES`` coordinates, so it is enough to post the rarest ones of those that some
  other content shares: the longest posting lists are skipped, and contents that share too
  few values drop out.
* Inside a posting list the collisions of whole signatures are counted, and pairs with enough
  of them hold a cluster of candidates together. Clusters are then checked on full sets.
* Long lists and large clusters are cut into blocks, and each pair of blocks is a task of
  bounded size that returns at most one link for each of its contents. So no group of
  near-copies is written out as all its pairs, and none of its links is lost.

At a similarity of 0.85 a pair is missed with a probability of about 2 in a million, at 0.8
of 3 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.tables import free_names, stored

COORDINATES, MATCHES = 16, 6
BLOCK_CONTENTS, BLOCK_SHINGLES = 512, 1_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(2**62, size=(COORDINATES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(2**62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """Remembers the hash of each word, for a bounded number of words at a time."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word) >> 1  # fits a signed number
        return value


def shingle_set(text: bytes | None, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run. ASCII case is ignored."""
    found = text.lower().split() if text else []  # bytes: only A-Z change, only ASCII white space parts words
    if not found:
        return np.empty(0, dtype=np.uint64)
    each = np.array([hashes[w] for w in found], dtype=np.int64).view(np.uint64)
    run = min(words, len(each))
    mixed = np.full(len(each) - run + 1, run, dtype=np.uint64)
    for i in range(run):
        mixed += each[i : len(each) - run + 1 + i] * _PLACES[i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _PLACES[-1]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    lowest = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 65_536):
        lowest = np.minimum(lowest, (shingles[at : at + 65_536] * _FACTORS).min(axis=1))
    return (lowest >> np.uint64(32)).astype(">u4").tobytes()


def describe(documents: DataFrame, words: int) -> DataFrame:
    """For each row of ``documents`` (doc_id, text): doc_id, text_hash, n_shingles, content (a hash of the set), signature."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            out = []
            for text in batch["text"]:
                shingles = shingle_set(text, words, hashes)
                out.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), signature(shingles)))
            described = pd.DataFrame(out, columns=["n_shingles", "content", "signature"])
            yield pd.concat([batch[["doc_id", "text_hash"]].reset_index(drop=True).astype({"doc_id": "Int64"}), described], axis=1)

    return (documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                             F.col("text").cast("binary").alias("text"))
            .mapInPandas(rows, "doc_id long, text_hash long, n_shingles long, content binary, signature binary"))


def _stars(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """A link from each member of a connected group to the group's first member."""
    left = np.ones(len(linked), dtype=bool)
    for first in range(len(linked)):
        if not left[first]:
            continue
        left[first], edge = False, np.array([first])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[edge] = False
            yield from ((int(i), first) for i in edge)


def _blocks(rows: DataFrame, keys: list[str], blocks: str) -> DataFrame:
    """Deal the rows of a group into ``blocks`` blocks and gather ``packed`` for every pair of blocks."""
    own = F.pmod(F.xxhash64("packed"), F.col(blocks)).cast("int")
    return (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
            .groupBy(*keys, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list("packed").alias("packed")).where(F.size("packed") > 1).select("packed"))


def _links(pairs_of: callable) -> callable:
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for packed in batch["packed"]:
                packed = sorted(packed)
                out += [(packed[i][:16], packed[j][:16]) for i, j in _stars(pairs_of(packed))]
            yield pd.DataFrame(out, columns=["a", "b"])

    return links


def _colliding(packed: list[bytes]) -> np.ndarray:
    """Which signatures agree in enough coordinates."""
    values = np.frombuffer(b"".join(packed), dtype=np.uint8).reshape(len(packed), -1)[:, 16:].copy().view(np.uint32)
    same = np.zeros((len(packed), len(packed)), dtype=np.uint8)
    for column in values.T:
        same += column[:, None] == column
    return same >= MATCHES


def _similar(percent: int) -> callable:
    def pairs(packed: list[bytes]) -> np.ndarray:
        """Which full sets reach the similarity."""
        sets = [np.frombuffer(x, dtype=np.uint64, offset=16) for x in packed]
        sizes = np.array([len(x) for x in sets], dtype=np.int64)
        _, number, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(len(sets)), sizes), seen[number] > 1
        owner, number = owner[shared], (np.cumsum(seen > 1) - 1)[number[shared]]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        order = np.argsort(number, kind="stable")
        owner, number = owner[order], number[order]
        for at in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
            here = slice(*np.searchsorted(number, [at, at + 4096]))
            has = np.zeros((len(sets), 4096), dtype=np.float32)
            has[owner[here], number[here] - at] = 1
            common += has @ has.T
        return 100 * common >= percent * (sizes[:, None] + sizes - common)

    return pairs


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a similarity of at least ``percent``, directly or by a chain.

    ``documents`` has doc_id and text. Returns for each row doc_id, text_hash (Spark's
    ``xxhash64``), n_shingles, component_id (the smallest doc_id of its group) and ``first``,
    which marks the row, or equal rows, that can stand for the group. A text without words is
    linked with nothing. Repeated ids are kept apart by their texts; a null id never names a
    group that has another.
    """
    described = stored(describe(documents, words), "shingles")
    contents = stored(described.where(F.col("n_shingles") > 0).groupBy("content").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("row"),
        F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "contents")

    clusters = connected_components(_candidates(contents))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    links = _confirmed(documents, contents.join(clusters, contents["content"] == clusters["node"]), words, percent)
    groups = connected_components(links)

    named = (contents.join(groups, contents["content"] == groups["node"], "left")
             .select("content", "row", F.coalesce("root", "content").alias("root")))
    best = named.groupBy("root").agg(F.min("row").alias("best"))
    named = named.join(best, "root").select("content", "best")
    joined = described.join(named, "content", "left")
    alone = F.col("best").isNull()
    return joined.select(
        "doc_id", "text_hash", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"),
        (alone | (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash")))).alias("first"))


def representatives(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: one of each group stays, with all its columns."""
    turn, known_id, known_hash, hashed = free_names(documents, "turn", "known_id", "known_hash", "hashed")
    first = (near_duplicates(documents, words, percent).where("first")
             .select(F.col("doc_id").alias(known_id), F.col("text_hash").alias(known_hash)).distinct())
    # The join sorts by these keys, so numbering equal rows needs neither a shuffle nor a sort.
    same = Window.partitionBy(known_hash, known_id).orderBy(known_hash)
    return (documents.withColumn(hashed, F.xxhash64("text"))
            .join(first, (F.col(hashed) == F.col(known_hash)) & F.col("doc_id").eqNullSafe(F.col(known_id)))
            .withColumn(turn, F.row_number().over(same)).where(F.col(turn) == 1).select(*documents.columns))


def _candidates(contents: DataFrame) -> DataFrame:
    """Links that hold together all contents that may be similar."""
    values = F.transform(F.sequence(F.lit(0), F.lit(COORDINATES - 1)),
                         lambda i: F.substring("signature", i * 4 + 1, F.lit(4)))
    posts = contents.select("content", "signature", F.posexplode(values).alias("coordinate", "value"))
    lengths = posts.groupBy("coordinate", "value").agg(F.count("*").alias("length")).where(F.col("length") > 1)
    lists = F.sort_array(F.collect_list(F.struct("length", "coordinate", "value")))
    prefix = (posts.select("content", "coordinate", "value").join(lengths, ["coordinate", "value"])
              .groupBy("content").agg(lists.alias("lists")).where(F.size("lists") >= MATCHES)
              .select("content", F.inline(F.slice("lists", F.lit(1), F.size("lists") - (MATCHES - 1)))))
    packed = (prefix.join(contents.select("content", "signature"), "content")
              .select("coordinate", "value", F.concat("content", "signature").alias("packed"),
                      F.ceil(F.col("length") / BLOCK_CONTENTS).alias("blocks")))
    return _blocks(packed, ["coordinate", "value"], "blocks").mapInPandas(_links(_colliding), "a binary, b binary")


def _confirmed(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The links inside clusters that hold on full sets."""
    sizes = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_CONTENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    wanted = members.join(sizes, "root").select("root", "blocks", "content", F.col("row.doc_id").alias("id"),
                                                F.col("row.text_hash").alias("hash"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            found = [content + shingle_set(text, words, hashes).tobytes()
                     for content, text in zip(batch["content"], batch["text"], strict=True)]
            yield pd.DataFrame({"root": batch["root"], "blocks": batch["blocks"], "packed": found})

    packed = (texts.join(wanted, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")))
              .select("root", "blocks", "content", F.col("text").cast("binary").alias("text"))
              .mapInPandas(sets, "root binary, blocks long, packed binary"))
    return _blocks(packed, ["root"], "blocks").mapInPandas(_links(_similar(percent)), "a binary, b binary")
