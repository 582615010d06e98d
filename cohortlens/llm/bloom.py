"""Blocked Bloom filters that Spark builds and tasks probe.

A filter keeps 16 bits a key in blocks of 512 bits. A key sets one bit in each of the eight
words of its block, so a probe reads one place in memory. All filters of a set together stay
within ``limit`` bytes, whatever the number of keys: beyond that more keys pass that are not
in the set, and none is ever missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 64
PART_BLOCKS = 4096  # blocks that one task fills at a time
# Odd multipliers, one for each word of a block, that spread a hash over its bits.
SPREAD = np.array([0x9E3779B97F4A7C15 + 0x632BE59BD9B4E01A * i for i in range(8)], dtype=object) % 2**64
SPREAD = SPREAD.astype(np.uint64)


class Filters:
    """One filter for each shard, side by side in one array; ``keys`` counts a shard's keys."""

    def __init__(self, keys: dict[int, int], limit: int):
        wanted = {shard: -(-count * 2 // BLOCK_BYTES) for shard, count in keys.items()}
        share = min(1.0, limit / BLOCK_BYTES / max(1, sum(wanted.values())))
        self.places, at = {}, 0
        for shard, blocks in sorted(wanted.items()):
            blocks = max(1, int(blocks * share))
            self.places[shard] = at, blocks
            at += blocks
        self.blocks = np.zeros((at, 8), dtype=np.uint64)

    def block(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        first, blocks = self.places[shard]
        return first + ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)

    def contains(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        """Positions of the ``hashes`` that may be in the shard."""
        if shard not in self.places:
            return np.zeros(0, dtype=np.int64)
        left, block = np.arange(len(hashes)), self.block(shard, hashes)
        for word, spread in enumerate(SPREAD):
            found = (self.blocks[block, word] >> (hashes * spread >> np.uint64(58))) & np.uint64(1) != 0
            left, block, hashes = left[found], block[found], hashes[found]
        return left


def build_filters(hashed: DataFrame, limit: int) -> Filters:
    """Filters of the stored table ``hashed`` (shard int, hash long)."""
    filters = Filters({r["shard"]: r["n"] for r in hashed.groupBy("shard").agg(F.count("*").alias("n")).collect()}, limit)
    places = Filters.__new__(Filters)  # the layout without the bits, for the tasks
    places.places = filters.places

    def placed(batches):
        for batch in batches:
            hashes, shards = batch["hash"].to_numpy().view(np.uint64), batch["shard"].to_numpy()
            block = np.zeros(len(batch), dtype=np.int64)
            for shard in np.unique(shards):
                block[shards == shard] = places.block(shard, hashes[shards == shard])
            yield pd.DataFrame({"part": block // PART_BLOCKS, "block": block % PART_BLOCKS, "hash": batch["hash"]})

    def fill(key, rows):
        out = np.zeros((PART_BLOCKS, 8), dtype=np.uint64)
        hashes, block = rows["hash"].to_numpy().view(np.uint64), rows["block"].to_numpy()
        for word, spread in enumerate(SPREAD):
            np.bitwise_or.at(out[:, word], block, np.uint64(1) << (hashes * spread >> np.uint64(58)))
        return pd.DataFrame({"part": [key[0]], "bits": [out.tobytes()]})

    filled = (hashed.mapInPandas(placed, "part long, block long, hash long")
              .groupBy("part").applyInPandas(fill, "part long, bits binary"))
    for row in filled.toLocalIterator():  # as many bytes as the filters have, no more
        first = row["part"] * PART_BLOCKS
        into = filters.blocks[first : first + PART_BLOCKS]
        into[:] = np.frombuffer(row["bits"], dtype=np.uint64).reshape(-1, 8)[: len(into)]
    return filters
