"""Write a corpus as compressed token-id files in id order, and read it back.

A token file is a Parquet dataset of chunks: whole documents in ascending id order, some
millions of ids together, coded in blocks by :mod:`cohortlens.llm.rangecoder`. Each row holds
the document ids and lengths of its chunk, so any row can be read without the others. The
tasks write disjoint ranges of ids; a document's place in the whole corpus follows from the
sizes of earlier ranges. Spark commits the files, so a task that is run again leaves no
half-written ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import rangecoder
from cohortlens.llm.tokens import word_encoder

CHUNK_IDS = 8_000_000
CHUNKS = ("part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "frequencies binary, sizes binary, checksums binary, payload binary")


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> None:
    """Tokenise whole texts of ``documents`` (doc_id, text) and write them to the new folder ``path``.

    ``vocabulary`` is the JSON file of a word-end BPE. ``end_id`` follows every document; a
    null text is that id alone. Null ids come first, and equal ids are ordered by a hash of the text.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(vocabulary), np.uint16(end_id).tobytes()
        start, size, waiting, doc_ids, lengths = 0, 0, [], [], []

        def chunk(part: int) -> pd.DataFrame:
            ids = np.frombuffer(b"".join(waiting), dtype=np.uint16)
            row = {"part": part, "start": start, "n_ids": len(ids), "doc_ids": list(doc_ids), "lengths": list(lengths)}
            return pd.DataFrame([row | rangecoder.encode(ids)])

        for batch in batches:
            for part, doc_id, text in zip(batch["part"], batch["doc_id"], batch["text"], strict=True):
                waiting.append(encoder.encode(text or "") + end)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                lengths.append(len(waiting[-1]) // 2)
                size += lengths[-1]
                if size >= CHUNK_IDS:
                    yield chunk(part)
                    start, size, waiting, doc_ids, lengths = start + size, 0, [], [], []
        if lengths:
            yield chunk(part)

    order = ("doc_id", "text_hash")
    (documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInPandas(write, CHUNKS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files of ``path``: for each document doc_id, start (ids of all earlier documents),
    n_tokens and ids_crc32 (of its ids as little-endian 32-bit numbers). Damaged blocks are an error."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    before, total = {}, 0
    for row in chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect():  # one row for each range
        before[row["part"]], total = total, total + row["n"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = rangecoder.decode(row.n_ids, row.frequencies, row.sizes, row.checksums, row.payload)
                ids = ids.astype("<u4")
                ends = np.cumsum(np.asarray(row.lengths, dtype=np.int64))
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                    "start": before[row.part] + row.start + starts, "n_tokens": row.lengths,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]})

    return chunks.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
