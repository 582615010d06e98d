"""Turn a raw corpus into packed training sequences, one stored stage after another.

Toxic documents go, one document of each group of near-duplicates stays, personal data is
redacted, sources are mixed to target weights in training order, and what is left is packed
into sequences. Every stage reads all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import toxicity
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.neardup import representatives
from cohortlens.llm.packing import pack, pieces
from cohortlens.llm.pii import fit_judge, personal_data, redact
from cohortlens.llm.tables import free_names, stored
from cohortlens.llm.text import word_count
from cohortlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below 0.7."""
    weights = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), weights) < 0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its 5-word shingles."""
    return representatives(docs, words=5, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, addresses, card and phone numbers by their kind."""
    found = personal_data(docs, F.col("text"), fit_judge(docs, F.col("text"), F.col("doc_id")))
    clean = F.when(F.col("document.text").isNotNull(), redact(F.col("text"), F.col("spans")))
    text = {"text": clean} | ({"n_chars": F.length(clean).cast("long")} if "n_chars" in docs.columns else {})
    return found.select(*(text.get(c, F.col("document")[c]).alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order."""
    words, copy, place = free_names(docs, "words", "copy", "place")
    sized = docs.withColumn(words, word_count(F.col("text")))
    mixed = mix_sources(sized, F.col("source"), F.col(words), F.xxhash64("doc_id", words))
    return (mixed.select("document.*", F.posexplode("positions").alias(copy, place))
            .repartitionByRange(place, "doc_id").sortWithinPartitions(place, "doc_id").select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document's tokens into sequences of 2,048 that follow the training order."""
    return pack(pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), ordered=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
