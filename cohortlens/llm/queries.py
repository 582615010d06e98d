"""Ready-to-run jobs of the operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import secrets, toxicity
from cohortlens.llm.alignment import align_tokens
from cohortlens.llm.ann import nearest_neighbours
from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.neardup import near_duplicates
from cohortlens.llm.packing import pack, pieces
from cohortlens.llm.pii import KINDS, fit_judge, personal_data
from cohortlens.llm.repeats import remove_repeats
from cohortlens.llm.tables import stored
from cohortlens.llm.text import span_list, word_count
from cohortlens.llm.tokenfiles import read_token_files, write_token_files
from cohortlens.llm.topk import exact_top_k
from cohortlens.session import new_run_dir
from cohortlens.sources.tables import read_table


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; ids held out from fitting are marked for evaluation."""
    documents = read_table(spark, root, "documents")
    weights = toxicity.fit(documents, read_table(spark, root, "labels"))
    score = toxicity.score(F.col("text"), weights)
    return (documents.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def training_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix of sources takes, in training order."""
    documents = stored(read_table(spark, root, "documents")
                       .select("doc_id", "source", word_count(F.col("text")).alias("words")), "document-sizes")
    mixed = mix_sources(documents, F.col("source"), F.col("words"), F.xxhash64("doc_id", "words"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken", "copies", "positions")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2,048 tokens.

    ``tokenizers`` is the folder of the vocabulary files, by default ``$TOKENIZER_DIR``.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(pieces(read_table(spark, root, "documents"), ranks))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates (85% of 3-word shingles shared) of each document, and whether it stays."""
    found = near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the strict matches, and all spans."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data(documents, F.col("text"), fit_judge(documents, F.col("text"), F.col("doc_id")))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select("document.doc_id", *(
        F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == k))).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(span_list(strict), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the strict matches, and all spans."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"), F.col("text"))
    return found.select("document.doc_id", *(
        F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in secrets.KINDS),
        F.sha2(span_list(F.filter("spans", lambda s: s["strict"])), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def approximate_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding, found through probed lists."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), "embedding", F.col("vec_id") % 20 == 0, k=20)


def exact_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product for every 50th embedding."""
    return exact_top_k(read_table(spark, root, "embeddings"), "embedding", F.col("vec_id") % 50 == 0, k=5)


def token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write every document's ids to compressed files in id order, and describe what they hold."""
    path = new_run_dir(spark, "token-files")
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, root, "documents"), path, vocabulary)
    return read_token_files(spark, path)


def token_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"),
                        os.path.join(folder, "piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in earlier ones, in stretches of 50 bytes, and a digest of the rest."""
    return remove_repeats(read_table(spark, root, "documents"), 50).drop("kept")
