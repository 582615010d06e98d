import pytest
from pyspark.sql import functions as F

from cohortlens.llm.mixing import mix_sources
from cohortlens.llm.text import word_count


def mixed(table, **options):
    return mix_sources(table, F.col("source"), F.col("words"), F.xxhash64("doc_id", "words"), **options)


def test_word_count(spark):
    texts = ["a b", " a\t\n b\x0bc ", "", None, " \n", "é x y"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(word_count(F.col("t")))
    assert [r[0] for r in rows.collect()] == [2, 3, 0, 0, 0, 2]


def test_sources_reach_capped_targets(spark):
    # Sizes 1000, 1000, 100 and 900 with weights 1, 2, 3, 1: the third can give 300 only, 2700 are shared 1:2:1.
    rows = [(i, s, 10) for s, n in (("a", 100), ("b", 100), ("c", 10), (None, 90)) for i in range(n)]
    found = mixed(spark.createDataFrame(rows, "doc_id long, source string, words long"))
    totals = {r["source"]: r for r in found.groupBy("document.source").agg(
        F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect()}
    for source, target in (("a", 675), ("b", 1350), ("c", 300), (None, 675)):
        assert totals[source]["target"] == pytest.approx(target)
        assert abs(totals[source]["taken"] - target) <= 5
        assert totals[source]["most"] <= 3


def test_rising_sources_come_later(spark):
    rows = [(i, s, 10) for s in ("a", "b") for i in range(300)]
    found = mixed(spark.createDataFrame(rows, "doc_id long, source string, words long"), weights=(1,), ramps=(-0.9, 0.9))
    mean = {r[0]: r[1] for r in found.select("document.source", F.explode("positions").alias("p")).groupBy("source").avg("p").collect()}
    assert mean["a"] < 0.4 < 0.6 < mean["b"]


def test_odd_rows(documents, empty):
    sized = documents.withColumn("words", word_count(F.col("text")))
    found = mixed(sized)
    assert found.count() == documents.count()
    assert found.where("taken > 3 * size or taken is null").count() == 0
    assert sorted(map(str, found.collect())) == sorted(map(str, mixed(sized).collect()))
    assert mixed(empty.withColumn("words", F.lit(1))).count() == 0
