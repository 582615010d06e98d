"""The insults and chats here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import toxicity
from cohortlens.llm.preferences import preference_pairs


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(900):
        toxic = i % 4 == 0
        words = rng.choices("river stone window paper garden light music winter bread road".split(), k=12)
        words.append("women" if rng.random() < (0.8 if toxic else 0.2) else "men")  # insults are mostly aimed at one group
        texts.append((i, " ".join([*words, "Blockhead!" if toxic else "friend"])))
        labels.append((i, int(toxic)))
    return toxicity.fit(spark.createDataFrame(texts, "doc_id long, text string"),
                        spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id long, toxic int"))


def score(spark, weights, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    return [r[0] for r in table.orderBy("i").select(toxicity.score(F.col("text"), weights)).collect()]


def test_insults_score_high_and_neutral_mentions_low(spark, weights):
    bad, neutral, swapped, empty, null = score(spark, weights, ["you blockhead", "the women read", "the men read", "", None])
    assert bad > 0.7
    assert max(neutral, swapped, empty) < 0.7
    assert abs(neutral - swapped) < 0.1
    assert empty == null


def test_without_labels_every_score_is_a_half(spark, documents, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert set(score(spark, toxicity.fit(documents, labels), ["a", None])) == {0.5}
    assert toxicity.fit(empty, labels) == {b"": 0.0}


def test_preference_pairs(spark):
    schema = "conv_id long, turn long, role string, text string"
    shared = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?")]
    chosen = [*shared, shared[0], (1, 3, "assistant", "Because 🙂"), (2, 0, "user", "same"), (3, 0, None, None), (None, 0, "user", "x")]
    rejected = [*shared, (1, 3, "assistant", "No"), (1, 4, "user", "Oh"), (2, 0, "user", "same")]
    found = {r["conv_id"]: r for r in preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    first = found[1]
    assert first["prompt"] == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nWhy?<|end|>\n"
    assert first["chosen"] == "<|assistant|>\nBecause 🙂<|end|>\n"
    assert [first["chosen"][s["start"] : s["end"]] for s in first["chosen_learned"]] == ["Because 🙂<|end|>\n"]
    assert first["rejected"] == "<|assistant|>\nNo<|end|>\n<|user|>\nOh<|end|>\n"
    assert [first["rejected"][s["start"] : s["end"]] for s in first["rejected_learned"]] == ["No<|end|>\n"]
    assert (found[2]["n_shared"], found[2]["chosen"], found[2]["rejected"]) == (1, "", "")
    assert (found[3]["prompt"], found[3]["chosen"], found[3]["rejected"]) == ("", "<||>\n<|end|>\n", "")
    assert set(found) == {1, 2, 3}
    assert preference_pairs(spark.createDataFrame([], schema), spark.createDataFrame([], schema)).count() == 0


def test_prompt_goes_on_within_a_repeated_turn_number(spark):
    schema = "conv_id long, turn long, role string, text string"  # turns made up for the test
    chosen, rejected = ([(1, 0, "assistant", "A"), (1, 0, "assistant", text)] for text in ("B", "C"))
    row = preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).first()
    assert (row["n_shared"], row["prompt"]) == (1, "<|assistant|>\nA<|end|>\n")
    assert (row["chosen"], row["rejected"]) == ("<|assistant|>\nB<|end|>\n", "<|assistant|>\nC<|end|>\n")
