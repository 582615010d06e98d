import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, copy int, size string, p double"


@pytest.fixture(scope="session")
def corpus():
    """Texts made up for the tests: plain ones, copies, near-copies, empty ones and a very long one."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    for i in range(12):
        near = texts[i].split()
        near[rng.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    return [*texts, texts[0], texts[0].upper(), texts[1] + " \n", "", None, " \t\n", "one", "one", " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus with columns whose names the operators use themselves, a repeated row and null ids."""
    rows = [(i, text, "en", f"s{i % 4}" if i % 9 else None, 1, "x", 0.5) for i, text in enumerate(corpus)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None, None), (None, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
