import random

import pytest

#: Made-up words and junk for the tests of this folder.
WORDS = ["the", "The", "ore", "éa", "über", "lake", "stone!!", "x=1", "don't", "2024", "中文", "a"]


@pytest.fixture(scope="session")
def texts():
    """Invented texts with copies, near copies, a shared passage, repeats, and odd rows: null, empty, blank, long."""
    draw = random.Random(7)

    def make(n):
        return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "ing", "\n"]) for _ in range(n))

    passage, base = make(90), make(200).split(" ")
    rows = [make(draw.randint(1, 150)) for _ in range(40)]
    rows += [make(20) + " " + passage + " " + make(draw.randint(0, 30)) for _ in range(12)]
    for _ in range(15):
        near = list(base)
        for _ in range(draw.randint(0, 6)):
            near[draw.randrange(len(near))] = "edited"
        rows.append(" ".join(near))
    rows += [rows[3], rows[3], None, "", "  \t", "ha " * 400, "one two", "one  two", make(5000)]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with a column that clashes with names used inside the operators."""
    return spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id long, text string, id string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
