import random

import pytest

# Texts made up for these tests: odd ones, copies, and prose from a small random vocabulary.
ODD = [None, "", " \n\t ", "one", "é" * 700, "word " * 3000, "a b\u0085c \U0001f600 d", "x" * 5000]


@pytest.fixture(scope="session")
def texts():
    draw = random.Random(5)
    words = ["".join(draw.choice("abdeghilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(4000)]

    def prose(n):
        return " ".join(draw.choice(words) for _ in range(n))

    passage = prose(120)
    near = prose(400).split()
    plain = [prose(draw.randint(20, 300)) for _ in range(40)]
    shared = [f"{prose(30)} {passage} {prose(20)}" for _ in range(5)]
    copies = [" ".join(near[:i] + ["other"] + near[i + 1:]) for i in (3, 200, 399)] + [" ".join(near)] * 2
    return ODD + plain + shared + copies


@pytest.fixture()
def docs(spark, texts):
    """The texts with an id, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "s", "k", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, spans int")


@pytest.fixture()
def no_docs(docs):
    return docs.limit(0)
