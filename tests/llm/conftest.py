"""Small documents that the tests build; all content is made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="session")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]

    def text(n):
        return " ".join(rng.choices(words, k=n))

    base = text(120).split()
    out = [None, "", " \n\t ", "one", "Two words", "x" * 50_000, text(20_000), "ünï ß çé 日本 😀\x1c.  "]
    for i in range(40):
        edited = list(base)
        for _ in range(i % 12):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        out.append(" ".join(edited))
    out += [text(rng.randint(1, 60)) for _ in range(60)]
    out += [" ".join(base)] * 5 + [text(15).upper() + "\n" + out[-1]] * 2
    return [(i, t, "ab"[i % 2], [None, "s1", "s2", "s10"][i % 4], "clash") for i, t in enumerate(out)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
