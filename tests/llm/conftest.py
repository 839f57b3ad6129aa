import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, size string, score string"
SYLLABLES = {"aa": "ba ke lo mi tu ran sel".split(), "bb": "xo zi quu wyx jaz vek yop".split()}


def prose(rng, n, lang="aa"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts by id: prose, copies, near copies, and odd ones."""
    rng = random.Random(3)
    out = {i: prose(rng, 40 + i, "aa" if i % 3 else "bb") for i in range(40)}
    for i in range(40, 60):  # copies with some words changed
        words = out[i % 5].split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        out[i] = " ".join(words)
    out |= {60: None, 61: "", 62: " \n\t ", 63: "one", 64: "One", 65: "two words", 66: "12 34 !!",
            67: prose(rng, 30_000), 68: "x" * 50_000, 69: "é 中文 \U0001f600 end\n\n a  b"}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents whose extra columns bear names that operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else "aa" if i % 3 else "bb", None if i % 11 == 0 else f"s{i % 3}", "x", "y")
            for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3], rows[60]], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
