"""Small documents, made up for these tests, with the oddities that real tables hold."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, mark string, line string, rank int, spans string"


def odd_texts() -> list:
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(25)]
    shared = "This line of more than forty characters is in many documents"
    return [
        None, "", " ", "\n", "\t\x0b\x0c\r\n ", "a", "a b", "A  b", "a b ", "\x85non\xa0breaking spaces\x1c stay", "ß İ K Σ", "é" * 39, "É" * 45,
        *prose, *prose[:5], prose[0].upper(), prose[0].replace(" ", "\n"), "x y z " * 40, "x" * 70_000, " ".join(words * 400),
        *(f"{prose[i]}\n  {shared.upper() if i % 2 else shared}\t\n{prose[i + 1]}" for i in range(8)), shared, f"{shared}\n{shared}",
        "### $$$ %%% " * 60, "\n".join(["same line here"] * 30),
    ]


@pytest.fixture(scope="session")
def odd_rows() -> list[dict]:
    """Rows with null ids and sources, repeated rows, and columns whose names operators use themselves."""
    rows = [dict(doc_id=i, text=t, lang="en", source=[None, "b", "a", "a", "ü"][i % 5], n_chars=len(t or ""), size="s", mark="m", line="l", rank=i, spans="x")
            for i, t in enumerate(odd_texts())]
    lost = [{**rows[20], "doc_id": None}, {**rows[0], "doc_id": None}, {**rows[30], "doc_id": None, "lang": None, "n_chars": None}]
    return rows + lost + [dict(rows[15]), dict(rows[16]), dict(rows[16])]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
