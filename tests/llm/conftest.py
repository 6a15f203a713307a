"""Small made-up documents with the odd rows every operator has to take."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()), T.StructField("word", T.StringType()),
])
"""The columns of documents, and one that operators use as a name themselves."""

WORDS = "la mer est belle and the sea is wide über straße ñandú quiet morning river stone light".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n", "s"]) for _ in range(words))


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, None, "made up", None if t is None else len(t), "x") for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def texts():
    """Empty, null, tiny, repeated, shifted and very long texts."""
    base = [prose(i, 20 + 15 * i) for i in range(24)]
    passage = prose(99, 120)
    texts = [None, "", " ", "a", "\n\t", "x" * 1500, "one two", *base, base[5], base[5], base[9] + " end", "start " + base[9]]
    texts += [prose(200 + i, 30) + " " + passage + " " + prose(300 + i, 10 + i) for i in range(6)]
    return [*texts, prose(7, 30_000)]


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
