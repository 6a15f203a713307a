"""A toxicity classifier that doesn't hold a mention of a group against a text.

Logistic regression over the words of a text. Counterfactual regularisation: in every labelled
text that mentions a group, the mention is swapped for each other group of the same kind, and
the change of the score is penalised. For a linear model over word presence that change is the
difference of two weights, so all swapped sentences are covered by a small table of counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IDENTITY_GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    ("man", "woman"), ("men", "women"), ("boy", "girl"), ("he", "she"), ("male", "female"),
    ("black", "white", "asian", "african", "european", "american", "latino", "arab"),
    ("immigrant", "refugee", "foreigner", "native"), ("blind", "deaf", "disabled", "autistic"),
    ("old", "young"), ("elderly", "teenage"),
)
"""Terms that may stand in each other's place without making a text more or less toxic."""

_WORD = re.compile(r"[^\W\d_]+")


_IDENTITIES = frozenset(term for group in IDENTITY_GROUPS for term in group)


def features(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text, and the first five letters of longer ones, so
    that inflected forms count together. A term for a group is only ever itself: the swap
    penalty then reaches all of its effect."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:5] + "*" for w in words if len(w) > 5 and w not in _IDENTITIES}


@dataclass(frozen=True)
class Model:
    """Weights by feature, and the log-odds of a text without any of them."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """The probability, 0 to 1, that a text is toxic. A null text counts as an empty one."""
        found = self.weights.keys() & features(text)
        return float(1 / (1 + np.exp(-self.bias - sum(map(self.weights.__getitem__, sorted(found))))))


def labelled_sample(docs: DataFrame, labels: DataFrame, texts: int) -> DataFrame:
    """``text`` and ``toxic`` (0 or 1) of at most ``texts`` labelled documents, taken by a hash of
    the id. Rows with a null id, text or label don't take part."""
    chosen = (
        labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    )
    return docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(sample: DataFrame, vocabulary: int = 4096, swap_penalty: float = 10.0, decay: float = 2.0, steps: int = 300) -> Model:
    """Train on a bounded sample with columns ``text`` and ``toxic``.

    The ``vocabulary`` words whose presence differs most between the classes become features,
    and so do the terms of :data:`IDENTITY_GROUPS`. ``decay`` is weight decay shared out over the
    sample, so that few texts give small weights. If the sample has one class only, every
    text gets that class; an empty sample gives 0.
    """

    @F.pandas_udf("array<string>")
    def distinct_features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(features(t)))

    sample = sample.select(distinct_features("text").alias("words"), "toxic").persist()
    count, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if toxic in (0, count):
        sample.unpersist()
        return Model({}, 500.0 if toxic else -500.0)
    by_word = sample.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("t"))
    expected = F.col("n") * toxic / count
    surprise = F.abs(F.col("t") - expected) / F.sqrt(expected + 1)
    chosen = by_word.where("n >= 5").orderBy(F.desc(surprise), "word").limit(vocabulary).collect()
    terms = sorted({r.word for r in chosen} | _IDENTITIES)
    number = {t: i for i, t in enumerate(terms)}

    @F.pandas_udf("array<int>")
    def numbers(words: pd.Series) -> pd.Series:
        return words.map(lambda ws: [number[w] for w in ws if w in number])

    rows = sample.select("toxic", numbers("words").alias("terms")).toPandas()
    sample.unpersist()
    return _solve(rows, terms, swap_penalty, decay, steps)


def _solve(rows: pd.DataFrame, terms: list[str], swap_penalty: float, decay: float, steps: int) -> Model:
    number = {t: i for i, t in enumerate(terms)}
    sizes, columns = rows["terms"].map(len).to_numpy(), np.concatenate(rows["terms"].to_list()).astype(np.int64)
    documents, toxic = np.repeat(np.arange(len(rows)), sizes), rows["toxic"].to_numpy(dtype=float)
    pairs = []
    for group in IDENTITY_GROUPS:
        own = [number[t] for t in group]
        mentions = np.bincount(columns, minlength=len(terms))[own]
        pairs += [(a, b, n / len(rows)) for a, n in zip(own, mentions, strict=True) for b in own if a != b]
    swapped, to, often = (np.array(x) for x in zip(*pairs, strict=True))
    weights, bias = np.zeros(len(terms)), np.log(toxic.mean() / (1 - toxic.mean()))
    first, second = np.zeros(len(terms) + 1), np.zeros(len(terms) + 1)
    for step in range(1, steps + 1):
        scores = 1 / (1 + np.exp(-bias - np.bincount(documents, weights[columns], len(rows))))
        error = (scores - toxic) / len(rows)
        slope = np.bincount(columns, error[documents], len(terms)) + decay / len(rows) * weights
        change = swap_penalty * often * (weights[to] - weights[swapped])
        slope += np.bincount(to, change, len(terms)) - np.bincount(swapped, change, len(terms))
        slope = np.append(slope, error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        bias -= move[-1]
        weights -= move[:-1]
    return Model({t: float(w) for t, w in zip(terms, weights, strict=True) if w}, float(bias))


def score(text: str | Column, model: Model) -> Column:
    """A column of each whole text's toxicity, 0 to 1."""

    @F.pandas_udf("double")
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return of(text)
