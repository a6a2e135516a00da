"""Toxicity as an expected severity, by cumulative-link ordinal regression.

Severity has ordered grades from 0 (clean). One weight vector over sparse word features
gives a text's position on a line; ordered thresholds divide the line into grades:
P(grade <= k) = sigmoid(threshold_k - position). All thresholds share the weights, so every
grade's texts help to place a word.

The features are words and beginnings of words whose presence tells toxic from clean texts (by log-odds, at most
``vocabulary`` of them), each weighing its log-odds times the logarithm of its count. They
and the model are learned from a bounded sample of labelled texts (``per_class`` toxic and
as many clean ones, by hash). Where labels only say toxic or not, toxic texts are graded by
how often such words occur in them. Every whole text is then scored.

Null and empty texts have no features and get the severity of a text without any. Labels
that are null or belong to no text are ignored; without a toxic and a clean label all
severities are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import small_batches

WORD = re.compile(r"\w+")
# Inflected words also count by how they begin.
STEMS = (3, 5, 7)
GRADES = 4
LEAST_TEXTS, LEAST_ODDS = 3, 2.0


def forms(word: str) -> list[str]:
    """A word and its stems, which end in a star."""
    return [word, *(word[:n] + "*" for n in STEMS if n < len(word))]


class Known(dict):
    """Word -> numbers of its forms that are features. Begun anew when it grows too large."""

    def __init__(self, features: dict[str, int], most: int = 300_000):
        super().__init__()
        self.features, self.most = features, most

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > self.most:
            self.clear()
        self[word] = found = tuple(self.features[form] for form in forms(word) if form in self.features)
        return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    words: Known
    odds: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and values of the words that occur."""
        found = chain.from_iterable(map(self.words.__getitem__, WORD.findall(text.lower())))
        own, counts = np.unique(np.fromiter(found, int), return_counts=True)
        return own, np.log1p(counts) * self.odds[own]

    def grades(self, positions: np.ndarray) -> np.ndarray:
        """The probability of each grade, a row for each position."""
        below = _sigmoid(self.thresholds - positions[:, None])
        return np.diff(np.c_[np.zeros(len(positions)), below, np.ones(len(positions))], axis=1)


def fit(model: Model, rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, steps: int = 500, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Maximum likelihood by gradient steps (Adam); gaps between thresholds stay positive."""
    owner = np.repeat(np.arange(len(rows)), [len(i) for i, _ in rows])
    columns, values = np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows])
    n, size = len(model.odds), len(model.odds) + GRADES - 1
    state = np.zeros(size)
    state[:n] = 0.1
    mean, square = np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        gaps = np.exp(state[n + 1 :])
        edges = np.r_[-np.inf, np.cumsum(np.r_[state[n], gaps]), np.inf]
        position = np.bincount(owner, values * state[columns], len(rows))
        low, high = _sigmoid(edges[grades] - position), _sigmoid(edges[grades + 1] - position)
        low, high = np.where(grades == 0, 0, low), np.where(grades == GRADES - 1, 1, high)
        likely = np.maximum(high - low, 1e-9)
        slope = np.zeros(size)
        slope[:n] = np.bincount(columns, values * (1 - low - high)[owner], n) / len(rows) + decay * state[:n]
        edge = np.bincount(grades + 1, -high * (1 - high) / likely, GRADES + 1) + np.bincount(grades, low * (1 - low) / likely, GRADES + 1)
        above = np.cumsum(edge[1:GRADES][::-1])[::-1] / len(rows)
        slope[n:] = np.r_[above[0], above[1:] * gaps]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        state -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(model.words, model.odds, state[:n], np.cumsum(np.r_[state[n], np.exp(state[n + 1 :])]))


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", per_class: int = 4000, vocabulary: int = 20_000
) -> Model | None:
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("key"), "key")
    chosen = labels.select(F.col(f"`{key}`").alias("key"), (F.col(f"`{toxic}`") > 0).alias("toxic")).where("toxic is not null and key is not null")
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_class).drop("place")
    own = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    # At most 2 * per_class rows, each a key and a flag.
    sample = own.join(F.broadcast(chosen), "key").checkpoint()

    @F.pandas_udf("array<string>")
    def distinct_forms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda one: sorted({form for word in set(WORD.findall(one.lower())) for form in forms(word)}))

    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    seen = sample.select("toxic", F.explode(distinct_forms("text")).alias("word")).groupBy("word")
    seen = seen.agg(F.count_if("toxic").alias("with_toxic"), F.count_if(~F.col("toxic")).alias("with_clean"))
    odds = F.log((F.col("with_toxic") + 0.5) / (sizes[True] + 1.0)) - F.log((F.col("with_clean") + 0.5) / (sizes[False] + 1.0))
    telling = seen.where(F.col("with_toxic") + F.col("with_clean") >= LEAST_TEXTS).withColumn("odds", odds).where(F.abs("odds") >= LEAST_ODDS)
    words = telling.orderBy(F.desc(F.abs("odds")), "word").limit(vocabulary).toPandas()
    blank = Model(Known({w: i for i, w in enumerate(words["word"])}), words["odds"].to_numpy(float), np.zeros(0), np.zeros(0))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda one: np.concatenate(blank.features(one)))

    rows = sample.select("key", "toxic", features("text").alias("found")).toPandas().sort_values("key", kind="stable")
    halves = [(np.array(x[: len(x) // 2], int), np.array(x[len(x) // 2 :], float)) for x in rows["found"]]
    strength = np.array([values[values > 0].sum() for _, values in halves])
    flagged = rows["toxic"].to_numpy(bool)
    cuts = np.quantile(strength[flagged], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = np.where(flagged, 1 + np.searchsorted(cuts, strength), 0)
    return fit(blank, halves, grades)


def severity(df: DataFrame, model: Model | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, severity, toxic): the expected grade, and whether any grade above 0 is the
    likelier case."""
    docs = df.select(F.col(f"`{key}`").alias(key), F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"))
    if model is None:
        return docs.select(key, F.lit(0.0).alias("severity"), F.lit(False).alias("toxic"))
    shared = df.sparkSession.sparkContext.broadcast(model)
    small_batches(df.sparkSession)

    @F.pandas_udf("severity double, toxic boolean")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            found = map(own.features, texts)
            chances = own.grades(np.array([own.weights[i] @ v for i, v in found], float))
            yield pd.DataFrame({"severity": chances @ np.arange(GRADES), "toxic": chances[:, 0] < 0.5})

    return docs.select(key, score("_text").alias("found")).select(key, "found.*")
