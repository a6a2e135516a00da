"""Language identification by error-correcting output codes.

Every language has a codeword, a row of +1 and -1. For each bit of the code a binary
classifier over hashed character n-grams tells the languages with +1 from those with -1.
A text's language is the one whose codeword has the least loss against the classifiers'
outputs, each bit weighted by how well its classifier did on texts set aside from
training. Where the two nearest codewords are about equally near, the text is flagged as
ambiguous.

Classifiers are fitted on a bounded sample (``per_language`` texts of each language, by
hash); predictions read every whole text. Null texts and texts without a letter get the
language ``und`` with score 0. Rows without a label are not learned from. If no row has a
label, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow import chunks, small_batches, text_bytes

UNKNOWN = "und"
FEATURES = 1 << 12
ORDERS = (1, 2, 3, 4)


def ngrams(data: np.ndarray) -> np.ndarray:
    """Shares of hashed n-grams of bytes (A-Z as a-z), with square roots taken, which
    keeps frequent ones from hiding the others."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    counts, grams = np.zeros(FEATURES), np.zeros(len(lower), np.uint32)
    for n in ORDERS:
        if len(lower) >= n:
            grams = grams[: len(lower) - n + 1] * np.uint32(0x01000193) + lower[n - 1 :] + np.uint32(n)
            counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def codewords(languages: int, bits: int | None = None) -> np.ndarray:
    """One row of +1 and -1 for each language. Few languages get every distinct division
    into two camps; more get random divisions, the best of many draws by the least
    distance between two rows."""
    if languages <= 5:
        numbers = np.arange(1, max(2 ** (languages - 1), 2))
        return np.array([[1 if i == 0 or n >> (i - 1) & 1 == 0 else -1 for n in numbers] for i in range(languages)])
    draws, bits = np.random.default_rng(11), bits or 10 * int(np.ceil(np.log2(languages)))
    best, widest = None, -1
    for _ in range(200):
        code = draws.choice([-1, 1], (languages, bits))
        near = ((bits - code @ code.T) // 2 + bits * np.eye(languages, dtype=int)).min()
        if near > widest and (np.abs(code.sum(axis=0)) < languages).all():
            best, widest = code, near
    return best


@dataclass
class Model:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # one column for each bit, the last row is the intercept
    trust: np.ndarray  # of each bit

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each row the language's index, a score from 0 to 1, and ambiguity."""
        margins = features @ self.weights[:-1] + self.weights[-1]
        losses = np.log1p(np.exp(-np.clip(margins[:, None, :] * self.code, -30, 30))) @ self.trust
        likely = np.exp(losses.min(axis=1, keepdims=True) - losses)
        likely /= likely.sum(axis=1, keepdims=True)
        ranked = np.sort(likely, axis=1)
        second = ranked[:, -2] if ranked.shape[1] > 1 else 0 * ranked[:, -1]
        return losses.argmin(axis=1), ranked[:, -1], ranked[:, -1] < 1.2 * second


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 400, decay: float = 1e-5) -> Model:
    """Logistic regressions of all bits at once, by gradient descent with momentum."""
    languages, own = np.unique(labels, return_inverse=True)
    code = codewords(len(languages))
    signs, rows = code[own].astype(np.float32), np.c_[features, np.ones(len(features), np.float32)]
    aside = np.arange(len(rows)) % 5 == 4
    weights = np.zeros((rows.shape[1], code.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    learn, answers = rows[~aside], signs[~aside]
    for _ in range(steps):
        slope = -answers / (1 + np.exp(np.clip(answers * (learn @ weights), -30, 30)))
        speed = 0.9 * speed - 2.0 * (learn.T @ slope / len(learn) + decay * weights)
        weights += speed
    right = ((rows[aside] @ weights) * signs[aside] > 0).mean(axis=0) if aside.any() else np.ones(code.shape[1])
    trust = np.clip(2 * right - 1, 0.05, 1)
    return Model(languages.tolist(), code, weights, trust / trust.mean())


def train(df: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", per_language: int = 500) -> Model | None:
    """A model from at most ``per_language`` texts of each label, chosen by the keys' hash."""
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"), F.col(f"`{label}`").cast("string").alias("label"))
    rows = rows.where("label is not null and text is not null").withColumn("draw", F.xxhash64("key"))
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw", "key"))
    # First how far each label's draws reach (one row for each label), so that only texts
    # within reach are shuffled.
    first = rows.select("label", "draw", "key").withColumn("place", place).where(F.col("place") <= per_language)
    reach = first.groupBy("label").agg(F.max("draw").alias("reach"))
    near = rows.join(F.broadcast(reach), "label").where("draw <= reach")
    chosen = near.withColumn("place", place).where(F.col("place") <= per_language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, ends = text_bytes(batch["text"])
            found = [ngrams(data[a:b]).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch["place"], batch["label"], pa.array(found, pa.binary())], ["place", "label", "found"])

    sample = chosen.select("place", "label", "text").mapInArrow(run, "place int, label string, found binary").toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["place", "label"])
    return fit(np.stack([np.frombuffer(x, np.float32) for x in sample["found"]]), sample["label"].to_numpy(str))


def identify(df: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``df`` as the struct column ``row`` with ``lang_pred``, ``score`` and ``ambiguous``."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    small_batches(df.sparkSession)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = shared.value
        for texts in batches:
            parts = [(np.empty(0, int), np.empty(0), np.empty(0, bool))]
            for first in range(0, len(texts), 256):
                some = texts.iloc[first : first + 256]
                parts.append(own.predict(np.stack([ngrams(np.frombuffer(x.encode(), np.uint8)) for x in some])))
            best, score, unsure = map(np.concatenate, zip(*parts))
            yield pd.DataFrame({"lang_pred": np.array(own.languages, object)[best], "score": score.astype(float), "ambiguous": unsure})

    column = F.col(f"`{text}`").cast("string")
    worded = F.coalesce(column.rlike(r"\p{L}"), F.lit(False))
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if model is None:
        return df.select(F.struct("*").alias("row"), none.alias("found")).select("row", "found.*")
    found = df.select(F.struct("*").alias("row"), predict(F.coalesce(column, F.lit(""))).alias("found"), worded.alias("worded"))
    return found.select("row", F.when(F.col("worded"), F.col("found")).otherwise(none).alias("found")).select("row", "found.*")
