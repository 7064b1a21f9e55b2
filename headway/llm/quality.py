"""Text quality classifier learnt from positive and unlabelled texts.

Only texts known to be good are trusted; the rest of the corpus is unlabelled and a
mix of good and bad. With the share of good texts (the class prior) estimated from the
same data, the risk of a normal two-class classifier can be written without negative
labels. Its part for negatives is kept from falling below zero, where a flexible model
would overfit (non-negative risk estimator).
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.shared import byte_slices, remainder_is, text_bytes

HASH_BITS = 9
SAMPLE = 8_000
CUTOFF = 0.3

# Byte classes: white space, upper case, lower case, digit, other ASCII, part of a non-ASCII letter.
_CLASS = np.full(256, 5)
_CLASS[:128] = 4
for _number, _members in enumerate((b" \t\n\r\x0b\x0c", bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789")):
    _CLASS[list(_members)] = _number


def features(text: bytes) -> np.ndarray:
    """Numbers that describe one whole text: hashed byte trigrams and what its words and bytes are like."""
    b = np.frombuffer(text, np.uint8)
    trigrams = np.zeros(1 << HASH_BITS)
    classes = np.zeros(6)
    for at in range(0, len(b), 1 << 20):
        part = b[at:at + (1 << 20) + 2].astype(np.uint32)
        code = (part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)) * np.uint32(2654435761)
        trigrams += np.bincount(code >> np.uint32(32 - HASH_BITS), minlength=1 << HASH_BITS)
        classes += np.bincount(_CLASS[b[at:at + (1 << 20)]], minlength=6)
    words = text.lower().split()
    n = max(len(words), 1)
    shares = trigrams / max(trigrams.sum(), 1)
    plain = np.r_[np.log1p(len(words)) / 5, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
                  min((len(b) - classes[0]) / n / 10, 5), np.sqrt((shares ** 2).sum()), classes / max(len(b), 1)]
    return np.r_[np.sqrt(shares), plain, plain ** 2].astype(np.float32)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * z))


class PositiveUnlabelledModel:
    """Linear classifier that minimises the non-negative unbiased risk with the logistic loss."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray, prior: float):
        self.mean, self.scale, self.weights, self.prior = mean, scale, weights, prior

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """Standardised features and a constant; the many trigrams together count as much as one other feature."""
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        z[..., :1 << HASH_BITS] /= 2 ** (HASH_BITS / 2)
        return np.concatenate([z, np.ones((*z.shape[:-1], 1))], axis=-1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.inputs(x) @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of a good text."""
        return _sigmoid(self.logits(x))

    @classmethod
    def fit(cls, good: np.ndarray, mixed: np.ndarray, prior: float | None = None, epochs: int = 40,
            batch: int = 500, rate: float = 3e-3, decay: float = 1e-4, seed: int = 7) -> PositiveUnlabelledModel:
        """Learns from rows of ``good`` texts and of ``mixed`` ones; estimates the prior where none is given."""
        if prior is None:
            prior = estimate_prior(good, mixed, seed)
        mean, scale = mixed.mean(axis=0), mixed.std(axis=0) + 1e-3
        model = cls(mean, scale, np.zeros(good.shape[1] + 1), prior)
        p, u = model.inputs(good), model.inputs(mixed)
        rng, first, second, step = np.random.default_rng(seed), 0.0, 0.0, 0
        for _ in range(epochs):
            order = rng.permutation(len(u))
            for at in range(0, len(order), batch):
                xu, xp = u[order[at:at + batch]], p[rng.integers(0, len(p), batch)]
                zu, zp = xu @ model.weights, xp @ model.weights
                negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
                slope = xu.T @ _sigmoid(zu) / len(zu) - prior * (xp.T @ _sigmoid(zp)) / len(zp)
                if negative < 0:  # step back instead of fitting further
                    slope = -slope
                else:
                    slope = slope - prior * (xp.T @ _sigmoid(-zp)) / len(zp)
                slope = slope + decay * model.weights
                step += 1
                first = 0.9 * first + 0.1 * slope
                second = 0.999 * second + 0.001 * slope ** 2
                model.weights = model.weights - rate * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        return model


def estimate_prior(good: np.ndarray, mixed: np.ndarray, seed: int = 7) -> float:
    """Share of good texts among ``mixed`` ones.

    A classifier of good against mixed texts is fitted on one half. On the other, a
    share q_u of the mixed and q_p of the good texts scores above a cutoff. Some of
    the former may be bad, so q_u / q_p bounds the prior from above at every cutoff.
    The least bound is the estimate; cutoffs that few good texts pass are left out,
    as chance moves them most.
    """
    model = PositiveUnlabelledModel.fit(good[::2], mixed[::2], prior=0.5, epochs=15, seed=seed)
    p, u = np.sort(model.logits(good[1::2])), np.sort(model.logits(mixed[1::2]))
    if not len(p) or not len(u):
        return 0.5
    p = p[:max(len(p) // 2, 1)]
    above = 1 - np.arange(len(p)) / len(good[1::2])
    mixed_above = 1 - np.searchsorted(u, p) / len(u)
    return float(np.clip((mixed_above / above).min(), 0.05, 0.95))


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column, sample: int = SAMPLE) -> PositiveUnlabelledModel | None:
    """Fits the model on at most ``sample`` good and ``sample`` unlabelled texts.

    ``labels`` (doc_id, quality) marks good texts with 1; other labels are never read.
    ``may_learn`` is a condition on doc_id. Rows are drawn by a hash of the id, so the
    draw is the same each time. None if no good text is marked.
    """
    keys = docs.select("doc_id").where(may_learn).distinct()
    draw = F.xxhash64("doc_id", F.lit("draw"))
    good = (labels.where("quality = 1").select("doc_id").distinct().join(keys, "doc_id")
            .orderBy(draw, "doc_id").limit(sample).withColumn("good", F.lit(True)))
    mixed = keys.orderBy(F.xxhash64("doc_id", F.lit("mixed")), "doc_id").limit(sample).withColumn("good", F.lit(False))
    width = len(features(b""))

    def run(batches):
        for part in byte_slices(batches):
            rows = [features(t).tobytes() for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(rows, pa.binary())], ["good", "x"])

    drawn = (docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
             .join(F.broadcast(good.unionByName(mixed)), "doc_id").select("good", "text")
             .mapInArrow(run, "good boolean, x binary").toArrow().to_pandas())
    x = np.frombuffer(b"".join(drawn.x), np.float32).reshape(-1, width)
    is_good = drawn.good.to_numpy(bool)
    if not is_good.any():
        return None
    return PositiveUnlabelledModel.fit(x[is_good], x[~is_good])


def score_of(text: Column, model: PositiveUnlabelledModel | None) -> Column:
    """The probability that a text is good; 0.5 where nothing was learnt."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([float(model.scores(features(t))) for t in texts], dtype=float)

    return scores(text_bytes(text)) if model else F.lit(0.5)


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = SAMPLE,
                   cutoff: float = CUTOFF) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text); learns only where ``held_out`` is false.

    Returns one row for each input row: doc_id, held_out, score (0 to 1) and predicted,
    1 from ``cutoff`` on. Null texts score as empty ones. Repeated rows stay repeated,
    other columns are ignored, no rows give no rows. Ids may be null.
    """
    model = learn(docs, labels, ~held_out, sample)
    return (docs.select("doc_id", held_out.alias("held_out"), score_of(F.col("text"), model).alias("score"))
            .select("*", (F.col("score") >= cutoff).cast("int").alias("predicted")))


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all ``documents``, learnt from ``labels`` outside a fifth of the ids."""
    return quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                          spark.read.parquet(f"{sf_dir}/labels.parquet"),
                          remainder_is(F.col("doc_id"), 5, 0))
