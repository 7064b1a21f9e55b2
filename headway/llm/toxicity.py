"""Toxicity classifier: a small convolutional network over hashed word embeddings.

A word is the sum of the embeddings of its hashed pieces, itself and its beginnings,
so that unseen inflections of a known stem are recognised. Filters of several widths
slide over the words; the strongest response of each filter, wherever it lies in the
text, feeds a logistic output. All labelled texts are learnt from: tasks train copies of the
network on their own texts, and after each round the copies are averaged.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.averaging import changes, learn_from
from headway.llm.shared import byte_slices, remainder_is, stored, text_bytes

ROUNDS = 3
TASK_TEXTS = 8_000  # a copy that learns from fewer moves too little for an average
FEWEST_VISITS = 24_000  # few texts are gone through more often
CUTOFF = 0.3
BUCKETS = 1 << 18
DIMENSIONS = 16
FILTERS = 8
WIDTHS = (1, 2, 3)
STEMS = (3, 4, 5, 6)
VOCABULARY = 200_000
FEWEST_TEXTS = 3
STRETCH_WORDS = 100_000

_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def _sigmoid(z):
    return 0.5 * (1 + np.tanh(0.5 * z))


class WordPieces:
    """Numbers words and keeps their hashed pieces; number 0 is the gap between texts."""

    def __init__(self):
        self.number = {b"": 0}
        self.pieces = np.zeros((1024, len(STEMS) + 1), np.int32)

    def numbers(self, text: bytes) -> np.ndarray:
        """The words of a text as numbers; ASCII signs separate words like white space."""
        words = text.translate(_PLAIN).split()
        for word in set(words).difference(self.number):
            at = self.number[word] = len(self.number)
            if at >= len(self.pieces):
                self.pieces = np.concatenate([self.pieces, np.zeros_like(self.pieces)])
            self.pieces[at] = [1 + crc32(word) % (BUCKETS - 1),
                               *(1 + crc32(word[:n], n) % (BUCKETS - 1) if len(word) > n else 0 for n in STEMS)]
        return np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))


class ConvolutionalModel:
    """Embeddings, filters for each width, and the output layer; ``shift`` and ``slope`` calibrate the logit."""

    def __init__(self, live: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        # Pieces outside ``live`` stay 0. The last column of both tables sums squared slopes, which slows their steps.
        self.live = np.zeros(BUCKETS, bool)
        self.live[live] = True
        self.vectors = np.zeros((BUCKETS, DIMENSIONS + 1), np.float32)
        self.vectors[live, :-1] = rng.normal(0, 0.05, (len(live), DIMENSIONS))
        filters = [rng.normal(0, 0.4 / w ** 0.5, w * DIMENSIONS * FILTERS) for w in WIDTHS]
        weights = np.concatenate([*filters, rng.normal(0, 0.3, FILTERS * len(WIDTHS)), [0]])
        self.weights = np.c_[weights, np.zeros(len(weights))].astype(np.float32)
        self.vectors[:, -1] = self.weights[:, -1] = 1e-2
        self.slope, self.shift = 1.0, 0.0

    def tables(self) -> list[np.ndarray]:
        return [self.vectors, self.weights]

    @property
    def embed(self) -> np.ndarray:
        return self.vectors[:, :-1]

    @property
    def filters(self) -> list[np.ndarray]:
        ends = np.cumsum([0, *(w * DIMENSIONS * FILTERS for w in WIDTHS)])
        return [self.weights[a:b, 0].reshape(w, DIMENSIONS, FILTERS) for w, a, b in zip(WIDTHS, ends, ends[1:])]

    @property
    def out(self) -> np.ndarray:
        return self.weights[-FILTERS * len(WIDTHS) - 1:, 0]

    def responses(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Filter responses at each position, for each width; ``vectors`` ends with gaps for the widest filter."""
        n = len(vectors) - max(WIDTHS) + 1
        return [sum(vectors[j:j + n] @ f[j] for j in range(w)) for w, f in zip(WIDTHS, self.filters)]

    def fit(self, texts: list[np.ndarray], toxic: np.ndarray, pieces: np.ndarray, rng: np.random.Generator,
            passes: int = 1, batch: int = 32, rate: float = 0.05) -> None:
        """Lowers the logistic loss by AdaGrad; only the positions that win a maximum receive gradients."""
        gap = np.zeros(max(WIDTHS), np.int32)
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(passes)])
        for at in range(0, len(order), batch):
            filters, out = self.filters, self.out
            chosen = order[at:at + batch]
            flat = np.concatenate([x for i in chosen for x in (texts[i], gap)])
            starts = np.cumsum([0] + [len(texts[i]) + len(gap) for i in chosen])
            distinct, place = np.unique(flat, return_inverse=True)
            vectors = self.embed[pieces[distinct]].sum(axis=1)[place]
            found = self.responses(vectors)
            top = [np.stack([a + r[a:b].argmax(axis=0) for a, b in zip(starts, starts[1:])]) for r in
                   (np.concatenate([r, np.full((max(WIDTHS) - 1, FILTERS), -9, np.float32)]) for r in found)]
            best = np.concatenate([r[t, np.arange(FILTERS)] for r, t in zip(found, top)], axis=1)
            pooled = np.maximum(best, 0)
            error = (_sigmoid(pooled @ out[:-1] + out[-1]) - toxic[chosen]) / len(chosen)
            slopes = [np.zeros_like(x) for x in (*filters, out)]
            slopes[-1][:-1], slopes[-1][-1] = error @ pooled, error.sum()
            touched = []
            back = error[:, None] * out[:-1] * (best > 0)
            for k, (w, t) in enumerate(zip(WIDTHS, top)):
                g = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(w):
                    slopes[k][j] = np.einsum("bf,bfd->df", g, vectors[t + j])
                    to_word = (g[..., None] * filters[k][j].T).reshape(-1, 1, DIMENSIONS)
                    own = pieces[flat[t + j].ravel()]
                    touched.append((own.ravel(), np.broadcast_to(to_word, (*own.shape, DIMENSIONS))
                                    .reshape(-1, DIMENSIONS)))
            rows = np.concatenate([r for r, _ in touched])
            by_row = np.argsort(rows, kind="stable")
            first = np.flatnonzero(np.diff(rows[by_row], prepend=-1))
            slope = np.add.reduceat(np.concatenate([g for _, g in touched])[by_row], first)
            rows = rows[by_row[first]]
            rows, slope = rows[self.live[rows]], slope[self.live[rows]]
            for table, at_rows, g in ((self.vectors, rows, slope),
                                      (self.weights, slice(None), np.concatenate([x.ravel() for x in slopes])[:, None])):
                seen = table[at_rows, -1:] + (g ** 2).mean(axis=1, keepdims=True)
                table[at_rows] = np.c_[table[at_rows, :-1] - rate * g / np.sqrt(seen), seen]

    def calibrate(self, logits: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> None:
        """Fits slope and shift on texts not trained on: how many have each logit, and how many of these are toxic."""
        a, b, share, total = 1.0, 0.0, toxic / texts, texts.sum()
        for _ in range(500):
            error = (_sigmoid(a * logits + b) - share) * texts / total
            a -= 0.1 * ((error @ logits) / max((logits ** 2) @ texts / total, 1) + 1e-3 * (a - 1))
            b -= 0.3 * (error.sum() + 1e-3 * b)
        self.slope, self.shift = max(a, 0.05), b


class TextScorer:
    """Applies a model to whole texts.

    A filter's response is a sum over the words below it, so each word's part is computed
    once and looked up from then on. After VOCABULARY words the table starts afresh.
    """

    def __init__(self, model: ConvolutionalModel):
        self.model = model
        # For each place in a filter, the filters that reach it: all, then ever fewer.
        self.places = [np.concatenate([f[j] for f in model.filters if len(f) > j], axis=1) for j in range(max(WIDTHS))]
        self.forget()

    def forget(self) -> None:
        self.words, self.known = WordPieces(), 0
        self.parts = [np.empty((0, p.shape[1]), np.float32) for p in self.places]

    def numbers(self, text: bytes) -> np.ndarray:
        """The words of a text as rows of the tables in ``parts``."""
        if self.known > VOCABULARY:
            self.forget()
        numbers, total = self.words.numbers(text), len(self.words.number)
        if total > len(self.parts[0]):
            self.parts = [np.concatenate([p, np.empty((len(self.words.pieces) - len(p), p.shape[1]), np.float32)])
                          for p in self.parts]
        if total > self.known:
            vectors = self.model.embed[self.words.pieces[self.known:total]].sum(axis=1)
            for part, place in zip(self.parts, self.places):
                part[self.known:total] = vectors @ place
            self.known = total
        return numbers

    def logit(self, text: bytes) -> float:
        """The model's output from the largest response of each filter over a whole text, never below 0."""
        numbers, out = self.numbers(text), self.model.out
        best = np.zeros(len(out) - 1, np.float32)
        for at in range(0, len(numbers), STRETCH_WORDS):
            n = min(STRETCH_WORDS, len(numbers) - at)
            stretch = np.r_[numbers[at:at + n + max(WIDTHS) - 1], np.zeros(max(WIDTHS) - 1, np.int32)]
            found = self.parts[0][stretch[:n]]
            for j, part in enumerate(self.parts[1:], 1):
                found[:, -part.shape[1]:] += part[stretch[j:j + n]]
            best = np.maximum(best, found.max(axis=0))
        return float(best @ out[:-1] + out[-1])

    def score(self, text: bytes) -> float:
        """Probability that a text is toxic."""
        return float(_sigmoid(self.model.slope * self.logit(text) + self.model.shift))


def language_thresholds(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray, langs: np.ndarray,
                        fewest: int = 30) -> dict:
    """The cutoff with the best F1 for each language, and under None for those with few toxic examples.

    Each score comes with its number of texts and how many of them are toxic.
    """
    def best(own):
        s, at = np.unique(-scores[own], return_inverse=True)
        hits, above = (np.cumsum(np.bincount(at, x[own])) for x in (toxic, texts))
        f1 = 2 * hits / (above + max(hits[-1], 1))
        top = int(f1.argmax())
        return float(-(s[top] + (s[top + 1] if top + 1 < len(s) else 0.0)) / 2)

    out = {None: best(slice(None)) if toxic.any() else CUTOFF}
    for lang in set(langs) - {None}:
        if toxic[langs == lang].sum() >= fewest:
            out[lang] = best(langs == lang)
    return out


def frequent_pieces(texts: DataFrame) -> np.ndarray:
    """Pieces in FEWEST_TEXTS of ``texts`` (text) or more; rarer ones say nothing about other texts."""
    def run(batches):
        for part in byte_slices(batches):
            words = WordPieces()
            texts = [np.unique(words.numbers(t)) for t in part.column("text").to_pylist()]
            own = [np.unique(words.pieces[t]) for t in texts]
            piece, n = np.unique(np.concatenate(own), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(piece, pa.int32()), pa.array(n, pa.int64())], ["piece", "n"])

    found = (texts.select("text").mapInArrow(run, "piece int, n long").where("piece > 0").groupBy("piece")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST_TEXTS).select("piece").toArrow())
    return np.sort(found.column("piece").to_numpy())


def trained(texts: DataFrame, number: int) -> ConvolutionalModel:
    """A network that learnt from all ``number`` rows of ``texts`` (text, toxic) in each of ROUNDS rounds."""
    model, context = ConvolutionalModel(frequent_pieces(texts)), texts.sparkSession.sparkContext
    passes = -(-FEWEST_VISITS // (ROUNDS * max(number, 1))) if number * ROUNDS < FEWEST_VISITS else 1
    texts = texts.select("text", "toxic").coalesce(-(-number // TASK_TEXTS) or 1)
    for turn in range(ROUNDS):
        shared = context.broadcast(model)

        def run(batches, shared=shared, turn=turn):
            own, rng = copy.deepcopy(shared.value), np.random.default_rng((turn, TaskContext.get().partitionId()))
            for part in byte_slices(batches):
                words = WordPieces()
                numbers = [words.numbers(t) for t in part.column("text").to_pylist()]
                own.fit(numbers, part.column("toxic").to_numpy().astype(float), words.pieces, rng, passes)
            yield from changes(own, shared.value.tables())

        learn_from(model, texts, run)
        shared.unpersist()
    return model


def labelled_texts(docs: DataFrame, labels: DataFrame, may_learn: Column) -> DataFrame:
    """Texts to learn from, one row each: lang, text, toxic (0 or 1), and back, true for a quarter kept for calibration.

    Labels grow with the texts, so both are dealt by id whatever their size; texts that may not be learnt from stay behind.
    """
    known = labels.where(may_learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    texts = docs.where(may_learn).select("doc_id", "lang", text_bytes(F.col("text")).alias("text"))
    return texts.join(known.hint("merge"), "doc_id").select(
        "lang", "text", F.col("toxic").cast("int").alias("toxic"),
        (F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(4)) == 3).alias("back"))


def learn(docs: DataFrame, labels: DataFrame, may_learn: Column):
    """Fits the network on all texts labelled toxic or not, but for a quarter that calibrates scores and thresholds.

    Returns the model and thresholds by language; (None, {}) unless there are texts of both kinds.
    """
    rows = stored(labelled_texts(docs, labels, may_learn))
    counts = {(r.back, r.toxic): r["count"] for r in rows.groupBy("back", "toxic").count().collect()}
    if len({toxic for _, toxic in counts}) < 2:
        return None, {}
    model = trained(rows.where("not back"), sum(n for (back, _), n in counts.items() if not back))
    logit = F.round(_by_text(model, "logit")(F.col("text")), 2)
    found = (rows.where("back").select("lang", "toxic", logit.alias("logit")).groupBy("lang", "logit")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).orderBy("lang", "logit").toArrow().to_pandas())
    if not len(found):
        return model, {}
    logits, toxic, texts = (found[c].to_numpy(float) for c in ("logit", "toxic", "texts"))
    model.calibrate(logits, toxic, texts)
    scores = _sigmoid(model.slope * logits + model.shift)
    return model, language_thresholds(scores, toxic, texts, found.lang.to_numpy(object))


def _by_text(model: ConvolutionalModel, method: str):
    """A method of TextScorer as a function of a column of texts."""
    @F.pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = getattr(TextScorer(model), method)
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype=float)

    return apply


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, cutoff: float = CUTOFF) -> DataFrame:
    """Scores every whole text of ``docs`` (doc_id, text, lang); learns only where ``held_out`` is false.

    Returns one row for each input row: doc_id, held_out, score (0 to 1), predicted (1
    from ``cutoff`` on), threshold (the cutoff calibrated for the language) and toxic,
    whether the score reaches it. The language sets the threshold, never the score.
    Null texts score as empty ones, a null or rare language gets the common threshold.
    Without labels of both kinds every score is 0. Repeated rows stay repeated, other
    columns are ignored, no rows give no rows.
    """
    model, thresholds = learn(docs, labels, ~held_out)

    threshold = F.lit(thresholds.pop(None, cutoff))
    for lang, value in sorted(thresholds.items()):
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    return (docs.select("doc_id", held_out.alias("held_out"), threshold.alias("threshold"),
                        (_by_text(model, "score")(text_bytes(F.col("text"))) if model else F.lit(0.0)).alias("score"))
            .select("doc_id", "held_out", "score", (F.col("score") >= cutoff).cast("int").alias("predicted"),
                    "threshold", (F.col("score") >= F.col("threshold")).alias("toxic")))


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels`` outside a quarter of the ids."""
    return toxicity_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           spark.read.parquet(f"{sf_dir}/labels.parquet"),
                           remainder_is(F.col("doc_id"), 4, 2))
