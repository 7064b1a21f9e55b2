"""Scores texts with a log-bilinear language model trained by noise-contrastive estimation.

The network predicts each token from the two before it. It knows the end of a text, every
word that is frequent enough, up to MOST_WORDS of them, and classes of all other words by
their last letters. Within such a class a word has its discounted share of the class's
tokens in the corpus. A word never seen counts as the class's one unknown word, which gets
what the discount frees.

Probabilities are normalised in two steps, over bands of equally frequent units and over
the units of one band, so a token costs about the square root of the vocabulary. Every
token of the training texts is learnt from: tasks train copies of the network on their own
texts, and after each round the copies are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.averaging import changes, learn_from
from headway.llm.shared import byte_slices, remainder_is, stored, text_bytes
from headway.llm.words import Words

# The network's words take 200 bytes each, in every task and on Spark's driver.
MOST_WORDS = 1 << 17
LEAST_COUNT = 3
ENDINGS = 32
DIMENSIONS = 24
ROUNDS = 3
NOISE = 48
SLICE = 2 << 20
_ROWS = 512  # tokens scored at once, few enough for a processor's cache
_LEVELS_PER_DOUBLING = 16


def _endings(words: Words) -> np.ndarray:
    """The class of each word by its last two bytes."""
    b = np.frombuffer(words.data, np.uint8)
    last, before = b[words.end - 1].astype(np.uint32), b[np.maximum(words.end - 2, 0)].astype(np.uint32)
    before = np.where(words.end - words.start > 1, before, 0)
    return ((last * np.uint32(256) + before) * np.uint32(2654435761) >> np.uint32(27)).astype(np.int8)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all of ``docs`` (text): word (a hash), ending (its class), n."""
    def run(batches):
        for part in byte_slices(batches, most=SLICE):
            words = Words.of(part.column("text").to_pylist())
            distinct, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(_endings(words)[first]),
                                              pa.array(n)], ["word", "ending", "n"])

    return (docs.select(text_bytes(F.col("text")).alias("text")).mapInArrow(run, "word long, ending byte, n long")
            .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest count, LEAST_COUNT at least, that at most ``most`` words of ``counts`` (n) reach.

    Counts are told apart to about 4 %, so that their histogram stays small.
    """
    level = F.floor(F.log2("n") * _LEVELS_PER_DOUBLING)
    reached, least = 0, None
    for row in (counts.where(F.col("n") >= LEAST_COUNT).groupBy(level.alias("level"))
                .agg(F.count("*").alias("words"), F.min("n").alias("n")).orderBy(F.desc("level")).collect()):
        reached += row.words
        if reached > most:
            return least or row.n + 1
        least = row.n
    return LEAST_COUNT


class Vocabulary:
    """Numbers the units of the network by falling frequency and cuts them into bands."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, texts: int, class_tokens: np.ndarray):
        every = np.r_[counts, texts, class_tokens].astype(float)
        order = np.argsort(-every, kind="stable")
        number = np.empty(len(every), np.int32)
        number[order] = np.arange(len(every))
        by_hash = np.argsort(words)
        self.words, self.counts, self.unit = words[by_hash], counts[by_hash], number[:len(words)][by_hash]
        self.end, self.endings = number[len(words)], number[len(words) + 1:]
        self.chance = (every[order] + 1) / (every.sum() + len(every))
        share = np.cumsum(np.sqrt(self.chance))
        bands = int(np.ceil(np.sqrt(len(every))))
        self.band = np.unique(np.minimum(share / share[-1] * bands, bands - 1).astype(int), return_inverse=True)[1]
        self.first = np.searchsorted(self.band, np.arange(self.band[-1] + 2))

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words in ``self.words`` and whether they are there."""
        keys = words.hashes.view(np.int64)
        if not len(self.words):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return at, self.words[at] == keys

    def tokens(self, words: Words, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each token, ends included, with the two before it, and the text it belongs to."""
        texts = len(words.first) - 1
        owner = np.repeat(np.arange(texts), np.diff(words.first) + 1)
        units = np.full((3, len(owner)), self.end, np.int32)
        own = self.endings[_endings(words)]
        own[found] = self.unit[at[found]]
        units[0, np.arange(len(own)) + words.row] = own
        for back in (1, 2):
            same = owner[back:] == owner[:-back]
            units[back, back:][same] = units[0, :-back][same]
        return units, owner


class LogBilinearModel:
    """A weighted sum of the vectors of the two units before a token; its dot product with a unit scores the unit.

    Bands have scores of their own, in the last rows of ``target`` and ``bias``.
    """

    def __init__(self, vocabulary: Vocabulary, seed: int = 7):
        self.vocabulary = vocabulary
        units, bands = len(vocabulary.band), len(vocabulary.first) - 1
        chance = np.r_[vocabulary.chance, np.add.reduceat(vocabulary.chance, vocabulary.first[:-1])]
        self.log_chance = np.log(chance).astype(np.float32)
        rng = np.random.default_rng(seed)
        # Each table's last column sums the squared slopes of its rows, which slows their steps.
        self.vector = np.c_[rng.normal(0, 0.3, (units, DIMENSIONS)), np.full(units, 1e-2)].astype(np.float32)
        self.target = np.zeros((units + bands, DIMENSIONS + 2), np.float32)
        self.target[:, -2], self.target[:, -1] = self.log_chance, 1e-2
        self.weight = np.c_[np.outer([1, 0.5], np.ones(DIMENSIONS)), np.full(2, 1e-2)].astype(np.float32)

    def ahead(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """What the network expects after two units; a last column of ones meets the units' biases."""
        out = self.vector.take(last, 0) * self.weight[0] + self.vector.take(before, 0) * self.weight[1]
        out[:, -1] = 1
        return out

    @staticmethod
    def _step(table: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
        """Moves ``rows`` of ``table`` against their summed slopes, by steps that shrink as slopes add up."""
        number, wide = np.arange(len(rows)), slopes.shape[1]
        slot = np.empty(len(table), np.int64)
        slot[rows] = number  # equal rows share the place of the last of them
        place = slot.take(rows)
        total = np.bincount((place[:, None] * wide + np.arange(wide)).ravel(), slopes.ravel(), slopes.size)
        last = place == number
        total, rows = total.reshape(-1, wide)[last].astype(np.float32), rows[last]
        seen = table.take(rows, 0)
        seen[:, -1] += np.einsum("nd,nd->n", total, total) / wide
        seen[:, :-1] -= rate * total / np.sqrt(seen[:, -1:])
        table[rows] = seen

    def fit(self, units: np.ndarray, rng: np.random.Generator, rate: float = 0.05, batch: int = 2048) -> None:
        """Learns to tell real tokens from units drawn by frequency alone, in one pass over ``units`` in random order.

        ``units`` has three rows: the tokens, those just before them and those before these.
        """
        units = units.take(rng.permutation(units.shape[1]), 1)
        frequency = np.cumsum(self.vocabulary.chance)
        bands, many = self.vocabulary.band + len(self.vocabulary.band), np.float32(np.log(NOISE))
        for at in range(0, units.shape[1], batch):
            real, last, before = units[:, at:at + batch]
            drawn = np.minimum(np.searchsorted(frequency, rng.random(NOISE)), len(frequency) - 1)
            ahead = self.ahead(last, before)
            back = np.zeros_like(ahead)
            rows, slopes = [], []
            for yes, no in ((real, drawn), (bands.take(real), bands.take(drawn))):
                to, off = self.target.take(yes, 0)[:, :-1], self.target[no, :-1]
                right = np.einsum("nd,nd->n", ahead, to) - self.log_chance.take(yes) - many
                wrong = ahead @ off.T - (self.log_chance[no] + many)
                right, wrong = 0.5 * np.tanh(0.5 * right) - 0.5, 0.5 * np.tanh(0.5 * wrong) + 0.5
                back += right[:, None] * to + wrong @ off
                rows += [yes, no]
                slopes += [right[:, None] * ahead, wrong.T @ ahead]
            back = back[:, :-1]
            own = np.stack([np.einsum("nd,nd->d", back, self.vector.take(u, 0)[:, :-1]) for u in (last, before)])
            self._step(self.vector, np.r_[last, before],
                       np.concatenate([back * self.weight[0, :-1], back * self.weight[1, :-1]]), rate)
            self._step(self.target, np.concatenate(rows), np.concatenate(slopes), rate)
            self._step(self.weight, np.arange(2), own, rate * 0.1)

    def log_probabilities(self, units: np.ndarray) -> np.ndarray:
        """Normalised log10 probabilities of the tokens in ``units``, by matrix products over bands and within them."""
        v = self.vocabulary
        band = v.band[units[0]]
        order = np.argsort(band, kind="stable")
        real, last, before = units.take(order, 1)
        ahead, band = self.ahead(last, before), band[order]
        total, ones = np.zeros(len(real)), np.ones(len(self.target), np.float32)

        def add(start: int, stop: int, chosen: np.ndarray, a: int, b: int) -> None:
            targets = np.ascontiguousarray(self.target[start:stop, :-1].T)
            for a in range(a, b, _ROWS):
                scores = ahead[a:min(a + _ROWS, b)] @ targets
                if np.abs(scores).max() > 60:  # beyond this, powers may leave the range of 32 bits
                    scores -= scores.max(axis=1, keepdims=True)
                own = scores[np.arange(len(scores)), chosen[a:a + len(scores)]]
                total[a:a + len(scores)] += own - np.log(np.exp(scores, out=scores) @ ones[:stop - start])

        add(len(v.band), len(self.target), band, 0, len(real))
        cuts = np.searchsorted(band, np.arange(len(v.first)))
        inside = real - v.first[band]
        for b in np.flatnonzero((np.diff(v.first) > 1) & (np.diff(cuts) > 0)):
            add(v.first[b], v.first[b + 1], inside, cuts[b], cuts[b + 1])
        out = np.empty(len(real))
        out[order] = total / np.log(10)
        return out

    def tables(self) -> list[np.ndarray]:
        return [self.vector, self.target, self.weight]


def trained(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinearModel:
    """A network that learnt from every token of ``docs`` (text), in ROUNDS rounds of different texts."""
    context = docs.sparkSession.sparkContext
    model = LogBilinearModel(vocabulary)
    texts = docs.select(text_bytes(F.col("text")).alias("text"), F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)).alias("turn"))
    # One long task for each core, since every task sends a whole network. A lost one repeats its share of a round.
    texts = texts.coalesce(context.defaultParallelism)
    for turn in range(ROUNDS):
        shared = context.broadcast(model)

        def run(batches, shared=shared, turn=turn):
            old = shared.value.tables()
            own = LogBilinearModel.__new__(LogBilinearModel)
            own.__dict__.update(shared.value.__dict__)
            own.vector, own.target, own.weight = (t.copy() for t in old)
            rng = np.random.default_rng((turn, TaskContext.get().partitionId()))
            for part in byte_slices(batches, most=SLICE):
                words = Words.of(part.column("text").to_pylist())
                own.fit(vocabulary_tokens(own.vocabulary, words), rng)
            yield from changes(own, old)

        learn_from(model, texts.where(F.col("turn") == turn).select("text"), run)
        shared.unpersist()
    return model


def vocabulary_tokens(vocabulary: Vocabulary, words: Words) -> np.ndarray:
    """The units of all tokens of ``words`` and of the two before each."""
    return vocabulary.tokens(words, *vocabulary.find(words))[0]


@dataclass
class Corpus:
    """Totals of the training texts; arrays hold one number for each class of rarer words."""

    tokens: int
    distinct: int
    texts: int
    class_tokens: np.ndarray
    class_words: np.ndarray
    discount: float

    def unseen(self) -> np.ndarray:
        """log10 probability of a word that the corpus lacks, within each class."""
        return np.log10((self.discount * self.class_words + 1) / (self.class_tokens + 1))


def scored_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each whole text of ``docs`` (doc_id, text); learns where ``held_out`` is false.

    Tokens are the words, A to Z in lower case, and one end. Returns one row for each
    input row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single words with add-one smoothing) and score (the model).
    Null texts count as empty: only their end is scored. Repeated rows stay repeated and
    count each time, other columns are ignored, no rows give no rows.
    """
    docs = docs.select("doc_id", held_out.alias("held_out"), "text")
    learnt = docs.where("not held_out")
    counts = stored(word_counts(learnt))
    texts = learnt.count()
    least = least_count(counts, MOST_WORDS)
    frequent = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    words, n = (frequent.column(c).to_numpy() for c in ("word", "n"))
    classes = (counts.where(F.col("n") < least).groupBy("ending")
               .agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("once"),
                    F.count_if(F.col("n") == 2).alias("twice")).toArrow().to_pandas())
    by_class = np.zeros((2, ENDINGS))
    by_class[:, classes.ending.to_numpy(int)] = classes[["n", "words"]].to_numpy(float).T
    once, twice = float(classes.once.sum()), float(classes.twice.sum())
    corpus = Corpus(int(by_class[0].sum() + n.sum()) + texts, int(by_class[1].sum()) + len(words) + bool(texts), texts,
                    *by_class, min(once / (once + 2 * twice), 0.9) if once else 0.5)
    order = np.argsort(words)
    model = trained(learnt, Vocabulary(words[order], n[order], texts, corpus.class_tokens))
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model, texts))

    def run(batches):
        (model, texts), number = shared.value, TaskContext.get().partitionId() << 40
        for part in byte_slices(batches, most=SLICE):
            rows = part.num_rows
            words = Words.of(part.column("text").to_pylist())
            at, known = model.vocabulary.find(words)
            units, owner = model.vocabulary.tokens(words, at, known)
            ahead = np.bincount(owner, model.log_probabilities(units), rows)
            base = np.bincount(words.row[known], np.log10(model.vocabulary.counts[at[known]] + 1.0), rows)
            rest = np.flatnonzero(~known)
            cuts = np.searchsorted(words.row[rest], np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(np.arange(number, number + rows)),
                 pa.array(np.bincount(owner, minlength=rows)),
                 pa.array(np.bincount(words.row[known], minlength=rows) + int(texts > 0)),
                 pa.array(base + np.log10(texts + 1)), pa.array(ahead),
                 pa.ListArray.from_arrays(cuts, pa.array(words.hashes[rest].view(np.int64))),
                 pa.ListArray.from_arrays(cuts, pa.array(_endings(words)[rest]))],
                ["doc_id", "held_out", "row", "n_tokens", "known", "base", "ahead", "rare", "ending"])
            number += rows

    kind = docs.select("doc_id").schema.simpleString()[7:-1]
    parts = stored(docs.select("doc_id", "held_out", text_bytes(F.col("text")).alias("text")).mapInArrow(
        run, f"{kind}, held_out boolean, row long, n_tokens long, known long, base double, ahead double, "
             "rare array<long>, ending array<byte>"))
    by_class = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), F.col("ending") + 1)
    rare = parts.select("row", F.explode(F.arrays_zip("rare", "ending")).alias("w")).select(
        "row", F.col("w.rare").alias("word"), F.col("w.ending").cast("int").alias("ending"))
    n = F.coalesce(F.col("n"), F.lit(0))
    inside = F.when(n > 0, F.log10((n - corpus.discount) / (by_class(corpus.class_tokens) + 1))).otherwise(
        by_class(corpus.unseen()))
    looked_up = (rare.join(counts.where(F.col("n") < least).select("word", "n"), "word", "left").groupBy("row")
                 .agg(F.count_if(n > 0).alias("more_known"), F.sum(F.log10(n + 1)).alias("more_base"),
                      F.sum(inside).alias("more")))
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (parts.drop("rare", "ending").join(looked_up, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("known") + none("more_known")).alias("n_known"),
                    F.lit(corpus.tokens).cast("long").alias("train_tokens"),
                    (F.col("base") + none("more_base")
                     - F.col("n_tokens") * float(np.log10(corpus.tokens + corpus.distinct + 1))).alias("base_score"),
                    (F.col("ahead") + none("more")).alias("score")))


def run_scored_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all ``documents``, learnt from six sevenths of them."""
    return scored_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), remainder_is(F.col("doc_id"), 7, 2))
