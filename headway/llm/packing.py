"""Packs tokenised examples into training sequences of a fixed length.

Each example takes up a vector of resources: tokens, one segment, and tokens that bear
loss. A sequence has a limit for each. The next piece for an open sequence is the one
whose vector has the largest dot product with what is left, so that scarce resources
are spent on pieces that need them. A gap that no piece fits is filled by cutting one.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from headway.llm.shared import byte_slices, text_bytes

MAX_TOKENS = 2048
MAX_SEGMENTS = 512
END_ID = 1
POOL = 512
CACHED_WORDS = 400_000
SLICE = 1 << 22
TOGETHER = 2000
WORD_END = "</w>"


_SIGNS = b".,;:!?"
_PLAIN = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")


class WordTokenizer:
    """Token ids of whole texts as packed little-endian 32-bit numbers.

    For tokenizers that ignore case and white space and never join text across it, nor
    letters with signs. Each word of a slice is looked up once, and encoded if it was not
    met lately, signs at its end apart. That gives the same ids as encoding the text at once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoder = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.once: set[bytes] = set()
        vocabulary = self.encoder.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _encode(self, words: list[bytes]) -> None:
        """Remembers the ids of ``words``. Those of letters alone are encoded together and told apart by word ends."""
        texts = [w.decode("utf-8", "replace") for w in words]
        plain = [t.isalpha() and t.lower().isalpha() and is_normalized("NFC", t) for t in texts]
        rest = [i for i, p in enumerate(plain) if not p]
        letters = [i for i, p in enumerate(plain) if p]
        for at in range(0, len(letters), TOGETHER):
            own = letters[at:at + TOGETHER]
            found = self.encoder.encode_batch_fast([" ".join(texts[i] for i in own)], add_special_tokens=False)[0].ids
            ids = np.array(found, "<u4")
            cuts = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()]
            if len(cuts) == len(own) + 1:
                packed = ids.tobytes()
                self.known.update((words[i], packed[a:b]) for i, a, b in zip(own, cuts, cuts[1:]))
            else:
                rest += own
        for at in range(0, len(rest), TOGETHER):
            own = rest[at:at + TOGETHER]
            found = self.encoder.encode_batch_fast([texts[i] for i in own], add_special_tokens=False)
            self.known.update((words[i], array("I", e.ids).tobytes()) for i, e in zip(own, found))

    def _learn(self, words: set[bytes]) -> None:
        """Makes the ids of ``words`` known. When space runs out, those met in one slice only are forgotten first."""
        if len(self.known) > CACHED_WORDS:
            for word in self.once:
                del self.known[word]
            self.once = set()
            if len(self.known) > CACHED_WORDS // 2:
                self.known = {}
        new = words.difference(self.known)
        self.once -= words
        self.once |= new
        self._encode(list(new))

    def ids(self, texts: pa.Array) -> pa.Array:
        """The ids of each text of a binary array, as a binary array."""
        texts = texts.view(pa.string())
        # Case matters for special tokens.
        lower = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        lists = pc.ascii_split_whitespace(lower)
        words = lists.flatten().dictionary_encode()
        letters, edges = words.dictionary.buffers()[2], words.dictionary.buffers()[1]
        letters, edges = (letters or b"") and letters.to_pybytes(), np.frombuffer(edges, np.int32).tolist()
        distinct = [letters[a:b] for a, b in zip(edges[:len(words.dictionary)], edges[1:])]
        signed = {}
        for i, word in enumerate(distinct):
            if word[-1:] in _SIGNS:
                stem = word.rstrip(_SIGNS)
                if stem and stem[-1] in _PLAIN:
                    distinct[i], signed[i] = stem, word[len(stem):]
        self._learn({*distinct, *signed.values()})
        each = list(map(self.known.__getitem__, distinct))
        for i, end in signed.items():
            each[i] += self.known[end]
        found = pa.array(each, pa.binary()).take(words.indices)
        # The words of a text lie side by side, so its ids reach from its first word to the next text's.
        edges = np.frombuffer(found.buffers()[1], np.int32)[found.offset:found.offset + len(found) + 1]
        offsets = edges[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.tobytes()), found.buffers()[2]])


@cache
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this process; later tasks go on with the words it knows."""
    return WordTokenizer(path)


class Packer:
    """Fills sequences from a pool of pieces; pieces leave as (example, start, end, sequence, offset).

    An example is (key, tokens, first token that bears loss).
    """

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, first_sequence: int = 0):
        self.limits = np.array([max_tokens, max_segments, max_loss], float)
        self.sequence = first_sequence
        self.waiting: list[tuple] = []
        self.sizes = np.empty((0, 3))

    @staticmethod
    def _size(piece: tuple) -> list[float]:
        (_, _, bears_loss), start, end = piece
        return [end - start, 1, end - max(start, min(bears_loss, end))]

    def _fitting(self, piece: tuple, left: np.ndarray) -> int:
        """How many tokens from the front of a piece the rest of a sequence can take."""
        (_, _, bears_loss), start, end = piece
        silent = max(0, min(bears_loss, end) - start)
        return int(min(end - start, left[0], silent + left[2])) if left[1] >= 1 else 0

    def add(self, examples: Iterable[tuple]) -> Iterator[tuple]:
        """Takes in examples and packs all but a pool of POOL pieces."""
        self.waiting += [(e, 0, e[1]) for e in examples if e[1] > 0]
        self.sizes = np.array([self._size(p) for p in self.waiting]).reshape(-1, 3)
        while len(self.waiting) > POOL:
            yield from self._fill()

    def finish(self) -> Iterator[tuple]:
        """Packs what is left."""
        while self.waiting:
            yield from self._fill()

    def _take(self, i: int, count: int, offset: int) -> tuple:
        example, start, end = self.waiting[i]
        if start + count < end:
            self.waiting[i] = (example, start + count, end)
            self.sizes[i] = self._size(self.waiting[i])
        else:
            self.waiting[i] = self.waiting[-1]
            self.waiting.pop()
            self.sizes[i] = self.sizes[len(self.waiting)]
            self.sizes = self.sizes[:len(self.waiting)]
        return example, start, start + count, offset

    def _fill(self) -> Iterator[tuple]:
        """Fills one sequence. One that stays short is cut at powers of two, which need no padding."""
        left, offset, placed = self.limits.copy(), 0, []
        while left[0] >= 1 and len(self.waiting):
            pool = self.sizes[:4 * POOL]
            fits = (pool <= left).all(axis=1)
            value = pool @ (left / self.limits ** 2)
            i = int(np.where(fits, value, -1).argmax()) if fits.any() else int(value.argmax())
            count = self._fitting(self.waiting[i], left)
            if not count:
                break
            placed.append(self._take(i, count, offset))
            left -= self._size((placed[-1][0], *placed[-1][1:3]))
            offset += count
        yield from self._close(placed, offset)

    def _close(self, placed: list[tuple], length: int) -> Iterator[tuple]:
        full = length == self.limits[0]
        bounds = [0, length] if full else np.cumsum([0] + [1 << b for b in range(length.bit_length())[::-1]
                                                          if length >> b & 1]).tolist()
        for a, b in zip(bounds, bounds[1:]):
            for example, start, end, offset in placed:
                low, high = max(a, offset), min(b, offset + end - start)
                if low < high:
                    yield example, start + low - offset, start + high - offset, self.sequence, low - a
            self.sequence += 1


def _tokenized(batches: Iterable[pa.RecordBatch], tokenizer_path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer, end = worker_tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
    for part in byte_slices(batches, most=SLICE):
        ids = [x + end for x in tokenizer.ids(part.column("text")).to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary()),
                                          pa.array(np.zeros(len(ids), np.int64))], ["doc_id", "ids", "bears_loss"])


def _packed(batches: Iterable[pa.RecordBatch], max_tokens: int, max_segments: int,
            max_loss: int | None) -> Iterator[pa.RecordBatch]:
    packer = Packer(max_tokens, max_segments, max_loss or max_tokens, TaskContext.get().partitionId() << 40)

    def batch(pieces):
        pieces = list(pieces)
        return pa.RecordBatch.from_arrays(
            [pa.array([e[0][0] for e, *_ in pieces], key), pa.array([s for _, s, *_ in pieces], pa.int64()),
             pa.array([b - a for _, a, b, *_ in pieces], pa.int64()),
             pa.array([e[0][1][4 * a:4 * b] for e, a, b, *_ in pieces], pa.binary()),
             pa.array([e[1] for e, *_ in pieces], pa.int64()), pa.array([q for *_, q, _ in pieces], pa.int64()),
             pa.array([o for *_, o in pieces], pa.int64())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    key = pa.int64()
    for part in byte_slices(batches, "ids", SLICE):
        key = part.schema.field("doc_id").type
        rows = zip(*(part.column(c).to_pylist() for c in ("doc_id", "ids", "bears_loss")))
        yield batch(packer.add(((d, x), len(x or b"") // 4, s or 0) for d, x, s in rows))
    yield batch(packer.finish())


def _columns(table: DataFrame, others: str) -> str:
    """The type of ``doc_id`` in ``table`` and further columns, as a schema."""
    return f"{table.select('doc_id').schema.simpleString()[7:-1]}, {others}"


PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Examples (doc_id, ids, bears_loss) of whole texts, each ended by ``end_id``; all tokens bear loss."""
    return (docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
            .mapInArrow(lambda batches: _tokenized(batches, tokenizer_path, end_id),
                        _columns(docs, "ids binary, bears_loss long")))


def packed(examples: DataFrame, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
           max_loss: int | None = None) -> DataFrame:
    """Packs ``examples`` (doc_id, ids, bears_loss) into sequences within all three limits.

    ``ids`` holds packed little-endian 32-bit token ids; tokens from number
    ``bears_loss`` on bear loss, so an answer is told from its prompt. Each partition
    packs its own examples, so nothing is shuffled, and a short last sequence is cut
    into lengths that are powers of two. Returns pieces: doc_id, start, length, ids,
    doc_tokens, sequence_id, offset. Examples without tokens have no piece; repeated
    examples are packed as often as they occur.
    """
    return examples.select("doc_id", "ids", "bears_loss").mapInArrow(
        lambda batches: _packed(batches, max_tokens, max_segments, max_loss), _columns(examples, PIECE))


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Tokenises and packs whole texts of ``docs`` (doc_id, text); ids appear as their CRC-32.

    Both steps run in one Python process per task, as two would need twice the memory. Null
    and empty texts are one end token. Repeated rows are packed each time, other columns are
    ignored, no rows give no rows, ids may be null.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
            .mapInArrow(lambda batches: _packed(_tokenized(batches, path, end_id), MAX_TOKENS, MAX_SEGMENTS, None),
                        _columns(docs, PIECE))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset"))


def run_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens."""
    return packed_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
