"""SentencePiece encoding and decoding with a BPE model file, in vectorised batches.

Words (a run of spaces and what follows it) never share a piece, so each distinct word of
a batch is encoded once, together with all words of about its length; the shorter ones are
padded behind their end, which changes nothing before it. For each end position, a Viterbi step looks up the hashes of all substrings that end there among the sorted
hashes of the pieces, and keeps the piece that continues the best path to its start.

In a BPE model the best path is the one that merging would give. It is known step by
step: a sequence of pieces is the outcome of merging exactly when every two neighbours
are, so a path is extended only by pieces that fit its last one, and exactly one does.
The ids therefore equal those of the ``sentencepiece`` library.

A step only looks back as far as the longest piece. So long words, such as text without spaces,
are cut into overlapping windows that advance together. Where two windows agree on that
many positions in a row, they agree ever after; if some don't, the word gets longer windows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
# Words encoded together, and distinct words remembered between batches.
GROUP = 1 << 16
REMEMBER = 200_000
# Longer words are cut into windows. Runs of one character repeat their pieces after a few
# characters, so a number with many divisors lets their windows agree.
WINDOW = 240
# Rows encoded together.
ROWS = 1000


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys ^ keys >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - FILTER_BITS)


class _Lookup:
    """Positions of uint64 keys in a sorted key array; a bit table answers most misses."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[_slot(self.keys)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions in ``keys`` that are known, their values)."""
        at = np.flatnonzero(self.maybe[_slot(keys)])
        place = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
        known = self.keys[place] == keys[at]
        return at[known], self.values[place[known]]


def _hash(text: str) -> int:
    value = 0
    for c in text:
        value = (value * int(BASE) + ord(c) + 1) & (1 << 64) - 1
    return value


def _merge_tree(text: str, ranks: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge completes ``text``, or None if merging never yields it."""
    parts = list(text)
    while len(parts) > 2:
        best = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], 1 << 60))
        if parts[best] + parts[best + 1] not in ranks:
            return None
        parts[best:best + 2] = [parts[best] + parts[best + 1]]
    return parts[0], parts[1]


@dataclass
class PieceModel:
    """Tables of a BPE model; id ``size`` stands for a character without a piece."""

    size: int
    output: list[bytes]
    byte_ids: list[int]
    lengths: np.ndarray
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pieces: _Lookup
    pairs: _Lookup
    longest: int

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file: BPE with byte fallback, identity normalisation and a space put in front."""
        spm = sentencepiece.SentencePieceProcessor(model_file=path)
        size = spm.get_piece_size()
        names = [spm.id_to_piece(i) for i in range(size)]
        special = [spm.is_byte(i) or spm.is_control(i) or spm.is_unknown(i) or spm.is_unused(i) for i in range(size)]
        byte_ids = [spm.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        normal = [i for i in range(size) if not special[i]]
        if not all(map(spm.is_byte, byte_ids)) or any(SPACE in names[i].lstrip(SPACE) for i in normal):
            raise ValueError(f"{path}: needs byte fallback and pieces that hold spaces only in front")
        order = sorted((i for i in normal if len(names[i]) > 1), key=lambda i: (-spm.get_score(i), i))
        ranks = {names[i]: r for r, i in enumerate(order)}
        ids = {names[i]: i for i in normal if len(names[i]) == 1}
        rank = np.full(size + 1, -1, np.int64)
        left, right = np.full(size + 1, size, np.int64), np.full(size + 1, size, np.int64)
        trees = {i: _merge_tree(names[i], ranks) for i in order}
        ids |= {names[i]: i for i in order if trees[i]}
        for i in order:
            if (tree := trees[i]) and tree[0] in ids and tree[1] in ids:
                rank[i], left[i], right[i] = ranks[names[i]], ids[tree[0]], ids[tree[1]]
        pairs = {}
        for name, r in ranks.items():
            for k in range(1, len(name)):
                if name[:k] in ids and name[k:] in ids:
                    pairs[ids[name[:k]] * (size + 1) + ids[name[k:]]] = r
        lengths = np.array([len(n) for n in names] + [1])
        output = [n.replace(SPACE, " ").encode() for n in names]
        for i in range(size):
            if special[i]:
                output[i] = b""
        for b, i in enumerate(byte_ids):
            output[i] = bytes([b])
        return cls(
            size, output, byte_ids, lengths, rank, left, right,
            _Lookup(np.array([_hash(n) for n in ids], np.uint64), np.array(list(ids.values()))),
            _Lookup(np.array(list(pairs), np.uint64), np.array(list(pairs.values()))), max(map(len, ids)))

    def fit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the text of pieces ``a`` and ``b`` leaves exactly these two.

        Looking back from the end, the younger of the two pieces at the seam is taken apart
        until both are characters. They fit if at no time a merge across the seam came first.
        """
        fits = np.ones(len(a), bool)
        rows, x, y = np.arange(len(a)), a.astype(np.int64), b.astype(np.int64)
        limit = np.full(len(a), np.iinfo(np.int64).max)
        while len(rows):
            at, merged = self.pairs.find((x * (self.size + 1) + y).view(np.uint64))
            fits[rows[at[merged < limit[at]]]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            undo_x = rank_x > rank_y
            # Equal merges go from left to right, so one across the seam precedes one on its right.
            limit = np.where(undo_x, rank_x, rank_y + 1)
            x, y = np.where(undo_x, self.right[x], x), np.where(undo_x, y, self.left[y])
            more = fits[rows] & (limit > 0)
            rows, x, y, limit = rows[more], x[more], y[more], limit[more]
        return fits

    def _last_pieces(self, codes: np.ndarray) -> np.ndarray:
        """The last piece of the best path to each end position; each column of ``codes`` is a text."""
        size, n = codes.shape
        prefix = np.zeros((size + 1, n), np.uint64)
        for i in range(size):
            prefix[i + 1] = prefix[i] * BASE + codes[i] + np.uint64(1)
        power = [np.uint64(pow(int(BASE), k, 1 << 64)) for k in range(self.longest + 1)]
        last = np.full((size + 1, n), self.size, np.int32)
        for end in range(1, size + 1):
            todo = np.arange(n)
            for length in range(min(end, self.longest), 0, -1):
                start = end - length
                at, found = self.pieces.find(prefix[end, todo] - prefix[start, todo] * power[length])
                rows = todo[at]
                # The path to the start must exist and end in a piece that fits this one.
                good = self.fit(last[start, rows], found) if start else np.ones(len(rows), bool)
                last[end, rows[good]] = found[good]
                todo = np.delete(todo, at[good])
                if not len(todo):
                    break
        return last

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each word has."""
        n, end = len(words), np.fromiter(map(len, words), np.int64, len(words))
        size = int(end.max())
        padded = "".join(word.ljust(size, "\0") for word in words)
        codes = np.frombuffer(padded.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, size).T.copy()
        last = self._last_pieces(codes)
        rows = np.arange(n)
        steps = []
        while len(rows):
            ids = last[end, rows].astype(np.int64)
            steps.append((rows, np.where(ids == self.size, self.size + codes[end - 1, rows], ids)))
            end = end - self.lengths[ids]
            rows, end = rows[end > 0], end[end > 0]
        rows, ids = (np.concatenate(x) for x in zip(*reversed(steps)))
        order = np.argsort(rows, kind="stable")
        return self._spell(rows[order], ids[order], n)

    def encode_long_words(self, words: list[str], window: int = WINDOW) -> list[np.ndarray]:
        """Ids of each word; the windows of all words advance together."""
        window = max(window, 2 * self.longest)
        overlap = window // 2
        texts = [np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32) for word in words]
        counts = [max(1, -(-(len(text) - overlap) // window)) for text in texts]
        codes = np.concatenate([np.pad(t, (0, c * window + overlap - len(t))) for t, c in zip(texts, counts)])
        firsts = np.cumsum([0, *(c * window + overlap for c in counts)])
        starts = np.concatenate([first + window * np.arange(c) for first, c in zip(firsts, counts)])
        places, step = np.arange(window + overlap)[:, None], max(1, GROUP * 16 // (window + overlap))
        last = np.concatenate(
            [self._last_pieces(codes[places + starts[k:k + step]]) for k in range(0, len(starts), step)], axis=1)
        agree = (last[-self.longest:, :-1] == last[overlap + 1 - self.longest:overlap + 1, 1:]).all(0)
        out, again, column = [], [], 0
        for i, (text, count) in enumerate(zip(texts, counts)):
            if agree[column:column + count - 1].all():
                path = np.concatenate([last[:overlap + 1, column], last[overlap + 1:, column:column + count].T.ravel()])
                out.append(self._walk_back(path[:len(text) + 1], text))
            else:
                again.append(i)
                out.append(None)
            column += count
        if again:
            for i, ids in zip(again, self.encode_long_words([words[i] for i in again], 4 * window)):
                out[i] = ids
        return out

    def _walk_back(self, last: np.ndarray, codes: np.ndarray) -> np.ndarray:
        steps, lengths, ids, end = last.tolist(), self.lengths.tolist(), [], len(codes)
        while end:
            piece = steps[end]
            ids.append(piece if piece < self.size else self.size + int(codes[end - 1]))
            end -= lengths[piece]
        return self._spell(np.zeros(len(ids), np.int64), np.array(ids[::-1]), 1)[0]

    def _spell(self, rows: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(ids >= self.size)
        if len(unknown):
            spelled = [chr(c).encode("utf-8", "replace") for c in (ids[unknown] - self.size).tolist()]
            repeat = np.ones(len(ids), np.int64)
            repeat[unknown] = [len(x) for x in spelled]
            is_byte = np.repeat(ids >= self.size, repeat)
            rows, ids = np.repeat(rows, repeat), np.repeat(ids, repeat)
            ids[is_byte] = np.array(self.byte_ids)[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids.astype(np.int32), np.bincount(rows, minlength=n)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding put in front."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


class _Numbers(dict):
    """Numbers words in the order in which they first appear."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Encodes batches of texts and remembers a bounded number of distinct words."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self) -> None:
        new = list(self.numbers)[len(self.starts) - 1:]
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(new):
            # Lengths that agree in their first four binary digits go together.
            spare = max(0, len(word).bit_length() - 4)
            by_length.setdefault(WINDOW + 1 if len(word) > WINDOW else -(-len(word) >> spare) << spare, []).append(i)
        long = by_length.pop(WINDOW + 1, [])
        parts = [
            (places[k:k + step], *self.model.encode_words([new[i] for i in places[k:k + step]]))
            for length, places in by_length.items() for step in [max(1, GROUP * 16 // length)]
            for k in range(0, len(places), step)]
        if long:
            found = self.model.encode_long_words([new[i] for i in long])
            parts.append((long, np.concatenate(found), np.array([len(x) for x in found])))
        sizes = np.zeros(len(new), np.int64)
        for places, _, counts in parts:
            sizes[places] = counts
        starts = self.starts[-1] + np.concatenate([[0], np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.zeros(sizes.sum(), np.int32)])
        for places, ids, counts in parts:
            self.ids[_ranges(starts[places], counts)] = ids
        self.starts = np.concatenate([self.starts, starts[1:]])

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; a null or empty text has none."""
        if len(self.numbers) > REMEMBER or len(self.ids) > 10 * REMEMBER:
            self.forget()
        number = self.numbers.__getitem__
        words = []
        for text in texts:
            found = WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
            words.append(np.fromiter(map(number, found), np.int32, len(found)))
        self._learn()
        for places in words:
            starts = self.starts[places]
            sizes = self.starts[places + 1] - starts
            yield self.ids[_ranges(starts, sizes)]


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _with_column(docs: DataFrame, name: str, kind: DataType, column_of: Callable[[pa.RecordBatch], pa.Array]) -> DataFrame:
    """``docs`` with one more column, made a few rows at a time so that long texts fit in memory."""
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                yield pa.RecordBatch.from_arrays([*part.columns, column_of(part)], [*part.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, kind)]))


def encode_texts(docs: DataFrame, model_path: str | None = None, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids_col``, null for a null text.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. The driver
    reads it and sends its tables, a few MB whatever the corpus, to the executors. An
    existing column named like ``ids_col`` is replaced.
    """
    # The encoder is shared, not just the model, so a worker remembers words from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(PieceModel.load(_model_path(model_path))))
    place = docs.drop(ids_col).columns.index(text_col)

    def encode(rows: pa.RecordBatch) -> pa.Array:
        texts = rows.column(place).to_pylist()
        found = list(shared.value.encode(texts))
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        return pa.ListArray.from_arrays(
            pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *found])),
            mask=pa.array([t is None for t in texts], pa.bool_()))

    return _with_column(docs, ids_col, ArrayType(IntegerType()), encode)


def decode_texts(docs: DataFrame, model_path: str | None = None, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's piece ids in ``text_col``, null for null ids.

    Decoding restores the encoded text exactly, except that U+2581, which stands for a
    space in the model, comes back as a space. An existing column named like ``text_col``
    is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel.load(_model_path(model_path)))
    place = docs.drop(text_col).columns.index(ids_col)

    def decode(rows: pa.RecordBatch) -> pa.Array:
        column = rows.column(place)
        ids, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().fill_null(0).to_numpy())
        texts = [shared.value.decode(ids[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends)]
        return pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))

    return _with_column(docs, text_col, StringType(), decode)
