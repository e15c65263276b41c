"""SentencePiece encoding and decoding by suffix-array matching.

A batch of texts is cut into units at its spaces, where no piece can reach across, and the
distinct units are written one after another as one text. Its suffixes are sorted, and a
binary search per vocabulary piece gives the range of suffixes that begin with it: all its
occurrences at once. These are edges of a graph over text positions. Sorted by position and
relaxed from left to right they give every unit's segmentation.

For a merge-trained (BPE) model the right segmentation is not the one with the best sum of
scores but the one that merging would leave. It has one property to relax by: the last
piece of every prefix is unique, and a piece can follow it if merging keeps the two apart.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.words import text_buffers

SPACE = "▁"
_UNIT = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Characters of text that are segmented together.
BATCH_CHARS = 1_000_000
#: Distinct units whose pieces a worker remembers for the next batches.
MOST_UNITS = 400_000
_SLOTS = 2**21


class Vocabulary:
    """Pieces of a merge-trained model with byte fallback, as its file lists them."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.names = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) < 256:
            raise ValueError("the model has no piece for every byte, so not every text can be encoded")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.rank = {self.names[i]: -model.get_score(i) for i in plain}
        self.number = {self.names[i]: i for i in plain}
        if any(SPACE in name.lstrip(SPACE) for name in self.rank):
            raise ValueError("the model has pieces that reach across spaces")
        value = {i: bytes([b]) for b, i in self.bytes.items()}
        self.content = [value.get(i, name.encode() if name in self.number else b"") for i, name in enumerate(self.names)]

    def merge(self, text: str) -> list[str]:
        """The pieces that merging leaves of a short text: again and again the best-ranked
        neighbours become one, the leftmost of equals first."""
        parts = list(text)
        while len(parts) > 1:
            best = min((self.rank.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts[:-1], parts[1:], strict=True)))
            if best[0] == np.inf:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return parts


def _ranked(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``key``, and each key's rank among the distinct ones."""
    order = np.argsort(key)
    key = key[order]
    rank = np.empty(len(key), dtype=np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
    return order, rank


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Positions of ``text`` in the order of the ``length`` symbols that begin there."""
    symbols, rank = np.unique(text, return_inverse=True)
    # As many symbols as fit into 62 bits make the first key.
    bits = int(len(symbols)).bit_length()
    known = min(62 // bits, length)
    padded = np.concatenate([rank + 1, np.zeros(known, dtype=np.int64)])
    key = np.zeros(len(rank), dtype=np.int64)
    for k in range(known):
        key = key << bits | padded[k : k + len(rank)]
    order, rank = _ranked(key)
    while known < length:
        behind = np.zeros(len(rank), dtype=np.int64)
        behind[:-known] = rank[known:] + 1
        order, rank = _ranked(rank * (len(rank) + 2) + behind)
        known *= 2
    return order


def _bound(text: np.ndarray, order: np.ndarray, patterns: np.ndarray, sizes: np.ndarray, after: bool) -> np.ndarray:
    """First place in ``order`` whose suffix is not below (with ``after``: is above) each pattern."""
    low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(order))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        below = np.zeros(len(patterns), dtype=bool)
        equal = np.ones(len(patterns), dtype=bool)
        at = order[middle]
        for k in range(patterns.shape[1]):
            here = np.flatnonzero(equal & (k < sizes))
            if not len(here):
                break
            symbol = text[at[here] + k]
            below[here] = symbol < patterns[here, k]
            equal[here] = symbol == patterns[here, k]
        open_ = low < high
        right = open_ & (below | (equal & after))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = sorted(vocabulary.number)
        self.ids = np.array([vocabulary.number[p] for p in self.pieces])
        self.sizes = np.array([len(p) for p in self.pieces])
        self.longest = int(self.sizes.max())
        self.patterns = np.zeros((len(self.pieces), self.longest), dtype=np.int32)
        for row, piece in zip(self.patterns, self.pieces, strict=True):
            row[: len(piece)] = [ord(c) for c in piece]
        # Answers of _apart: all in a dictionary, the latest also in a table for whole arrays.
        self.known: dict[int, bool] = {}
        self.slots = np.full(_SLOTS, -1, dtype=np.int64)
        self.answers = np.zeros(_SLOTS, dtype=bool)
        self._forget()

    def _forget(self) -> None:
        """Start with no units: their numbers, and the pieces of each."""
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.flat = np.zeros(0, dtype=np.int32)
        self.counts = np.zeros(0, dtype=np.int64)

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps piece ``left`` and the piece ``right`` behind it apart;
        the number after the last piece is a character without one, which never merges."""
        keys = left.astype(np.int64) * (len(self.pieces) + 1) + right
        slot = (keys * 0x9E3779B1 >> 8) % _SLOTS
        new = np.flatnonzero(self.slots[slot] != keys)
        out = self.answers[slot]
        if len(new):
            fresh, back = np.unique(keys[new], return_inverse=True)
            values = np.array([self._answer(key) for key in fresh.tolist()])
            out[new] = values[back]
            self.slots[slot[new]] = keys[new]
            held = self.slots[slot] == keys
            self.answers[slot[held]] = out[held]
        return out

    def _answer(self, key: int) -> bool:
        if key not in self.known:
            a, b = divmod(key, len(self.pieces) + 1)
            lone = len(self.pieces) in (a, b)
            pair = [] if lone else [self.pieces[a], self.pieces[b]]
            self.known[key] = lone or self.vocabulary.merge("".join(pair)) == pair
        return self.known[key]

    def units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all units in a row, and the number of ids of each."""
        size = np.array([len(u) for u in units])
        start = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
        text = np.frombuffer(("\0".join(units) + "\0" * (self.longest + 1)).encode("utf-32-le", "surrogatepass"), dtype=np.int32)
        n = int(start[-1] + size[-1]) + 1
        order = suffix_order(text[:n], self.longest)
        low = _bound(text, order, self.patterns, self.sizes, False)
        count = _bound(text, order, self.patterns, self.sizes, True) - low
        # There are several edges for each character, so they are kept in 32 bits.
        piece = np.repeat(np.arange(len(count), dtype=np.int32), count)
        place = np.repeat((low - np.cumsum(count) + count).astype(np.int32), count)
        place += np.arange(len(piece), dtype=np.int32)
        at = order.astype(np.int32)[place]
        # A character that is no piece is an edge of its own.
        single = np.zeros(n, dtype=bool)
        single[at[self.sizes[piece] == 1]] = True
        unit = np.repeat(np.arange(len(units)), size + 1)
        inner = np.arange(n) - start[unit] < size[unit]
        lone = np.flatnonzero(~single & inner).astype(np.int32)
        unknown = len(self.pieces)
        at, piece = np.concatenate([at, lone]), np.concatenate([piece, np.full(len(lone), unknown, dtype=np.int32)])
        length = np.append(self.sizes, 1).astype(np.int32)
        # Relax all units side by side: first the edges that end at their first character...
        end = at + length[piece]
        depth = end - start.astype(np.int32)[unit[at]]
        by = np.argsort(depth.astype(np.uint16) if depth.max() < 2**16 else depth, kind="stable")
        at, piece, end = at[by], piece[by], end[by]
        last = np.full(n + 1, -1)
        cuts = np.searchsorted(depth[by], np.arange(1, size.max() + 2))
        first = at == start[unit[at]]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own_at, own_piece, begins = at[a:b], piece[a:b], first[a:b]
            fits = begins.copy()
            rest = np.flatnonzero(~begins)
            fits[rest] = self._apart(last[own_at[rest]], own_piece[rest])
            last[end[a:b][fits]] = own_piece[fits]
        # ... then walk back from the ends.
        here = start + size
        steps = []
        left = np.flatnonzero(here > start)
        while len(left):
            chosen = last[here[left]]
            here[left] -= length[chosen]
            steps.append((left, here[left].copy(), chosen))
            left = left[here[left] > start[left]]
        owner, place, chosen = (np.concatenate(x) for x in zip(*steps, strict=True))
        by = np.argsort(place)
        owner, place, chosen = owner[by], place[by], chosen[by]
        return self._with_bytes(text, owner, place, chosen, len(units))

    def _with_bytes(self, text, owner, place, chosen, units: int) -> tuple[np.ndarray, np.ndarray]:
        unknown = len(self.pieces)
        ids = np.append(self.ids, 0)[chosen]
        lone = np.flatnonzero(chosen == unknown)
        if len(lone):
            spelled = [[self.vocabulary.bytes[b] for b in chr(c).encode("utf-8", "replace")] for c in text[place[lone]].tolist()]
            width = np.ones(len(ids), dtype=np.int64)
            width[lone] = [len(s) for s in spelled]
            begin = np.cumsum(width) - width
            ids, owner = np.repeat(ids, width), np.repeat(owner, width)
            for at, s in zip(begin[lone].tolist(), spelled, strict=True):
                ids[at : at + len(s)] = s
        return ids.astype(np.int32), np.bincount(owner, minlength=units)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of ids of each text."""
        if len(self.number) > MOST_UNITS:
            self._forget()
        seen = len(self.number)
        found, sizes = [], []
        for text in texts:
            own = _UNIT.findall(SPACE + text.replace(" ", SPACE)) if text else []
            found.append(np.fromiter(map(self.number.__getitem__, own), np.int64, len(own)))
            sizes.append(len(own))
        if len(self.number) > seen:
            flat, counts = self.units(list(islice(self.number, seen, None)))
            self.flat, self.counts = np.concatenate([self.flat, flat]), np.concatenate([self.counts, counts])
        ids, count = self.flat, self.counts
        start = np.cumsum(count) - count
        unit = np.concatenate(found) if found else np.zeros(0, np.int64)
        each = count[unit]
        flat = np.repeat(start[unit] - np.cumsum(each) + each, each) + np.arange(each.sum())
        ends = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], np.cumsum(sizes)])]
        return ids[flat], np.diff(ends)


_held: dict = {}


def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for all tasks of a worker. Another vocabulary's goes before the new one is
    made, so that a worker never holds two."""
    if _held.get("vocabulary") is not vocabulary:
        _held.clear()
        _held.update(vocabulary=vocabulary, encoder=Encoder(vocabulary))
    return _held["encoder"]


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of a row of piece ids: byte pieces become their bytes, marks become spaces."""
    text = b"".join(map(vocabulary.content.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text.replace(SPACE, " ")[1:]


def encode_documents(docs: DataFrame, model_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its piece ids, their number and whether
    decoding them gives the text again: (*keep, pieces, n_pieces, restored).

    ``model_file`` is a SentencePiece model trained by merging, with byte fallback; it is
    read on the driver only. Null and empty texts have no pieces. The mark that stands for
    spaces inside a text decodes as a space, the one case in which ``restored`` is false.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    schema = docs.select(*keep, F.lit(None).cast("array<int>").alias("pieces"), F.lit(0).alias("n_pieces"), F.lit(True).alias("restored")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            _, offsets = text_buffers(batch["__text"])
            first = 0
            while first < len(batch):
                last = int(np.searchsorted(offsets, offsets[first] + BATCH_CHARS, side="right")) - 1
                last = min(max(last, first + 1), len(batch))
                part = batch.slice(first, last - first)
                texts = [t or "" for t in part["__text"].to_pylist()]
                ids, count = encoder.texts(texts)
                ends = np.concatenate([[0], np.cumsum(count)])
                same = [decode(ids[a:b], shared.value) == t for a, b, t in zip(ends[:-1], ends[1:], texts, strict=True)]
                pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                columns = [*(part[c] for c in keep), pieces, pa.array(count, pa.int32()), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "pieces", "n_pieces", "restored"])
                first = last

    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(run, schema)
