"""Byte-level BPE encoding that reuses the tokens of repeated passages, and decoding.

A text is cut where a rolling hash of its last bytes says so. These cuts depend on the
content only, so a passage that several documents share is cut into the same chunks
wherever it stands, and a worker encodes each chunk once. A cut may split a word. Its
neighbours' tokens are then dropped from the last word break before the cut to the first
one after it, and this stretch is encoded anew; one without a break reaches on into the
next chunk. Nothing that the tokenizer reads as one word holds a break, so from there on
both encodings agree, and the tokens are those of the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.words import mix, text_buffers

#: How byte-level BPE splits a text into words: a contraction's end, letters, numbers or
#: signs, each with a space before it, or white space.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of a chunk on average (a power of two) and at least.
CHUNK_BYTES, LEAST_BYTES = 512, 64
#: Chunks whose tokens a worker remembers, at about two kilobytes each.
REMEMBERED = 20_000
#: Bytes of text that are cut at once.
BATCH_BYTES = 1_000_000

_BYTE_VALUE = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
# Graphic ASCII characters, and white space of which any may begin a word.
_GRAPHIC = np.array([0x20 < b < 0x7F for b in range(256)])
_WHITE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0D])


def _alphabet() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for: printable Latin-1
    characters are themselves, all others follow from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """The tokens of a byte-level BPE model as a tokenizer file (JSON) lists them."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        split = described["pre_tokenizer"] or {}
        if described["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or described["normalizer"]:
            raise ValueError("the file does not describe a plain byte-level BPE tokenizer")
        byte = _alphabet()
        self.ranks = {bytes(map(byte.__getitem__, token)): i for token, i in described["model"]["vocab"].items() if all(c in byte for c in token)}
        self.special = {token["content"]: token["id"] for token in described["added_tokens"]}
        for content in self.special:
            self.ranks.pop(content.encode(), None)
            if any(c.isspace() for c in content):
                raise ValueError(f"a special token holds white space: {content!r}")
        known = {i: token for token, i in self.ranks.items()} | {i: token.encode() for token, i in self.special.items()}
        self.content = [known.get(i, b"") for i in range(max(known) + 1)]


def cut_places(data: np.ndarray) -> np.ndarray:
    """Places in UTF-8 ``data`` where a chunk ends, by a hash of the 16 bytes before each."""
    rolling = _BYTE_VALUE[data]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint32(width))
    bits = np.uint32(CHUNK_BYTES - 1) << np.uint32(16)
    places = np.flatnonzero(rolling[:-1] & bits == 0) + 1
    places = places[data[places] & 0xC0 != 0x80]
    # Equal bytes in a row may all be places: one close behind another is none.
    return places[np.diff(places, prepend=-LEAST_BYTES) >= LEAST_BYTES]


class Encoder:
    def __init__(self, vocabulary: Vocabulary):
        import tiktoken

        self.model = tiktoken.Encoding("texts", pat_str=WORD, mergeable_ranks=vocabulary.ranks, special_tokens=vocabulary.special)
        self.sizes = np.array([len(c) for c in vocabulary.content])
        self.chunk = lru_cache(maxsize=REMEMBERED)(self._chunk)

    def tokens(self, text: bytes) -> np.ndarray:
        return self.model.encode_to_numpy(text.decode(), allowed_special="all").astype("<u4")

    def _chunk(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of a chunk and the place where each begins."""
        tokens = self.tokens(text)
        return tokens, np.concatenate([[0], np.cumsum(self.sizes[tokens])]).astype(np.int32)

    def texts(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """Tokens of every text; text i is ``data[offsets[i]:offsets[i + 1]]``."""
        if not len(data):
            return [np.zeros(0, "<u4")] * (len(offsets) - 1)
        cuts = np.union1d(cut_places(data), offsets)
        breaks = np.flatnonzero(_WHITE[data[1:]] & _GRAPHIC[data[:-1]]) + 1
        # A text may begin and end anywhere.
        breaks = np.union1d(breaks, offsets)
        after = breaks[np.minimum(np.searchsorted(breaks, cuts), len(breaks) - 1)].tolist()
        before = breaks[np.searchsorted(breaks, cuts, side="right") - 1].tolist()
        first = np.searchsorted(cuts, offsets).tolist()
        cuts, whole = cuts.tolist(), data.tobytes()
        out = []
        for a, b in zip(first[:-1], first[1:], strict=True):
            # All before ``done`` has its final tokens.
            done, found = cuts[a], []
            for i in range(a, b):
                start, stop = after[i], before[i + 1]
                if start >= stop:
                    continue
                if done < start:
                    found.append(self.tokens(whole[done:start]))
                tokens, places = self.chunk(whole[cuts[i] : cuts[i + 1]])
                left, right = places.searchsorted((start - cuts[i], stop - cuts[i]))
                found.append(tokens[left:right])
                done = stop
            if done < cuts[b]:
                found.append(self.tokens(whole[done : cuts[b]]))
            out.append(np.concatenate(found) if found else np.zeros(0, "<u4"))
        return out


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for all tasks of a worker."""
    return Encoder(vocabulary)


def _parts(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Whole texts of about ``BATCH_BYTES`` together: their rows, bytes and offsets."""
    data, offsets = text_buffers(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield slice(first, last), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def encode_documents(docs: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with its tokens: (*keep, tokens, n_tokens).

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, as training reads
    them. ``tokenizer_file`` describes a byte-level BPE tokenizer and is read on the driver
    only. The strings of special tokens become these tokens. Null and empty texts have no
    tokens. Rows with equal ids are encoded one by one; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for rows, data, offsets in _parts(batch["__text"]):
                tokens = encoder.texts(data, offsets)
                columns = [*(batch[c][rows] for c in keep), pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array(map(len, tokens), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [*keep, "tokens", "n_tokens"])

    schema = docs.select(*keep, F.lit(b"").alias("tokens"), F.lit(0).cast("long").alias("n_tokens")).schema
    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, tokenizer_file: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the ``text`` of every row of ``tokens``, special tokens
    included. Bytes that are no UTF-8 become replacement characters; null is an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content = shared.value.content.__getitem__
        for batch in batches:
            rows = (np.frombuffer(t or b"", "<u4").tolist() for t in batch["__tokens"].to_pylist())
            texts = [b"".join(map(content, row)).decode("utf-8", "replace") for row in rows]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(texts, pa.string())], [*keep, "text"])

    schema = encoded.select(*keep, F.lit("").alias("text")).schema
    return encoded.select(*keep, F.col("tokens").alias("__tokens")).mapInArrow(run, schema)
