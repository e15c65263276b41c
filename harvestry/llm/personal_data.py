"""Find personal data, and the words that would give it away, in whole texts.

Addresses, card and phone numbers are found by their form. Blanking them is not enough if
a word of the same text, such as a rare name, tells the reader whose they were. How much a
word reveals is measured on the corpus: the pointwise mutual information of word and entity,
relative to the entity's own information content, is 1 if the word occurs only with that
entity and near 0 if it says nothing about it. Words above the lower threshold are
generalised to a placeholder that keeps their kind, words above the upper one are removed,
in every text that has them.

Most addresses and many names occur once or twice. Two words that meet once may do so by
chance, so the share of a word's texts that have the entity is not taken as counted, but as
the lower end of its confidence interval. It nears the counted share as texts add up. A word
most of whose texts lack the entity doesn't reveal it: in a larger corpus the entity counts
for more information, and such a word would else pass the threshold at some size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.tables import maybe_broadcast, written
from harvestry.llm.words import NON_WORD, hashed_words, mix, shingles

# A run of characters that may begin an address, with the rest in a group if it is one. Runs
# without it are passed over whole, so that the time grows with the text's length only.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KINDS = ("email", "ip", "card", "phone")

#: Standard deviations down to the lower end of a one-sided confidence interval of 99%.
DEVIATIONS = 2.326
#: Shares of an entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.6, 0.8
#: Share of a word's texts that must have the entity, however large the corpus is.
LEAST_SHARE = 0.5
#: Telling words that may be broadcast, at nine bytes each.
MOST_TOLD = 4_000_000

Span = tuple[int, int, str]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        twice = int(c) * (1 + i % 2)
        total += twice - 9 * (twice > 9)
    return total % 10 == 0


def entity_spans(text: str) -> list[Span]:
    """(start, end, kind) of all addresses and numbers, by start and then kind."""
    found: list[tuple[int, int, int]] = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    if any(d in text for d in "0123456789"):
        for m in filter(lambda m: m[1], IP.finditer(text)):
            parts = (p.lstrip("0") for p in m.group().split("."))
            if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = _digits(m.group())
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def _located(column: pa.Array) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Every text with its words' hashes and their first and last places in characters."""
    for words in hashed_words(column, NON_WORD):
        letters = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])
        hashes, start, end = mix(words.hash).view(np.int64), letters[words.start], letters[words.end]
        cuts = np.searchsorted(words.text, np.arange(len(words.offsets)))
        for i, text in enumerate(column[words.rows]):
            own, before = slice(cuts[i], cuts[i + 1]), letters[words.offsets[i]]
            yield text.as_py() or "", hashes[own], start[own] - before, end[own] - before


def _outside(text: str, spans: list[Span], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which words share no character with an entity."""
    covered = np.zeros(len(text) + 1, dtype=np.int64)
    for a, b, _ in spans:
        covered[a + 1 : b + 1] = 1
    covered = np.cumsum(covered)
    return covered[end] == covered[start]


def _encounters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entities of every text that has any, and the hashes of all its other words."""
    for batch in batches:
        rows = []
        for doc_id, (text, hashes, start, end) in zip(batch["doc_id"].to_pylist(), _located(batch["text"]), strict=True):
            spans = entity_spans(text)
            if spans:
                values = {f"{k}:{_digits(text[a:b]) if k in ('card', 'phone') else text[a:b].lower()}" for a, b, k in spans}
                rows.append((doc_id, sorted(values), np.unique(hashes[_outside(text, spans, start, end)])))
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        types = (pa.int64(), pa.list_(pa.string()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "entities", "terms"])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a chunk each word occurs: (hash, texts)."""
    for batch in batches:
        for words in hashed_words(batch["text"], NON_WORD):
            _, element = shingles(words, 1)
            values, count = np.unique(element, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(count, pa.int64())], ["hash", "texts"])


def _text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, hash) of the distinct words of every text."""
    for batch in batches:
        for words in hashed_words(batch["text"], NON_WORD):
            text, element = shingles(words, 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"][words.rows].take(pa.array(text)), pa.array(element.view(np.int64))], ["doc_id", "hash"])


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each text: copies prove nothing about its words."""
    ids = docs.select("doc_id", F.xxhash64("text").alias("copy"))
    repeated = written(ids.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "repeated-texts")
    copies = written(ids.join(maybe_broadcast(repeated), "copy").filter("doc_id <> first").select("doc_id"), "text-copies")
    return docs.join(maybe_broadcast(copies), "doc_id", "left_anti")


def _share(together: Column, with_term: Column, with_entity: Column, total: Column) -> Column:
    """How much of an entity's information a word reveals, by the numbers of texts."""
    rate, z = together / with_term, DEVIATIONS
    spread = F.sqrt(rate * (1 - rate) / with_term + z**2 / (4 * with_term * with_term))
    low = (rate + z**2 / (2 * with_term) - z * spread) / (1 + z**2 / with_term)
    return F.when((rate >= LEAST_SHARE) & (with_entity < total), 1 + F.log(low) / F.log(total / with_entity)).otherwise(0.0)


def revealing_terms(docs: DataFrame) -> DataFrame:
    """(hash, share): words that reveal at least ``GENERALISE`` of an entity that some text
    has beside them, with the largest such share."""
    docs = without_copies(docs)
    met = written(docs.mapInArrow(_encounters, "doc_id long, entities array<string>, terms array<long>"), "encounters")
    beside = met.select("doc_id", F.explode("terms").alias("hash"))
    terms = written(beside.select("hash").distinct(), "terms")
    counts = docs.select("text").mapInArrow(_document_counts, "hash long, texts long")
    counts = written(counts.join(maybe_broadcast(terms), "hash").groupBy("hash").agg(F.sum("texts").alias("with_term")), "term-counts")
    total = F.lit(float(docs.count()))

    # Entities of the same texts reveal the same; one stands for all of them.
    entities = met.select("doc_id", F.explode("entities").alias("entity")).select("doc_id", F.xxhash64("entity").alias("entity"))
    known = entities.groupBy("entity").agg(F.count("*").alias("with_entity"), F.bit_xor(F.xxhash64("doc_id")).alias("texts"))
    known = written(known.groupBy("with_entity", "texts").agg(F.min("entity").alias("entity")).drop("texts"), "entities")
    entities = entities.join(maybe_broadcast(known), "entity")
    pairs = beside.join(maybe_broadcast(counts), "hash").join(entities, "doc_id")
    # Most words are too common to reveal an entity even if they were in all its texts.
    most = _share(F.least("with_entity", "with_term"), F.col("with_term"), F.col("with_entity"), total)
    pairs = pairs.filter(most >= GENERALISE).groupBy("entity", "hash", "with_entity", "with_term").agg(F.count("*").alias("together"))
    share = _share(F.col("together"), F.col("with_term"), F.col("with_entity"), total)
    return pairs.select("hash", share.alias("share")).filter(F.col("share") >= GENERALISE).groupBy("hash").agg(F.max("share").alias("share"))


def _placeholder(word: str) -> str:
    return "[NUMBER]" if word[0].isdigit() else "[NAME]" if word[0].isupper() else "[WORD]"


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _applied(keep: list[str], everywhere: Broadcast | None):
    """Blank entities and telling words: those of ``everywhere``, hashes in order and whether
    each is removed, or else those that a row brings along."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            own = repeat(None) if everywhere else batch["__told"]
            for (text, hashes, start, end), told in zip(_located(batch["__text"]), own, strict=everywhere is None):
                base = entity_spans(text)
                spans = list(base)
                if everywhere:
                    terms, removed = everywhere.value
                elif told.is_valid:
                    terms, removed = (told.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                else:
                    terms = ()
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                    hit = np.flatnonzero((terms[at] == hashes) & _outside(text, base, start, end))
                    kinds = np.where(removed[at[hit]], "removed", "generalised")
                    spans += zip(start[hit].tolist(), end[hit].tolist(), kinds.tolist(), strict=True)
                order = (*KINDS, "generalised", "removed")
                spans.sort(key=lambda s: (s[0], order.index(s[2])))
                clean, at = [], 0
                for start, end, kind in spans:
                    if start >= at:
                        mark = {"removed": "", "generalised": _placeholder(text[start:end])}.get(kind, f"[{kind.upper()}]")
                        clean += [text[at:start], mark]
                    at = max(at, end)
                listed = _listed(base)
                counts = [sum(kind == k for _, _, kind in base) for k in KINDS]
                rows.append((*counts, hashlib.sha256(listed.encode()).hexdigest(), _listed(spans), "".join(clean) + text[at:] if spans else text))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = [pa.int64()] * 4 + [pa.string()] * 3
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *arrays], [*keep, *NAMES])

    return run


NAMES = ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "clean_text")


def sanitise(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with what was found and the text without it.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count entities found by form;
    ``base_sha256`` is the SHA-256 of their spans; ``spans`` lists all spans, revealing words
    included, as kind:start:end in code points; ``clean_text`` has placeholders in their
    place. Null and empty texts have no spans and an empty clean text. ``doc_id`` must be
    unique; columns that are not in ``keep`` are left out.
    """
    lean = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    telling = written(revealing_terms(lean).select("hash", (F.col("share") >= REMOVE).alias("removed")), "telling-terms")
    own = [f"__{i}" for i in range(len(keep))]
    rows = docs.select(*(F.col(c).alias(name) for c, name in zip(keep, own, strict=True)), F.col("doc_id").alias("__id"), F.col("text").alias("__text"))
    everywhere = None
    if telling.count() <= MOST_TOLD:
        terms = telling.orderBy("hash").toArrow()
        everywhere = docs.sparkSession.sparkContext.broadcast((terms["hash"].to_numpy(), terms["removed"].to_numpy()))
    else:
        # What a text is told is bounded by its own words.
        found = lean.mapInArrow(_text_words, "doc_id long, hash long").join(telling, "hash")
        told = found.groupBy(F.col("doc_id").alias("__id")).agg(F.sort_array(F.collect_list(F.struct("hash", "removed"))).alias("__told"))
        rows = rows.join(told, "__id", "left")
    kinds = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, clean_text string"
    head = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in own)
    out = rows.drop("__id").mapInArrow(_applied(own, everywhere), f"{head}, {kinds}")
    return out.select(*(F.col(a).alias(b) for a, b in zip(own, keep, strict=True)), *NAMES)
