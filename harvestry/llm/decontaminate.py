"""Find benchmark items inside documents, however long the documents are.

Jaccard similarity is useless between a short item and a long document, so the search
asks for containment: the share of an item's word shingles that the document has.

1. Items are partitioned by size. Each keeps a MinHash sketch, the shingles with the
   smallest hashes, whose length and required number of hits follow from its partition.
   A random shingle of an item contained to 80% is in the document with a probability of
   0.8, so the hits follow a binomial law and a required number can be chosen that true
   matches miss about once in a thousand million cases.
2. The hashed shingles of all documents meet these sketches in one join. Documents with
   fewer shingles than a match needs are ruled out by size.
3. Candidates are verified by exact containment on the shingles themselves.

An item shorter than a shingle is one run of all its words. For each such length that
occurs, the documents' runs of that length are searched too.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.native_words import let, runs, words
from harvestry.llm.tables import maybe_broadcast, written

#: Upper ends of the item size partitions (in shingles) and their sketch lengths.
PARTITIONS = ((16, 16), (64, 24), (256, 32), (1024, 48), (None, 64))
MISSED = 1e-9


def required_hits(length: int, threshold: float) -> int:
    """Largest number of hits that a sketch of ``length`` shingles, each in the document
    with probability ``threshold``, misses with a probability of at most ``MISSED``."""
    below = 0.0
    for hits in range(length + 1):
        below += comb(length, hits) * threshold**hits * (1 - threshold) ** (length - hits)
        if below > MISSED:
            return max(hits, 1)
    return length


def _by_size(size: Column, values: list) -> Column:
    """The value of the size partition that ``size`` falls into."""
    chosen = F.lit(values[-1])
    for (top, _), value in reversed(list(zip(PARTITIONS[:-1], values[:-1], strict=True))):
        chosen = F.when(size <= top, F.lit(value)).otherwise(chosen)
    return chosen


def item_sketches(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """(item_id, item_text, n_item, hits, hash): the sampled shingles of every item's texts."""
    hashes = F.array_distinct(runs(words("text"), width, F.xxhash64))
    lengths = [length for _, length in PARTITIONS]
    sized = items.select("item_id", F.xxhash64("text").alias("item_text"), hashes.alias("hashes")).withColumn("n_item", F.size("hashes")).filter("n_item > 0")
    # Sorting the hashes themselves picks a random sample: they are scrambled already.
    return sized.select(
        "item_id",
        "item_text",
        "n_item",
        # Items shorter than their sketch are in it whole; then sampling says nothing new.
        F.when(F.col("n_item") <= _by_size(F.col("n_item"), lengths), F.lit(1))
        .otherwise(_by_size(F.col("n_item"), [required_hits(x, threshold) for x in lengths]))
        .alias("hits"),
        F.explode(F.slice(F.sort_array("hashes"), F.lit(1), _by_size(F.col("n_item"), lengths))).alias("hash"),
    )


def _short_lengths(items: DataFrame, width: int) -> list[int]:
    """The numbers of words below ``width`` that items have."""
    size = items.select(F.size(words("text")).alias("n")).filter(F.col("n").between(1, width - 1))
    return sorted(row.n for row in size.distinct().collect())


def contaminated(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row (doc_id, item_id, n_item, n_found, containment) for every document that has
    at least ``threshold`` of an item's distinct ``width``-word shingles.

    Words are compared without case and punctuation. An item with fewer than ``width``
    words is one shingle, found wherever a document has just these words in sequence. Null or
    wordless documents and items match nothing; repeated items each match. An item_id may have
    several texts: each is searched by itself, and the one that is best contained counts. ``doc_id`` is expected to be unique;
    other columns are ignored.
    """
    items = items.select("item_id", "text").distinct()
    sketches = written(item_sketches(items, width, threshold), "item-sketches")
    lean = docs.select("doc_id", "text")
    lengths = [width, *_short_lengths(items, width)]

    def shingled(make) -> Column:
        return let(words("text"), lambda w: F.concat(*(runs(w, length, make) for length in lengths)))

    hashed = lean.select("doc_id", shingled(F.xxhash64).alias("hashes"))
    # A document repeats few of its shingles, so its size filter uses an upper bound.
    every = hashed.select("doc_id", F.size("hashes").alias("n_doc"), F.explode("hashes").alias("hash"))
    met = every.join(maybe_broadcast(sketches), "hash").filter(F.col("n_doc") >= threshold * F.col("n_item"))
    hits = met.groupBy("doc_id", "item_id", "item_text").agg(F.max("hits").alias("needed"), F.countDistinct("hash").alias("hits"))
    pairs = written(hits.filter("hits >= needed").select("doc_id", "item_id", "item_text"), "contamination-candidates")

    def joined(run: Column) -> Column:
        return F.array_join(run, " ")

    wanted = items.select("item_id", F.xxhash64("text").alias("item_text"), F.array_distinct(runs(words("text"), width, joined)).alias("item_shingles"))
    texts = lean.join(maybe_broadcast(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    found = texts.select("doc_id", F.array_distinct(shingled(joined)).alias("doc_shingles")).join(pairs, "doc_id").join(wanted, ["item_id", "item_text"])
    n_found = F.size(F.array_intersect("item_shingles", "doc_shingles"))
    return (
        found.select("doc_id", "item_id", F.size("item_shingles").alias("n_item"), n_found.alias("n_found"))
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("n_item", "n_found"), F.col("n_found") / F.col("n_item")).alias("best"))
        .select("doc_id", "item_id", "best.*", (F.col("best.n_found") / F.col("best.n_item")).alias("containment"))
        .filter(F.col("containment") >= threshold)
    )


def without_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns stay."""
    found = written(contaminated(docs, items, width, threshold).select("doc_id").distinct(), "contaminated")
    return docs.join(maybe_broadcast(found), "doc_id", "left_anti").select(*docs.columns)
