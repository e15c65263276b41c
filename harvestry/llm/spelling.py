"""Group the spellings of a corpus: typing errors lead to the word that was meant.

Two words are near if one inserted, deleted or replaced letter separates them. Near words
are found without comparing all: the shorter word is cut into two chunks, and one letter's
difference leaves one of them whole. The longer word offers its parts at the places where
such a chunk can stand, which is where it was or one letter further. The same holds within
the other half, so a chunk is looked up together with the quarter beside it that is whole
too. Words that share both are then compared exactly.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.tables import written

#: Distinct words that a task counts before it passes them on.
MOST_COUNTED = 300_000


def _counts(least_length: int):
    # Letters A-Z and those of Latin-1, U+00C0 to U+00FF, as UTF-8 in lower-cased bytes.
    run = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf]){%d,}" % least_length)

    def batch_of(counted: Counter) -> pa.RecordBatch:
        words = pa.array(list(counted), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counted.values(), pa.int64())], ["word", "n"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter = Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.large_binary()):
                if text.is_valid:
                    # Of bytes, lower() changes A to Z only.
                    counted.update(run.findall(text.as_py().lower()))
                if len(counted) > MOST_COUNTED:
                    yield batch_of(counted)
                    counted.clear()
        yield batch_of(counted)

    return counts


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A to Z in lower case, that have at
    least ``least_length`` letters and occur ``least_count`` times or more."""
    counts = docs.select("text").mapInArrow(_counts(least_length), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _part(word: str, start: Column, end: Column | None = None) -> Column:
    """The letters from ``start`` to ``end``, counted from 0."""
    return F.substring(word, start + 1, F.length(word) if end is None else end - start)


def _chunks(word: str, grown: int) -> Column:
    """Keys of a word's whole parts. ``grown`` is 0 for the word itself; 1 gives the keys
    that a word has in common with it if it lacks one letter."""
    size = F.length(word) - grown
    half = (size / 2).cast("int")
    low, high = (half / 2).cast("int"), half + ((size - half) / 2).cast("int")
    keys = []
    # The front chunk with either quarter of the back, then the back chunk with those of the front.
    for changed, (start, end) in enumerate([(high, size), (half, high), (low, half), (F.lit(0), low)]):
        before, behind = _part(word, F.lit(0), start), _part(word, end + grown)
        keys.append(F.xxhash64(F.lit(changed), size, before, behind))
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two of the distinct ``words`` (word, n) that differ by
    exactly one letter, in both directions."""
    same = words.select("word", "n", F.explode(_chunks("word", 0)).alias("key"), F.lit(False).alias("longer"))
    longer = words.select("word", "n", F.explode(_chunks("word", 1)).alias("key"), F.lit(True).alias("longer"))
    others = same.unionByName(longer).select("key", "longer", F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = same.drop("longer").join(others, "key").filter(F.col("longer") | (F.col("word") < F.col("near")))
    met = met.filter(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n").distinct()
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return met.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), back)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of the words that have a form: its last form. Every round follows all
    chains twice as far."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further = written(further, "roots")
        roots = further.drop("moved")
        if further.filter("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """What every word of ``words`` (word, n) is probably a misspelling of: (word, form,
    root, n, n_near, form_n).

    ``form`` is the near word that occurs most often (of equal ones the first in code-point
    order), if it occurs at least ``factor`` times as often as the word, else null;
    ``form_n`` is its count. ``root`` follows forms to the last one and is the word itself
    without a form. ``n_near`` counts near words. Words must be distinct and not null, as
    ``word_counts`` returns them; no words give no rows.
    """
    words = written(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("often", -F.col("best.less") >= factor * F.col("n"))
    found = found.select(
        "word",
        F.when(F.col("often"), F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(F.col("often"), -F.col("best.less")).alias("form_n"),
    )
    found = written(found, "forms")
    roots = _roots(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
