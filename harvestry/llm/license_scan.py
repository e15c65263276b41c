"""Scan texts for licences by diagonal voting.

Every template is a short word sequence. All rolling word pairs of all texts are hashed
and joined to the template positions that have the same pair. A copy of a template then
shows as many hits with one offset between text and template, a diagonal. Hits are counted
per diagonal; neighbouring diagonals, which inserted or missing words produce, are merged;
and a merged span counts if it has enough of its template's words, and unchanged those that
tell the licence from its relatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from harvestry.llm.native_words import let, words

#: Phrases that must stand word by word, with the label each gives.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: Notices that may differ in a few words, with the label each gives and the parts that must
#: stand word by word, because another licence differs from this one just there.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0", ("apache license", "2 0")),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0", ("gnu general public license", "version 3")),
    ("this work is licensed under the gnu general public license version 2", "gpl-2.0", ("gnu general public license", "version 2")),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", ("this software",)),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd", ("source and binary forms",)),
    ("permission to use copy modify and or distribute this software for any purpose", "isc", ("software for any",)),
    ("this source code form is subject to the terms of the mozilla public license", "mpl", ("mozilla public license",)),
    ("redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer", "bsd", ("redistributions of source code",)),
    ("neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products", "bsd-3-clause", ("contributors may be used to endorse",)),
    ("this is free and unencumbered software released into the public domain", "unlicense", ("free and unencumbered software",)),
    ("made available under the terms of the eclipse public license", "epl", ("eclipse public license",)),
    ("has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide", "cc0-1.0", ("dedicated the work to the public domain",)),
    # First lines of full texts.
    ("apache license version 2 0 january 2004", "apache-2.0", ("apache license version 2 0",)),
    ("mozilla public license version 2 0 1 definitions", "mpl", ("mozilla public license version 2 0 1 definitions",)),
    ("gnu general public license version 3 29 june 2007", "gpl-3.0", ("gnu general public license version 3 29 june",)),
    ("gnu general public license version 2 june 1991", "gpl-2.0", ("gnu general public license version 2 june",)),
    ("gnu lesser general public license version 3 29 june 2007", "lgpl-3.0", ("gnu lesser general public license version 3 29 june",)),
    ("gnu lesser general public license version 2 1 february 1999", "lgpl-2.1", ("gnu lesser general public license version 2 1 february",)),
    ("gnu affero general public license version 3 19 november 2007", "agpl-3.0", ("gnu affero general public license version 3 19 november",)),
)
#: Licences of the GNU family and their versions, whose notices differ in these words alone.
GNU = (("gpl", "gnu general", ("2", "3")), ("lgpl", "gnu lesser general", ("2.1", "3")), ("agpl", "gnu affero general", ("3",)))
for _name, _kind, _versions in GNU:
    for _version in _versions:
        _label = f"{_name}-{_version if '.' in _version else _version + '.0'}"
        _number = _version.replace(".", " ")
        _license = f"{_kind} public license"
        NOTICES += (
            (
                f"redistribute it and or modify it under the terms of the {_license} as published by the free software foundation either version {_number} of the license",
                _label, (_license, f"version {_number} of the license"),
            ),
            (
                f"under the terms of the {_license} version {_number} as published by the free software foundation",
                _label, (f"{_license} version {_number} as published",),
            ),
        )
#: Identifiers in one-line SPDX tags, with the label each gives.
SPDX = {
    "Apache-2.0": "apache-2.0", "MIT": "mit", "ISC": "isc", "MPL-2.0": "mpl", "EPL-2.0": "epl", "Unlicense": "unlicense", "CC0-1.0": "cc0-1.0",
    "BSD-2-Clause": "bsd", "BSD-3-Clause": "bsd-3-clause", "GPL-2.0": "gpl-2.0", "GPL-3.0": "gpl-3.0", "LGPL-2.1": "lgpl-2.1",
    "LGPL-3.0": "lgpl-3.0", "AGPL-3.0": "agpl-3.0", "CC-BY-4.0": "cc-by-4.0", "CC-BY-SA-4.0": "cc-by-sa-4.0", "CC-BY-NC-4.0": "cc-by-nc-4.0",
}
for _id, _label in SPDX.items():
    _tag = "spdx license identifier " + _id.lower().replace("-", " ").replace(".", " ")
    NOTICES += ((_tag, _label, (_tag,)),)
_LONG = {"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}
for _terms in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
    _label = "-".join(("cc-by", *_terms, "4.0"))
    _short = " ".join(("by", *_terms, "4 0"))
    _full = " ".join(("attribution", *(_LONG[t] for t in _terms), "4 0"))
    NOTICES += (
        (f"licensed under cc {_short}", _label, (_short,)),
        (f"licensed under a creative commons {_full} international license", _label, (_full,)),
    )
#: Diagonals at most this far apart belong to one copy.
NEIGHBOURS = 3
#: Share of a notice's words that a copy must have.
COVERAGE = 0.75


def _pairs_of(text: str, parts: tuple[str, ...]) -> int:
    """The word pairs of ``text`` that lie in one of its ``parts``, as bits by position."""
    words, found = text.split(), 0
    for part in map(str.split, parts):
        at = next(i for i in range(len(words)) if words[i : i + len(part)] == part)
        found |= (1 << len(part) - 1) - 1 << at
    return found


def _templates(spark: SparkSession) -> DataFrame:
    """(hash, template, label, exact, pairs, firm, at): each word pair of each template; the
    row without a template lets every text's word count through the join."""
    texts = [(text, label, True, _pairs_of(text, (text,))) for text, label in PHRASES]
    texts += [(text, label, False, _pairs_of(text, parts)) for text, label, parts in NOTICES]
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "template int, text string, label string, exact boolean, firm long")
    split = table.withColumn("words", F.split("text", " ")).withColumn("pairs", F.size("words") - 1)
    at = split.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("pairs") - 1)))
    pair = F.xxhash64(F.col("words")[F.col("at")], F.col("words")[F.col("at") + 1])
    hits = at.select(pair.alias("hash"), "template", "label", "exact", "pairs", "firm", "at")
    count = spark.range(1).select(
        F.lit(None).cast("long").alias("hash"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in hits.dtypes[1:]),
    )
    return hits.unionByName(count)


def license_spans(docs: DataFrame) -> DataFrame:
    """Spans per document: (doc_id, n_words, spans), a span being (first, last, template,
    label, exact, coverage) with word positions from 0. A phrase's span must have all its
    words in sequence; a notice's span must have ``COVERAGE`` of its words and all firm parts.

    Null, empty and wordless texts have no words and no spans. Every document gets a row;
    ``doc_id`` must be unique, other columns are ignored.
    """

    def rolling(w: Column) -> Column:
        starts = F.when(F.size(w) > 1, F.sequence(F.lit(0), F.size(w) - 2)).otherwise(F.array().cast("array<int>"))
        pairs = F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)))
        # The null at the end of a text's hashes carries its word count.
        return F.struct(F.size(w).alias("n"), F.concat(pairs, F.array(F.lit(None).cast("long"))).alias("hashes"))

    split = docs.select("doc_id", let(words("text"), rolling).alias("w"))
    rolled = split.select("doc_id", F.col("w.n").alias("n"), F.posexplode("w.hashes"))
    templates = F.broadcast(_templates(docs.sparkSession))
    hits = rolled.join(templates, F.col("col").eqNullSafe(F.col("hash"))).withColumn("diagonal", F.col("pos") - F.col("at"))

    lines = hits.groupBy("doc_id", "template", "label", "exact", "pairs", "firm", "diagonal").agg(
        F.bit_or(F.expr("shiftleft(1L, at)")).alias("seen"), F.min("pos").alias("first"), (F.max("pos") + 1).alias("last"), F.max("n").alias("n"),
    )
    # Phrases never merge: each of their diagonals is a run of its own.
    by = W.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by) > NEIGHBOURS)
    runs = lines.withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by))
    spans = runs.groupBy("doc_id", "template", "label", "exact", "pairs", "firm", "run").agg(
        F.bit_or("seen").alias("seen"), F.min("first").alias("first"), F.max("last").alias("last"), F.max("n").alias("n"),
    )
    # A pair shows two of the template's words in their places.
    coverage = F.bit_count(F.col("seen").bitwiseOR(F.shiftleft("seen", 1))) / (F.col("pairs") + 1)
    tight = F.col("last") - F.col("first") <= F.col("pairs") + 2 * NEIGHBOURS
    firm = F.col("seen").bitwiseAND(F.col("firm")) == F.col("firm")
    valid = firm & (F.col("exact") | (coverage >= COVERAGE) & tight)
    span = F.struct("first", "last", "template", "label", "exact", coverage.alias("coverage"))
    return spans.groupBy("doc_id").agg(
        F.max("n").cast("long").alias("n_words"),
        F.sort_array(F.collect_list(F.when(valid, span))).alias("spans"),
    )


def license_labels(docs: DataFrame) -> DataFrame:
    """One row per document: its words, phrase places and labels, and a score.

    ``n_base`` counts all places of the phrases, ``first_word`` and ``last_word`` are their
    smallest and largest start (null without any), ``base_labels`` the phrases' labels and
    ``labels`` those of the notices too, ``score`` the best coverage of a template.
    """

    def joined(spans) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    base = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(base, lambda s: s["first"].cast("long"))
    return license_spans(docs).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
        "spans",
    )
