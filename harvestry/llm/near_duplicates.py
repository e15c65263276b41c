"""Near-duplicate documents by word shingles, exact in what it links.

1. One pass over the texts makes a fast similarity sketch of every document's shingle
   set. Documents with equal sets are one class from here on, however many there are.
2. Bands of the sketches are hashed. Classes that share a band key with another are
   joined to the smallest class of that key, never to each other, and the connected
   groups of these edges hold every pair that the sketches propose.
3. Each group gets its members' full shingle sets and links those whose exact Jaccard
   similarity reaches the threshold. A member is compared with those that share one of
   its rarest shingles, and members that already hang together need no further comparison.
   Groups with many shingles are first taken apart by the same rule. What still is too
   large for one task is cut into blocks, and every two blocks meet in a task of their own.
4. The links' connected components are the duplicate groups.

A pair at the threshold is missed with a probability of ``(1 - s**rows)**bands``: about
5e-6 at a similarity of 0.8 with the default 40 bands of 6 coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.sketches import band_keys, sketch
from harvestry.llm.tables import components, maybe_broadcast, written
from harvestry.llm.words import hashed_words, mix, shingles

BANDS, ROWS = 40, 6
#: Shingles of one block: 8 bytes each in memory.
BLOCK_SHINGLES = 2_000_000
#: Counters that tell rare shingles from frequent ones; several shingles share each.
COUNTERS = 2**18


def _sketched(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                owner, element = shingles(words, width)
                n = len(words.offsets) - 1
                size = np.bincount(owner, minlength=n)
                keys = band_keys(sketch(owner, element, n, bands * rows), bands).view(np.int64)
                marks = []
                for salt in (1, 2):
                    total = np.zeros(len(element) + 1, dtype=np.uint64)
                    np.cumsum(mix(element + np.uint64(salt)), out=total[1:])
                    edge = np.concatenate([[0], np.cumsum(size)])
                    marks.append((total[edge[1:]] - total[edge[:-1]]).view(np.int64))
                flat = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * bands, keys.ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][words.rows], pa.array(size), pa.array(marks[0]), pa.array(marks[1]), flat],
                    ["doc_id", "n_shingles", "mark_1", "mark_2", "bands"],
                )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"]):
                owner, element = shingles(words, width)
                n = len(words.offsets) - 1
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]) * 8
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(element)]
                )
                columns = [batch["id"][words.rows], batch["component"][words.rows], data.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "shingles"])

    return run


def _telling(size: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's elements, in an order that all sets share, suffice to meet any
    set that is ``percent`` alike: that has at least this share of the set's elements, so
    it cannot miss all of these."""
    return size - -(-percent * size // 100) + 1


def link_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the position of a set that stands for its linked group: sets are
    linked if ``100 * |intersection| >= percent * |union|``, directly or through others.

    A set is compared with those that share one of its rarest elements, so passages that
    all sets have in common cost nothing."""
    n = len(sets)
    group = np.arange(n)
    size = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(size)])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), size)
    # Every set's elements, rarest first.
    element = element[np.lexsort((element, times[element], owner))]
    rare = np.arange(len(element)) - starts[owner] < _telling(size, percent)[owner]
    by_element = np.argsort(element[rare], kind="stable")
    holder = owner[rare][by_element]
    bounds = np.searchsorted(element[rare][by_element], np.arange(len(times) + 1))
    mark = np.zeros(len(times), dtype=np.int32)
    compared = np.zeros(n, dtype=bool)
    while True:
        # Whoever is outside the largest group must be compared with everyone once.
        hub = np.flatnonzero(group == np.bincount(group, minlength=n).argmax())[0]
        open_ = np.flatnonzero(~compared & (group != group[hub]))
        if not len(open_):
            return group
        for one in open_:
            if group[one] == group[hub]:
                continue
            compared[one] = True
            own = element[starts[one] : starts[one + 1]]
            met = [holder[bounds[e] : bounds[e + 1]] for e in own[: _telling(size[one], percent)]]
            others = np.unique(np.concatenate(met))
            others = others[group[others] != group[one]]
            if not len(others):
                continue
            mark[own] = 1
            first = np.concatenate([[0], np.cumsum(size[others])])
            at = np.arange(first[-1]) + np.repeat(starts[others] - first[:-1], size[others])
            common = np.add.reduceat(mark[element[at]], first[:-1])
            mark[own] = 0
            near = 100 * common >= percent * (size[one] + size[others] - common)
            joined = np.isin(group, np.append(group[others[near]], group[one]))
            group[joined] = group[joined].min()


def _links(percent: int):
    def linked(ids: list[int], sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(ids)
        own = np.array(ids)[order]
        own, first = np.unique(own, return_index=True)
        group = link_members([sets[i] for i in order[first]], percent)
        apart = group != np.arange(len(own))
        return own[apart], own[group[apart]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, sets, found = None, [], [], []

        def out() -> pa.RecordBatch:
            u, v = (np.concatenate([x[k] for x in found] or [np.zeros(0, np.int64)]) for k in (0, 1))
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("component", "low", "high")), strict=True)
            for key, one, members in zip(keys, batch["id"].to_pylist(), batch["shingles"], strict=True):
                if key != at and ids:
                    found.append(linked(ids, sets))
                    ids, sets = [], []
                at = key
                ids.append(one)
                sets.append(np.frombuffer(members.as_buffer(), dtype=np.uint64).copy())
            yield out()
        if ids:
            found.append(linked(ids, sets))
        yield out()

    return run


def _slot(element: np.ndarray) -> np.ndarray:
    return (element % np.uint64(COUNTERS)).astype(np.int64)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        element = np.frombuffer(b"".join(batch["shingles"].to_pylist()), dtype=np.uint64)
        total += np.bincount(_slot(element), minlength=COUNTERS)
    slot = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "times"])


def _rarest(times: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for one, component, members in zip(*(batch[c].to_pylist() for c in ("id", "component", "shingles")), strict=True):
                element = np.frombuffer(members, dtype=np.uint64)
                rare = element[np.lexsort((element, times[_slot(element)]))][: _telling(len(element), percent)]
                keys.append(mix(rare ^ np.uint64(component % 2**64)))
                ids.append(np.full(len(rare), one))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys).view(np.int64))], ["id", "key"])

    return run


def _connected(keys: DataFrame) -> DataFrame:
    """Groups (id, component) of ids that are connected by shared keys."""
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last")
    pairs = keys.join(hubs.select("key", "hub"), "key").filter("id <> hub").select("id", "hub").distinct()
    near = components(pairs, "id", "hub")
    return near.unionByName(near.select(F.col("component").alias("id"), "component").distinct())


def _member_sets(lean: DataFrame, near: DataFrame, width: int) -> DataFrame:
    members = lean.withColumnRenamed("doc_id", "id").join(maybe_broadcast(near.select("id", "component")), "id")
    return members.mapInArrow(_sets(width), "id long, component long, shingles binary")


def _blocks(near: DataFrame, size: int) -> DataFrame:
    """The groups too large for one task, and the number of blocks that each is cut into."""
    return near.groupBy("component").agg(F.ceil(F.sum("n_shingles") / F.lit(size)).alias("blocks")).filter("blocks > 1")


def _separated(lean: DataFrame, near: DataFrame, crowded: DataFrame, width: int, percent: int) -> DataFrame:
    """``near`` with its ``crowded`` groups taken apart: only sets that share one of their
    rarest shingles can be alike. Texts that merely follow one template come apart here."""
    crowded = maybe_broadcast(crowded.select("component"))
    inside = written(near.join(crowded, "component", "left_semi"), "crowded")
    sets = _member_sets(lean, inside, width)
    times = np.zeros(COUNTERS, dtype=np.int64)
    for slot, n in sets.mapInArrow(_frequencies, "slot long, times long").groupBy("slot").agg(F.sum("times")).collect():
        times[slot] = n
    keys = written(sets.mapInArrow(_rarest(times, percent), "id long, key long"), "rare-shingles")
    apart = _connected(keys).join(inside.select("id", "n_shingles"), "id")
    return near.join(crowded, "component", "left_anti").unionByName(apart)


def near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per document (doc_id, n_shingles, component_id, kept).

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` percent. ``component_id`` is the smallest doc_id
    reachable over links and ``kept`` marks the document that has it. Words are runs
    without ASCII white space, with A-Z in lower case. A text with fewer words than
    ``width`` has its whole sequence as its one shingle. Null, empty and blank texts have
    no shingles and are linked with nothing. ``doc_id`` must be unique and not null; other
    columns are ignored.
    """
    lean = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, mark_1 long, mark_2 long, bands array<long>"
    sketched = written(lean.mapInArrow(_sketched(width, bands, rows), schema), "sketches")
    same = ["n_shingles", "mark_1", "mark_2"]
    classes = sketched.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands"))
    classes = written(classes, "classes")

    near = _connected(classes.select("id", F.explode("bands").alias("key")))
    near = written(near.join(classes.select("id", "n_shingles"), "id"), "candidates")
    blocks = written(_blocks(near, block_shingles), "blocks")
    if not blocks.isEmpty():
        near = written(_separated(lean, near, blocks, width, percent), "candidates")
        blocks = written(_blocks(near, block_shingles), "blocks")
    sets = _member_sets(lean, near, width)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    paired = (
        sets.join(maybe_broadcast(blocks), "component", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
        .withColumn("own", own)
        .withColumn("other", other)
        .select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "shingles")
    )
    place = ["component", "low", "high"]
    links = paired.repartition(*place).sortWithinPartitions(*place).mapInArrow(_links(percent), "u long, v long")
    found = components(links)

    names = classes.join(found, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    result = sketched.drop("bands").join(names, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
