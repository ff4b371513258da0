"""Remove passages that occur earlier in the corpus, byte by byte.

Every run of ``length`` bytes that also starts earlier (in a smaller document id, or earlier in
the same document) is a repeat, and each byte that a repeat covers goes.

Equal runs hold the same smallest gram digest, at the same place.  So each document is cut
into stretches of runs with one smallest digest, and only stretches of equal digest can share
a run.  Stretches that are equal as a whole need no further look: all but the first are
repeats.  The others, found where a copy begins, ends or was edited, are sorted by suffix.  On
their Burrows-Wheeler transform common prefixes are derived by increasing length, each step
extending the known boundaries backward by one byte, and the search stops at ``length``:
suffixes without a boundary between them share that many bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgraph.llm.columns import shared_ids
from postgraph.llm.text_arrays import RangeDigests, slices, text_bytes
from postgraph.session import materialize

#: Bytes of the grams whose smallest digest places a run.
GRAM = 24
#: Runs in one stretch; longer ones, in text with a short period, are cut.
STRETCH = 128
#: Stretches of one digest that are sorted together; larger groups are cut again by longer grams.
GROUP = 2048
#: Text that is sorted at once.
CHUNK_BYTES = 1 << 20
#: A byte that UTF-8 never uses.
SEPARATOR = b"\xff"


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def holding_twice(grams: np.ndarray, smallest: np.ndarray, width: int) -> np.ndarray:
    """Whether each run of ``width`` grams holds its smallest digest more than once.

    A gram is the smallest of some run if it equals the largest minimum among the runs that hold
    it.  Such grams are sparse, and two equal ones in one run are neighbours among them.
    """
    none = np.full(width - 1, np.iinfo(np.uint64).max, np.uint64)
    chosen = np.flatnonzero(~sliding_minimum(np.concatenate([none, ~smallest, none]), width) == grams)
    a, b = chosen[:-1], chosen[1:]
    pair = (grams[a] == grams[b]) & (b - a < width)
    change = np.zeros(len(smallest) + 1, np.int32)
    np.add.at(change, np.maximum(b[pair] - width + 1, 0), 1)
    np.add.at(change, np.minimum(a[pair], len(smallest) - 1) + 1, -1)
    return np.cumsum(change[:-1]) > 0


def stretches(texts: list[bytes], length: int, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Stretches of runs whose grams of ``gram`` bytes have one smallest digest.

    Arrays of text number, first run, number of runs, smallest digest, digest of all bytes, and
    whether the smallest gram stands there twice, so that runs can repeat inside the stretch.
    """
    data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    offsets = np.cumsum([0, *(sizes[:-1] + 1)])
    long = np.flatnonzero(sizes >= length)
    if not len(long):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    digests = RangeDigests(data)
    places = np.arange(len(data) - gram + 1)
    grams, width = digests(places, places + gram), length - gram + 1
    smallest = sliding_minimum(grams, width)
    twice = holding_twice(grams, smallest, width)
    runs = sizes[long] - length + 1
    first = np.cumsum([0, *runs[:-1]])
    owner = np.repeat(long, runs)
    at = np.arange(runs.sum()) - np.repeat(first, runs)  # start inside its text
    key = smallest[offsets[owner] + at]
    new = np.ones(len(at), bool)
    new[1:] = (key[1:] != key[:-1]) | (at[1:] == 0)
    begins = np.flatnonzero(new)
    total = np.diff(begins, append=len(at))
    inside = np.arange(len(at)) - np.repeat(begins, total)
    periodic = np.repeat((total > width) | np.logical_or.reduceat(twice[offsets[owner] + at], begins), total)
    begins = np.flatnonzero(inside % STRETCH == 0)
    counts = np.diff(begins, append=len(at))
    where = offsets[owner[begins]] + at[begins]
    return owner[begins], at[begins], counts, key[begins].view(np.int64), digests(where, where + counts + length - 1).view(np.int64), periodic[begins]


def _cut_again(length: int):
    """Contexts cut by grams nearly as long as a run, with a digest of every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("context"))
            for a, b in slices(texts):
                part = texts[a:b]
                owner, at, n, key, whole, periodic = stretches(part, length, length - length // 10)
                offsets = np.cumsum([0, *(len(t) + 1 for t in part[:-1])])
                ends = np.cumsum(n)
                starts = np.repeat(offsets[owner] + at - (ends - n), n) + np.arange(n.sum())
                runs = RangeDigests(np.frombuffer(b" ".join(part), np.uint8))(starts, starts + length).view(np.int64)
                rows = pa.array(owner + a)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(whole), batch.column("id").take(rows), pa.array((batch.column("at").to_numpy()[owner + a] + at).astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array(periodic, pa.bool_()), pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(runs))],
                    ["key", "whole", "id", "at", "n", "periodic", "runs"],
                )

    return run


def _crowded_repeats(contexts: DataFrame, length: int, kind: str) -> DataFrame:
    """``id, at, n`` of repeats among contexts whose group is too large to be sorted in one task.

    Such a group stems from a passage so common that its edges alone fill it.  Cut again by long grams, runs that reach
    beyond the passage part from each other, and each remaining group is settled by digests that combine before the shuffle.
    """
    schema = f"key bigint, whole bigint, id {kind}, at int, n int, periodic boolean, runs array<bigint>"
    parts = materialize(contexts.select("id", "at", "context").mapInArrow(_cut_again(length), schema), "passage-parts")
    place = F.struct("id", "at")
    mixed = (F.min("whole") != F.max("whole")) | F.bool_or("periodic")
    groups = parts.groupBy("key").agg(F.count(F.lit(1)).alias("m"), mixed.alias("mixed"), F.min(place).alias("first")).where("m > 1 or mixed")
    shared = parts.join(groups, "key")
    copies = shared.where(~F.col("mixed") & (place > F.col("first"))).select("id", "at", "n")
    single = shared.where("mixed").select("key", "id", "at", F.posexplode("runs").alias("k", "run")).select("key", "run", "id", (F.col("at") + F.col("k")).alias("at"))
    firsts = single.groupBy("key", "run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("m")).where("m > 1")
    return copies.unionByName(single.join(firsts, ["key", "run"]).where(place > F.col("first")).select("id", "at", F.lit(1).alias("n")))


def _cut(length: int):
    """Stretches of each document; those equal to an earlier one of the same slice are marked as repeats."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = pc.sort_indices(batch.column("id"))
            ids, texts = batch.column("id").take(order), text_bytes(batch.column("text").take(order))
            for a, b in slices(texts):
                owner, at, n, key, whole, periodic = stretches(texts[a:b], length)
                by = np.lexsort((at, owner, whole, key))
                again = np.zeros(len(at), bool)
                again[by[1:]] = (key[by[1:]] == key[by[:-1]]) & (whole[by[1:]] == whole[by[:-1]])
                yield pa.RecordBatch.from_arrays(
                    # A known repeat gets a key of its own, so that common ones don't gather.
                    [pa.array(np.where(again, whole + at * 7919 + owner, key)), pa.array(whole), ids.take(pa.array(owner + a)),
                     pa.array(at.astype(np.int32)), pa.array(n.astype(np.int16)), pa.array(again), pa.array(periodic, pa.bool_())],
                    ["key", "whole", "id", "at", "n", "again", "periodic"],
                )

    return run


def _run_starts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted ``values``, where its run of equal ones starts, and whether it has an equal neighbour."""
    new = np.ones(len(values) + 1, bool)
    new[1:-1] = values[1:] != values[:-1]
    return np.maximum.accumulate(np.where(new[:-1], np.arange(len(values)), 0)), ~(new[:-1] & new[1:])


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """The suffix array of ``codes`` (small integers; the last one unique and smallest), by prefix doubling.

    Codes are numbered without gaps first, so that as many as possible fit into the first key.  Later
    steps sort only suffixes that are still equal to another one.
    """
    used = np.zeros(int(codes.max()) + 1, bool)
    used[codes] = True
    n, size = len(codes), int(used.sum())
    width = int(62 / np.log2(size + 1))
    padded = np.concatenate([(np.cumsum(used) - 1)[codes], np.zeros(width, np.int64)])
    keys = np.zeros(n, np.int64)
    for k in range(width):
        keys = keys * size + padded[k : k + n]
    order = np.argsort(keys)
    starts, tied = _run_starts(keys[order])
    rank = np.empty(n, np.int64)
    rank[order] = starts
    rows = np.flatnonzero(tied)
    while len(rows):
        texts = order[rows]
        after = texts + width
        keys = rank[texts] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(keys)
        texts = order[rows] = texts[by]
        starts, tied = _run_starts(keys[by])
        rank[texts] = rows[starts]
        rows, width = rows[tied], width * 2
    return order


def prefix_classes(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and for each of its rows the class of suffixes that share ``length`` codes.

    A boundary between neighbouring rows has the length of their common prefix.  Two rows that
    begin with the same code have their boundary one step after the earliest one between the
    rows that they continue with.
    """
    order = suffix_order(codes)
    before = codes[order - 1]
    source = np.argsort(before, kind="stable")  # row j continues, after its first code, with row source[j]
    known = np.ones(len(codes), bool)
    known[1:] = before[source[1:]] != before[source[:-1]]
    open_rows = np.flatnonzero(~known)
    low, high = source[open_rows - 1], source[open_rows]
    # Most neighbours continue with neighbours; only the others need a count of the boundaries between.
    near = high == low + 1
    next_rows, next_to = open_rows[near], high[near]
    far_rows, low, high = open_rows[~near], low[~near], high[~near]
    for _ in range(1, length):
        boundaries = np.cumsum(known, dtype=np.int32)
        reached, far = known[next_to], boundaries[high] > boundaries[low]
        if not reached.any() and not far.any():
            break
        known[next_rows[reached]] = True
        known[far_rows[far]] = True
        next_rows, next_to = next_rows[~reached], next_to[~reached]
        far_rows, low, high = far_rows[~far], low[~far], high[~far]
    return order, np.cumsum(known) - 1


def repeated_starts(contexts: list[bytes], groups: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Context number and start of each run that also starts earlier in a context of its group."""
    data = np.frombuffer(SEPARATOR.join([*contexts, b""]), np.uint8)
    order, classes = prefix_classes(np.append(data.astype(np.uint16) + 1, np.uint16(0)), length)
    sizes = np.array([len(c) for c in contexts])
    offsets = np.cumsum([0, *(sizes[:-1] + 1)])
    context = np.searchsorted(offsets, order, side="right") - 1
    start = order - offsets[context]
    valid = start <= sizes[context] - length
    context, start, place, classes = context[valid], start[valid], order[valid], classes[valid]
    # Contexts of a group stand together, so the order by place is also one by group.
    by = np.argsort(classes * len(order) + place)
    context, start, classes = context[by], start[by], classes[by]
    group = groups[context]
    again = np.zeros(len(by), bool)
    again[1:] = (classes[1:] == classes[:-1]) & (group[1:] == group[:-1])
    return context[again], start[again]


def _compare(length: int):
    """Repeats among stretches that arrive sorted by ``key, id, at``."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        contexts = table.column("context").to_pylist()
        context, start = repeated_starts(contexts, table.column("key").to_numpy(), length)
        by = np.lexsort((start, context))
        context, start = context[by], start[by]
        new = np.ones(len(context), bool)
        new[1:] = (context[1:] != context[:-1]) | (start[1:] != start[:-1] + 1)
        begins = np.flatnonzero(new)
        rows = pa.array(context[begins])
        at = table.column("at").to_numpy()[context[begins]] + start[begins]
        return pa.RecordBatch.from_arrays(
            [table.column("id").combine_chunks().take(rows), pa.array(at.astype(np.int32)), pa.array(np.diff(begins, append=len(context)).astype(np.int32))],
            ["id", "at", "n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            while held.num_rows:
                ends = np.cumsum(pc.binary_length(held.column("context")).to_numpy())
                if ends[-1] < 2 * CHUNK_BYTES:
                    break
                keys = held.column("key").to_numpy()
                last = int(np.searchsorted(ends, CHUNK_BYTES))
                changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
                cut = changes[np.searchsorted(changes, last)] if len(changes) and changes[-1] >= last else None
                if cut is None:
                    break  # the group goes on in the next batch
                yield solve(held.slice(0, int(cut)).combine_chunks())
                held = held.slice(int(cut))
        if held is not None and held.num_rows:
            yield solve(held.combine_chunks())

    return run


def repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``id, at, n``: ``n`` neighbouring runs from byte ``at`` on that all start earlier somewhere else."""
    rows = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    shared = shared_ids(docs, doc_id, text)
    if shared is not None:
        # Equal rows are one document; it must not count as a copy of itself.
        once = rows.join(shared.where("same"), "id", "left_semi").dropDuplicates(["id"])
        rows = rows.join(shared, "id", "left_anti").unionByName(once)
    kind = dict(rows.dtypes)["id"]
    cut = rows.mapInArrow(_cut(length), f"key bigint, whole bigint, id {kind}, at int, n smallint, again boolean, periodic boolean")
    by_key = Window.partitionBy("key").orderBy("whole", "id", "at")
    everything = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = cut.select(
        "*", F.coalesce(F.lag("whole").over(by_key) == F.col("whole"), F.lit(False)).alias("copy"),
        (F.first("whole").over(everything) != F.last("whole").over(everything)).alias("mixed"),
    )
    placed = materialize(placed.where("again or copy or mixed or periodic").select("key", "id", "at", "n", (F.col("again") | F.col("copy")).alias("done")), "passage-stretches")
    done = placed.where("done").select("id", "at", F.col("n").cast("int").alias("n"))

    open_ones = placed.where("not done")
    crowded = open_ones.groupBy("key").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") > GROUP).select("key", F.lit(True).alias("crowded"))
    wanted = open_ones.join(crowded, "key", "left").groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("key", "at", "n", "crowded")).alias("parts"))
    body = F.col("text").cast("binary")
    contexts = (
        rows.join(wanted, F.col("id") == F.col("_id")).select("id", "text", F.inline("parts"))
        .select("key", "id", "at", "n", "crowded", F.substring(body, F.col("at") + 1, F.col("n") + (length - 1)).alias("context"))
    )
    contexts = materialize(contexts, "passage-contexts")
    compared = (
        contexts.where("crowded is null").select("key", "id", "at", "context").repartition("key")
        .sortWithinPartitions("key", "id", "at").mapInArrow(_compare(length), f"id {kind}, at int, n int")
    )
    return done.unionByName(compared).unionByName(_crowded_repeats(contexts.where("crowded"), length, kind))


def _strip(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            parts = batch.column("parts")
            for text, found in zip(text_bytes(batch.column("text")), (parts[i] for i in range(len(parts)))):
                cover = np.zeros(len(text) + 1, np.int32)
                if found.is_valid:
                    at, n = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(cover, at, 1)
                    np.add.at(cover, at + n + length - 1, -1)
                gone = np.cumsum(cover[:-1]) > 0
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return run


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` holds the bytes left of the UTF-8 text (a cut can fall inside a character) and
    ``n_spans`` counts the gaps.  Texts shorter than ``length``, null texts (taken as empty) and
    rows without an id stay whole.  Equal rows are one document and get the same answer.
    An id with different texts has no place in the order, so these texts stay whole.
    """
    found = repeats(docs, doc_id, text, length).groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("at", "n")).alias("parts"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    joined = rows.join(found, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "parts")
    return joined.mapInArrow(_strip(length), f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
