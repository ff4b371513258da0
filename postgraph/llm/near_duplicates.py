"""Near-duplicate documents by one-permutation MinHash, with links confirmed on full sets.

Each text's word shingles are hashed once and dealt into bins; the smallest hash of each bin
is its signature, and empty bins borrow from full ones (optimal densification).  Texts that
agree in all bins of a band share a bucket.  Texts with equal shingle sets form one class, and
only one text of a class takes part, so copies never multiply.

Within a bucket every text is compared with one hub, the text with most bucket mates, which
gives a star of pairs instead of all pairs.  Links away from the hub remain to be found, between
texts that the stars left in different groups.  In a small bucket each such text is compared with
the other groups.  A crowded bucket comes from passages that many texts share or from a text with
many versions.  Its texts are first compared with a spread of members of the bucket's largest group,
as a version too far from the hub is often close to others.  What is still apart is joined by its
rarest shingles: two similar texts share one of them.

Many versions of one text that are just too different still meet in both steps, so each text carries
a small bitmap of its shingles.  Two bitmaps differ in no more bits than the sets differ in shingles,
which rules out nearly all such pairs inside the joins, and never a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.llm.text_arrays import mix, shingle_sets, slices, text_bytes
from postgraph.operators.components import component_labels
from postgraph.session import materialize

#: Bins of the signature and bins in each band: at a similarity of 0.8, a pair shares no
#: bucket with a probability below 1e-7.
BINS, BAND = 128, 4

#: Texts in a bucket from which on it counts as crowded.
CROWD = 32

#: Members of a large group that stand for it when texts outside look for a link to it.
DELEGATES = 64

#: 64-bit words in the bitmap of a shingle set.
BITMAP_WORDS = 16

_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(57))
_BORROW = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])
_SALTS = mix(np.arange(1, BINS // BAND + 1, dtype=np.uint64))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin; an empty bin borrows from the first full one in its own fixed order."""
    first = np.searchsorted(shingles, _EDGES)
    full = np.diff(first, append=len(shingles)) > 0
    values = shingles[np.minimum(first, len(shingles) - 1)]
    lender = _BORROW[np.arange(BINS), full[_BORROW].argmax(axis=1)]
    return np.where(full, values, values[lender])


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One bucket key for each band of the signature; none for an empty set."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    keys = _SALTS.copy()
    for column in signature(shingles).reshape(-1, BAND).T:
        keys = mix(keys * np.uint64(0x100000001B3) ^ column)
    return keys.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each remainder of the digests, set where an odd number of shingles has it."""
    size = 64 * BITMAP_WORDS
    odd = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for a, b in slices(texts):
                n, digests, bands = [], [], []
                for s in shingle_sets(texts[a:b], size):
                    n.append(len(s))
                    digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                    bands.append(band_keys(s))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    ["id", "n", "digest", "bands"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for a, b in slices(texts):
                sets = list(shingle_sets(texts[a:b], size))
                digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(a, b - a), pa.array(digests, pa.binary()),
                        *(pa.array(x, pa.list_(pa.int64())) for x in ([s.view(np.int64) for s in sets], [parity_bitmap(s) for s in sets])),
                    ],
                    ["id", "digest", "shingles", "bits"],
                )

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` whose texts ``a`` and ``b`` have full sets that are similar enough."""
    of = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(of("a"), "a").join(of("b"), "b").where(100 * common >= percent * union).select(*pairs.columns)


def _bits_apart(bits: str, other: str) -> Column:
    """The number of bits in which two bitmaps differ."""
    return reduce(add, [F.bit_count(F.get(bits, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))) for k in range(BITMAP_WORDS)])


def _with_delegates(crowded: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``a, b, a_group, b_group`` of texts in crowded buckets (``key, id, n, group``).

    Each text outside the largest group of one of its buckets meets the nearest delegate of that group.
    """
    sizes = crowded.groupBy("key", "group").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("key").agg(F.max(F.struct("size", "group")).alias("top")).where("top.size > 1").select("key", F.col("top.group").alias("b_group"))
    outside = crowded.join(largest, "key").where(F.col("group") != F.col("b_group")).select("id", "n", F.col("group").alias("a_group"), "b_group").distinct()
    seat = F.pmod(F.xxhash64("id"), F.lit(DELEGATES))
    delegates = crowded.groupBy("group", seat.alias("seat")).agg(F.min(F.struct("id", "n")).alias("b"))
    delegates = delegates.join(outside.select(F.col("b_group").alias("group")).distinct(), "group").select(F.col("group").alias("b_group"), "b.*")
    delegates = delegates.join(sets.select("id", "bits"), "id").select("b_group", *[F.col(c).alias(f"b_{c}") for c in ("id", "n", "bits")])
    apart = _bits_apart("bits", "b_bits")
    close = (100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("b_n"))
    met = outside.join(sets.select("id", "bits"), "id").join(delegates, "b_group").where(close)
    return met.groupBy(F.col("id").alias("a"), "a_group", "b_group").agg(F.min(F.struct(apart.alias("apart"), "b_id"))["b_id"].alias("b"))


def _by_rare_shingles(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``a, b`` among ``groups`` (``id, n, group``), from different groups.

    With shingles ordered from rare to frequent, two similar texts share one of their first
    ``n - percent * n + 1``.  Passages that many texts share come last and join nothing.
    """
    shingles = sets.join(groups, "id").select("id", "n", "group", F.explode("shingles").alias("s"))
    counts = shingles.groupBy("s").agg(F.count(F.lit(1)).alias("df"))
    ordered = shingles.join(counts, "s").groupBy("id", "n", "group").agg(F.array_sort(F.collect_list(F.struct("df", "s"))).alias("by_df"))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100 - 1e-9) + 1
    prefix = F.filter(F.slice("by_df", F.lit(1), first.cast("int")), lambda x: x["df"] > 1)["s"]
    rare = ordered.select("id", "n", "group", prefix.alias("prefix")).join(sets.select("id", "bits"), "id").select("*", F.posexplode("prefix").alias("at", "s"))
    other = rare.select("s", *[F.col(c).alias(f"b_{c}") for c in ("id", "n", "group", "prefix", "at", "bits")])
    alike = 100 * F.least("n", "b_n") >= percent * F.greatest("n", "b_n")
    close = (100 + percent) * _bits_apart("bits", "b_bits") <= (100 - percent) * (F.col("n") + F.col("b_n"))
    # A pair counts where its first shared shingle stands, not once for each that it shares.
    met = F.arrays_overlap(F.slice("prefix", F.lit(1), F.col("at")), F.slice("b_prefix", F.lit(1), F.col("b_at")))
    pairs = rare.join(other, "s").where((F.col("id") < F.col("b_id")) & (F.col("group") != F.col("b_group")) & alike & close & ~met)
    return pairs.select(F.col("id").alias("a"), F.col("b_id").alias("b"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Texts are linked when their shared shingles are at least ``percent`` of all their shingles.
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks that document.
    Texts without words, null texts and rows without an id are linked with nothing.  Rows that
    share an id and a text are equal rows and get the same answer.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    sketches = materialize(rows.mapInArrow(_sketch(shingle_words), f"id {dict(rows.dtypes)['id']}, n bigint, digest binary, bands array<bigint>"), "near-sketches")
    known = sketches.where("n > 0 and id is not null")
    classes = known.groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    members = classes.select("id", "n", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    buckets = materialize(members.join(shared, "key"), "near-buckets")
    mates = buckets.groupBy("id").agg(F.sum("m").alias("mates"))
    hubs = buckets.join(mates, "id").groupBy("key").agg(F.max(F.struct("mates", "id", "n")).alias("hub")).select("key", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n"))
    buckets = materialize(buckets.join(hubs, "key"), "near-stars")

    # Sets of texts with a bucket mate only.  The digest tells texts apart that share an id.
    chosen = classes.select("id", "digest").join(mates.select("id"), "id")
    texts = rows.join(mates.select("id"), "id")
    sets = texts.mapInArrow(_sets(shingle_words), f"id {dict(rows.dtypes)['id']}, digest binary, shingles array<bigint>, bits array<bigint>")
    sets = materialize(sets.join(chosen, ["id", "digest"], "left_semi").dropDuplicates(["id"]), "near-sets")

    alike = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    star = buckets.where((F.col("id") != F.col("hub")) & alike(F.col("n"), F.col("hub_n"))).select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    links = materialize(_confirmed(star, sets, percent), "near-links")

    label = component_labels(links, "a", "b")
    own = lambda name, out: label.select(F.col("v").alias(name), F.col("label").alias(out))
    grouped = buckets.join(own("id", "group"), "id", "left").join(own("hub", "hub_group"), "hub", "left").select(
        "key", "id", "n", "m", "hub", F.coalesce("group", "id").alias("group"), F.coalesce("hub_group", "hub").alias("hub_group")
    )
    grouped = materialize(grouped, "near-groups")
    small, apart = grouped.where(F.col("m") <= CROWD), F.col("group") != F.col("hub_group")
    apart = small.where(apart).select("key", F.col("id").alias("a"), F.col("n").alias("a_n"), F.col("group").alias("a_group"))
    rest = apart.join(small.where(F.col("id") != F.col("hub")), "key").where((F.col("group") != F.col("a_group")) & alike(F.col("n"), F.col("a_n")))
    rest = rest.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()
    crowded = grouped.where(F.col("m") > CROWD)
    found = materialize(_confirmed(_with_delegates(crowded, sets, percent), sets, percent), "near-delegates")
    links = links.unionByName(found.select("a", "b"))
    joined = component_labels(found, "a_group", "b_group").select(F.col("v").alias("group"), "label")
    crowded = crowded.select("id", "n", "group").distinct().join(joined, "group", "left").select("id", "n", F.coalesce("label", "group").alias("group"))
    crowded = materialize(crowded, "near-crowded")
    rest = rest.unionByName(_by_rare_shingles(sets, crowded, percent)).distinct()
    links = links.unionByName(_confirmed(rest, sets, percent))

    groups = component_labels(links, "a", "b")
    by_class = classes.select("digest", F.col("id").alias("v")).join(groups, "v", "left").select("digest", F.coalesce("label", "v").alias("component_id"))
    linked = known.join(by_class, "digest").select("id", "n", "component_id")
    alone = sketches.where("n = 0 or id is null").select("id", "n", F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
