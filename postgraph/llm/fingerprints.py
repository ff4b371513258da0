"""Document fingerprints: 64-bit SimHash of word pairs, and a search within a few bits.

Every word with its successor is a term, and the term's hash votes on each bit, once for every
time the term occurs.  Texts that share most of their terms get fingerprints that differ in few
bits.

The search cuts a fingerprint into blocks.  Two fingerprints that differ in at most ``radius``
bits agree in all but ``radius`` blocks, so one table for each choice of agreeing blocks, keyed by
their bits, holds every match.  Only distinct fingerprints are looked up, so copies of a text
never meet one another.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.llm.columns import let, words_of

BITS = 64
#: Terms counted in one go: the eighth counter of 8 bits holds no more, as it ends with the sign.
CHUNK = 127
#: The lowest bit of each of the eight 8-bit counters in one 64-bit sum.
_EACH_BYTE = sum(1 << (8 * i) for i in range(8))
#: The first and the fifth of those counters, which become two counters of 32 bits.
_TWO_BYTES = 0xFF | 0xFF << 32


def _signed(value: int) -> Column:
    """An unsigned 64-bit number as a literal of Spark's signed type."""
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("bigint")


def terms(text: Column) -> Column:
    """A hash of each word with its successor, in lower case; the last word stands alone."""
    words = F.transform(words_of(F.lower(text)), lambda w: F.xxhash64(w))
    return let(words, lambda w: F.zip_with(w, F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))), lambda a, b: F.xxhash64(a, b)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text`` as a bigint; 0 for null texts and texts without words.

    Bit ``k`` is set where more than half of the terms have it.  Texts with equal words have equal
    fingerprints, however long they are and whatever else their row holds.
    """

    zero = F.lit(0).cast("bigint")

    def counters(chunk: Column) -> Column:
        return F.array(*[F.aggregate(chunk, zero, lambda total, h: total + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_EACH_BYTE))) for k in range(8)])

    def votes(hashes: Column) -> Column:
        """For ``k`` below 32, how many terms have bit ``k`` and, shifted by 32, bit ``k + 32``."""
        last = F.greatest(F.floor((F.size(hashes) - 1) / CHUNK).cast("int"), F.lit(0))
        chunks = F.transform(F.sequence(F.lit(0), last), lambda i: counters(F.slice(hashes, i * CHUNK + 1, F.lit(CHUNK))))
        widened = lambda k: lambda total, c: total + F.shiftrightunsigned(F.get(c, F.lit(k % 8)), 8 * (k // 8)).bitwiseAND(F.lit(_TWO_BYTES))
        return let(chunks, lambda c: F.array(*[F.aggregate(c, zero, widened(k)) for k in range(BITS // 2)]))

    def bits(hashes: Column) -> Column:
        def decide(counts: Column) -> Column:
            half = F.size(hashes) / 2
            low = [F.when(counts[k].bitwiseAND(F.lit((1 << 32) - 1)) > half, _signed(1 << k)).otherwise(zero) for k in range(BITS // 2)]
            high = [F.when(F.shiftrightunsigned(counts[k], 32) > half, _signed(1 << (k + 32))).otherwise(zero) for k in range(BITS // 2)]
            return reduce(Column.bitwiseOR, low + high)

        return let(votes(hashes), decide)

    return F.coalesce(let(terms(text), bits), zero)


def as_hex(value: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def bits_apart(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - bits_apart(a, b) / F.lit(float(BITS))


def _block_masks(blocks: int) -> list[int]:
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _tables(radius: int, blocks: int) -> list[tuple[int, list[int]]]:
    """For each choice of agreeing blocks, their mask and the masks of blocks that must differ.

    A pair that agrees in more blocks than needed counts only in the table of its first ones.
    """
    masks = _block_masks(blocks)
    chosen = list(combinations(range(blocks), blocks - radius))
    return [(reduce(or_, [masks[i] for i in c]), [masks[i] for i in range(c[-1]) if i not in c]) for c in chosen]


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """``fingerprint, near, distance``: all of ``table`` within ``radius`` bits of each of ``queries``.

    Both sides have a column ``fingerprint``; repeated values count once and nulls find nothing.  A
    fingerprint finds itself if the table holds it.  More ``blocks`` give more and smaller buckets.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("blocks must be more than radius and at most 64")
    tables = _tables(radius, blocks)

    def keyed(side: DataFrame, name: str) -> DataFrame:
        distinct = side.where(F.col("fingerprint").isNotNull()).select(F.col("fingerprint").alias(name)).distinct()
        keys = F.array(*[F.struct(F.lit(i).alias("table"), F.col(name).bitwiseAND(_signed(mask)).alias("key")) for i, (mask, _) in enumerate(tables)])
        return distinct.select(name, F.inline(keys))

    apart = F.col("fingerprint").bitwiseXOR(F.col("near"))
    differing = F.array(*[F.array(*[_signed(m) for m in masks]).cast("array<bigint>") for _, masks in tables])
    first = F.forall(F.get(differing, F.col("table")), lambda mask: apart.bitwiseAND(mask) != 0)
    pairs = keyed(queries, "fingerprint").join(keyed(table, "near"), ["table", "key"]).where((F.bit_count(apart) <= radius) & first)
    return pairs.select("fingerprint", "near", F.bit_count(apart).alias("distance"))


def count_near(rows: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """``fingerprint, n_near``: how many of ``rows`` lie within ``radius`` bits of each distinct fingerprint of ``queries``."""
    copies = rows.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    found = near_fingerprints(queries, copies, radius).join(copies.withColumnRenamed("fingerprint", "near"), "near")
    return found.groupBy("fingerprint").agg(F.sum("copies").alias("n_near"))
