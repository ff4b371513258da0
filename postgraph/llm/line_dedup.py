"""Line deduplication across documents by deletion neighbourhoods.

A line is removed if an earlier line is equal or differs by one word (replaced, inserted or
left out).  Lines that differ by one word share a variant: both without the replaced word, or
one without the word that the other lacks.  So every line emits its variants as hashed keys,
and a grouping by key finds the earliest line of each variant; no pairs are formed.  A variant
key is an exclusive-or of word digests with their positions, so all keys of a line take one
pass over its words.

Most lines have no such neighbour.  Two lines one word apart agree in their first or in their
second half, which a cheap grouping by half lines tests before any variant is made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.functions.columns import with_once
from postgraph.llm.columns import SPACE, SPACE_CHARS, let, renamed, restored, shared_ids
from postgraph.session import materialize

#: Elements whose running exclusive-or is built in one go.
BLOCK = 512


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, x: a.bitwiseXOR(x))


def _running_xor(values: Column) -> Column:
    """The exclusive-or of each element with all before it, block by block."""

    def run(part: Column) -> Column:
        return F.aggregate(
            part, F.array().cast("array<bigint>"),
            lambda a, x: F.concat(a, F.array(F.coalesce(F.get(a, F.size(a) - 1), F.lit(0).cast("bigint")).bitwiseXOR(x))),
        )

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")), lambda b: run(F.slice(values, b * BLOCK + 1, BLOCK)))

    def join(parts: Column) -> Column:
        ends = run(F.transform(parts, lambda p: F.get(p, F.size(p) - 1)))
        return let(ends, lambda e: F.flatten(F.transform(
            parts, lambda p, b: F.transform(p, lambda x: x.bitwiseXOR(F.coalesce(F.get(e, b - 1), F.lit(0).cast("bigint"))))
        )))

    return let(blocks, join)


def half_keys(words: Column) -> Column:
    """Digests of the half lines that a line one word away must share at least one of."""
    n = F.size(words)
    keys = []
    for short in (n, n - 1):  # the length of the shorter of the two lines
        half = F.floor(short / 2).cast("int")
        keys += [F.xxhash64(F.slice(words, 1, half), short, F.lit(0)), F.xxhash64(F.slice(words, n - (short - half) + 1, short - half), short, F.lit(1))]
    return F.array_distinct(F.array(*keys))


def variant_keys(words: Column) -> Column:
    """All variants within one word of a line: ``v`` digest, ``gap`` position, ``n`` words, ``whole``.

    Lines that share a variant with a gap differ in the word there.  Without a gap, the
    variant is a line itself (``whole``) or a line that lacks one word.
    """
    n = F.size(words)
    here = F.transform(words, lambda w, i: F.xxhash64(w, i))

    def build(a: Column) -> Column:
        everything = _xor(a)
        replaced = let(everything, lambda h: F.transform(a, lambda x, i: F.struct(h.bitwiseXOR(x).alias("v"), i.alias("gap"), n.alias("n"), F.lit(False).alias("whole"))))
        itself = F.array(F.struct(everything.alias("v"), F.lit(-1).alias("gap"), n.alias("n"), F.lit(True).alias("whole")))
        # Without word p the later words move up by one place.  Going from p - 1 to p puts
        # word p - 1 back at its place and takes word p out of the moved ones.
        moved = lambda i: F.xxhash64(F.get(words, i), i - 1)
        first = _xor(F.transform(F.slice(words, 2, n), lambda w, i: F.xxhash64(w, i)))
        change = F.transform(words, lambda w, i: F.when(i == 0, first).otherwise(F.get(a, i - 1).bitwiseXOR(moved(i))))
        lacking = F.transform(let(change, _running_xor), lambda v: F.struct(v.alias("v"), F.lit(-1).alias("gap"), (n - 1).alias("n"), F.lit(False).alias("whole")))
        return F.concat(replaced, itself, lacking)

    return let(here, build)


def within_one_word(a: Column, b: Column) -> Column:
    """Whether two word arrays are at most one word edit apart."""

    def agreeing(x: Column, y: Column) -> Column:
        same = F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False)))
        first = F.array_position(same, F.lit(False))
        return F.when(first == 0, F.size(same).cast("bigint")).otherwise(first - 1)

    longest = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (agreeing(a, b) + agreeing(F.reverse(a), F.reverse(b)) >= longest - 1)


def _documents(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with ``doc`` and ``text`` among renamed columns.  Where one id stands for different texts, ``doc`` tells them apart."""
    rows, shared = renamed(docs, id=doc_id, text=text), shared_ids(docs, doc_id, text)
    if shared is None:
        return rows.withColumn("doc", F.col("id"))
    version = F.when(~F.col("same"), F.xxhash64("text"))
    doc = F.when(F.col("id").isNotNull(), F.struct("id", F.coalesce(version, F.lit(0)).alias("version")))
    return rows.join(shared, "id", "left").withColumn("doc", doc).drop("same")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc, pos, line`` of every line, without surrounding white space."""
    rows = docs.where("doc is not null").select("doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    return rows.select(F.struct("doc", "pos").alias("at"), F.btrim("line", F.lit(SPACE_CHARS)).alias("line"))


def repeated_lines(docs: DataFrame, min_words: int = 1, min_near_words: int = 10) -> DataFrame:
    """``doc, pos`` of every line of ``docs`` (``doc, text``) that repeats an earlier one, exactly or up to one word.

    The order is that of ``doc`` and then of the lines.  Blank lines and lines under
    ``min_words`` words are never repeats, and lines under ``min_near_words`` only exact ones.
    """
    lines = with_once(_lines(docs).where("line != ''"), F.split("line", SPACE), "words").where(F.size("words") >= min_words)
    near = F.when(F.size("words") >= min_near_words, half_keys(F.col("words")))
    digests = materialize(lines.select("at", F.xxhash64("line").alias("h"), F.hash("line").alias("h2"), near.alias("halves")), "line-digests")

    firsts = digests.groupBy("h", "h2").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.first("halves").alias("halves"))
    firsts = materialize(firsts, "line-firsts")
    again = firsts.where("n > 1").select("h", "h2", "first")
    exact = digests.select("at", "h", "h2").join(again, ["h", "h2"]).where(F.col("at") > F.col("first")).select("at")

    halves = firsts.where("halves is not null").select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b").select("half")
    wanted = halves.join(shared, "half").groupBy("first").agg(F.count(F.lit(1)).alias("n")).groupBy(F.col("first.doc").alias("wanted_doc")).agg(F.collect_list("first.pos").alias("wanted"))
    source = docs.select("doc", "text").join(wanted, F.col("doc") == F.col("wanted_doc"))
    chosen = with_once(source, F.split("text", "\n"), "all").select("doc", "all", F.explode(F.array_distinct("wanted")).alias("pos"))
    candidates = materialize(
        chosen.select(F.struct("doc", "pos").alias("at"), F.split(F.btrim(F.get("all", F.col("pos")), F.lit(SPACE_CHARS)), SPACE).alias("words")), "line-candidates"
    )
    variants = candidates.select("at", F.inline(variant_keys(F.col("words"))))
    key = ["v", "gap", "n"]
    earliest = variants.groupBy(*key).agg(
        F.min(F.when(F.col("whole"), F.col("at"))).alias("whole_at"), F.min(F.when(~F.col("whole"), F.col("at"))).alias("part_at"), F.count(F.lit(1)).alias("m")
    ).where("m > 1")
    other = F.when((F.col("gap") < 0) & ~F.col("whole"), F.col("whole_at")).otherwise(F.col("part_at"))
    found = variants.join(earliest, key).select("at", other.alias("earlier")).where(F.col("earlier") < F.col("at"))
    pairs = found.groupBy("at").agg(F.min("earlier").alias("earlier"))
    near_repeats = (
        pairs.join(candidates, "at")
        .join(candidates.select(F.col("at").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
        .where(within_one_word(F.col("words"), F.col("earlier_words"))).select("at")
    )
    # The copies of a line that is a near repeat were found as exact ones already.
    return exact.unionByName(near_repeats).select("at.doc", "at.pos")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 1, min_near_words: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed from ``text`` and their number in ``n_lines_removed``.

    The earliest copy of a line stays, and so do blank lines.  Null texts stay null, and a text
    whose lines all repeat earlier ones becomes empty.  Rows without an id pass through unchanged.  Equal
    rows count as one document and lose the same lines; different texts under one id are different documents.  Other
    columns are kept, but for one that is called ``n_lines_removed`` already, which is replaced.
    """
    rows = _documents(docs, doc_id, text)
    repeats = materialize(repeated_lines(rows, min_words, min_near_words), "line-repeats")
    by_doc = repeats.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("pos").alias("_gone"))
    rows = rows.join(by_doc, F.col("doc") == F.col("_doc"), "left")

    def rebuilt(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    cleaned = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), rebuilt))
    rows = rows.withColumns({"text": cleaned, "n_lines_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("long")})
    return restored(rows, docs, "n_lines_removed", id=doc_id, text=text)
