"""Phrases whose words go together far more often than chance.

Phrases are counted by dynamic itemset counting.  The texts are dealt into shards that are read in
turn, over and over.  A phrase is counted from the moment when both phrases that make it up (all
words but the last, all but the first) have reached the threshold, whatever shard that is, and for
one full cycle from there.  So phrases of all lengths are counted side by side, and phrases with a
rare part never.

What has reached the threshold goes to the tasks as a Bloom filter of fixed size.  A false
positive only has a phrase counted in vain.  Filters only gain members, so a shard that is read
again counts exactly the phrases that pass now and did not pass at its last reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postgraph.llm.text_arrays import LOWER, RangeDigests, mix, slices, text_bytes
from postgraph.session import materialize, new_run_dir

#: Lower case for A-Z, a space for a tab, every other byte as it is.
LOWER_AND_SPACE = LOWER.copy()
LOWER_AND_SPACE[9] = 32
#: Bytes that end a piece; phrases never reach across.  The last one, which UTF-8 never uses, stands between texts.
ENDS_PIECE = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r", 0xFF])
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are counted together in a task.
COUNTED_BYTES = 2 << 20
#: Parts in which the phrases of one language are ranked before they meet.
RANK_PARTS = 64


class Filter:
    """A Bloom filter over 64-bit digests, with two bits for each in one 64-bit word."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @staticmethod
    def places(digests: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The word of each digest among ``size`` (a power of two), and its bits there."""
        one = np.uint64(1)
        bits = (one << (digests >> np.uint64(58))) | (one << ((digests >> np.uint64(52)) & np.uint64(63)))
        return (digests & np.uint64(size - 1)).astype(np.int64), bits

    def holds(self, word: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.words[word] & bits == bits


class Phrases:
    """Every run of words in ``texts``, by its length and the place of its first word."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        data = np.frombuffer(b"\xff".join([*texts, b""]) or b"\xff", np.uint8)
        data = LOWER_AND_SPACE[data]
        space = data == 32
        data = data[~(space & np.concatenate([[False], space[:-1]]))]
        ends = ENDS_PIECE[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~ends & (data != 32)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.data, self.starts, self.stops = data, edges[::2], edges[1::2]
        self.piece = np.cumsum(ends)[self.starts]
        self.text = np.cumsum(data == 0xFF)[self.starts]
        self.words = RangeDigests(data)(self.starts, self.stops)
        salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
        self.salt = np.array([salts[lang] for lang in langs] or [0], np.uint64)[self.text]

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each place on stand in one piece."""
        n = max(0, len(self.words) - size + 1)
        return self.piece[:n] == self.piece[size - 1 : size - 1 + n]

    def longer(self, digests: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Digests of the phrases of ``size`` words at the places ``at``, from those without the last word."""
        return mix(digests * MULTIPLIER + self.words[at + size - 1])

    def strings(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that begin with the words ``at``."""
        begin, lengths = self.starts[at], self.stops[at + size - 1] - self.starts[at]
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        chosen = np.repeat(begin.astype(np.int32) - offsets[:-1], lengths)
        chosen += np.arange(offsets[-1], dtype=np.int32)
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[chosen])])


def _count(now: Filter, before: Filter | None, max_words: int):
    """Counts of the phrases that pass ``now`` but did not pass ``before`` (nothing did if it is None)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = text_bytes(batch.column("text")), batch.column("lang").to_pylist()
            for a, b in slices(texts, COUNTED_BYTES):
                found = Phrases(texts[a:b], langs[a:b])
                passes = np.ones(len(found.words), bool)
                counted = passes & (before is not None)  # at the last reading of the shard
                digests = found.salt
                for size in range(1, max_words + 1):
                    at = np.flatnonzero(passes)
                    if not len(at):
                        break
                    longer = np.zeros(len(passes), np.uint64)
                    longer[at] = found.longer(digests[at], at, size)
                    digests, new = longer, np.flatnonzero(passes & ~counted)
                    if len(new):
                        _, first, n = np.unique(digests[new], return_index=True, return_counts=True)
                        first = new[first]
                        names = pa.array(langs[a:b], pa.string()).take(pa.array(found.text[first]))
                        yield pa.RecordBatch.from_arrays([names, found.strings(first, size), pa.array(n)], ["lang", "phrase", "n"])
                    if size == max_words:
                        break
                    whole = found.whole(size + 1)
                    frequent, was = np.zeros(len(passes), bool), np.zeros(len(passes), bool)
                    places = Filter.places(digests[at], len(now.words))
                    frequent[at] = now.holds(*places)
                    if before is not None:
                        was[at] = before.holds(*places)
                        was &= counted
                    passes, counted = whole & frequent[:-1] & frequent[1:], whole & was[:-1] & was[1:]
                if before is None:  # the empty phrase stands for every word
                    n = np.bincount(found.text, minlength=b - a)
                    yield pa.RecordBatch.from_arrays([pa.array(langs[a:b], pa.string()), pa.array([""] * (b - a), pa.string()), pa.array(n)], ["lang", "phrase", "n"])

    return run


def _filter_words(log_bits: int):
    """The filter bits of each phrase, as a word number and a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Phrases(text_bytes(batch.column("phrase")), batch.column("lang").to_pylist())
            sizes = np.bincount(found.text, minlength=len(batch))
            first = np.cumsum(sizes) - sizes
            digests = found.salt[first]
            for size in range(1, sizes.max(initial=0) + 1):
                goes_on = np.flatnonzero(sizes >= size)
                digests[goes_on] = found.longer(digests[goes_on], first[goes_on], size)
            word, bits = Filter.places(digests, 1 << (log_bits - 6))
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], ["word", "bits"])

    return run


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 10, max_words: int = 3, shards: int = 2, log_bits: int = 26) -> DataFrame:
    """``lang, phrase, n``: how often each phrase of up to ``max_words`` words occurs in its language.

    All phrases with ``min_count`` or more occurrences are there, and the empty phrase with the number of
    all words.  Words are what stands between spaces and tabs, with A-Z in lower case; phrases end
    at punctuation marks and line ends.  Null texts hold no words, and a null language is ``und``.
    Repeated rows count again.  ``log_bits`` sets the size of the filter: 2**26 bits (8 MB) stay sparse up to
    some millions of frequent phrases; beyond, more phrases are counted in vain.
    """
    spark = docs.sparkSession
    folder = f"{new_run_dir(spark, 'phrase-shards')}/data"
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int")).write.partitionBy("shard").parquet(folder)
    texts = spark.read.schema("lang string, text string, shard int").parquet(folder)

    filters = [Filter(np.zeros(1 << (log_bits - 6), np.uint64))]
    counts, turn = None, 0
    while turn < shards or (filters[turn].words != filters[turn - shards].words).any():
        count = _count(filters[turn], filters[turn - shards] if turn >= shards else None, max_words)
        new = texts.where(F.col("shard") == turn % shards).select("lang", "text").mapInArrow(count, "lang string, phrase string, n bigint")
        new = new.withColumn("since", F.lit(turn))
        total = (new if counts is None else counts.unionByName(new)).groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.min("since").alias("since"))
        # A phrase that has been through a full cycle without reaching the threshold is done with.
        counts = materialize(total.where((F.col("n") >= min_count) | (F.col("since") > turn - shards + 1) | (F.col("phrase") == "")), "phrase-counts")
        frequent = counts.where((F.col("n") >= min_count) & (F.col("phrase") != "") & (F.size(F.split("phrase", " ")) < max_words))
        bits = frequent.select("lang", "phrase").mapInArrow(_filter_words(log_bits), "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        words = filters[turn].words.copy()
        words[bits.column("word").to_numpy()] |= bits.column("bits").to_numpy().view(np.uint64)
        filters.append(Filter(words))
        turn += 1
    return counts.where((F.col("n") >= min_count) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 10, max_words: int = 3, top: int = 2000, **counting) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language whose words stick together most.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words of the language, and
    ``score`` is ``a * a / (l * r)`` in millionths.  A phrase gives way to a longer one that holds it and is at least half
    as frequent.  ``counting`` goes to :func:`phrase_counts`, which says what counts as a word and a phrase.
    """
    counts = materialize(phrase_counts(docs, text, lang, min_count, max_words, **counting), "phrases")
    words = F.split("phrase", " ")
    known = counts.where("phrase != ''")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)
    cut = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = cut.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    of = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cut = cut.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
    # Products of counts pass 64 bits; decimals hold them exactly.
    score = F.expr("(cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * 1000000) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: part(i, m))))
    longer = phrases.where(size > 2).select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < 50 * F.col("a")))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    apart = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("bigint").alias("score"))
