"""Quality rules: base counts per text and divergence from language references.

Two histograms describe a text: its word characters by class (letters, capitals, digits,
punctuation, symbols) and its words by common word of the language.  The same histograms
over all texts of a language are the reference.  A text whose Jensen-Shannon distance to
the reference is too large is rejected: symbol noise, shouting and word lists differ in
one or both.  Short texts have unstable histograms, so each distance has a minimum length.

One pass over the words finds each language's common words, a second one measures every
text inside its row.  The references are sums of those measures, one small row a language,
which are joined to the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.functions.columns import with_once
from postgraph.llm.columns import SPACE_CHARS, let, renamed, restored, total, words_of
from postgraph.session import materialize

#: Characters counted as symbols.
SYMBOLS = r"[#*$%&|<>]"
#: Character classes of the histogram besides symbols; what is left counts as letters.
CLASSES = {"capitals": r"\p{Lu}", "digits": r"\p{Nd}", "punctuation": r"[.,;:!?'\"()\[\]{}/\\_=+~^@-]"}


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules.  Shares are percentages; distances run from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.5
    #: Word characters a text needs before its class distance counts.
    min_class_chars: int = 200
    #: Words a text needs before its word distance counts.
    min_histogram_words: int = 50
    #: Common words kept per language.
    common_words: int = 8
    #: Words a language needs to get a reference, however many the other languages have.
    min_language_words: int = 1000


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def word_windows(words: Column) -> Column:
    """A 64-bit digest of each run of three words."""
    n = F.size(words)
    digests = F.transform(
        F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(n >= 3, digests).otherwise(F.array().cast("array<bigint>"))


def repeated_words(windows: Column) -> Column:
    """How many words stand in a window that occurs twice or more among ``windows``."""

    def covered(placed: Column) -> Column:
        same = lambda x, k: F.get(placed, k)["h"] == x["h"]
        starts = F.array_compact(F.transform(placed, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # Most texts repeat no window; only the others pay for the sort.
    none = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(none, F.lit(0)).otherwise(let(placed, covered)).cast("long")


def common_words(docs: DataFrame, text: str, lang: str, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """``lang, common``: the most frequent words of each language with enough text, in name order.

    The frequent-items summary has a fixed size per task and language.
    """
    words = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.explode(words_of(F.col(text))).alias("word"))
    found = words.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(word, {int(limits.common_words)}, 8192)").alias("top")
    )
    return materialize(found.where(F.col("n") >= limits.min_language_words).select("lang", F.array_sort("top.item").alias("common")), "common-words")


def _with_language(rows: DataFrame, lang: str, table: DataFrame, value: str) -> DataFrame:
    """Add ``value`` of the row's language as ``_<value>``; null for languages that ``table`` lacks."""
    # One small row a language: safe to send to all tasks.
    small = F.broadcast(table.select(F.col("lang").alias("_lang"), F.col(value).alias(f"_{value}")))
    return rows.join(small, F.col(lang) == F.col("_lang"), "left").drop("_lang")


def measure(docs: DataFrame, common: DataFrame, text: str = "text", lang: str = "lang",
            limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Add the struct ``measures``: the base counts and both histograms of each text."""
    rows = _with_language(docs, lang, common, "common").withColumn("_body", F.coalesce(F.col(text), F.lit("")))
    rows = with_once(rows, words_of(F.col("_body")), "_words")
    rows = with_once(rows, word_windows(F.col("_words")), "_windows")
    n = F.size("_words").cast("long")
    # Removing a word shortens the array by its occurrences.
    counts = F.array(*[n - F.size(F.array_remove("_words", F.get("_common", k))) for k in range(limits.common_words)])
    count = lambda rx: F.regexp_count("_body", F.lit(rx)).cast("long")
    return with_once(rows, F.struct(
        n.alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count(SYMBOLS).alias("n_symbols"), duplicate_lines(F.col("_body")).alias("n_dup_lines"),
        repeated_words(F.col("_windows")).alias("n_repeat_words"),
        F.array(*[count(rx) for rx in CLASSES.values()]).alias("classes"),
        F.when(F.col("_common").isNotNull(), F.transform(counts, lambda c: F.coalesce(c, F.lit(0)))).alias("common"),
    ), "measures").drop("_body", "_words", "_windows", "_common")


def _histograms() -> tuple[Column, Column]:
    """Class and common-word counts of a measured row, each with its remainder first."""
    m = F.col("measures")
    classes = F.concat(F.array(m["n_symbols"]), m["classes"])
    with_rest = lambda counts, n: F.concat(F.array(F.greatest(n - total(counts), F.lit(0))), counts)
    return with_rest(classes, m["word_chars"]), with_rest(m["common"], m["n_words"])


def _shares(counts: Column) -> Column:
    """Counts as shares of their sum; zeros if there is nothing."""
    return let(total(counts), lambda n: F.transform(counts, lambda x: F.coalesce(F.try_divide(x.cast("double"), n.cast("double")), F.lit(0.0))))


def language_references(measured: DataFrame, lang: str = "lang", limits: QualityLimits = QualityLimits()) -> tuple[DataFrame, list[float]]:
    """``lang, reference`` with the class and common-word shares of each language, and the class shares of all texts."""
    classes, words = _histograms()
    n_classes, n_words = len(CLASSES) + 2, limits.common_words + 1
    sums = lambda counts, n: F.array(*[F.coalesce(F.sum(F.get(counts, i)), F.lit(0)).cast("bigint") for i in range(n)])
    # Only texts of a language with a reference have counts of common words.
    known = F.when(F.col("measures.common").isNotNull(), F.col(lang))
    rows = measured.select(known.alias("lang"), classes.alias("c"), words.alias("w"))
    found = materialize(rows.groupBy("lang").agg(sums("c", n_classes).alias("c"), sums("w", n_words).alias("w")), "language-references")
    everything = found.agg(sums("c", n_classes).alias("c")).select(_shares(F.col("c"))).first()[0]
    return found.where("lang is not null").select("lang", F.struct(_shares(F.col("c")).alias("classes"), _shares(F.col("w")).alias("words")).alias("reference")), everything


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of counts, taken as shares, and reference shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(_shares(counts), reference, lambda p, q: 0.5 * (part(p, q) + part(q, p)))
    return F.sqrt(F.greatest(total(terms, "double"), F.lit(0.0)))


def judge(measured: DataFrame, references: DataFrame, everything: list[float], lang: str = "lang",
          limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Replace ``measures`` by the struct ``quality`` of counts, distances and the verdict."""
    measured = _with_language(measured, lang, references, "reference")
    class_reference = F.coalesce("_reference.classes", F.array(*map(F.lit, everything)))
    m = F.col("measures")
    classes, words = _histograms()
    judged = with_once(measured, F.struct(
        F.when(m["word_chars"] >= limits.min_class_chars, let(classes, lambda c: jensen_shannon(c, class_reference))).alias("classes"),
        F.when(m["n_words"] >= limits.min_histogram_words, let(words, lambda c: jensen_shannon(c, F.col("_reference.words")))).alias("words"),
    ), "_distance")
    by_class, by_word = F.col("_distance.classes"), F.col("_distance.words")
    failed = (m["n_words"] < limits.min_words) | (100 * m["n_repeat_words"] > limits.max_repeat_percent * m["n_words"])
    far = (F.coalesce(by_class, F.lit(0.0)) > limits.max_class_distance) | (F.coalesce(by_word, F.lit(0.0)) > limits.max_word_distance)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.withColumn("quality", F.struct(
        *[m[c].alias(c) for c in counts], by_class.alias("class_distance"), by_word.alias("word_distance"),
        failed.alias("base_failed"), (~failed & ~far).alias("kept"),
    )).drop("measures", "_distance", "_reference")


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", limits: QualityLimits = QualityLimits(),
                  keep_text: bool = True) -> DataFrame:
    """Add the column ``quality`` to ``docs``: counts, distances and the verdict of each text.

    Fields: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long),
    ``class_distance, word_distance`` (double, null where the text is too short),
    ``base_failed, kept`` (boolean).  A null language, or one with too little text for a
    reference, is compared with the character classes of all texts, and not by words.
    Null and empty texts have no words and fail the base rules.  Repeated rows are judged
    one by one, an empty table gives an empty result, and other columns pass through.
    With ``keep_text=False`` the text column is left out, which saves writing it.  A column that is
    called ``quality`` already is replaced.
    """
    judged = _judged(docs, text, lang, limits, keep_text)
    return restored(judged, docs if keep_text else docs.drop(text), "quality", lang=lang, **({"text": text} if keep_text else {}))


def passing(docs: DataFrame, text: str = "text", lang: str = "lang", limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, as they are."""
    return restored(_judged(docs, text, lang, limits).where("quality.kept"), docs, text=text, lang=lang)


def _judged(docs: DataFrame, text: str, lang: str, limits: QualityLimits, keep_text: bool = True) -> DataFrame:
    """``quality`` of every text, beside the renamed columns of ``docs``."""
    common = common_words(docs, text, lang, limits)
    docs = docs if keep_text else docs.select(*[c for c in docs.columns if c != text], text)  # the text last, so that names stay without it
    measured = measure(renamed(docs, text=text, lang=lang), common, limits=limits)
    measured = materialize(measured if keep_text else measured.drop("text"), "quality-measures")
    return judge(measured, *language_references(measured, limits=limits), limits=limits)
