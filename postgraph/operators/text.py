"""Corpus-wide text operators over a table of posts.

The tokenizer is one regular expression applied by ``regexp_extract_all`` and exploded
with positions, so tokenizing stays inside generated JVM code.  Tagging is a join of the
tokens with a ``(word, tag)`` lexicon after a few shape rules; the statistical tagger
this replaces is not available, so a lexicon miss falls back to ``N``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.functions.columns import is_term
from postgraph.functions.patterns import RX_REPOST, RX_TOKEN, TOKEN_EMOTICON, TOKEN_WORD, full_match

#: Tags kept as content words: nouns, verbs and proper nouns.
CONTENT_TAGS = ("N", "V", "^")
#: The literal tag test of the original jobs, which compares with lower-case n and v.
LITERAL_TAGS = ("n", "v", "^")
DEFAULT_TAG = "N"



def tokenize_posts(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token: ``line_id, pos, token`` (0-based position, token as written)."""
    tokens = F.regexp_extract_all(F.col(text_col), F.lit(RX_TOKEN), 0)
    return posts.select("line_id", F.posexplode(tokens).alias("pos", "token"))


def shape_tag(token: Column) -> Column:
    """The tag given by the token's shape, or NULL when the lexicon decides."""
    tagged_start = token.substr(1, 1)
    long_enough = F.char_length(token) > 1
    return (
        F.when((tagged_start == "@") & long_enough, F.lit("@"))
        .when((tagged_start == "#") & long_enough, F.lit("#"))
        .when(token.rlike(r"\Ahttps?://") | (token.contains("@") & (tagged_start != "@")), F.lit("U"))
        .when(token.rlike(full_match(TOKEN_EMOTICON)), F.lit("E"))
        .when(token.rlike(r"\A\p{Nd}+\z"), F.lit("$"))
        .when(~token.rlike(full_match(TOKEN_WORD)), F.lit(","))
    )


def tag_tokens(tokens: DataFrame, lexicon: DataFrame, default_tag: str = DEFAULT_TAG) -> DataFrame:
    """Add ``tag``: a shape rule, else the lexicon tag of the lower-cased token, else ``default_tag``.

    ``lexicon`` has ``word, tag`` with one row per word.  Catalyst broadcasts the lexicon
    when its size allows.  Tokens with a shape tag join on a unique key that no lexicon
    word can equal (it starts with a NUL character), rather than on NULL, so that a
    sort-merge join spreads them evenly instead of sending them all to one partition.
    """
    shaped = tokens.withColumn("_shape", shape_tag(F.col("token")))
    unmatched = F.concat(F.lit("\u0000"), F.col("line_id").cast("string"), F.lit("/"), F.col("pos").cast("string"))
    shaped = shaped.withColumn("_key", F.when(F.col("_shape").isNull(), F.lower(F.col("token"))).otherwise(unmatched))
    lex = lexicon.select(F.col("word").alias("_key"), F.col("tag").alias("_lex"))
    joined = shaped.join(lex, "_key", "left")
    cols = [c for c in tokens.columns]
    return joined.select(*cols, F.coalesce("_shape", "_lex", F.lit(default_tag)).alias("tag"))


def _keep_by_tag(terms: DataFrame, lexicon: DataFrame, tags: Iterable[str], default_tag: str) -> DataFrame:
    """Keep term rows whose tag (lexicon tag of ``term``, else ``default_tag``) is in ``tags``.

    A term is letters only, so no shape rule applies and its tag comes from the lexicon.
    The test becomes one anti or semi join against the small set of lexicon words that
    decide the outcome.
    """
    tags = tuple(tags)
    lex = lexicon.select(F.col("word").alias("term"), "tag")
    if default_tag in tags:
        excluded = lex.where(~F.col("tag").isin(*tags)).select("term")
        return terms.join(excluded, "term", "left_anti")
    included = lex.where(F.col("tag").isin(*tags)).select("term")
    return terms.join(included, "term", "left_semi")


def drop_stopwords(df: DataFrame, stopwords: DataFrame, col: str = "term") -> DataFrame:
    """Remove rows whose ``col`` equals a stop-list entry exactly (entries as written)."""
    stop = stopwords.select(F.col("word").alias(col)).distinct()
    return df.join(stop, col, "left_anti")


def filter_terms(df: DataFrame, col: str, stopwords: DataFrame) -> DataFrame:
    """Keep rows whose ``col`` is entirely 3 or more ASCII lower-case letters and is not a
    stop word.  Values are not lower-cased first."""
    return drop_stopwords(df.where(is_term(F.col(col))), stopwords, col=col)


def content_terms(
    posts: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    tags: Iterable[str] = CONTENT_TAGS,
    default_tag: str = DEFAULT_TAG,
    keep=None,
    carry: tuple = (),
) -> DataFrame:
    """Content terms of each post: ``line_id, pos, author, term`` and the post's columns in ``carry``.

    A token is kept when its tag is in ``tags``, its lower-cased form is 3 or more ASCII
    letters and that form is not a stop word.  ``keep`` may replace the letters test with
    any ``DataFrame -> DataFrame`` filter over a ``term`` column.

    The letters test runs before the joins, so only candidate words reach them.
    """
    tokens = posts.select(
        "line_id", "author", *carry, F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(RX_TOKEN), 0)).alias("pos", "token")
    )
    terms = tokens.select("line_id", "pos", "author", *carry, F.lower(F.col("token")).alias("term"))
    if keep is None:
        terms = terms.where(is_term(F.col("term")))
    else:
        terms = keep(terms)
    terms = _keep_by_tag(terms, lexicon, tags, default_tag)
    terms = drop_stopwords(terms, stopwords)
    return terms.select("line_id", "pos", "author", "term", *carry)


def bag_of_words(terms: DataFrame) -> DataFrame:
    """Occurrences of each term within each post: ``line_id, author, term, n``."""
    return terms.groupBy("line_id", "author", "term").agg(F.count(F.lit(1)).alias("n"))


def repost_chains(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Handles credited by repost markers, latest marker first: ``line_id, author, chain``."""
    chain = F.reverse(F.regexp_extract_all(F.col(text_col), F.lit(RX_REPOST), 1))
    return posts.select("line_id", "author", chain.alias("chain"))


def normalize_text(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Lower-cased text with every run of two or more dots collapsed to one."""
    return posts.select("line_id", F.regexp_replace(F.lower(F.col(text_col)), r"\.{2,}", ".").alias("norm"))
