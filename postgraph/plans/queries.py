"""Named queries over a folder of tables.

Each query is a function ``(spark, base_dir) -> DataFrame`` that reads the tables it
needs from ``base_dir`` (see :mod:`postgraph.sources.tables`) and returns its result
lazily.  Queries share their building blocks, so one query's definition is the
starting point of the next (for example ``graph_stats`` is computed over the rows of
``author_word_edges``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postgraph.functions.columns import parse_created_at, utc_date, utc_hour, with_once
from postgraph.operators import graph as G
from postgraph.operators import joins as J
from postgraph.operators import posts as P
from postgraph.operators import text as X
from postgraph.plans import feature_jobs as FJ
from postgraph.plans import graph_jobs as GJ
from postgraph.sources import lines as L
from postgraph.sources.tables import Tables, table_path


# ---------------------------------------------------------------- building blocks

def _posts(t: Tables) -> DataFrame:
    return P.parse_posts(t.post_lines.select("line_id", "raw"))


def _terms(t: Tables, tags=X.CONTENT_TAGS) -> DataFrame:
    return X.content_terms(P.graph_posts(_posts(t)), t.lexicon, t.stop_words, tags=tags)


def _edges(t: Tables, tags=X.CONTENT_TAGS) -> DataFrame:
    return G.aggregate_edges(_terms(t, tags))


def _saved_edges(t: Tables) -> DataFrame:
    return L.parse_edge_lines(t.saved_edges)


def _topics(t: Tables) -> DataFrame:
    return L.parse_topic_lines(t.topic_rows)


def _accounts(t: Tables) -> DataFrame:
    return L.parse_account_lines(t.account_ids)


def _features(t: Tables) -> DataFrame:
    activity = FJ.author_activity(_posts(t))
    return FJ.author_features(_topics(t), t.author_list, t.word_list, activity)


def _topic_authors(t: Tables) -> DataFrame:
    """Topic rows with their decoded author (``line_id, author, topics``), without post counts.

    Same rows and the same failure on a non-author id as the feature join; jobs that only
    compare vectors skip counting posts over the archive.
    """
    named = J.decode_authors(_topics(t), t.author_list, t.word_list, on_missing="error")
    return named.select("line_id", "author", "topics")


def _dated_posts(t: Tables) -> DataFrame:
    """Posts with their UTC creation time ``created``; rows without a parsable time are left out.

    A creation time that is not a JSON string never has the form of a time, so reading the
    field as text in the same pass as the post is exact.
    """
    posts = P.parse_posts(t.post_lines.select("line_id", "raw"), fields=("created_at",))
    return with_once(posts, parse_created_at(F.col("created_at")), "created").where(F.col("created").isNotNull())


def _created(t: Tables) -> DataFrame:
    """Counted posts that have a creation time."""
    return P.counted_posts(_dated_posts(t)).select("line_id", "author", "created")


# ---------------------------------------------------------------- archive reading

def parse_post_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed posts with author handles; unreadable lines carry a reason."""
    return _posts(Tables(spark, base_dir))


def post_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines rejected per reason, and by which family of jobs."""
    return P.reject_summary(_posts(Tables(spark, base_dir)))


def hourly_post_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and distinct authors per UTC hour of creation."""
    rows = _created(Tables(spark, base_dir)).withColumn("hour", utc_hour(F.col("created")))
    return rows.groupBy("hour").agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("author").alias("n_authors"))


# ---------------------------------------------------------------- text

def tokenize_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered tokens of every readable post."""
    return X.tokenize_posts(P.graph_posts(_posts(Tables(spark, base_dir))))


def tag_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every token with one part-of-speech tag from shape rules and the lexicon."""
    t = Tables(spark, base_dir)
    return X.tag_tokens(X.tokenize_posts(P.graph_posts(_posts(t))), t.lexicon)


def content_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased nouns, verbs and proper nouns of each post that pass the term filter."""
    return _terms(Tables(spark, base_dir))


def bag_of_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each content term within each post."""
    return X.bag_of_words(_terms(Tables(spark, base_dir)))


def repost_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Handles credited by repost markers per post, latest first."""
    return X.repost_chains(P.graph_posts(_posts(Tables(spark, base_dir))))


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased post text with runs of dots collapsed."""
    return X.normalize_text(P.graph_posts(_posts(Tables(spark, base_dir))))


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per content word: occurrences, distinct authors and distinct posts."""
    return _term_stats(_terms(Tables(spark, base_dir)), "term", "word", "weight")


def _term_stats(rows: DataFrame, key: str, name: str, total: str) -> DataFrame:
    """Per ``key``: occurrences, distinct authors and distinct posts, by chained grouping.

    Grouping by (key, author, post), then (key, author), then key needs no distinct
    aggregate; each step combines map-side, so a very frequent key or a prolific author
    is pre-aggregated inside each task.  A post has one author, so summing posts over
    authors counts distinct posts.
    """
    per_post = rows.groupBy(key, "author", "line_id").agg(F.count(F.lit(1)).alias("_n"))
    per_author = per_post.groupBy(key, "author").agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_posts"))
    return per_author.groupBy(F.col(key).alias(name)).agg(
        F.sum("_n").cast("bigint").alias(total),
        F.count(F.lit(1)).alias("n_authors"),
        F.sum("_posts").cast("bigint").alias("n_posts"),
    )


def top_words_overall(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` heaviest content words (ties by word), with their author counts."""
    freq = word_frequencies(spark, base_dir)
    top = freq.orderBy(F.desc("weight"), F.asc("word")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("weight"), F.asc("word"))).cast("int"))
    return ranked.select("rank", "word", "weight", "n_authors")


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag use, case-insensitive: occurrences, distinct authors and posts."""
    t = Tables(spark, base_dir)
    posts = P.graph_posts(_posts(t))
    tokens = posts.select(
        "line_id", "author", F.explode(F.regexp_extract_all(F.col("text"), F.lit(X.RX_TOKEN), 0)).alias("token")
    ).where(F.col("token").startswith("#") & (F.char_length("token") > 1))
    return _term_stats(tokens.select("line_id", "author", F.lower("token").alias("tag")), "tag", "tag", "n")


def mention_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions from each author to each handle, as written, repost credits included."""
    posts = P.graph_posts(_posts(Tables(spark, base_dir)))
    tokens = posts.select(
        "author", F.explode(F.regexp_extract_all(F.col("text"), F.lit(X.RX_TOKEN), 0)).alias("token")
    ).where(F.col("token").startswith("@") & (F.char_length("token") > 1))
    return tokens.groupBy("author", F.col("token").alias("mentioned")).agg(F.count(F.lit(1)).alias("n"))


def repost_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repost credits from each posting author to each credited handle."""
    chains = X.repost_chains(P.graph_posts(_posts(Tables(spark, base_dir))))
    credits = chains.select("author", F.explode("chain").alias("credited"))
    return credits.groupBy("author", "credited").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- graph building

def author_word_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content-term occurrences per author and word: the edge table without ids."""
    return _edges(Tables(spark, base_dir))


def build_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The author-word graph with dense ids, words first."""
    t = Tables(spark, base_dir)
    return GJ.build_graph(_posts(t), t.lexicon, t.stop_words)


def build_graph_shuffled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same graph, with names turned into ids by shuffle joins."""
    t = Tables(spark, base_dir)
    return GJ.build_graph_shuffled(_posts(t), t.lexicon, t.stop_words)


def build_graph_literal_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """The edge table under the literal lower-case tag test (proper nouns only in practice)."""
    return _edges(Tables(spark, base_dir), tags=X.LITERAL_TAGS)


def graph_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges, endpoints, distinct authors and distinct words of the built graph."""
    return G.graph_stats(_edges(Tables(spark, base_dir)))


def author_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author: distinct words, total weight and heaviest edge."""
    return G.author_degrees(_edges(Tables(spark, base_dir)))


def top_words_per_author(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Each author's ``k`` heaviest words (ties by word).

    A window per author holds at most that author's distinct words, which is bounded by
    the vocabulary; Spark's window top-k filter keeps only ``k`` rows per group in memory.
    """
    edges = _edges(Tables(spark, base_dir))
    w = Window.partitionBy("author").orderBy(F.desc("weight"), F.asc("word"))
    ranked = edges.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("author", F.col("rank").cast("int").alias("rank"), "word", "weight")


def active_author_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges of authors with more than three posts, with their post count."""
    t = Tables(spark, base_dir)
    posts = _posts(t)
    edges = GJ.author_word_edges(posts, t.lexicon, t.stop_words)
    return edges.join(FJ.author_activity(posts), "author").select("author", "word", "weight", "n_posts")


# ---------------------------------------------------------------- saved graphs

def load_saved_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved edge lines as typed rows; lines without three fields are marked."""
    return _saved_edges(Tables(spark, base_dir))


def merge_saved_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """One summed weight per author and word of the saved edge file."""
    return GJ.merge_saved_edges(Tables(spark, base_dir).saved_edges)


def refilter_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved edges kept by the current term filter."""
    t = Tables(spark, base_dir)
    return GJ.refilter_graph(t.saved_edges, t.stop_words)


def encode_saved_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved edges encoded with the saved lists in their own order."""
    t = Tables(spark, base_dir)
    return GJ.encode_saved_graph(t.saved_edges, t.author_list, t.word_list)


def translate_edge_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved edges translated by joining both ends to every listed id."""
    t = Tables(spark, base_dir)
    n_words = t.word_list.agg(F.count(F.lit(1))).scalar()
    src_ids = t.author_list.select(F.col("name").alias("author"), (F.col("pos") + n_words).cast("bigint").alias("src"))
    dst_ids = t.word_list.select(F.col("name").alias("word"), F.col("pos").cast("bigint").alias("dst"))
    edges = L.good_edges(_saved_edges(t))
    return J.translate_edges(edges, src_ids, dst_ids).select("line_id", "src", "dst", "weight")


def validate_saved_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every saved edge line that re-filtering or encoding would reject, drop or fail on."""
    t = Tables(spark, base_dir)
    parsed = L.parse_edge_lines(t.saved_edges, keep=("line",))
    rejected = parsed.where(F.col("reason").isNotNull()).select("line_id", F.lit("fields").alias("problem"), "line")
    authors = t.author_list.select(F.col("name").alias("author"), F.lit(True).alias("_a")).distinct()
    words = t.word_list.select(F.col("name").alias("word"), F.lit(True).alias("_w")).distinct()
    flagged = parsed.where(F.col("reason").isNull()).join(authors, "author", "left").join(words, "word", "left")
    problems = F.array(
        F.when(F.col("weight") == 0, F.lit("zero_weight")),
        F.when(F.col("weight") < 0, F.lit("negative_weight")),
        F.when((F.col("weight") != 0) & F.col("_a").isNull(), F.lit("unlisted_author")),
        F.when((F.col("weight") != 0) & F.col("_w").isNull(), F.lit("unlisted_word")),
    )
    out = flagged.select("line_id", "line", F.explode(F.array_compact(problems)).alias("problem"))
    return rejected.unionByName(out)


def filter_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-list rows passing the term rule."""
    t = Tables(spark, base_dir)
    return GJ.filter_vocabulary(t.word_list, t.stop_words)


def stop_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stop-list entries exactly as written, with their line counts."""
    return L.stop_list(Tables(spark, base_dir).stop_words)


# ---------------------------------------------------------------- counts and features

def author_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Authors with more than three counted posts."""
    return FJ.author_activity(_posts(Tables(spark, base_dir)))


def post_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counted posts per author, with the number of distinct lines among them."""
    lines = Tables(spark, base_dir).post_lines.select("line_id", "raw")
    return FJ.post_counts(P.parse_posts(lines, keep=("raw",)))


def load_topic_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic-model lines as an id and an integer vector."""
    return _topics(Tables(spark, base_dir))


def decode_topic_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each topic row's id mapped back to an author or word name, or flagged unknown."""
    t = Tables(spark, base_dir)
    n_words = t.word_list.agg(F.count(F.lit(1))).scalar()
    n_authors = t.author_list.agg(F.count(F.lit(1))).scalar()
    topics = _topics(t).select("line_id", "id")
    is_author = (F.col("id") >= n_words) & (F.col("id") < n_words + n_authors)
    is_word = (F.col("id") >= 0) & (F.col("id") < n_words)
    kinds = topics.select(
        "line_id", "id",
        F.when(is_author, F.lit("author")).when(is_word, F.lit("word")).otherwise(F.lit("unknown")).alias("kind"),
        F.when(is_author, F.col("id") - n_words).alias("_apos"),
        F.when(is_word, F.col("id")).alias("_wpos"),
    )
    named = kinds.join(t.author_list.select(F.col("pos").alias("_apos"), F.col("name").alias("_an")), "_apos", "left")
    named = named.join(t.word_list.select(F.col("pos").alias("_wpos"), F.col("name").alias("_wn")), "_wpos", "left")
    return named.select("line_id", "id", "kind", F.coalesce("_an", "_wn").alias("name"))


def validate_topic_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic rows with an id outside the author range, an unusual length or a repeated id."""
    t = Tables(spark, base_dir)
    n_words = t.word_list.agg(F.count(F.lit(1))).scalar()
    n_authors = t.author_list.agg(F.count(F.lit(1))).scalar()
    topics = _topics(t).select("line_id", "id", "n_topics")
    lengths = topics.groupBy("n_topics").agg(F.count(F.lit(1)).alias("_c"))
    usual = lengths.agg(F.max_by("n_topics", F.struct("_c", "n_topics"))).scalar()
    repeated = topics.groupBy("id").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1).select("id", F.lit(True).alias("_rep"))
    flagged = topics.join(repeated, "id", "left")
    problems = F.array(
        F.when((F.col("id") < n_words) | (F.col("id") >= n_words + n_authors), F.lit("not_author_id")),
        F.when(F.col("n_topics") != usual, F.lit("length")),
        F.when(F.col("_rep"), F.lit("repeated_id")),
    )
    out = flagged.select("line_id", "id", "n_topics", F.explode(F.array_compact(problems)).alias("problem"))
    return out.select("line_id", "id", "problem", "n_topics")


def author_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topic rows joined back to author handles and post counts."""
    return _features(Tables(spark, base_dir))


def account_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One account id per handle, the later line winning."""
    return L.account_map(_accounts(Tables(spark, base_dir)))


def account_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Author feature rows re-keyed by follower-graph account id."""
    t = Tables(spark, base_dir)
    return FJ.account_features(_features(t), _accounts(t))


def account_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Handles on several account lines, their distinct ids and the winning id."""
    accounts = _accounts(Tables(spark, base_dir))
    groups = accounts.groupBy("handle").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("account_id").alias("n_ids"),
        F.max_by("account_id", "line_id").alias("winner"),
        F.array_sort(F.collect_set("account_id")).alias("ids"),
    )
    return groups.where(F.col("n_lines") >= 2).select("handle", "n_lines", "n_ids", "winner", "ids")


def handle_case_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account handles that differ only in letter case, with their winning ids."""
    winners = L.account_map(_accounts(Tables(spark, base_dir)))
    groups = winners.groupBy(F.lower("handle").alias("folded")).agg(
        F.array_sort(F.collect_list(F.struct("handle", "account_id"))).alias("_pairs")
    )
    groups = groups.where(F.size("_pairs") >= 2)
    return groups.select(
        "folded",
        F.transform("_pairs", lambda p: p["handle"]).alias("handles"),
        F.transform("_pairs", lambda p: p["account_id"]).alias("account_ids"),
    )


def unmatched_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature authors without an account whose handle equals theirs exactly."""
    t = Tables(spark, base_dir)
    handles = L.account_map(_accounts(t)).select("handle")
    features = _features(t)
    per_author = features.groupBy("author").agg(F.count(F.lit(1)).alias("n_rows"), F.max("n_posts").alias("n_posts"))
    missing = per_author.join(handles.select(F.col("handle").alias("author")), "author", "left_anti")
    folded = handles.select(F.lower("handle").alias("_folded"), F.lit(True).alias("_v")).distinct()
    out = missing.join(folded, F.lower(missing["author"]) == folded["_folded"], "left")
    return out.select("author", "n_rows", "n_posts", F.coalesce("_v", F.lit(False)).alias("has_case_variant"))


def author_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting author: post count, graph degree, topic rows and account id."""
    t = Tables(spark, base_dir)
    posts = _posts(t)
    counts = P.count_posts(posts)
    degrees = G.author_degrees(GJ.author_word_edges(posts, t.lexicon, t.stop_words)).select("author", "n_words", "total_weight")
    activity = P.filter_active_authors(counts, FJ.MIN_ACTIVE_POSTS)
    features = FJ.author_features(_topics(t), t.author_list, t.word_list, activity)
    topic_rows = features.groupBy("author").agg(F.count(F.lit(1)).alias("n_topic_rows"))
    accounts = L.account_map(_accounts(t)).select(F.col("handle").alias("author"), "account_id")
    out = counts.join(degrees, "author", "left").join(topic_rows, "author", "left").join(accounts, "author", "left")
    return out.select(
        "author", "n_posts",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("total_weight", F.lit(0)).cast("bigint").alias("total_weight"),
        F.coalesce("n_topic_rows", F.lit(0)).cast("bigint").alias("n_topic_rows"),
        "account_id",
    )


# ---------------------------------------------------------------- graph analytics and estimates

def graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the author-word graph, labelled by their smallest name."""
    from postgraph.operators.components import connected_components

    comp = connected_components(_edges(Tables(spark, base_dir)))
    return comp.select("name", G.vertex_kind(F.col("name")).alias("kind"), "component", "size")


def repost_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Damped random-walk influence score of every handle in the repost graph."""
    from postgraph.operators.rank import pagerank

    edges = repost_graph(spark, base_dir)
    scores = pagerank(edges, src="author", dst="credited", weight="n")
    return scores.select(F.col("vertex").alias("handle"), "score")


def approx_distinct_authors_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors and exact posts per UTC creation day."""
    rows = _created(Tables(spark, base_dir)).withColumn("day", utc_date(F.col("created")))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("author", 0.01).cast("double").alias("est_authors"), F.count(F.lit(1)).alias("n_posts")
    )


def approx_word_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors per content word."""
    from postgraph.operators.sketches import approx_distinct

    return approx_distinct(_terms(Tables(spark, base_dir)).withColumnRenamed("term", "word"), ["word"], "author", "est_authors")


def approx_author_degree_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total edge weight per author."""
    from postgraph.operators.sketches import approx_quantiles

    return approx_quantiles(G.author_degrees(_edges(Tables(spark, base_dir))), "total_weight")


def heavy_hitter_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Content words making up at least 0.1% of all term occurrences, found in one pass."""
    from postgraph.operators.sketches import heavy_hitters

    return heavy_hitters(_terms(Tables(spark, base_dir)).select(F.col("term").alias("word")), share=0.001)


# ---------------------------------------------------------------- streams over the archive table


def archive_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive file: lines, readable posts, rejected lines by reason and distinct authors.

    A delivery with an unusual share of rejects shows up here before it reaches the graph.
    """
    t = Tables(spark, base_dir)
    posts = P.parse_posts(t.post_lines.select("line_id", "archive", "raw"), keep=("archive",))
    per_author = posts.groupBy("archive", "author").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("_posts"),
        F.count(F.when(F.col("reason") == P.REASON_UNPARSABLE, F.lit(1))).alias("_unparsable"),
        F.count(F.when(F.col("reason") == P.REASON_NO_AUTHOR, F.lit(1))).alias("_no_author"),
        F.count(F.when(F.col("reason") == P.REASON_NO_TEXT, F.lit(1))).alias("_no_text"),
    )
    return per_author.groupBy("archive").agg(
        F.sum("_n").cast("bigint").alias("n_lines"),
        F.sum("_posts").cast("bigint").alias("n_posts"),
        F.sum("_unparsable").cast("bigint").alias("n_unparsable"),
        F.sum("_no_author").cast("bigint").alias("n_no_author"),
        F.sum("_no_text").cast("bigint").alias("n_no_text"),
        F.count("author").alias("n_authors"),
    )


def author_word_edges_by_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge weights per archive file, so one delivery can be added to a saved graph or backed out."""
    from postgraph.plans.delivery_jobs import edges_by_archive

    t = Tables(spark, base_dir)
    return edges_by_archive(t.post_lines, t.lexicon, t.stop_words)


def saved_model_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive file, how many content terms the saved author and word lists still cover.

    Falling coverage says when to fit the topic model anew.
    """
    t = Tables(spark, base_dir)
    listed = lambda names, col, flag: names.select(F.col("name").alias(col), F.lit(True).alias(flag)).distinct()
    edges = author_word_edges_by_archive(spark, base_dir)
    edges = edges.join(listed(t.author_list, "author", "_a"), "author", "left").join(listed(t.word_list, "word", "_w"), "word", "left")
    per_archive = edges.groupBy("archive").agg(
        F.sum("weight").alias("n_terms"),
        F.sum(F.when(F.col("_a") & F.col("_w"), F.col("weight"))).alias("n_covered"),
        F.count_distinct(F.when(F.col("_w").isNull(), F.col("word"))).alias("n_new_words"),
        F.count_distinct(F.when(F.col("_a").isNull(), F.col("author"))).alias("n_new_authors"),
    )
    counts = ["n_terms", "n_covered", "n_new_words", "n_new_authors"]
    out = t.post_lines.select("archive").distinct().join(per_archive, "archive", "left")
    out = out.select("archive", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("coverage", F.try_divide(F.col("n_covered").cast("double"), F.col("n_terms")))


def trending_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` content words of each day whose use grew most against the seven days before.

    Growth is ``7 * (n + 1) / (n_before + 7)``.  Days without a full week before them are left out.
    """
    t = Tables(spark, base_dir)
    posts = P.graph_posts(_dated_posts(t)).withColumn("day", utc_date(F.col("created")))
    terms = X.content_terms(posts, t.lexicon, t.stop_words, carry=("day",))
    daily = terms.groupBy("day", F.col("term").alias("word")).agg(F.count(F.lit(1)).alias("n"))
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    grown = daily.withColumn("n_before", F.coalesce(F.sum("n").over(week), F.lit(0)).cast("bigint"))
    grown = grown.withColumn("growth", 7.0 * (F.col("n") + 1) / (F.col("n_before") + 7))
    first_day = daily.agg(F.min("day")).scalar()
    best = Window.partitionBy("day").orderBy(F.desc("growth"), F.asc("word"))
    ranked = grown.where(F.col("day") >= F.date_add(first_day, 7)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "word", "n", "n_before", "growth")


# ---------------------------------------------------------------- refreshes and the saved topic model

def refresh_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved graph with the archive's edges added, each post once, cleaned and encoded anew."""
    from postgraph.plans.refresh_jobs import refresh_graph as refresh

    t = Tables(spark, base_dir)
    return refresh(t.saved_edges, t.post_lines, t.lexicon, t.stop_words)


def prune_graph(spark: SparkSession, base_dir: str, min_words: int = 5, min_authors: int = 5) -> DataFrame:
    """The dense core of the saved graph, where every name keeps enough partners, encoded anew."""
    from postgraph.plans.refresh_jobs import encoded, prunable_edges

    return encoded(G.dense_core(prunable_edges(Tables(spark, base_dir).saved_edges), min_words, min_authors))[0]


def apply_deletions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive without the posts that its delete notices name."""
    from postgraph.plans.deletion_jobs import apply_deletions as apply

    return apply(Tables(spark, base_dir).post_lines)


def similar_authors_threshold(spark: SparkSession, base_dir: str, threshold: float = 0.95) -> DataFrame:
    """All pairs of authors whose topic vectors are nearly parallel, to find accounts of one person."""
    from postgraph.operators.cosine_join import similar_pairs

    return similar_pairs(_topic_authors(Tables(spark, base_dir)), threshold)


def fit_account_features(spark: SparkSession, base_dir: str, n_topics: int = 20) -> DataFrame:
    """Topic features by account id, from raw posts and a topic model fitted on them."""
    t = Tables(spark, base_dir)
    return FJ.fit_account_features(_posts(t), t.lexicon, t.stop_words, _accounts(t), n_topics)


# ---------------------------------------------------------------- words, topics and accounts kept current


def refresh_account_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The follower-graph id of each handle, brought up to date with the accounts that post under it."""
    from postgraph.plans.account_jobs import refresh_account_ids as refresh

    t = Tables(spark, base_dir)
    return refresh(_accounts(t), t.post_lines)
