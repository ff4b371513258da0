"""Mix documents to target domain weights by soft membership.

A word classifier learned from a labelled table gives every document a posterior over the
domains.  Documents then get nonnegative rates (how often each is to be seen in training) so
that the expected tokens per domain match the targets.  The rates are the solution of a
least-squares problem found by projected gradient steps: a step needs only the expected
total per domain, a sum over all documents, and the rate of a document follows from the
steps so far.  So nothing but a few numbers per step leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postgraph.llm.columns import total, words_of
from postgraph.session import materialize

#: Word buckets of the classifier; its table has one row per bucket.
BUCKETS = 8192
#: Words of evidence a text counts for at most, so that long texts keep soft posteriors.
EVIDENCE = 30.0


def _buckets(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    return docs.select(*keep, F.explode(words_of(F.col(text))).alias("_word")).select(
        "*", F.pmod(F.xxhash64(F.lower("_word")), F.lit(BUCKETS)).cast("int").alias("bucket")
    ).drop("_word")


def fit_domains(labelled: DataFrame, text: str = "text", domain: str = "lang", max_rows: int = 20_000) -> tuple[list[str], DataFrame]:
    """Learn word likelihoods per domain from at most about ``max_rows`` labelled texts.

    The sample takes texts by a hash of their content, evenly over the table.  Returns the
    domains and one row per bucket with a log likelihood for each domain.
    """
    known = labelled.where(F.col(domain).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(domain).cast("string").alias("domain"))
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = _buckets(sample, "text", F.col("domain")).groupBy("domain", "bucket").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "domain-words")
    totals = {r["domain"]: r["n"] for r in counts.groupBy("domain").agg(F.sum("n").alias("n")).collect()}
    domains = sorted(totals)
    log_share = [
        F.log((F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("n"))), F.lit(0)) + 0.5) / (totals[d] + 0.5 * BUCKETS)).alias(f"d{k}")
        for k, d in enumerate(domains)
    ]
    spread = counts.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left")
    return domains, materialize(spread.groupBy("bucket").agg(F.count("n").alias("seen"), *log_share), "domain-likelihood")


def domain_posteriors(docs: DataFrame, domains: list[str], likelihood: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, tokens, posterior`` of each document; without words the posterior is even."""
    columns = [f"d{k}" for k in range(len(domains))]
    # One row per bucket, a fixed number: safe to broadcast.
    scored = _buckets(docs, text, F.col(doc_id).alias("doc_id")).join(F.broadcast(likelihood), "bucket")
    sums = scored.groupBy("doc_id").agg(F.count(F.lit(1)).alias("tokens"), *[F.sum(c).alias(c) for c in columns])
    scale = F.least(F.lit(1.0), F.lit(EVIDENCE) / F.col("tokens"))
    best = F.greatest(*columns) if len(columns) > 1 else F.col(columns[0])
    weights = F.array(*[F.exp((F.col(c) - best) * scale) for c in columns])
    return sums.select("doc_id", "tokens", weights.alias("w")).select(
        "doc_id", "tokens", F.transform("w", lambda x: x / total(F.col("w"), "double")).alias("posterior")
    )


def _dot(a: Column, b: Column) -> Column:
    return total(F.zip_with(a, b, lambda x, y: x * y), "double")


def fit_rates(members: DataFrame, domains: list[str], targets: dict[str, float], tolerance: float = 1e-3, max_steps: int = 60) -> DataFrame:
    """Add ``rate`` to ``members`` (``tokens, posterior``) so that domain totals match ``targets``.

    Targets are weights; the total of tokens stays as it is.  Domains that no document
    belongs to are left out.  Where the targets can't be met, the rates are those of the
    nearest totals reached within ``max_steps``.
    """
    n = len(domains)
    steps: list[list[float]] = []

    def rate() -> Column:
        if not steps:
            return F.lit(1.0)
        taken = F.array(*[F.array(*map(F.lit, step)) for step in steps])
        return F.aggregate(taken, F.lit(1.0), lambda r, g: F.greatest(F.lit(0.0), r - _dot(F.col("posterior"), g)))

    def totals() -> list[float]:
        row = members.select((rate() * F.col("tokens")).alias("t"), "posterior").agg(
            *[F.sum(F.col("t") * F.get("posterior", k)).alias(f"t{k}") for k in range(n)]
        ).first()
        return [float(x or 0.0) for x in row]

    mass = totals()
    weight = sum(targets.get(d, 0.0) for d, m in zip(domains, mass) if m > 0)
    if weight > 0:
        wanted = [sum(mass) * targets.get(d, 0.0) / weight for d in domains]
        now = mass
        while len(steps) < max_steps and max(abs(a - b) for a, b in zip(now, wanted)) > tolerance * sum(mass):
            steps.append([(a - b) / m if m > 0 else 0.0 for a, b, m in zip(now, wanted, mass)])
            now = totals()
    return members.withColumn("rate", rate())


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], doc_id: str = "doc_id", text: str = "text",
                   domain: str = "lang", max_rows: int = 20_000) -> DataFrame:
    """``doc_id, tokens, posterior, rate, copies`` for every document of ``docs``.

    ``posterior`` maps each domain to its probability.  ``copies`` rounds the rate up or down
    by a hash of the id, so that the copies add up to the rates.  Rows that share an id
    count as one document, null being an id too.  Documents without words keep the rate 1, and
    so do all when nothing is labelled.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id")).distinct()
    domains, likelihood = fit_domains(labelled, text, domain, max_rows)
    if domains:
        members = materialize(domain_posteriors(docs, domains, likelihood, doc_id, text), "domain-members")
        rated = fit_rates(members, domains, targets)
    else:
        rated = ids.limit(0).select("doc_id", F.lit(0).cast("long").alias("tokens"), F.array().cast("array<double>").alias("posterior"), F.lit(1.0).alias("rate"))
    rated = rated.withColumnRenamed("doc_id", "_id")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000.0
    names = F.array(*map(F.lit, domains)).cast("array<string>")
    return ids.join(rated, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.coalesce("tokens", F.lit(0)).alias("tokens"), F.map_from_arrays(names, F.col("posterior")).alias("posterior"),
        F.coalesce("rate", F.lit(1.0)).alias("rate"),
    ).withColumn("copies", F.floor(F.col("rate") + draw).cast("long"))
