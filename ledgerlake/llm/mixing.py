"""Mix documents to target domain weights with soft domain membership.

A classifier learned from labelled rows gives every document a probability for
each domain. Projected-gradient least squares then finds a rate per document, not
below zero, such that the expected tokens of each domain meet their targets. A
rate depends only on its document and the sequence of domain errors so far, so
an iteration is one aggregation and nothing is written between iterations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

# Labelled rows that the classifier is fitted on at most, drawn from the whole table.
LABELLED_ROWS = 10_000
WORD_BUCKETS = 2_048
STEPS = 100
TOLERANCE = 1e-3  # largest relative error of a domain's tokens


def _words(text: str = "text") -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def _vectors(docs: DataFrame) -> DataFrame:
    """Adds features: the counts of hashed words, scaled to unit length."""
    counted = HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_BUCKETS).transform(docs.withColumn("words", _words()))
    return Normalizer(inputCol="counts", outputCol="features", p=2.0).transform(counted)


def domain_posteriors(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, list[str]]:
    """Probability of every domain for each document: doc_id, tokens and p; also the domains in order.

    ``labelled`` has text and domain. With one domain only, its probability is 1.
    """
    known = labelled.where("domain is not null").select("text", "domain")
    fraction = min(1.0, LABELLED_ROWS / max(1, known.count()))
    sample = stored(known.sample(fraction, seed=7).limit(LABELLED_ROWS) if fraction < 1 else known, "labelled")
    domains = [r[0] for r in sample.select("domain").distinct().orderBy("domain").collect()]
    tokens = F.size("words").cast("double").alias("tokens")
    if len(domains) < 2:
        p = F.array(*(F.lit(1.0) for _ in domains)).cast("array<double>").alias("p")
        return docs.withColumn("words", _words()).select("doc_id", tokens, p), domains
    label = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("double") - 1
    model = LogisticRegression(maxIter=30, regParam=1e-5, standardization=False, family="multinomial").fit(
        _vectors(sample).select("features", label.alias("label"))
    )
    scored = model.transform(_vectors(docs.select("doc_id", "text")))
    return scored.select("doc_id", tokens, vector_to_array("probability").alias("p")), domains


def _rate(p: str, errors: list[list[float]]) -> Column:
    """The document's rate after one projected step from 1 for each list of domain errors."""
    if not errors:
        return F.lit(1.0)
    steps = F.array(*(F.array(*map(F.lit, e)) for e in errors))
    slope = lambda e: F.aggregate(F.zip_with(p, e, lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)
    return F.aggregate(steps, F.lit(1.0), lambda rate, e: F.greatest(F.lit(0.0), rate - slope(e)))


def with_present_shares(labelled: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """The weights, and for each other domain of ``labelled`` (text, domain) its present share of the tokens.

    The given weights share what the others leave.
    """
    counted = labelled.where("domain is not null").groupBy("domain").agg(F.sum(F.size(_words())).alias("tokens")).collect()
    total = sum(r["tokens"] for r in counted) or 1
    others = {r["domain"]: r["tokens"] / total for r in counted if r["domain"] not in weights}
    return {d: w * (1 - sum(others.values())) for d, w in weights.items()} | others


def document_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """How often each document (doc_id, text) should occur in a mix with the given domain weights.

    ``labelled`` (text, domain) teaches the domains; domains without a weight, and
    weights of unknown domains, count as zero. The size of the mix is the
    smallest in which no rate is below 1, so that documents are repeated rather
    than lost; only documents likeliest of a domain without weight may fall to 0. Returns a row per input
    row: doc_id, tokens, domain (the likeliest), p (of all domains in
    alphabetical order), rate, and copies: the rate rounded up or down by a hash of
    the id, so that copies add up to the rates. Without any labels, every rate is
    1. Null and empty texts have no tokens and the domains' average membership.
    off_target is how far a domain's expected tokens are from its target, at most, as
    a share of its present tokens: more than ``TOLERANCE`` if the targets can't be met.
    """
    posteriors, domains = domain_posteriors(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), labelled)
    known = stored(posteriors, "posteriors")
    total = lambda rate: [F.sum(F.col("tokens") * F.col("p")[k] * rate) for k in range(len(domains))]
    errors: list[list[float]] = []
    off_target = 0.0
    share = [max(0.0, weights.get(d, 0.0)) for d in domains]
    if domains:
        now = [x or 0.0 for x in known.agg(*total(F.lit(1.0))).first()]
        size = max((n / w for n, w in zip(now, share) if w), default=0.0)
        scale, goal = [max(n, 1e-9) for n in now], [w * size for w in share]
        distance = lambda: max(abs(n - g) / s for n, g, s in zip(now, goal, scale)) if size else 0.0
        while len(errors) < STEPS and distance() > TOLERANCE:
            errors.append([(n - g) / s for n, g, s in zip(now, goal, scale)])
            now = [x or 0.0 for x in known.agg(*total(_rate("p", errors))).first()]
        off_target = distance()
    # Rates are linear in p until one reaches 0, so the lowest belongs to a document wholly of one domain.
    lowest = 1.0
    for k in (k for k, w in enumerate(share) if w):
        pure = 1.0
        for error in errors:
            pure = max(0.0, pure - error[k])
        lowest = min(lowest, pure)
    rate = F.round(_rate("p", errors) / (lowest or 1.0), 3)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    likeliest = F.element_at(F.array(*map(F.lit, domains)), F.array_position("p", F.array_max("p")).cast("int")) if domains else F.lit(None).cast("string")
    wanted = [d for d, w in zip(domains, share) if w]
    if len(wanted) < len(domains):  # a little of an unwanted domain must not cost a document of a wanted one
        rate = F.when(likeliest.isin(wanted), F.greatest(rate, F.lit(1.0))).otherwise(rate)
    return known.select("doc_id", F.col("tokens").cast("long").alias("tokens"), likeliest.alias("domain"), "p", rate.alias("rate")).withColumn(
        "copies", (F.floor("rate") + (part < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    ).withColumn("off_target", F.lit(float(off_target)))
