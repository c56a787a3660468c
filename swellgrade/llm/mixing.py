"""Mixing documents to target weights of their domains.

A classifier fitted on labelled documents gives every document a probability
for each domain. Rates, the expected number of times a document is used, are
then fitted by projected-gradient least squares so that the expected tokens of
each domain meet its target.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.llm.trees import about
from swellgrade.sources.sinks import keep

# Labelled documents that the classifier is fitted on, about; rates cover all.
MOST_LABELLED = 5_000
WORD_FEATURES = 1 << 10
# Target weights are the domains' token shares to this power: below 1, small domains gain.
SMOOTHING = 0.7
MOST_STEPS, TOLERANCE = 60, 1e-3


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")


def fit_domains(labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> tuple[PipelineModel, list[str]] | None:
    """A classifier of `words` fitted on `labelled` (doc_id, text, domain), and its domains; None without two domains to tell apart."""
    known = labelled.where("domain is not null and text is not null").select("doc_id", "text", "domain")
    sample = keep(about(known, F.col("doc_id"), most_labelled).select(_words(F.col("text")).alias("words"), "domain").repartition(8), "labelled-domains")
    if sample.select("domain").distinct().count() < 2:
        return None
    stages = [
        StringIndexer(inputCol="domain", outputCol="label"),
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
        LogisticRegression(maxIter=25, regParam=1e-3),
    ]
    model = Pipeline(stages=stages).fit(sample)
    return PipelineModel(model.stages[1:]), list(model.stages[0].labels)


def with_posteriors(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(row, n_tokens, posterior): each document's word count and domain probabilities.

    Without a model there is one domain that holds everything. Texts without
    words get the classifier's prior.
    """
    measured = docs.select(F.struct("*").alias("row"), _words(F.col("text")).alias("words"))
    if model is None:
        return measured.select("row", F.size("words").cast("long").alias("n_tokens"), F.array(F.lit(1.0)).alias("posterior"))
    return model.transform(measured).select("row", F.size("words").cast("long").alias("n_tokens"), vector_to_array("probability").alias("posterior"))


def rate_of(posterior: Column, steps: list[list[float]], least: float = 0.0, most: float = np.inf) -> Column:
    """A document's rate after gradient steps from 1, each projected back to [least, most]."""
    taken = F.array(*[F.array(*map(F.lit, step)) for step in steps]) if steps else F.array().cast("array<array<double>>")

    def descend(rate: Column, step: Column) -> Column:
        slope = F.aggregate(F.zip_with(posterior, step, lambda p, s: p * s), F.lit(0.0), lambda total, part: total + part)
        return F.least(F.greatest(rate - slope, F.lit(least)), F.lit(most))

    return F.aggregate(taken, F.lit(min(max(1.0, least), most)), descend)


def fit_rates(measured: DataFrame, targets: list[float], least: float = 0.0, most: float = np.inf) -> list[list[float]]:
    """Gradient steps for `rate_of` that bring the expected tokens of each domain to its target.

    `measured` has n_tokens and posterior. The residual of each domain is taken
    relative to its tokens, so a full step is safe. Documents whose posteriors
    agree to a hundredth are added up once, before the first step; each step is
    one pass over these sums. Steps end when the targets are met, or when they
    bring them no nearer (see `domain_tokens` for what was reached).
    """
    first = measured.select("posterior").first()
    if first is None:
        return []
    domains = len(first[0])
    sums = [F.sum(F.col("n_tokens") * F.col("posterior")[k]) for k in range(domains)]
    alike = F.transform("posterior", lambda share: F.round(share, 2))
    cells = keep(measured.where("n_tokens > 0").groupBy(alike.alias("alike")).agg(F.array(*sums).alias("tokens")).select("tokens"), "posterior-cells")

    def totals(steps: list[list[float]]) -> np.ndarray:
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                tokens = np.stack(batch["tokens"].to_list()) if len(batch) else np.zeros((0, domains))
                posterior = tokens / tokens.sum(axis=1, keepdims=True)
                rate = np.full(len(tokens), min(max(1.0, least), most))
                for step in steps:
                    rate = np.clip(rate - posterior @ np.array(step), least, most)
                yield pd.DataFrame({"tokens": [rate @ tokens]})

        parts = cells.mapInPandas(add_up, "tokens array<double>").collect()  # one short row per batch of cells
        return np.sum([row["tokens"] for row in parts], axis=0) if parts else np.zeros(domains)

    have = totals([]) / min(max(1.0, least), most)
    steps: list[list[float]] = []
    for _ in range(MOST_STEPS):
        off = np.divide(totals(steps) - targets, have, out=np.zeros(domains), where=have > 0)
        if np.abs(off).max() < TOLERANCE or steps and np.abs(off - steps[-1]).max() < TOLERANCE / 10:
            break  # met, or as near as the bounds allow
        steps.append(off.tolist())
    return steps


def copies_of(rate: Column, key: Column) -> Column:
    """A whole number of uses whose expected value is the rate; the same for the same key."""
    chance = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1_000_003)) / 1_000_003
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def target_tokens(have: list[float], domains: list[str], weights: dict[str, float] | None) -> list[float]:
    """Tokens that each domain should get, from what it has.

    Given weights share out as many tokens as there are; domains without a
    weight get none. By default, domains get their shares to the power
    `SMOOTHING`, at a total that uses no domain less than once.
    """
    if weights is not None:
        total = sum(weights.get(domain, 0.0) for domain in domains) or 1.0
        return [weights.get(domain, 0.0) / total * sum(have) for domain in domains]
    wanted = [tokens**SMOOTHING for tokens in have]
    scale = max((tokens / weight for tokens, weight in zip(have, wanted, strict=True) if weight), default=0.0)
    return [scale * weight for weight in wanted]


def domain_tokens(rates: DataFrame, domains: list[str]) -> list[float]:
    """Expected tokens of each domain if documents (n_tokens, posterior, rate) are used at their rate, or once without one."""
    uses = F.col("n_tokens") * (F.col("rate") if "rate" in rates.columns else F.lit(1.0))
    return [float(total or 0) for total in rates.agg(*[F.sum(uses * F.col("posterior")[k]) for k in range(len(domains))]).first()]


class Mix(NamedTuple):
    """Rated documents, and what the mix of domains comes to."""

    #: (row, n_tokens, posterior, rate) of every document
    rated: DataFrame
    #: (doc_id, n_tokens, posterior, rate), stored
    narrow: DataFrame
    domains: list[str]
    #: tokens that each domain should get, and those expected at the fitted rates
    target: list[float]
    expected: list[float]


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> Mix:
    """Rates of `docs` (doc_id, text, ...) that give the domains of `labelled` (doc_id, text, domain) their target weights.

    Without given weights, no document's rate is below 1. A target that can't
    be met, such as tokens for a domain without documents, shows as a
    difference between `target` and `expected`.
    """
    fitted = fit_domains(labelled)
    model, domains = fitted or (None, ["all"])
    measured = with_posteriors(docs, model)
    narrow = keep(measured.select("row.doc_id", "n_tokens", "posterior"), "domain-posteriors")
    target = target_tokens(domain_tokens(narrow, domains), domains, weights if fitted else None)
    least = 1.0 if weights is None else 0.0
    rate = rate_of(F.col("posterior"), fit_rates(narrow, target, least), least)
    # Stored, so that each document's rate is computed once.
    rated = keep(narrow.withColumn("rate", rate), "document-rates")
    return Mix(measured.withColumn("rate", rate), rated, domains, target, domain_tokens(rated, domains))


def document_rates(spark: SparkSession, folder: str, weights: dict[str, float] | None = None) -> DataFrame:
    """Domain, rate and number of uses of every document, with the target and expected tokens of its domain.

    The domains are the languages that documents are labelled with. Texts
    without words have no tokens and the classifier's prior as their domain.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = mixing_rates(docs.select("doc_id", "text"), docs.select("doc_id", "text", F.col("lang").alias("domain")), weights)
    likeliest = F.array_position("posterior", F.array_max("posterior")).cast("int")
    of_domain = lambda values: F.element_at(F.array(*map(F.lit, values)), likeliest)
    return mix.narrow.select(
        "doc_id", "n_tokens", of_domain(mix.domains).alias("domain"), F.array_max("posterior").alias("certainty"),
        "rate", copies_of(F.col("rate"), F.col("doc_id")).alias("copies"),
        of_domain(mix.target).alias("domain_target"), of_domain(mix.expected).alias("domain_expected"),
    )


def mixed_documents(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """`docs` with each row repeated by its number of uses; all columns kept.

    Without given weights every row stays at least once, those with a null or
    empty text included. With weights, rows of domains that have too much are
    left out in part. An empty table stays empty.
    """
    mix = mixing_rates(docs, docs.select("doc_id", "text", F.col("lang").alias("domain")), weights)
    uses = copies_of(F.col("rate"), F.col("row.doc_id"))
    uses = F.greatest(uses, F.lit(1)) if weights is None else uses
    used = mix.rated.select("row", uses.alias("uses")).where("uses > 0")
    return used.select("row", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("row.*")
