"""Quality classifier: a sparse ensemble of rules over text statistics.

Trees fitted on labelled documents are cut into their paths, each a conjunction
of conditions. A lasso logistic regression keeps the few rules that matter.
What remains is one Spark column expression, so scoring needs no model server
and no Python.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.llm.trees import Condition, about, paths, root_of, sigmoid
from swellgrade.sources.sinks import keep

# Labelled documents that the rules are fitted on, about; scoring covers all.
MOST_LABELLED = 20_000
TREES, DEPTH, LASSO = 12, 3, 0.002


def with_statistics(docs: DataFrame, text: Column) -> tuple[DataFrame, list[str]]:
    """(row, statistics) of each document, and the statistics' names. Those of texts without words are 0."""
    text = F.coalesce(text, F.lit(""))
    parts = docs.select(
        F.struct("*").alias("row"),
        F.length(text).alias("chars"),
        F.filter(F.split(text, r"\s+"), lambda word: word != "").alias("words"),
        F.filter(F.split(text, r"\n"), lambda line: line != "").alias("lines"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"),
        F.length(F.regexp_replace(text, r"[^\p{N}]+", "")).alias("digits"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")).alias("symbols"),
    )
    counts = parts.select(
        "row", "chars", "capitals", "digits", "symbols",
        F.size("words").alias("words"), F.size(F.array_distinct("words")).alias("distinct_words"),
        F.size("lines").alias("lines"), F.size(F.array_distinct("lines")).alias("distinct_lines"),
    )
    share = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    statistics = {
        "log_words": F.log1p("words"),
        "chars_per_word": share("chars", "words"),
        "words_per_line": share("words", "lines"),
        "capital_share": share("capitals", "chars"),
        "digit_share": share("digits", "chars"),
        "symbols_per_word": share("symbols", "words"),
        # Long texts repeat words by nature: distinct words against the square root of all.
        "distinct_word_share": share("distinct_words", "words"),
        "word_variety": F.col("distinct_words") / F.sqrt(F.greatest("words", F.lit(1))),
        "distinct_line_share": share("distinct_lines", "lines"),
    }
    return counts.select("row", F.struct(*[value.cast("double").alias(name) for name, value in statistics.items()]).alias("statistics")), list(statistics)


def _rule(conditions: tuple[Condition, ...], features: list[Column]) -> Column:
    """Whether a document meets all conditions."""
    met = F.lit(True)
    for feature, at_most, threshold in conditions:
        met = met & (features[feature] <= threshold if at_most else features[feature] > threshold)
    return met


def fit_rules(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> list[tuple[tuple[Condition, ...], float]]:
    """Weighted rules for label 1; the rule without conditions has the intercept.

    `labels` has doc_id and a label of 0 or 1; rows with other labels or
    without a document teach nothing. With no or only one kind of label, the
    intercept alone states it: even odds, or long odds for that label.
    """
    labelled = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen = about(labelled, F.col("doc_id"), most_labelled)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by most_labelled
    measured, names = with_statistics(known, F.col("text"))
    sample = keep(measured.select("row.label", "statistics.*").coalesce(8), "quality-sample")
    kinds = {row["label"] for row in sample.select("label").distinct().collect()}
    if len(kinds) < 2:
        return [((), {0.0: -5.0, 1.0: 5.0}.get(next(iter(kinds), None), 0.0))]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1, featureSubsetStrategy="all", subsamplingRate=0.5).fit(table)
    rules = sorted({path for tree in forest.trees for path in paths(root_of(tree))})
    features = [F.col(name) for name in names]
    met = sample.select("label", *[_rule(rule, features).cast("double").alias(f"rule_{i}") for i, rule in enumerate(rules)])
    met = VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=50, standardization=False).fit(met)
    weighted = [(rule, float(weight)) for rule, weight in zip(rules, lasso.coefficients.toArray(), strict=True) if weight]
    return [((), float(lasso.intercept)), *weighted]


def scored(docs: DataFrame, rules: list[tuple[tuple[Condition, ...], float]]) -> DataFrame:
    """(row, score): every document with its probability of label 1."""
    measured, names = with_statistics(docs, F.col("text"))
    features = [F.col(f"statistics.{name}") for name in names]
    margin = sum((F.when(_rule(rule, features), weight).otherwise(0.0) for rule, weight in rules), F.lit(0.0))
    return measured.select("row", sigmoid(margin).alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure the classifier on: about a third are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def rules_of(spark: SparkSession, docs: DataFrame, folder: str) -> list[tuple[tuple[Condition, ...], float]]:
    """Rules for good quality from the folder's labels, without the held-out documents."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    return fit_rules(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = scored(docs, rules_of(spark, docs, folder))
    return rows.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score at least 0.5, with all their columns."""
    return scored(docs, rules_of(spark, docs, folder)).where("score >= 0.5").select("row.*")
