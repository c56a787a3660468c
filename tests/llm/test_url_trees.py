"""The compiled URL trees against the fitted model, and on made-up URLs."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from swellgrade.llm import urls

# Made up: addresses with long numeric paths are blocked.
LABELLED = [(f"http://site{i % 7}.test/{'read' if i % 2 else '9' * (i % 23 + 5)}/{i}", "allow" if i % 2 else "block") for i in range(400)]


def test_compiled_trees_decide_as_the_fitted_model(spark, monkeypatch):
    fitted = []
    fit = GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, table: fitted.append((fit(self, table), table.drop("features"))) or fitted[-1][0])
    labelled = spark.createDataFrame(LABELLED, "url string, verdict string")
    _, verdict = urls.fit_filter(labelled)
    model, sample = fitted[0]
    names = [name for name in sample.columns if name != "label"]
    expected = model.transform(VectorAssembler(inputCols=names, outputCol="features").transform(sample)).groupBy("prediction").count().collect()
    host, path = urls.host_of(F.col("url")), urls.path_of(F.col("url"))
    found = labelled.groupBy(verdict(F.col("url"), host, path, F.lit(0.5)).alias("verdict")).count().collect()
    assert {("allow" if row[0] else "block"): row[1] for row in expected} == {row[0]: row[1] for row in found} == {"allow": 200, "block": 200}


def test_unknown_suffixes_and_one_sided_labels(spark):
    rows = [("http://a.org/x", "c"), ("http://b.com/fr/x", "c"), ("http://c.com/de/x", "c"), ("http://d.zz/x", "c"), (None, "c"), (None, "c")]
    judged = urls.judged(spark.createDataFrame(rows, "url string, suffix string")).select("row.url", "row.suffix", "verdict").collect()
    assert len(judged) == 6 and {row["verdict"] for row in judged} <= {"allow", "block"}
    for verdict in ("allow", "block"):
        _, decide = urls.fit_filter(spark.createDataFrame([("http://a.org/", verdict)], "url string, verdict string"))
        assert spark.range(1).select(decide(*[F.lit("x")] * 4)).first()[0] == verdict
