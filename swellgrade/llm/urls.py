"""URL filter: rules first, then gradient-boosted trees over the look of the URL.

All work is DataFrame functions: the fitted trees become nested conditions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.llm.trees import about, root_of, tree_value
from swellgrade.sources.sinks import keep

#: (verdict, host, path): a rule fits its host with all subdomains, and paths that start with its own.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Labelled URLs that the trees are fitted on, about.
MOST_LABELLED = 20_000
TREES, DEPTH = 10, 4
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, ASCII letters in lower case; empty if there is none."""
    return F.translate(_part(url, 1), _CAPITALS, _CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = (F.concat(F.lit("."), host).endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character, from how often each occurs."""
    size = F.length(text)

    def add(total: Column, character: Column) -> Column:
        times = F.greatest(size - F.length(F.replace(text, character, F.lit(""))), F.lit(1)).cast("double")
        return total + times * F.log2(times)

    return F.log2(F.greatest(size, F.lit(1))) - F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), add) / F.greatest(size, F.lit(1))


def lexical_features(url: Column, host: Column, path: Column, suffix_share: Column) -> dict[str, Column]:
    """Measures of the URL's text alone."""
    url = F.coalesce(url, F.lit(""))
    count = lambda text, pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_labels": count(host, r"\."),
        "depth": count(path, "/"),
        "digit_ratio": count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
        "host_hyphens": count(host, "-"),
        "entropy": _entropy(url),
        "parameters": F.when(url.contains("?"), 1 + count(F.regexp_extract(url, r"\?([^#]*)", 1), "&")).otherwise(0),
        "fragment": url.contains("#"),
        "secure": url.startswith("https:"),
        "suffix_share": suffix_share,
    }
    return {name: value.cast("double") for name, value in features.items()}


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


Verdict = Callable[[Column, Column, Column, Column], Column]


def fit_filter(urls: DataFrame, most_labelled: int = MOST_LABELLED) -> tuple[DataFrame, Verdict]:
    """How often each host suffix is allowed, and trees fitted on `urls` (url, verdict).

    The first is a stored table (suffix, suffix_share). The second gives the
    verdict for url, host, path and the suffix's share, which is null for a
    suffix that no labelled URL has. With no or only one kind of verdict to
    learn from, all URLs get that one, or `allow`.
    """
    labelled = about(urls.where("verdict in ('allow', 'block')").distinct(), F.col("url"), most_labelled)
    labelled = labelled.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), (F.col("verdict") == "allow").cast("double").alias("label"))
    labelled = keep(labelled.coalesce(8), "labelled-urls")
    total = labelled.agg(F.avg("label")).first()[0]
    by_suffix = labelled.groupBy(suffix_of(F.col("host")).alias("suffix")).agg(F.sum("label").alias("allowed"), F.count("*").alias("n"))
    average = F.lit(float(total or 0))
    shares = keep(by_suffix.select("suffix", ((F.col("allowed") + 10 * average) / (F.col("n") + 10)).alias("suffix_share")), "url-suffixes")
    if total in (None, 0.0, 1.0):
        return shares, lambda url, host, path, share: F.lit("block" if total == 0.0 else "allow")

    def features(url: Column, host: Column, path: Column, share: Column) -> dict[str, Column]:
        return lexical_features(url, host, path, F.coalesce(share, average))

    own = features(F.col("url"), F.col("host"), F.col("path"), F.col("suffix_share"))
    measured = labelled.withColumn("suffix", suffix_of(F.col("host"))).join(shares, "suffix")
    sample = keep(measured.select("label", *[value.alias(name) for name, value in own.items()]), "url-features")
    table = VectorAssembler(inputCols=list(own), outputCol="features").transform(sample)
    boosted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(table)
    roots = [(root_of(tree), float(weight)) for tree, weight in zip(boosted.trees, boosted.treeWeights, strict=True)]

    def verdict(url: Column, host: Column, path: Column, share: Column) -> Column:
        # One struct keeps the features from being computed once for each tree node.
        named = F.struct(*[value.alias(name) for name, value in features(url, host, path, share).items()])
        margin = lambda f: sum((weight * tree_value(root, [f[name] for name in own]) for root, weight in roots), F.lit(0.0))
        return F.when(F.transform(F.array(named), margin)[0] > 0, "allow").otherwise("block")

    return shares, verdict


def judged(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(row, host, path, rule, verdict) of every page.

    The longest fitting rule decides. Where none fits, trees decide that are
    fitted on the URLs which rules decide. Null URLs, and those without `://`,
    have an empty host and path, so no rule with a path fits them.
    """
    parts = pages.select(F.struct("*").alias("row"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("found", rule_of(F.col("host"), F.col("path"), rules))
    shares, model = fit_filter(ruled.where("found is not null").select("row.url", "found.verdict"))
    ruled = ruled.withColumn("suffix", suffix_of(F.col("host"))).join(shares, "suffix", "left")
    by_look = model(F.col("row.url"), F.col("host"), F.col("path"), F.col("suffix_share"))
    return ruled.select("row", "host", "path", "found.rule", F.coalesce("found.verdict", by_look).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every crawled page, by its URL."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged(pages).select("row.page_id", "host", "path", "rule", "verdict")
