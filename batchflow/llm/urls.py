"""URL filter: host and path rules, and boosted trees on lexical features for what no rule decides.

The URLs that rules decide are the labels.  A bounded sample of them trains
gradient-boosted trees on length, depth, digit ratio, entropy, parameter
counts and the block rate of the host's suffix; the trees judge all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict): fits the host and its subdomains where the path begins so; the longest rule wins.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
#: Distinct labelled URLs that train the trees, at most.
SAMPLE_URLS = 10_000
TREES, DEPTH = 10, 4
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_parts", "suffix_rate"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` and for NULL."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """``rule, verdict`` of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for h, p, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        found = F.when(fits, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(urls: DataFrame, url: str) -> DataFrame:
    """Adds the features of every URL but ``suffix_rate``, and the host's ``suffix``; expects ``host`` and ``path``."""
    u = F.coalesce(F.col(url), F.lit(""))
    n = F.greatest(F.length(u), F.lit(1))
    letters = F.sort_array(F.split(u, ""))
    # Shannon entropy: -sum p log p over the lengths of runs of equal characters.
    runs = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / n)
    return urls.withColumns({
        "length": F.length(u).cast("double"), "depth": F.regexp_count("path", F.lit("/")).cast("double"),
        "digit_ratio": F.regexp_count(u, F.lit("[0-9]")) / n,
        "entropy": F.aggregate(runs, F.lit(0.0), lambda a, p: a - p * F.log2(p)),
        "parameters": F.regexp_count(u, F.lit("[?&][^?&#]+")).cast("double"),
        "host_parts": (F.regexp_count("host", F.lit(r"\.")) + 1).cast("double"),
        "suffix": F.substring_index("host", ".", -1)})


def judge_urls(urls: DataFrame, url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Adds ``host, path, rule, verdict`` to every row; ``verdict`` is never NULL.

    NULL and malformed URLs have an empty host and path, so no rule fits them
    and the trees decide.  If the rules label all URLs alike, or none, there
    is nothing to learn: the rest gets that label, or ``allow``.  Columns of
    ``urls`` with a result's name are replaced.
    """
    own = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = split_url(F.col(url))
    d = urls.select(*own).withColumns({"host": host, "path": path})
    d = d.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = lexical_features(
        d.where("_found IS NOT NULL").select(F.col(url).alias("url"), "host", "path", (
            F.col("_found.verdict") == "block").cast("double").alias("label"))
        .distinct().orderBy(F.xxhash64("url"), "url").limit(SAMPLE_URLS), "url").persist()
    rates = {r["suffix"]: r["rate"] for r in labelled.groupBy("suffix").agg(F.avg("label").alias("rate")).collect()}
    kinds = [r["label"] for r in labelled.select("label").distinct().collect()]
    if len(kinds) < 2:
        labelled.unpersist()
        other = F.lit("block" if kinds == [1.0] else "allow")
    else:
        def rated(x: DataFrame) -> DataFrame:
            # A suffix without labels gets the middle.
            rate = F.create_map(*[F.lit(v) for kv in rates.items() for v in kv])[F.col("suffix")]
            return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(
                x.withColumn("suffix_rate", F.coalesce(rate, F.lit(0.5))))
        model = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=7).fit(
            rated(labelled).select("_features", "label"))
        labelled.unpersist()
        model.setPredictionCol("_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability")
        named = [F.col(c).alias(f"_own_{i}") for i, c in enumerate(own)]
        renamed = d.select(*named, "host", "path", "_found")
        judged = model.transform(rated(lexical_features(renamed, f"_own_{own.index(url)}")))
        d = judged.select(*[F.col(f"_own_{i}").alias(c) for i, c in enumerate(own)], "host", "path", "_found",
                          vector_to_array("_probability")[1].alias("_block"))
        other = F.when(F.col("_block") > 0.5, "block").otherwise("allow")
    return d.select(*own, "host", "path", F.col("_found.rule").alias("rule"),
                    F.coalesce(F.col("_found.verdict"), other).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")).drop("url")
