"""Models over the current catalog, trained and scored with Spark ML.

* ``kmeans_dimensions``: k-means on standardised width, height, depth and
  weight, for grouping products into packaging classes.
* ``impute_category``: a multinomial naive Bayes classifier over title
  words, word pairs and tags, on chi-squared-selected features, predicts
  the category of products filed under ``misc``.
  Products with ``id % 5 = 0`` are held out from training so its accuracy
  can be measured on them.
* ``price_anomalies``: a linear model of log price given category, brand,
  weight and dimensions; residuals are standardised per category and
  ``|z| >= 3`` is flagged.
* ``stock_out_forecast``: a least-squares trend of each product's recent
  daily stock (``regr_slope``), extrapolated three days ahead.

Training and scoring run on executors; nothing is collected but model
coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, OneHotEncoder, StandardScaler, StringIndexer,
                                UnivariateFeatureSelector, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchflow.functions.text import title_tokens
from batchflow.operators.quality import search
from batchflow.plans.catalog import CATEGORY_PATTERN
from batchflow.plans.warehouse import current_snapshot, daily_state

DIMENSIONS = ["width", "height", "depth", "weight"]


def kmeans_dimensions(warehouse: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """``id, cluster``, the measures and ``distance`` of every current product; one that lacks a measure has no cluster."""
    cur = current_snapshot(warehouse)
    ok = F.lit(True)
    for c in DIMENSIONS:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    rows = cur.where(ok).select("id", *DIMENSIONS)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=DIMENSIONS, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipe.fit(rows)
    scored = model.transform(rows)
    centers = model.stages[-1].clusterCenters()
    spark = warehouse.sparkSession
    cdf = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                "cluster int, center array<double>")
    feats = scored.select("id", *DIMENSIONS, F.col("cluster").cast("int"),
                          vector_to_array("features").alias("_f"))
    joined = feats.join(F.broadcast(cdf), "cluster")
    dist = F.sqrt(F.aggregate(F.zip_with("_f", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, x: acc + x))
    found = joined.select("id", "cluster", *DIMENSIONS, dist.alias("distance"))
    return found.unionByName(cur.where(~ok).select("id", *DIMENSIONS), allowMissingColumns=True)


def _text_features(df: DataFrame) -> DataFrame:
    """Distinct words of a product: title tokens without model codes, their bigrams, and tags."""
    empty = F.array().cast("array<string>")
    words = F.filter(F.coalesce(title_tokens("title"), empty), lambda w: ~w.rlike("[0-9]") & (F.length(w) > 1))
    df = NGram(n=2, inputCol="_t", outputCol="_bi").transform(df.withColumn("_t", words))
    tags = F.transform(F.coalesce(F.col("tags"), empty), lambda t: F.concat(F.lit("tag:"), F.lower(F.trim(t))))
    return df.withColumn("_words", F.array_distinct(F.concat("_t", "_bi", F.filter(tags, lambda w: w.isNotNull()))))


def impute_category(warehouse: DataFrame, top_features: int = 300, smoothing: float = 0.05,
                    num_features: int = 1 << 16) -> DataFrame:
    """``id, category, predicted`` for every current product; held-out ids (``id % 5 = 0``) are not trained on.

    Words are hashed into binary presence features, the ``top_features``
    most category-dependent ones are kept by a chi-squared test (generic
    adjectives carry no signal), and a multinomial naive Bayes model is
    fitted; each step is a distributed aggregation.
    """
    cur = _text_features(current_snapshot(warehouse).select("id", "title", "tags", "category"))
    labelled = (F.col("category") != "misc") & search(F.col("category"), CATEGORY_PATTERN)
    train = cur.where(labelled & (F.col("id") % 5 != 0))
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep").fit(train)
    selector = (UnivariateFeatureSelector(featuresCol="_tf", outputCol="features", labelCol="label",
                                          selectionMode="numTopFeatures")
                .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(top_features))
    pipe = Pipeline(stages=[
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features, binary=True),
        indexer,
        selector,
        NaiveBayes(smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
    ])
    model = pipe.fit(train)
    return model.transform(cur).select("id", "category", "predicted")


def price_anomalies(warehouse: DataFrame, threshold: float = 3.0) -> DataFrame:
    """``id, category, brand, price, expected_price, z_score, is_anomaly`` of every current product.

    Those without a positive price have no scores.
    """
    cur = current_snapshot(warehouse)
    ok = F.coalesce((F.col("price") > 0) & ~F.isnan("price"), F.lit(False))
    num = []
    rows = cur.where(ok).select("id", "category", "brand", "price", *DIMENSIONS)
    # Spark ML cannot name a one-hot slot after an empty string.
    rows = rows.withColumns({f"_{c}_key": F.when(F.col(c) == "", F.lit("(empty)")).otherwise(F.col(c))
                             for c in ("category", "brand")})
    for c in DIMENSIONS:
        rows = rows.withColumn(f"_{c}", F.when(F.col(c).isNull() | F.isnan(c), 0.0).otherwise(F.log1p(F.abs(c))))
        rows = rows.withColumn(f"_{c}_na", (F.col(c).isNull() | F.isnan(c)).cast("double"))
        num += [f"_{c}", f"_{c}_na"]
    rows = rows.withColumn("_y", F.log("price"))
    pipe = Pipeline(stages=[
        StringIndexer(inputCols=["_category_key", "_brand_key"], outputCols=["_ci", "_bi"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["_ci", "_bi"], outputCols=["_cv", "_bv"], handleInvalid="keep"),
        VectorAssembler(inputCols=["_cv", "_bv", *num], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="_y", predictionCol="_yhat", regParam=0.01),
    ])
    scored = pipe.fit(rows).transform(rows).withColumn("_r", F.col("_y") - F.col("_yhat"))
    spread = scored.groupBy("category").agg(F.stddev_samp("_r").alias("_sd"), F.avg("_r").alias("_mu"))
    j = scored.join(spread.withColumnRenamed("category", "_of"), F.col("category").eqNullSafe(F.col("_of")))
    z = F.when(F.col("_sd") > 0, (F.col("_r") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    found = j.select("id", "category", "brand", "price", F.exp("_yhat").alias("expected_price"),
                     z.alias("z_score"), (F.abs(z) >= threshold).alias("is_anomaly"))
    return found.unionByName(cur.where(~ok).select("id", "category", "brand", "price"), allowMissingColumns=True)


def stock_out_forecast(warehouse: DataFrame, horizon_days: int = 3, history_days: int = 7) -> DataFrame:
    """Per product listed on its last date: trend of stock over its last ``history_days`` states.

    ``will_stock_out`` is true when stock is already 0 or the trend reaches
    0 within ``horizon_days`` after the last date.
    """
    state = daily_state(warehouse).select("id", "dt", "stock", F.to_date("dt").alias("day"))
    w = Window.partitionBy("id").orderBy(F.col("day").desc())
    recent = state.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= history_days)
    x = F.datediff("day", F.lit("2000-01-01")).cast("double")
    fit = recent.groupBy("id").agg(
        F.max("day").alias("last_day"),
        F.max_by("stock", "day").alias("last_stock"),
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col("stock").cast("double"), x).alias("slope"))
    days_to_zero = F.when(F.col("last_stock") <= 0, F.lit(0.0)).when(
        F.col("slope") < 0, F.col("last_stock") / -F.col("slope"))
    return fit.select("id", "last_day", F.col("last_stock").cast("bigint"), F.col("points").cast("int"),
                      F.coalesce(F.col("slope"), F.lit(0.0)).alias("daily_change"),
                      days_to_zero.alias("days_to_zero"),
                      F.coalesce(days_to_zero <= horizon_days, F.lit(False)).alias("will_stock_out"))
