"""Held-out models: does loudness, length or tempo predict hotness, and what predicts the combined cluster?

Tracks are split by a hash of their id into about 80% train and 20% test, so
the split is reproducible and needs no shuffle. Models are Spark ML
estimators fitted on the training rows only; metrics are aggregates of the
test predictions.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.parsing import is_valid_measure, parse_measure
from cadence.plans import song_kmeans
from cadence.sources.tables import SONGS, read_table

TRAIN_PERCENT = 80
# Of these, so many fit the trees among which the others choose.
FIT_PERCENT = 60
# Depth 0 is the majority class.
TREE_DEPTHS = (0, 2, 5)
REGRESSION_SETS = {"loudness": ["loudness"], "duration": ["duration"], "tempo": ["tempo"], "all": ["loudness", "duration", "tempo"]}
CLASSIFIER_SETS = {
    "loudness": ["loudness"],
    "duration": ["duration"],
    "tempo": ["tempo"],
    "song_hotness": ["song_hotness"],
    "all": ["loudness", "duration", "tempo", "song_hotness"],
}


def is_train(track_id, percent: int = TRAIN_PERCENT) -> F.Column:
    c = F.col(track_id) if isinstance(track_id, str) else track_id
    return F.pmod(F.xxhash64(c), F.lit(100)) < F.lit(percent)


def hotness_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear models of song hotness on each feature and all three, against the train-mean baseline."""
    raw = read_table(spark, tables_dir, SONGS).filter(is_valid_measure(F.col("song_hotness"))).dropDuplicates(["track_id"])
    data = raw.select(
        "track_id",
        parse_measure(F.col("song_hotness")).alias("label"),
        *[parse_measure(F.col(c)).alias(c) for c in ("loudness", "duration", "tempo")],
        is_train("track_id").alias("train"),
    ).cache()
    try:
        train, test = data.filter("train"), data.filter("NOT train")
        mean = train.agg(F.avg("label")).collect()[0][0]
        rows = []
        for name, cols in REGRESSION_SETS.items():
            va = VectorAssembler(inputCols=cols, outputCol="features")
            model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.0).fit(va.transform(train))
            pred = model.transform(va.transform(test))
            m = pred.agg(
                F.count(F.lit(1)).alias("n"),
                F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
                F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("base"),
            ).collect()[0]
            rows.append((name, m["rmse"], m["base"], int(m["n"])))
        n_train = train.count()
    finally:
        data.unpersist()
    out = []
    for name, rmse, base, n_test in rows:
        r2 = 1.0 - (rmse * rmse) / (base * base) if base else None
        out.append((name, n_train, n_test, rmse, base, r2))
    return spark.createDataFrame(out, "feature_set string, n_train bigint, n_test bigint, rmse double, baseline_rmse double, r2 double")


def _right(model, rows: DataFrame) -> tuple[int, float]:
    """Number of rows and the share of them that the model labels rightly."""
    hit = F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0))
    return tuple(model.transform(rows).agg(F.count(F.lit(1)), F.coalesce(hit, F.lit(0.0))).first())


def best_depth(tree: DecisionTreeClassifier, fit: DataFrame, choose: DataFrame) -> int:
    """The depth that labels ``choose`` best; a deeper tree must gain more than chance (two standard errors)."""
    best, share = TREE_DEPTHS[0], None
    for depth in TREE_DEPTHS:
        n, right = _right(tree.copy({tree.maxDepth: depth}).fit(fit), choose)
        if share is None or right > share + 2 * (share * (1 - share) / max(1, n)) ** 0.5:
            best, share = depth, right
    return best


def combined_hotness_classifier(spark: SparkSession, tables_dir: str, seed: int | None = None) -> DataFrame:
    """Decision trees predicting the combined-hotness k-means cluster, against the majority class.

    Each tree's depth is chosen on part of the training rows, so that features which say nothing give the majority class.
    """
    labelled = song_kmeans.kmeans_combined_hotness(spark, tables_dir, seed=seed).select("track_id", "cluster").dropDuplicates(["track_id"])
    raw = read_table(spark, tables_dir, SONGS).dropDuplicates(["track_id"])
    feats = raw.select("track_id", *[parse_measure(F.col(c)).alias(c) for c in ("loudness", "duration", "tempo", "song_hotness")])
    data = feats.join(labelled, "track_id").select(
        "*", F.col("cluster").cast("double").alias("label"), is_train("track_id").alias("train"), is_train("track_id", FIT_PERCENT).alias("fit")
    ).cache()
    try:
        train, test = data.filter("train"), data.filter("NOT train")
        counts = train.groupBy("label").count().orderBy(F.desc("count"), F.asc("label")).collect()
        majority = counts[0]["label"] if counts else 0.0
        n_train = train.count()
        out = []
        for name, cols in CLASSIFIER_SETS.items():
            va = VectorAssembler(inputCols=cols, outputCol="features")
            tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", minInstancesPerNode=50, seed=7)
            depth = best_depth(tree, va.transform(train.filter("fit")), va.transform(train.filter("NOT fit")))
            model = tree.copy({tree.maxDepth: depth}).fit(va.transform(train))
            pred = model.transform(va.transform(test))
            m = pred.agg(
                F.count(F.lit(1)).alias("n"),
                F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("acc"),
                F.avg(F.when(F.lit(majority) == F.col("label"), 1.0).otherwise(0.0)).alias("base"),
            ).collect()[0]
            out.append((name, n_train, int(m["n"]), m["acc"], m["base"]))
    finally:
        data.unpersist()
    return spark.createDataFrame(out, "feature_set string, n_train bigint, n_test bigint, accuracy double, baseline_accuracy double")
