"""Models over the incident feed: arrest prediction and location hotspots.

Both run distributed: the classifier is a Spark ML pipeline trained on a
deterministic hash split of incidents; the hotspot clustering runs Lloyd's
k-means iterations for every area at once, broadcasting the small table of
centroids (areas times k) so incident points are never shuffled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import age_band, day_part, hhmm_hour
from blotter.operators.versions import current_incidents
from blotter.plans.status import distinct_updates, present_status
from blotter.session import materialize, read_table

ARREST_STATUSES = ("AA", "JA")
FEATURES = ("area", "crm_cd", "premis_cd", "weapon_used_cd", "victim_band", "day_part")
# Share of incidents held out for evaluation, by a hash of the incident number.
HOLDOUT_PERCENT = 20


def closure_examples(incidents: DataFrame, updates: DataFrame) -> DataFrame:
    """One labelled row per current incident: categorical features and ``arrest`` (0/1)."""
    described = ("area", "crm_cd", "premis_cd", "weapon_used_cd", "vict_age", "time_occ")
    rows = present_status(current_incidents(incidents), distinct_updates(updates), also=described)

    def as_text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("none"))

    return rows.select(
        "dr_no",
        *[as_text(c).alias(c) for c in ("area", "crm_cd", "premis_cd", "weapon_used_cd")],
        age_band("vict_age").alias("victim_band"),
        F.coalesce(day_part(hhmm_hour("time_occ")), F.lit("none")).alias("day_part"),
        F.coalesce(F.col("status").isin(*ARREST_STATUSES), F.lit(False)).cast("double").alias("arrest"),
    )


def holdout_split(df: DataFrame, percent: int = HOLDOUT_PERCENT) -> tuple[DataFrame, DataFrame]:
    """(train, test) by a stable hash of ``dr_no``: the same incident always lands on the same side."""
    in_test = F.pmod(F.xxhash64("dr_no"), F.lit(100)) < percent
    return df.where(~in_test), df.where(in_test)


def closure_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in FEATURES]
    encoded = [f"{c}_vec" for c in FEATURES]
    return Pipeline(stages=[
        StringIndexer(inputCols=list(FEATURES), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="arrest", maxIter=50, regParam=0.01),
    ])


def closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the arrest classifier and report held-out quality, one row per metric."""
    examples = materialize(closure_examples(
        read_table(spark, data_dir, "incident_reports"), read_table(spark, data_dir, "status_updates")
    ))
    train, test = holdout_split(examples)
    model = closure_pipeline().fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="arrest", metricName="areaUnderROC").evaluate(scored)
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg((F.col("prediction") == F.col("arrest")).cast("double")).alias("accuracy"),
        F.avg("arrest").alias("arrest_rate"),
    )
    train_rows = train.count()

    def metric(name: str, value):
        return F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value"))

    return summary.select(F.inline(F.array(
        metric("train_rows", F.lit(train_rows)),
        metric("test_rows", F.col("test_rows")),
        metric("accuracy", F.col("accuracy")),
        metric("majority_accuracy", F.greatest(F.col("arrest_rate"), 1 - F.col("arrest_rate"))),
        metric("area_under_roc", F.lit(float(auc))),
    )))


# Clusters per area, Lloyd iterations, and the centroid shift (degrees) that stops early.
HOTSPOTS_PER_AREA = 5
KMEANS_ITERATIONS = 20
KMEANS_TOLERANCE = 1e-6


def _initial_centroids(points: DataFrame, k: int) -> DataFrame:
    """k starting centroids per area from spread quantiles of latitude and longitude."""
    fractions = [(i + 0.5) / k for i in range(k)]
    q = points.groupBy("area").agg(
        F.percentile_approx("lat", fractions, 1000).alias("_lat"),
        F.percentile_approx("lon", fractions, 1000).alias("_lon"),
    )
    return q.select(
        "area",
        F.posexplode(F.arrays_zip(F.col("_lat").alias("lat"), F.col("_lon").alias("lon"))).alias("cluster", "c"),
    ).select("area", "cluster", F.col("c.lat").alias("lat"), F.col("c.lon").alias("lon"))


def _assign(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Each point's nearest centroid of its area (squared planar distance)."""
    per_area = centroids.groupBy("area").agg(
        F.array_sort(F.collect_list(F.struct("cluster", "lat", "lon"))).alias("_centres")
    )
    # Bounded by areas times k rows, so the table is broadcast.
    joined = points.join(F.broadcast(per_area), "area")
    scored = F.transform(
        "_centres",
        lambda c: F.struct(
            ((F.col("lat") - c["lat"]) ** 2 + (F.col("lon") - c["lon"]) ** 2).alias("d"),
            c["cluster"].alias("cluster"),
        ),
    )
    return joined.withColumn("cluster", F.array_min(scored)["cluster"]).drop("_centres")


def hotspot_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = HOTSPOTS_PER_AREA,
    iterations: int = KMEANS_ITERATIONS,
    tolerance: float = KMEANS_TOLERANCE,
) -> DataFrame:
    """Hotspot centres per area by k-means over current incidents' coordinates (0,0 ignored)."""
    points = materialize(
        current_incidents(read_table(spark, data_dir, "incident_reports"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()
               & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
        .select("area", "lat", "lon")
    )
    centroids = materialize(_initial_centroids(points, k))
    done = 0
    for done in range(1, iterations + 1):
        moved = (
            _assign(points, centroids)
            .groupBy("area", "cluster")
            .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
        )
        # Clusters that lost every point keep their previous centre.
        updated = centroids.alias("o").join(moved.alias("n"), ["area", "cluster"], "left").select(
            "area", "cluster",
            F.coalesce(F.col("n.lat"), F.col("o.lat")).alias("lat"),
            F.coalesce(F.col("n.lon"), F.col("o.lon")).alias("lon"),
            (F.abs(F.coalesce(F.col("n.lat"), F.col("o.lat")) - F.col("o.lat"))
             + F.abs(F.coalesce(F.col("n.lon"), F.col("o.lon")) - F.col("o.lon"))).alias("_shift"),
        )
        updated = materialize(updated)
        shift = updated.agg(F.max("_shift")).first()[0] or 0.0
        centroids = updated.drop("_shift")
        if shift <= tolerance:
            break
    sizes = _assign(points, centroids).groupBy("area", "cluster").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    return centroids.join(sizes, ["area", "cluster"], "left").select(
        "area", F.col("cluster").cast("int").alias("cluster"),
        F.col("lat").alias("center_lat"), F.col("lon").alias("center_lon"),
        F.coalesce(F.col("incidents"), F.lit(0)).alias("incidents"),
        F.lit(done).alias("iterations"),
    )
