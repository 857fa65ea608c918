"""How likely is a decided speed-reducer request to be approved?

A logistic regression (Spark ML, trained on the cluster) over the request's
borough, the street's traffic direction and the crash history at its
location: crashes there before the request date, in total and in the year
before.  Requests are split deterministically into training and held-out
parts by a hash of the request id, so reruns give the same split and model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadmart.functions import categories

HELD_OUT_SHARE = 0.2


def decided_requests(staged_requests: DataFrame, staged_crashes: DataFrame) -> DataFrame:
    """Approved or denied requests with their features and label."""
    decided = staged_requests.where(
        (categories.is_approved("status_category") | categories.is_denied("status_category"))
        & F.col("request_date").isNotNull())
    req = decided.select(
        "request_id", F.coalesce("borough", F.lit("UNKNOWN")).alias("borough"),
        F.coalesce("traffic_direction_desc", F.lit("UNKNOWN")).alias("direction"),
        F.col("street"), F.col("zip_code"), F.col("borough").alias("_b"),
        F.to_date("request_date").alias("request_day"),
        F.when(categories.is_approved("status_category"), 1.0).otherwise(0.0).alias("label"))
    # Crash history per location and month: one row per location-month, so
    # the join below fans out at most to the months of a location.
    monthly = (staged_crashes.where(F.col("crash_datetime").isNotNull())
               .groupBy("street", "zip_code", F.col("borough").alias("_b"),
                        F.trunc(F.to_date("crash_datetime"), "month").alias("crash_month"))
               .agg(F.count(F.lit(1)).alias("crashes")))
    keys = ["street", "zip_code", "_b"]
    joined = req.join(monthly, [req[k].eqNullSafe(monthly[k]) for k in keys], "left")
    before = F.col("crash_month") < F.trunc("request_day", "month")
    recent = before & (F.col("crash_month") >= F.add_months(F.trunc("request_day", "month"), -12))
    feats = joined.groupBy(req["request_id"], "borough", "direction", "request_day", "label").agg(
        F.coalesce(F.sum(F.when(before, F.col("crashes"))), F.lit(0)).cast("double").alias("prior_crashes"),
        F.coalesce(F.sum(F.when(recent, F.col("crashes"))), F.lit(0)).cast("double").alias("recent_crashes"))
    bucket = F.pmod(F.xxhash64("request_id"), F.lit(100))
    return feats.select(
        "request_id", "borough", "direction", "prior_crashes", "recent_crashes", "label",
        F.log1p("prior_crashes").alias("log_prior_crashes"), F.log1p("recent_crashes").alias("log_recent_crashes"),
        F.when(bucket < int(HELD_OUT_SHARE * 100), F.lit("held_out")).otherwise(F.lit("train")).alias("split"))


def approval_model(staged_requests: DataFrame, staged_crashes: DataFrame) -> DataFrame:
    """Fit on the training split; score every decided request.

    Returns request_id, borough, direction, prior_crashes, recent_crashes,
    approved (the label), approval_probability and split.
    """
    data = decided_requests(staged_requests, staged_crashes).persist()
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["borough", "direction"], outputCols=["borough_ix", "direction_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["borough_ix", "direction_ix"], outputCols=["borough_vec", "direction_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["borough_vec", "direction_vec", "log_prior_crashes", "log_recent_crashes"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
    ])
    fitted = pipeline.fit(data.where(F.col("split") == "train"))
    scored = fitted.transform(data)
    return scored.select(
        "request_id", "borough", "direction", "prior_crashes", "recent_crashes",
        F.col("label").cast("int").alias("approved"),
        vector_to_array("probability")[1].alias("approval_probability"), "split")
