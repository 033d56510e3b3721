"""Click propensity: the chance that an exposed target-customer session clicks.

Examples are sessions with an exposure (stage 03) and a customer row.  Features come only
from the session's first exposure (source, channel, device type, UTC hour) and its earliest
customer row (age band, gender, area, targeting model and version); the label is whether
the session has a click on any day, and it never feeds a feature.  Sessions whose first
exposure arrived before the split day train a logistic regression (Spark ML, distributed);
later sessions are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel import schema
from adfunnel.functions.bands import age_band
from adfunnel.functions.days import event_hour
from adfunnel.operators.funnel import at_stages
from adfunnel.operators.ranking import asc_nulls_high
from adfunnel.plans import details
from adfunnel.sources import tables
from adfunnel.sources.workspace import stored

SPLIT_DAY = "20251024"
CATEGORICAL = [
    "sources",
    "channels",
    "device_type",
    "age_range",
    "gender",
    "area_code",
    "model_code",
    "model_version",
    "hour",
]


def click_examples(log: DataFrame, as_of_year=None) -> DataFrame:
    """One row per exposed session with a customer row: features, label and first exposure day."""
    expo_order = asc_nulls_high("ct") + asc_nulls_high("bdp_day")
    for c in ("sources", "channels", "device_type"):
        expo_order += asc_nulls_high(c)
    expo_fields = [o.alias(f"_o{i}") for i, o in enumerate(expo_order)]
    first_expo = (
        at_stages(log, schema.EXPOSURE)
        .groupBy("release_session")
        .agg(
            F.min(
                F.struct(*expo_fields, *[F.col(c) for c in ("sources", "channels", "device_type", "ct", "bdp_day")])
            ).alias("_x")
        )
        .select(
            "release_session",
            F.col("_x.sources").alias("sources"),
            F.col("_x.channels").alias("channels"),
            F.col("_x.device_type").alias("device_type"),
            event_hour(F.col("_x.ct")).alias("hour"),
            F.col("_x.bdp_day").alias("first_day"),
        )
    )
    customers = details.customers(log, as_of_year)
    cust_order = asc_nulls_high("ct") + asc_nulls_high("bdp_day")
    for c in ("device_num", "idcard", "area_code", "aid"):
        cust_order += asc_nulls_high(c)
    cust_fields = [o.alias(f"_o{i}") for i, o in enumerate(cust_order)]
    profile_cols = ["age", "gender", "area_code", "model_code", "model_version"]
    first_cust = customers.groupBy("release_session").agg(
        F.min(F.struct(*cust_fields, *[F.col(c) for c in profile_cols])).alias("_c")
    ).select(
        "release_session",
        age_band(F.col("_c.age")).alias("age_range"),
        F.col("_c.gender").alias("gender"),
        F.col("_c.area_code").alias("area_code"),
        F.col("_c.model_code").alias("model_code"),
        F.col("_c.model_version").alias("model_version"),
    )
    clicked = at_stages(log, schema.CLICK).select("release_session").distinct().withColumn("label", F.lit(1.0))
    examples = first_expo.join(first_cust, "release_session").join(clicked, "release_session", "left")
    examples = examples.withColumn("label", F.coalesce(F.col("label"), F.lit(0.0)))
    # Categorical features as text; NULL and the empty text become categories of their own.
    for c in CATEGORICAL:
        text = F.col(c).cast("string")
        examples = examples.withColumn(
            c, F.when(text.isNull(), F.lit("<null>")).when(text == "", F.lit("<empty>")).otherwise(text)
        )
    return examples


def propensity_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Index and one-hot encode each categorical feature, then a regularised logistic regression.

    Unseen categories at scoring time go to an extra index, so new areas or channels score
    with the intercept and the other features.
    """
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    stages = [
        StringIndexer(inputCols=CATEGORICAL, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
    ]
    return Pipeline(stages=stages)


def click_propensity_of(log: DataFrame, split_day: str = SPLIT_DAY, as_of_year=None) -> DataFrame:
    """p_click of every example session whose first exposure is on or after ``split_day``.

    Examples are stored once, as indexing, training and scoring each read them.
    """
    examples = stored(click_examples(log, as_of_year), "click-examples")
    train = examples.where(F.col("first_day") < split_day)
    score = examples.where(F.col("first_day") >= split_day)
    model = propensity_pipeline().fit(train)
    scored = model.transform(score)
    return scored.select("release_session", vector_to_array("probability")[1].alias("p_click"))


def click_propensity_model(spark: SparkSession, folder: str, as_of_year=None) -> DataFrame:
    """Click probability of each exposed customer session first exposed on or after the split day."""
    return click_propensity_of(tables.read_log(spark, folder), as_of_year=as_of_year)
