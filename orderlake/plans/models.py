"""Delivery models trained with Spark MLlib on the order fact.

Features use only what is known when an order is approved: purchase and
approval times, the promised delivery date, the customer's state, the basket
(items, product value, freight) and whether it was bought on a holiday.
Delivery and carrier times are never features.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.gold import GoldTables
from orderlake.session import checkpoint_dir

NUMERIC_FEATURES = (
    "promised_days",
    "approval_hours",
    "approval_missing",
    "purchase_hour",
    "purchase_weekday",
    "purchase_month",
    "purchase_day_of_year",
    "item_count",
    "product_value",
    "freight_value",
    "holiday_purchase",
)
# What is known at the time of purchase, before an order is approved.
PURCHASE_FEATURES = tuple(name for name in NUMERIC_FEATURES if not name.startswith("approval_"))
DEFAULT_CUTOFF = dt.date(2018, 7, 1)


def approval_features(fact: DataFrame) -> DataFrame:
    """Numeric features known at approval time, plus the state as text."""
    purchased, approved = F.col("purchased_at"), F.col("approved_at")
    hours = F.expr("timestampdiff(SECOND, purchased_at, approved_at)") / 3600.0
    return fact.select(
        "*",
        F.coalesce(F.datediff(F.to_date("estimated_delivery_at"), F.to_date(purchased)), F.lit(-1)).cast("double").alias("promised_days"),
        F.coalesce(hours, F.lit(-1.0)).alias("approval_hours"),
        approved.isNull().cast("double").alias("approval_missing"),
        F.hour(purchased).cast("double").alias("purchase_hour"),
        F.weekday(purchased).cast("double").alias("purchase_weekday"),
        F.month(purchased).cast("double").alias("purchase_month"),
        F.dayofyear(purchased).cast("double").alias("purchase_day_of_year"),
        F.col("is_holiday_purchase").cast("double").alias("holiday_purchase"),
        F.coalesce(F.col("customer_state"), F.lit("?")).alias("state_text"),
    )


def kept_features(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the features, written once: fitting and scoring read them several times."""
    checkpoint_dir(rows.sparkSession)
    return rows.select(*columns, *NUMERIC_FEATURES, "state_text").checkpoint()


def _feature_stages(numeric: Sequence[str] = NUMERIC_FEATURES):
    return [
        StringIndexer(inputCol="state_text", outputCol="state_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["state_index"], outputCols=["state_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "state_vector"], outputCol="features", handleInvalid="keep"),
    ]


def stored_model(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """``model`` as saved and loaded again, without its training summary.

    The summary of a binary classifier refers to the session, which can't be sent to tasks
    once the session has observed metrics, as every write to a ``Warehouse`` does.
    """
    path = f"{checkpoint_dir(spark)}/models/{uuid.uuid4().hex}"
    model.save(path)
    return PipelineModel.load(path)


def build_late_delivery_classifier(
    fact: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, reg_param: float = 0.01
) -> DataFrame:
    """Chance of late delivery for delivered orders bought on or after ``cutoff``,
    learnt from those bought before it.

    Logistic regression: its fit is deterministic (no sampling), so the same
    input gives the same probabilities, and it trains in a few distributed
    passes however many orders there are.
    """
    rows = approval_features(
        fact.where(
            F.col("is_delivered")
            & F.col("purchased_at").isNotNull()
            & F.col("delivered_at").isNotNull()
            & F.col("estimated_delivery_at").isNotNull()
        )
    ).withColumn("label", F.col("is_late").cast("double"))
    rows = kept_features(rows, "order_id", "purchased_at", "label")
    train = rows.where(F.to_date("purchased_at") < F.lit(cutoff))
    score = rows.where(F.to_date("purchased_at") >= F.lit(cutoff))
    model = Pipeline(
        stages=[*_feature_stages(), LogisticRegression(maxIter=50, regParam=reg_param, labelCol="label")]
    ).fit(train)
    scored = stored_model(model, fact.sparkSession).transform(score)
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))


def build_delivery_days_forecast(fact: DataFrame, reg_param: float = 1.0) -> DataFrame:
    """Predicted calendar days from purchase to delivery for orders not yet
    delivered, learnt from delivered orders.

    An elastic-net linear model: with little signal in the features its
    coefficients shrink towards zero and the forecast towards the typical
    delivery time, rather than fitting noise.
    """
    rows = kept_features(
        approval_features(fact.where(F.col("purchased_at").isNotNull())),
        "order_id", "status_id", "purchased_at", "estimated_delivery_at", "is_delivered", "delivered_at", "days_to_deliver",
    )
    train = rows.where(F.col("is_delivered") & F.col("days_to_deliver").isNotNull()).withColumn(
        "label", F.col("days_to_deliver").cast("double")
    )
    pending = rows.where(~F.col("is_delivered") & F.col("delivered_at").isNull())
    model = Pipeline(
        stages=[*_feature_stages(PURCHASE_FEATURES), LinearRegression(regParam=reg_param, elasticNetParam=0.5, labelCol="label")]
    ).fit(train)
    return model.transform(pending).select(
        "order_id",
        "status_id",
        "purchased_at",
        "estimated_delivery_at",
        F.col("prediction").alias("predicted_days"),
        F.date_add(F.to_date("purchased_at"), F.round("prediction").cast("int")).alias("predicted_delivery_date"),
    )


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Late-delivery probability of delivered orders bought from July 2018 on."""
    return build_late_delivery_classifier(GoldTables(spark, folder).fact_orders(one_holiday_per_date=True))


def delivery_days_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted delivery days of undelivered orders."""
    return build_delivery_days_forecast(GoldTables(spark, folder).fact_orders(one_holiday_per_date=True))
