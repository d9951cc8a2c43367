"""Prediction jobs trained on earlier departure dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackside.operators import learn
from trackside.operators.standardize import with_travel_id
from trackside.queries import common


def delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of every held-out passed arrival."""
    return learn.delay_forecast(common.standard(spark, data_dir))


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellation risk of every run, from its first message, with its actual outcome."""
    return learn.cancellation_risk(with_travel_id(common.events(spark, data_dir, positions=True)))
