"""Learned predictions: delay at a stop and cancellation risk of a run.

Both train on earlier departure dates and predict later ones, so their quality
can be measured on held-out dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.operators.runs import RUN, run_order_columns
from trackside.operators.standardize import KEY
from trackside.session import stored

# Training uses departure dates before this day; predictions cover the rest.
TRAIN_BEFORE = _dt.date(2026, 3, 12)
# A train category's own correction weighs as much as the overall one at this many training rows.
PRIOR_ROWS = 50


def arrival_examples(rows: DataFrame) -> DataFrame:
    """Passed arrival rows with the delay of the previous passed row of their run (if any)."""
    passed = rows.where(F.col("actualTime").isNotNull() & F.col("differenceInMinutes").isNotNull())
    # Rows outside any run have no previous row; each gets a window of its own, so that they never meet in one task.
    alone = F.when(F.col("trainNumber").isNull() | F.col("departureDate").isNull(), F.col(KEY))
    previous = F.lag("differenceInMinutes").over(Window.partitionBy(*RUN, alone).orderBy(*run_order_columns()))
    return passed.withColumn("prev_delay", previous).where(F.col("type") == "ARRIVAL").withColumn(
        "is_train", F.coalesce(F.col("departureDate") < F.lit(TRAIN_BEFORE), F.lit(False)))


def delay_forecast(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Predict each held-out arrival's delay: the previous passed delay plus a learned correction.

    The correction is the median residual (delay minus the previous passed
    delay, 0 without one) of training arrivals with the same "has a previous delay"
    flag: the train category's median, drawn towards that of all categories, the
    more so the fewer rows the category has. Medians minimise absolute error, which is the
    measure the forecast is evaluated with; per-station corrections were tried and
    overfit the small per-station samples.
    """
    ex = arrival_examples(rows).withColumn("has_prev", F.col("prev_delay").isNotNull()).withColumn(
        "base", F.coalesce(F.col("prev_delay"), F.lit(0)).cast("double"))
    ex = ex.withColumn("residual", F.col("differenceInMinutes") - F.col("base"))
    # Read three times below, so the examples are kept rather than derived from the feed each time.
    ex = stored(ex.select(KEY, "trainCategory", "has_prev", "base", "residual", "is_train"), "delay-examples")
    train = ex.where(F.col("is_train"))
    med = F.percentile_approx("residual", 0.5, accuracy)
    per_group = train.groupBy("trainCategory", "has_prev").agg(
        F.count(F.lit(1)).alias("_n"), med.alias("_group_shift"))
    overall = train.groupBy("has_prev").agg(med.alias("_shift"))
    test = ex.where(~F.col("is_train"))
    scored = (test.join(F.broadcast(overall), "has_prev", "left")
              .join(per_group, ["trainCategory", "has_prev"], "left"))
    n, zero = F.coalesce("_n", F.lit(0)), F.lit(0)
    shift = (n * F.coalesce("_group_shift", zero) + PRIOR_ROWS * F.coalesce("_shift", zero)) / (n + PRIOR_ROWS)
    return scored.select(KEY, (F.col("base") + shift).alias("predicted_delay"))


def forecast_errors(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of the previous-delay baseline on held-out arrivals."""
    ex = arrival_examples(rows).where(~F.col("is_train"))
    j = ex.join(predictions, KEY)
    return j.agg(F.avg(F.abs(F.col("differenceInMinutes") - F.col("predicted_delay"))).alias("model_mae"),
                 F.avg(F.abs(F.col("differenceInMinutes") - F.coalesce(F.col("prev_delay"), F.lit(0))))
                 .alias("baseline_mae"), F.count(F.lit(1)).alias("rows"))


RISK_CATEGORIES = ["trainCategory", "trainType", "operatorShortCode", "timetableType"]
RISK_NUMBERS = ["stops", "first_hour", "weekday", "lead_hours", "commuter"]


def run_features(keyed_events: DataFrame) -> DataFrame:
    """One row per run (trainNumber, departure date) with features from its first message and its label.

    The label is whether the run's latest message marks it cancelled, or
    cancels all of its stops.
    """
    run = ["trainNumber", "departureDate"]
    ev = keyed_events.where(F.col("trainNumber").isNotNull() & F.col("departureDate").isNotNull())
    per_msg = ev.groupBy(*run, "_partition", "_offset", "kafkaMessageTimestamp").agg(
        F.first("trainCategory").alias("trainCategory"), F.first("trainType").alias("trainType"),
        F.first("operatorShortCode").alias("operatorShortCode"), F.first("timetableType").alias("timetableType"),
        F.first("trainCancelled").alias("trainCancelled"), F.count("stationShortCode").alias("stops"),
        F.count_if(F.col("cancelled")).alias("cancelled_stops"),
        F.min(F.when(F.col("scheduledTime").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"),
                     F.col("scheduledTime"))).alias("first_scheduled"))
    order = F.struct("kafkaMessageTimestamp", "_partition", "_offset")
    firsts = per_msg.withColumn("_o", order).groupBy(*run).agg(
        F.min_by(F.struct(*RISK_CATEGORIES, "stops", "first_scheduled", "kafkaMessageTimestamp"), "_o").alias("f"),
        F.max_by(F.struct("trainCancelled", "stops", "cancelled_stops"), "_o").alias("l"))
    first_time = F.try_to_timestamp(F.col("f.first_scheduled"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    dep = F.when(F.col("departureDate").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                 F.try_to_date(F.col("departureDate"), "yyyy-MM-dd"))
    label = (F.coalesce(F.col("l.trainCancelled"), F.lit(False))
             | ((F.col("l.stops") > 0) & (F.col("l.cancelled_stops") == F.col("l.stops"))))
    return firsts.select(
        *run, dep.alias("departure_day"),
        *[F.coalesce(F.col("f." + c), F.lit("unknown")).alias(c) for c in RISK_CATEGORIES],
        F.col("f.stops").cast("double").alias("stops"),
        F.coalesce(F.floor(F.unix_seconds(first_time) / 3600) % 24, F.lit(-1)).cast("double").alias("first_hour"),
        F.coalesce(F.dayofweek(dep), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce((F.unix_seconds(first_time) - F.unix_seconds(F.col("f.kafkaMessageTimestamp"))) / 3600.0,
                   F.lit(0.0)).alias("lead_hours"),
        (F.col("f.trainCategory") == "Commuter").cast("double").alias("commuter"),
        label.cast("double").alias("label"))


def cancellation_risk(keyed_events: DataFrame) -> DataFrame:
    """Logistic-regression risk that a run ends cancelled, trained on earlier departure dates.

    Every training run counts for both outcomes, for the one it did not have with a weight of
    one over the number of runs. This adds one run's worth to either outcome, so the model is
    also defined where all runs ended alike. Without training runs the risk is one half.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    runs = run_features(keyed_events)
    runs = runs.withColumn("is_train", F.coalesce(F.col("departure_day") < F.lit(TRAIN_BEFORE), F.lit(False)))
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_ix", handleInvalid="keep") for c in RISK_CATEGORIES]
    encoder = OneHotEncoder(inputCols=[c + "_ix" for c in RISK_CATEGORIES],
                            outputCols=[c + "_oh" for c in RISK_CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[c + "_oh" for c in RISK_CATEGORIES] + RISK_NUMBERS,
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="outcome", weightCol="weight", regParam=0.01,
                               maxIter=50)
    train = runs.where(F.col("is_train"))
    count = train.count()
    split = F.when(F.col("is_train"), "train").otherwise("test").alias("split")
    if count == 0:
        return runs.select("trainNumber", "departureDate", (F.col("label") > 0).alias("cancelled"),
                           F.lit(0.5).alias("risk"), split)
    both = train.withColumn("outcome", F.explode(F.array(F.lit(0.0), F.lit(1.0)))).withColumn(
        "weight", F.when(F.col("outcome") == F.col("label"), 1.0).otherwise(0.0) + 1.0 / count)
    fitted = Pipeline(stages=[*indexers, encoder, assembler, model]).fit(both)
    scored = fitted.transform(runs)
    return scored.select("trainNumber", "departureDate", (F.col("label") > 0).alias("cancelled"),
                         vector_to_array("probability")[1].alias("risk"), split)
