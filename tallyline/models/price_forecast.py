"""Forecast the daily median gas price from previous days.

The model is a ridge regression of the daily change in log price on the previous price's deviation
from its moving averages, and on the day of the week. The feature table has one row per day.
"""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import utc_day
from tallyline.models.base import TrainingRun
from tallyline.operators.quantiles import exact_percentiles
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize

TEST_SPLIT_DIVISOR = 5
LEVEL_WINDOW_DAYS = (3, 7, 28)
# Regularization strength in days of data, so a short history shrinks towards "no change".
PRIOR_DAYS = 20
# Cap on the predicted absolute change in log price, which bounds forecasts after outlier days.
MAX_CHANGE = 10.0


def gas_price_forecast(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one-day-ahead forecasts of the median gas price for the most recent 20% of days."""
    run = TrainingRun(spark, "gas_price_forecast", input_dir, output_dir)
    prices = (
        Ledger(spark, input_dir)
        .transactions("gas_price", "block_timestamp")
        .filter(F.col("gas_price") > 0)
        .select(utc_day(), "gas_price")
    )
    features = _build_features()
    daily_features = materialize(
        _with_history(exact_percentiles(prices, ["day"], "gas_price", actual=50))
        .withColumns(features)
        .filter("previous IS NOT NULL")
    )
    train_df = daily_features.filter("NOT is_test")
    test_df = daily_features.filter("is_test")

    if n_training := train_df.count():
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(labelCol="change", regParam=0.3 * PRIOR_DAYS / n_training),
        ]
        model = Pipeline(stages=stages).fit(train_df)
        model.save(run.model.path)
        test_df = model.transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", F.lit(0.0))

    log_change = F.greatest(
        F.least("prediction", F.lit(MAX_CHANGE)), F.lit(-MAX_CHANGE)
    )
    forecasts = test_df.select(
        "day",
        "actual",
        "previous",
        (F.col("previous") * F.exp(log_change)).alias("forecast"),
    )
    [metrics] = forecasts.agg(
        F.count("*").alias("test_days"),
        F.avg(F.abs(F.log("forecast") - F.log("actual"))).alias("mean_log_error"),
        F.avg(F.abs(F.log("previous") - F.log("actual"))).alias(
            "mean_log_error_of_previous_day"
        ),
    ).collect()
    run.report(training_days=n_training, **metrics.asDict())
    return forecasts


def _with_history(medians: DataFrame) -> DataFrame:
    day_window = Window.orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_days = F.count("*").over(full_window)
    return medians.withColumns(
        {
            "previous": F.lag("actual").over(day_window),
            "change": F.log("actual") - F.log(F.lag("actual").over(day_window)),
            "is_test": F.row_number().over(day_window)
            > n_days - F.floor(n_days / TEST_SPLIT_DIVISOR),
        }
    )


def _build_features() -> dict[str, Column]:
    """Build feature expressions from the calendar and earlier days only, to avoid leakage."""
    day_window = Window.orderBy("day")
    prev_day = F.lag("day").over(day_window)
    # The median of a day with few transactions is noisy, so down-weight it in the moving averages.
    weight = F.col("n") / (F.col("n") + 10)
    features = {}
    for window_days in LEVEL_WINDOW_DAYS:
        lookback = day_window.rowsBetween(-window_days, -1)
        moving_avg = F.sum(weight * F.log("actual")).over(lookback) / F.sum(
            weight
        ).over(lookback)
        features[f"pull_{window_days}"] = moving_avg - F.log("previous")
    features["thin_day_pull"] = features["pull_7"] * (
        1 - F.lag(weight).over(day_window)
    )
    for weekday in range(7):
        flag, prev_flag = (
            (F.weekday(day) == weekday).cast("int") for day in ("day", prev_day)
        )
        features[f"weekday_{weekday}"] = flag - prev_flag
    return features
