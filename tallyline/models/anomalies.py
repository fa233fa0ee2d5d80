"""Per-sender anomaly detection for transactions.

A sender's baseline is the mean and standard deviation of three log-scaled features: value, gas,
and gas price relative to the daily average. Each transaction is scored against a leave-one-out
baseline, so an outlier can't mask itself by inflating the variance. Senders with too few
transactions fall back to a global baseline of all other transactions in the ledger.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import utc_day
from tallyline.models.base import TrainingRun
from tallyline.operators.joins import lookup_join
from tallyline.operators.ranking import rank_by_measure
from tallyline.operators.versions import latest
from tallyline.sources.layouts import TRANSACTIONS
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize

FEATURES = ("value", "gas", "gas_price")
MIN_BASELINE_SAMPLES = 4
# A sender's variance is shrunk towards the pooled variance, weighted as this many transactions.
PRIOR_WEIGHT = 3
# This floor keeps deviations of a few percent from being flagged for low-variance senders.
MIN_STDDEV = 0.05


def unusual_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 4.0,
) -> DataFrame:
    """Rank transactions at least ``threshold`` standard deviations from their sender's baseline.

    ``score`` is the largest absolute z-score across features, and ``reason`` gives that feature
    and the direction. ``basis`` is ``own``, or ``pooled`` when the sender has fewer than four other
    transactions and the global baseline is used instead. Transactions are deduplicated to their
    latest version.
    """
    run = TrainingRun(spark, "unusual_transactions", input_dir, output_dir)
    detail_cols = ["line_no", "sender", "recipient", "block_timestamp", *FEATURES]
    transactions = (
        Ledger(spark, input_dir)
        .transactions(*TRANSACTIONS.checked)
        .withColumnsRenamed({"from_address": "sender", "to_address": "recipient"})
        .filter("hash != '' AND sender != ''")
    )
    features = _with_log_features(latest(transactions, ["hash"], detail_cols))

    baselines = features.groupBy("sender").agg(*map(_baseline_stats, FEATURES))
    baselines.write.parquet(run.model.path)
    baselines = spark.read.schema(baselines.schema).parquet(run.model.path)
    [pooled_variances] = baselines.agg(*map(_pooled_variance, FEATURES)).collect()
    [global_baselines] = features.agg(*map(_baseline_stats, FEATURES)).collect()
    run.report(
        threshold=threshold,
        fewest_others=MIN_BASELINE_SAMPLES,
        pooled_variances=pooled_variances.asDict(),
        pooled_habits=global_baselines.asDict(recursive=True),
    )

    max_deviation = F.greatest(
        *map(_score_deviation, FEATURES, pooled_variances, global_baselines)
    )
    max_samples = F.greatest(*(f"usual_{feature}.n" for feature in FEATURES))
    anomalies = (
        lookup_join(
            features,
            baselines.filter(max_samples > MIN_BASELINE_SAMPLES),
            "sender",
            "left",
        )
        .withColumn("strongest", max_deviation)
        .select("hash", *detail_cols, "strongest.*")
        .filter(F.col("score") >= threshold)
        # Floating-point sums vary slightly between runs, so round to keep the ranking stable.
        .withColumn("score", F.round("score", 6))
    )
    ranked = rank_by_measure(anomalies, "score", "line_no")
    return ranked.select("place", "score", "reason", "basis", "hash", *detail_cols)


def _with_log_features(transactions: DataFrame) -> DataFrame:
    """Add ``log_<feature>`` columns (null for values <= 0), centering log gas price by day."""
    log_cols = [F.log(feature).alias(f"log_{feature}") for feature in FEATURES]
    features = materialize(transactions.select("*", utc_day(), *log_cols))
    # Safe to broadcast: there is only one row per day.
    daily_means = features.groupBy("day").agg(
        F.avg("log_gas_price").alias("going_rate")
    )
    return features.join(F.broadcast(daily_means), "day").withColumn(
        "log_gas_price", F.col("log_gas_price") - F.col("going_rate")
    )


def _baseline_stats(trait: str) -> Column:
    x = F.col(f"log_{trait}")
    return F.struct(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        (F.var_pop(x) * F.count(x)).alias("squares"),
    ).alias(f"usual_{trait}")


def _pooled_variance(trait: str) -> Column:
    baseline = F.col(f"usual_{trait}")
    degrees_of_freedom = F.sum(F.greatest(baseline["n"] - 1, F.lit(0)))
    return F.try_divide(F.sum(baseline["squares"]), degrees_of_freedom).alias(trait)


def _score_deviation(
    trait: str, pooled_variance: float | None, everyone: Row
) -> Column:
    """Return a struct of one feature's leave-one-out ``score``, ``reason`` and ``basis``."""
    sender_baseline = F.col(f"usual_{trait}")
    has_baseline = sender_baseline["n"] > MIN_BASELINE_SAMPLES
    fallback = F.struct(
        *(F.lit(value).alias(name) for name, value in everyone.asDict().items())
    )
    baseline = F.when(has_baseline, sender_baseline).otherwise(fallback)
    n, n_others = baseline["n"], baseline["n"] - 1
    residual = F.col(f"log_{trait}") - baseline["mean"]
    sum_sq = F.greatest(
        baseline["squares"] - residual * residual * n / n_others, F.lit(0.0)
    )
    variance = (sum_sq + PRIOR_WEIGHT * (pooled_variance or 0)) / (
        n_others - 1 + PRIOR_WEIGHT
    )
    stddev = F.greatest(F.sqrt(variance), F.lit(MIN_STDDEV))
    score = F.abs(residual) * F.sqrt(n / n_others) / stddev
    reason = F.when(residual > 0, f"high_{trait}").otherwise(f"low_{trait}")
    basis = F.when(has_baseline, "own").otherwise("pooled")
    deviation = F.struct(
        score.alias("score"), reason.alias("reason"), basis.alias("basis")
    )
    return F.when(n_others > 0, deviation)
