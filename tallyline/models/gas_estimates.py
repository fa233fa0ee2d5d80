"""Gas limit estimation for contract calls.

Log gas is modelled as a linear function of log input size, plus effects for the method, the
contract and their interaction. Effects with few observations are shrunk towards 0, so an unseen
contract or method falls back on the remaining terms. The number of effects grows with the number
of contracts, so the model is stored as tables and prediction is a join.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import extract_method_selector
from tallyline.models.base import TrainingRun, is_held_out
from tallyline.operators.joins import HotKeySalter, lookup_join
from tallyline.plans.populations import (
    get_contract_addresses,
    get_incoming_transactions,
)
from tallyline.sources.ledger import Ledger
from tallyline.storage.locations import Location
from tallyline.storage.scratch import materialize

EFFECTS = (("method",), ("address",), ("address", "method"))
SHRINKAGE = 0.5
WORD_DIGITS = 64


@dataclass(frozen=True)
class GasModel:
    """A fitted model stored at ``location``. Inputs need ``address``, ``method`` and ``words``."""

    location: Location

    @classmethod
    def fit(cls, calls: DataFrame, location: Location) -> GasModel:
        """Fit the linear term, then each effect on the remaining residuals, and save the model."""
        model = cls(location)
        # Square-root weights keep one high-volume contract from dominating a common method's effect.
        group_stats = materialize(
            calls.groupBy("address", "method", "words").agg(
                F.avg(F.log("gas")).alias("observed"),
                F.sqrt(F.count("*")).alias("weight"),
            )
        )
        log_size = F.log1p("words")
        [params] = group_stats.agg(
            F.coalesce(F.regr_intercept("observed", log_size), F.avg("observed")).alias(
                "intercept"
            ),
            F.coalesce(F.regr_slope("observed", log_size), F.lit(0.0)).alias("slope"),
            F.min("observed").alias("lowest"),
            F.max("observed").alias("highest"),
        ).collect()
        (location / "line.json").write_text(json.dumps(params.asDict()))

        estimates = model._with_line(group_stats)
        weighted_residual_sum = F.sum(
            F.col("weight") * (F.col("observed") - F.col("estimate"))
        )
        for keys in EFFECTS:
            effect = (weighted_residual_sum / (F.sum("weight") + SHRINKAGE)).alias(
                "effect"
            )
            estimates.groupBy(*keys).agg(effect).write.parquet(
                model._effects_path(keys)
            )
            estimates = model._with_effect(
                estimates, keys, HotKeySalter(group_stats, keys)
            )
        return model

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``predicted_gas``, clipped to the training range; null without training data."""
        params = self._line()
        estimates = self._with_line(calls)
        for keys in EFFECTS:
            estimates = self._with_effect(estimates, keys, HotKeySalter(calls, keys))
        clipped = F.greatest(
            F.least("estimate", F.lit(params["highest"])), F.lit(params["lowest"])
        )
        return estimates.select(*calls.columns, F.exp(clipped).alias("predicted_gas"))

    def _line(self) -> dict[str, float | None]:
        return json.loads((self.location / "line.json").read_text())

    def _with_line(self, df: DataFrame) -> DataFrame:
        params = self._line()
        return df.withColumn(
            "estimate", F.log1p("words") * params["slope"] + params["intercept"]
        )

    def _with_effect(
        self, df: DataFrame, keys: tuple[str, ...], salter: HotKeySalter
    ) -> DataFrame:
        schema = df.select(*keys).schema.add("effect", "double")
        effects = df.sparkSession.read.schema(schema).parquet(self._effects_path(keys))
        estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
        joined = lookup_join(df, effects, keys, "left", hot=salter)
        return joined.withColumn("estimate", estimate).drop("effect")

    def _effects_path(self, keys: tuple[str, ...]) -> str:
        return (self.location / f"{'_'.join(keys)}_effects").path


def gas_estimator(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a gas model on 75% of contract calls and return predictions for the holdout set."""
    ledger = Ledger(spark, input_dir)
    run = TrainingRun(spark, "gas_estimator", input_dir, output_dir)
    transactions = get_incoming_transactions(ledger, "gas").filter(F.col("gas") > 0)
    features = transactions.select(
        "line_no",
        "gas",
        "address",
        extract_method_selector().alias("method"),
        F.floor(F.octet_length("input") / WORD_DIGITS).alias("words"),
        is_held_out("hash").alias("held_out"),
    )
    calls = materialize(
        lookup_join(features, materialize(get_contract_addresses(ledger)), "address")
    )
    training_calls = calls.filter("NOT held_out")
    model = GasModel.fit(training_calls, run.model)
    predictions = materialize(
        model.predict(calls.filter("held_out")).select(
            "line_no", "gas", "predicted_gas"
        )
    )

    [(median_log_gas,)] = training_calls.agg(
        F.percentile_approx(F.log("gas"), 0.5)
    ).collect()
    [metrics] = predictions.agg(
        F.count("*").alias("held_out_calls"),
        F.avg(F.abs(F.log("predicted_gas") - F.log("gas"))).alias("mean_log_error"),
        F.avg(F.abs(F.log("gas") - median_log_gas)).alias("mean_log_error_of_median"),
    ).collect()
    run.report(**metrics.asDict())
    return predictions
