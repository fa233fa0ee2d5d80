"""Classify scam addresses by their incoming and outgoing transaction patterns."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.dates import SECONDS_PER_DAY
from tallyline.models.base import TrainingRun, is_held_out
from tallyline.plans.populations import get_scam_addresses
from tallyline.sources.layouts import TRANSACTIONS
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize

MIN_PAYMENTS = 3
# Manually entered amounts tend to be multiples of 0.01 coin; automated ones rarely are.
ROUND_AMOUNT_ZEROS = 16

FEATURES = {
    "payments": "ln(n)",
    "one_time_payers": "parties / n",
    "zero_share": "zero_share",
    "typed_share": "typed_share",
    "call_share": "call_share",
    "amount_level": "coalesce(amount_level, 0)",
    "amount_spread": "coalesce(amount_spread, 0)",
    "gas_level": "gas_level",
    "life_span": f"log1p((last - first) / {SECONDS_PER_DAY})",
    "payment_spacing": f"log1p((last - first) / n / {SECONDS_PER_DAY})",
    "spends": "int(out.n IS NOT NULL)",
    "payouts": "log1p(coalesce(out.n, 0))",
    "payout_targets": "log1p(coalesce(out.parties, 0))",
    "typed_payouts": "coalesce(out.typed_share, 0)",
    "swept_share": "coalesce(least(out.total, total) / nullif(greatest(out.total, total), 0), 0)"
    " * int(out.n IS NOT NULL)",
    "spent_before_paid": "int(coalesce(out.first < first, false))",
    "lingers": f"log1p(coalesce(abs(out.last - last), 0) / {SECONDS_PER_DAY})",
}


def scam_address_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute a scam score for every address that received at least three transactions.

    The scam list is used only for labels, and held-out addresses are excluded from training.
    """
    ledger = Ledger(spark, input_dir)
    run = TrainingRun(spark, "scam_address_scoring", input_dir, output_dir)
    recipients = materialize(
        extract_address_features(ledger.transactions(*TRANSACTIONS.checked))
        .join(
            get_scam_addresses(ledger).withColumn("label", F.lit(1.0)),
            "address",
            "left",
        )
        .fillna(0.0, "label")
        .withColumns(
            {"listed": F.col("label") == 1, "held_out": is_held_out("address")}
        )
    )
    class_counts = {
        (row.held_out, row.listed): row["count"]
        for row in recipients.groupBy("held_out", "listed").count().collect()
    }

    if (False, True) in class_counts and (False, False) in class_counts:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4),
        ]
        model = Pipeline(stages=stages).fit(recipients.filter("NOT held_out"))
        model.save(run.model.path)
        scored = model.transform(recipients).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        # With fewer than two classes in the training set, fall back to a constant score.
        scored = recipients.withColumn(
            "score", F.lit(float((False, True) in class_counts))
        )

    auc = None
    if (True, True) in class_counts and (True, False) in class_counts:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(scored.filter("held_out"))
    run.report(
        held_out_area_under_roc=auc,
        held_out_listed=class_counts.get((True, True), 0),
        held_out_unlisted=class_counts.get((True, False), 0),
    )
    return scored.select("address", "listed", "held_out", "score")


def extract_address_features(transactions: DataFrame) -> DataFrame:
    """Compute inflow and outflow ``FEATURES`` for each recipient ``address`` in a single scan."""
    value = F.col("value")
    directions = F.expr(
        "array(struct(to_address AS address, from_address AS party, true AS receives),"
        " struct(from_address AS address, to_address AS party, false AS receives))"
    )
    is_round_amount = (value > 0) & value.cast("string").endswith(
        "0" * ROUND_AMOUNT_ZEROS
    )
    transaction_features = transactions.select(
        "from_address",
        "to_address",
        "block_timestamp",
        F.greatest(value.cast("double"), F.lit(0.0)).alias("amount"),
        is_round_amount.cast("int").alias("typed"),
        (F.octet_length("input") > len("0x")).cast("int").alias("call"),
        F.log1p(F.greatest("gas", F.lit(0))).alias("log_gas"),
    )
    stats_by_direction = (
        transaction_features.select("*", F.inline(directions))
        .filter("address != ''")
        .groupBy("address", "receives")
        .agg(
            F.struct(
                F.count("*").alias("n"),
                F.count_distinct("party").alias("parties"),
                F.sum("amount").alias("total"),
                F.avg((F.col("amount") == 0).cast("int")).alias("zero_share"),
                F.avg("typed").alias("typed_share"),
                F.avg("call").alias("call_share"),
                F.avg(F.log(F.col("amount") / 10**ROUND_AMOUNT_ZEROS)).alias(
                    "amount_level"
                ),
                F.stddev_pop(F.log("amount")).alias("amount_spread"),
                F.avg("log_gas").alias("gas_level"),
                F.min("block_timestamp").alias("first"),
                F.max("block_timestamp").alias("last"),
            ).alias("side")
        )
    )
    return (
        stats_by_direction.groupBy("address")
        .agg(
            F.max(F.when(F.col("receives"), F.col("side"))).alias("received"),
            F.max(F.when(~F.col("receives"), F.col("side"))).alias("out"),
        )
        .select("address", "received.*", "out")
        .filter(F.col("n") >= MIN_PAYMENTS)
        .selectExpr(
            "address", *(f"double({sql}) AS {name}" for name, sql in FEATURES.items())
        )
    )
