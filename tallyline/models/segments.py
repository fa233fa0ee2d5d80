"""Cluster contracts into usage segments with k-means."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.amounts import to_amount, exact_mean
from tallyline.models.base import TrainingRun
from tallyline.plans.populations import get_contract_addresses
from tallyline.sources.ledger import Ledger
from tallyline.storage.scratch import materialize

N_SEGMENTS = 5
# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
N_INITIALIZATIONS = 3


def contract_usage_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster called contracts into five segments by call count, mean gas and zero-value share."""
    ledger = Ledger(spark, input_dir)
    run = TrainingRun(spark, "contract_usage_segments", input_dir, output_dir)
    usage = materialize(
        ledger.transactions("value", "gas")
        .filter(F.col("gas") > 0)
        .groupBy(F.col("to_address").alias("address"))
        .agg(
            F.count("*").alias("n"),
            exact_mean(F.sum(to_amount("gas")), F.count("*")).alias("mean_gas"),
            (F.count_if(F.col("value") == 0) / F.count("*")).alias("zero_share"),
        )
        .join(get_contract_addresses(ledger), "address")
    )
    if len(usage.drop("address").distinct().take(2)) < 2:
        run.report(segment_sizes=[usage.count()])
        return usage.withColumn("segment", F.lit(0))

    features = usage.withColumns({"log_n": F.log("n"), "log_gas": F.log("mean_gas")})
    preprocessor = Pipeline(
        stages=[
            VectorAssembler(
                inputCols=["log_n", "log_gas", "zero_share"], outputCol="point"
            ),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
        ]
    ).fit(features)
    scaled = preprocessor.transform(features)
    models = [
        KMeans(
            k=N_SEGMENTS, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        ).fit(scaled)
        for seed in range(N_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    PipelineModel([*preprocessor.stages, best_model]).save(run.model.path)
    run.report(
        segment_sizes=best_model.summary.clusterSizes,
        centres=[centroid.tolist() for centroid in best_model.clusterCenters()],
        squared_distances=best_model.summary.trainingCost,
    )
    return best_model.transform(scaled).select(*usage.columns, "segment")
