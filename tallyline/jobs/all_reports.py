"""Run all nine report jobs as one resumable run that writes fourteen files to one folder.

A result is complete once its file exists, so the run folder itself tracks progress.
To resume an interrupted run, set ``TALLYLINE_RESUME`` to its folder.
"""

import logging
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.jobs import (
    block_overhead,
    contract_gas,
    monthly_gas_price,
    monthly_transactions,
    scam_categories,
    scam_report,
    top_contracts,
    top_miners,
    watched_contract_gas,
)
from tallyline.jobs.report import ReportJob
from tallyline.plans.traffic import SharedTraffic, Traffic
from tallyline.settings import Settings
from tallyline.sinks.pair_lists import parse_pair_lists
from tallyline.sinks.runs import RunFolder
from tallyline.storage.locations import Location
from tallyline.storage.scratch import resolve_output_folder

log = logging.getLogger("tallyline.jobs.all_reports")

RESUME_ENV_VAR = "TALLYLINE_RESUME"

TRANSACTION_JOBS = (
    monthly_transactions.JOB,
    top_contracts.JOB,
    monthly_gas_price.JOB,
    contract_gas.JOB,
    watched_contract_gas.JOB,
    scam_report.JOB,
    scam_categories.JOB,
)
JOBS = (*TRANSACTION_JOBS, top_miners.JOB, block_overhead.JOB)


def all_reports_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    resume: str | None = None
) -> DataFrame:
    """Publish all fourteen results to one run folder, then read back their key-value pairs.

    If ``resume`` is the folder of an interrupted run, only its missing results are computed.
    """
    if resume is None:
        output_folder = resolve_output_folder(spark, output_dir, "all_reports")
        run = RunFolder.start(output_folder, "all_reports", input_dir)
    else:
        run = RunFolder.resume(Location(spark, resume), input_dir)
    log.info("run folder: %s", run.location.path)

    pending_jobs = [job for job in JOBS if job.unpublished(run)]
    use_shared_traffic = sum(job in TRANSACTION_JOBS for job in pending_jobs) > 1
    _publish_concurrently(
        pending_jobs,
        (SharedTraffic if use_shared_traffic else Traffic)(spark, input_dir),
        run,
    )

    pairs = read_published_pairs(run)
    # The count forces every file to be parsed, and fails the run if one is missing or corrupt.
    n_pairs = pairs.count()
    run.mark_complete()
    log.info("run complete with %d pairs", n_pairs)
    return pairs


def read_published_pairs(run: RunFolder) -> DataFrame:
    """Read a run's key-value pairs as rows of ``job``, ``result``, ``label`` and ``measure``."""
    files = [(job, file, run.file(file.name)) for job in JOBS for file in job.files]
    origin_by_file = F.map_from_arrays(
        F.lit([location.name for _, _, location in files]),
        F.lit([[job.name, file.result] for job, file, _ in files]),
    )
    lines = run.location.spark.read.text([location.path for _, _, location in files])
    first_measure = F.coalesce(F.get_json_object("measure", "$[0]"), "measure")
    return parse_pair_lists(
        lines.withColumn("origin", origin_by_file[F.col("_metadata.file_name")])
    ).select(
        F.col("origin")[0].alias("job"),
        F.col("origin")[1].alias("result"),
        F.col("key").alias("label"),
        first_measure.cast("double").alias("measure"),
    )


def main() -> None:
    """Run all reports in a dedicated Spark session configured from the environment."""
    settings = Settings.from_environment()
    with settings.session("all_reports") as spark:
        resume = os.environ.get(RESUME_ENV_VAR) or None
        all_reports_run(spark, settings.input_dir, settings.output_dir, resume=resume)


def _publish_concurrently(
    jobs: Sequence[ReportJob], ledger: Traffic, run: RunFolder
) -> None:
    """Run the jobs concurrently, so that one job's small final stages don't idle the cluster."""
    with_session = inheritable_thread_target(ledger.spark)
    with ThreadPoolExecutor(len(JOBS)) as pool:
        futures = [pool.submit(with_session(job.publish), ledger, run) for job in jobs]
    for future in futures:
        future.result()


if __name__ == "__main__":
    main()
