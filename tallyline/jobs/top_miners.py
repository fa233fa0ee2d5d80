"""Report the top ten miners by total block size in bytes."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.jobs.report import KeyValueFile, ReportJob
from tallyline.plans import reports

JOB = ReportJob(
    name="top_miners_job",
    compute=reports.top_miners,
    files=(KeyValueFile("top_miners", key="miner", measure="total", order="place"),),
)


def top_miners_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the ten miners with the largest total block size.

    Counts every block row with a valid size, including duplicates and orphaned blocks. Returns
    ``place``, ``miner`` and ``total``; ties are broken by ascending address.
    """
    return JOB.run(spark, input_dir, output_dir)


if __name__ == "__main__":
    JOB.main()
