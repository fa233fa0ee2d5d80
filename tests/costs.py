"""Collect shuffle and output metrics for Spark jobs from a dedicated event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskMetrics:
    """Metrics summed over all tasks, populated when the ``measured`` block exits."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0


@contextmanager
def measured(spark: SparkSession, scratch: Path) -> Iterator[TaskMetrics]:
    """Collect metrics for jobs in the ``with`` block, logging to a new directory under ``scratch``."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = TaskMetrics()
    log_dir = Path(tempfile.mkdtemp(dir=scratch))
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
        spark_context.hadoopConfiguration(),
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "costs").open() as event_log:
        for line in event_log:
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics.shuffled_rows += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.written_rows += task_metrics["Output Metrics"][
                    "Records Written"
                ]
