"""Input, output and object store settings, read from environment variables."""

from __future__ import annotations

import logging
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

INPUT_ENV_VAR = "TALLYLINE_INPUT"
OUTPUT_ENV_VAR = "TALLYLINE_OUTPUT"

# Maps environment variables to Hadoop options for an S3-compatible object store.
STORE_OPTIONS = {
    "TALLYLINE_S3_ENDPOINT": "fs.s3a.endpoint",
    "TALLYLINE_S3_PATH_STYLE": "fs.s3a.path.style.access",
    "TALLYLINE_S3_SSL": "fs.s3a.connection.ssl.enabled",
    "AWS_ACCESS_KEY_ID": "fs.s3a.access.key",
    "AWS_SECRET_ACCESS_KEY": "fs.s3a.secret.key",
    "AWS_SESSION_TOKEN": "fs.s3a.session.token",
}

SESSION_OPTIONS = {
    # Fail on numeric overflow instead of returning an incorrect sum.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Use RocksDB so per-address streaming state does not have to fit in the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


@dataclass(frozen=True)
class Settings:
    """Input and output directories and object store connection options for a run."""

    input_dir: str
    output_dir: str
    store: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        """Load the settings. Input and output paths are required; store options are optional."""
        missing = [
            name
            for name in (INPUT_ENV_VAR, OUTPUT_ENV_VAR)
            if not environment.get(name)
        ]
        if missing:
            raise SystemExit(f"please set {' and '.join(missing)}")
        store_options = {
            option: environment[name]
            for name, option in STORE_OPTIONS.items()
            if environment.get(name)
        }
        return cls(
            environment[INPUT_ENV_VAR], environment[OUTPUT_ENV_VAR], store_options
        )

    def spark_options(self) -> dict[str, str]:
        """Return session options; ``spark-submit`` sets master, sizing and the shared directory."""
        hadoop_options = {
            f"spark.hadoop.{option}": value for option, value in self.store.items()
        }
        return SESSION_OPTIONS | hadoop_options

    @contextmanager
    def session(self, app_name: str) -> Iterator[SparkSession]:
        """Yield a SparkSession for a CLI run with progress logging, and stop it on exit."""
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("tallyline").setLevel(logging.INFO)
        spark = (
            SparkSession.builder.appName(app_name)
            .config(map=self.spark_options())
            .getOrCreate()
        )
        try:
            yield spark
        finally:
            spark.stop()
