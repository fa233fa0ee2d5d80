"""Run a corpus through a multi-stage pipeline that can resume after an interruption.

Each stage writes to a new directory and is complete once a small manifest (``<n>-<name>.json``)
points to that directory. The manifest also records the stage's input and its output row count.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm.corpus import read_table, save
from tallyline.storage.locations import Location
from tallyline.storage.scratch import resolve_output_folder, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the named ``stages`` on the ``documents`` table, passing each one's output to the next.

    Stages already completed in ``output_dir`` are skipped. Raises ``ValueError`` if a completed
    stage recorded a different input directory or row count. Without ``output_dir``, results are
    deleted when the application exits. A stage's scratch tables are deleted as soon as its output
    is written.
    """
    output = resolve_output_folder(spark, output_dir, "stages")
    if output_dir is None:
        output.remove_at_exit()
    docs = read_table(spark, input_dir, "documents")
    input_info = {"folder": Location(spark, input_dir).uri, "n_rows": docs.count()}
    for number, (name, stage) in enumerate(stages, start=1):
        manifest_file = output / f"{number}-{name}.json"
        if not manifest_file.exists():
            stage_dir = output.new_folder(f"{number}-{name}")
            with scratch_scope(spark):
                save(stage(spark, docs, input_dir), stage_dir)
            output_info = {
                "folder": stage_dir.name,
                "n_rows": spark.read.parquet(stage_dir.path).count(),
            }
            manifest_file.write_text(
                json.dumps({"input": input_info, "output": output_info})
            )
        manifest = json.loads(manifest_file.read_text())
        if manifest["input"] != input_info:
            raise ValueError(
                f"{manifest_file.path} was made from {manifest['input']}, not from {input_info}"
            )
        input_info = manifest["output"]
        docs = spark.read.parquet((output / input_info["folder"]).path)
    return docs
