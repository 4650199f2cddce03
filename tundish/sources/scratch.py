"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tundish.sources.files import FileSystemClient


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory, deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystemClient(spark, checkpoint_dir).make_temporary_folder(checkpoint_dir)


def materialized(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, truncating the lineage.

    Unlike an RDD checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics, so estimation errors do not compound across iterations.
    """
    path = f"{create_scratch_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or only those matching ``condition``, in a single pass."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialized(rows.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]
