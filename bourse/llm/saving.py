"""Cut a long plan by writing it to the cluster's shared folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourse.plans.workspace import new_run_dir


def saved(df: DataFrame, job: str, partition_by: list[str] | None = None,
          compression: str = "snappy") -> DataFrame:
    """``df`` as a written Parquet table: later steps reread it, also after a lost executor."""
    path = new_run_dir(df.sparkSession, job)
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
