"""Session settings and stored intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.session import configure, new_workspace


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings, with small Arrow batches.

    Texts vary from a few bytes to megabytes, so a batch of the default
    10,000 rows could fill a Python worker.
    """
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: what follows survives lost executors without
    computing ``df`` again, and several readers share one computation.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
