"""Reading the input and store tables.

Each table is one Parquet dataset, ``<root>/<name>.parquet``.  The reader
applies the package schema by name, so column order in the files does not
matter and timestamps always come back as ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.schemas import ALL_TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The dataset at ``path`` with ``schema``; older ones without ``bar_interval`` are read as ``'unknown'``."""
    df = spark.read.parquet(path)
    if "bar_interval" in schema.names and "bar_interval" not in df.columns:
        df = df.withColumn("bar_interval", F.lit("unknown"))
    return conform(df, schema)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the package schema for ``name``."""
    path, schema = table_path(root, name), ALL_TABLES.get(name)
    return read_dataset(spark, path, schema) if schema is not None else spark.read.parquet(path)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
