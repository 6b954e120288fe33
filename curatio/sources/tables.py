"""Readers of the source tables and flat extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curatio.sources.schemas import SOURCE_SCHEMAS


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table ``<source_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source_path(source_dir, name))


def read_extract(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv") -> DataFrame:
    """Read a flat extract written by :func:`curatio.sources.extracts.write_extract`; empty text stays apart from null."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(header=True, multiLine=True, escape='"', nullValue="\0", mode="FAILFAST")
    return reader.load(path)
