"""Typed reads of the source extracts.

Sources live in one folder, one Parquet file (or folder) per table named
`<table>.parquet`. Reads always pass the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fabyield import schemas


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_extract(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one extract with its declared schema."""
    return spark.read.schema(schemas.EXTRACTS[table]).parquet(table_path(source_dir, table))
