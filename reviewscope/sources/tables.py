"""Readers for the stored input tables.

Tables live as Parquet under one base folder (``<base>/<name>.parquet``), a
local path or any Hadoop URI. They are read with their declared schema so
that no inference job runs and a missing column fails at once; Catalyst then
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "reviews")


def product_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_meta")


def catalog_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "catalog_deliveries")


def ranking_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ranking_requests")


def category_stems(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "category_stems")


def sentiment_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sentiment_lexicon")
