"""Ingest of per-category JSON-lines files.

Raw data lands as one file per category: ``reviews_<stem>.json`` and
``meta_<stem>.json``, where ``<stem>`` is the category's file stem from the
``category_stems`` table. A large category may be a folder of that name holding
many files. Files are read with a declared schema (no inference pass), each
line is labelled with the category whose stem names its file or folder (taken
from Spark's ``_metadata.file_path``, joined to the small stems table), and
lines that cannot be used are set aside in a quarantine output instead of being
dropped: kept plus quarantined always equals lines read. Lines that are no JSON
or hold a value of another type are quarantined with their text in ``raw_line``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewscope.schemas import PRODUCT_LINE, REVIEW_LINE
from reviewscope.sources.publish import publish_by_category

REVIEW_PREFIX = "reviews"
PRODUCT_PREFIX = "meta"


@dataclass
class Ingested:
    kept: DataFrame
    quarantine: DataFrame


def read_category_files(spark: SparkSession, landing_dir: str, prefix: str, schema,
                        category_stems: DataFrame) -> DataFrame:
    """Every line of ``<landing_dir>/<prefix>_<stem>.json`` with its ``category`` (null if unknown) and, if unreadable, its text."""
    fields = [f.name for f in schema.fields]
    with_raw = T.StructType([*schema.fields, T.StructField("raw_line", T.StringType())])
    lines = (spark.read.schema(with_raw).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "raw_line")
             .json(f"{landing_dir.rstrip('/')}/{prefix}_*.json"))
    stem = F.regexp_extract(F.col("_metadata.file_path"), rf"/{prefix}_([^/]+)\.json(?:/[^/]+)?$", 1)
    stems = F.broadcast(category_stems.select(F.col("stem").alias("__stem"), "category"))
    return (lines.withColumn("__stem", stem)
            .join(stems, "__stem", "left")
            .select(*fields, "category", "raw_line"))


def ingest_reviews(spark: SparkSession, landing_dir: str, category_stems: DataFrame) -> Ingested:
    """Review lines with reviewer and product ids kept; the rest quarantined."""
    lines = read_category_files(spark, landing_dir, REVIEW_PREFIX, REVIEW_LINE, category_stems)
    usable = (F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()
              & F.col("category").isNotNull() & F.col("raw_line").isNull())
    return Ingested(lines.where(usable).drop("raw_line"), lines.where(~usable))


def ingest_product_meta(spark: SparkSession, landing_dir: str, category_stems: DataFrame) -> Ingested:
    """Product lines with a product id kept; the rest quarantined."""
    lines = read_category_files(spark, landing_dir, PRODUCT_PREFIX, PRODUCT_LINE, category_stems)
    usable = F.col("asin").isNotNull() & F.col("category").isNotNull() & F.col("raw_line").isNull()
    return Ingested(lines.where(usable).drop("raw_line"), lines.where(~usable))


def write_ingested(result: Ingested, out_dir: str, scope: list[str] | None = None) -> dict[str, int]:
    """Publish kept lines partitioned by category and append quarantined lines."""
    out = out_dir.rstrip("/")
    counts = publish_by_category(result.kept, f"{out}/kept", scope)
    result.quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return counts
