"""A dated history of the catalog, built up from metadata deliveries.

The store keeps what each delivery said about a product, one row per product
and instant. Versions are read off in time order, so a delivery that arrives
late still splits the version it falls into, and one merged again adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.operators import affinity as A
from reviewscope.operators import ranking as R
from reviewscope.operators.catalog import build_product_catalog
from reviewscope.session import run_scoped_dir, stored
from reviewscope.sources import tables as S
from reviewscope.sources.publish import path_exists

PRODUCT = ["category", "productid"]
# Days whose rankings are rebuilt unless others are given.
QUARTERS = [dt.date(2013, 10, 1), dt.date(2014, 1, 1), dt.date(2014, 4, 1), dt.date(2014, 7, 1)]


class CatalogHistory:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def merge(self, deliveries: DataFrame) -> None:
        """Add deliveries that the store doesn't have yet."""
        said = F.struct("productname", "categories", "delivery_id")
        new = (build_product_catalog(deliveries, "delivery_id", "ingest_time")
               .groupBy(*PRODUCT, "ingest_time").agg(F.max_by(said, "delivery_id").alias("said"))
               .select(*PRODUCT, "ingest_time", "said.*"))
        if path_exists(self.spark, self.path):
            new = new.join(self.spark.read.parquet(self.path), [*PRODUCT, "ingest_time", "delivery_id"], "left_anti")
        new.write.mode("append").parquet(self.path)

    def versions(self) -> DataFrame:
        """(category, productid, productname, categories, valid_from, valid_to); the current version has no end."""
        in_time = Window.partitionBy(*PRODUCT).orderBy("ingest_time")
        said = F.struct("productname", "categories")
        return (self.spark.read.parquet(self.path)
                .groupBy(*PRODUCT, "ingest_time").agg(F.max_by(said, "delivery_id").alias("said"))
                .withColumn("before", F.lag("said").over(in_time)).where(~F.col("said").eqNullSafe(F.col("before")))
                .select(*PRODUCT, "said.productname", "said.categories", F.col("ingest_time").alias("valid_from"),
                        F.lead("ingest_time").over(in_time).alias("valid_to")))


def catalog_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history of all stored deliveries, merged into a fresh store."""
    history = CatalogHistory(spark, run_scoped_dir(spark, "catalog-history"))
    history.merge(S.catalog_deliveries(spark, base_dir))
    return history.versions()


def rank_as_of(reviews: DataFrame, versions: DataFrame, days: list[dt.date], k: int = R.DEFAULT_K) -> DataFrame:
    """(as_of, category, rank_key, rank, reviewerid): the top ``k`` as they stood at 00:00 UTC of each day.

    Only reviews that had landed by then count, under the tags that their
    products had then. ``versions`` is what ``CatalogHistory.versions`` returns.
    A day is part of the ranking's category, so all days are ranked together.
    """
    start = lambda day: dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    dated = F.array(*(F.struct(F.lit(day).alias("as_of"), F.lit(start(day)).alias("start")) for day in sorted(set(days))))
    on_day = F.struct("as_of", "category").alias("category")
    known = stored(versions, "catalog-versions")
    # Rankings read the affinity several times.
    affinity = stored(A.affinity_as_of(reviews, known, dated).select(on_day, "reviewerid", "tag", "n"), "affinity-as-of")
    keys = R.product_rank_keys(A.catalog_as_of(known, dated).select(on_day, "productid", "categories"))
    return R.rank_reviewers(affinity, keys, k).select("category.as_of", "category.category", "rank_key", "rank", "reviewerid")


def rankings_as_of(spark: SparkSession, base_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Every product's top reviewers as they stood on past days."""
    return rank_as_of(S.reviews(spark, base_dir), catalog_history(spark, base_dir), days or QUARTERS)
