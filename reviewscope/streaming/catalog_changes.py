"""Affinity that follows both reviews and catalog changes as they stream in.

Three merge logs hold what earlier micro-batches brought: how often each
reviewer reviewed each product, each product's current tags, and signed changes
of the affinity counts. A micro-batch adds its reviews under the current tags.
For each product whose tags it changes, it also takes back the product's earlier
reviews under the old tags and adds them under the new ones. Only touched
products are joined with earlier reviews.

A micro-batch reads only what earlier ones wrote and replaces its own attempts,
so a replay after a stop counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewscope.functions import tags as T
from reviewscope.operators.catalog import build_product_catalog
from reviewscope.schemas import CATALOG_DELIVERIES, REVIEWS
from reviewscope.sources.merge_log import FOLD_EVERY, MergeLog
from reviewscope.streaming.jobs import _run, _source

PRODUCT = ["category", "productid"]


def _summed(*keys: str):
    return lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n")).where("n <> 0")


def _latest(rows: DataFrame) -> DataFrame:
    """Each product's delivery with the latest time, then the highest id."""
    said = F.max(F.struct("ingest_time", "delivery_id", "categories")).alias("said")
    return rows.groupBy(*PRODUCT).agg(said).select(*PRODUCT, "said.*")


class AffinityStore:
    """The affinity counts and what is needed to change them, under one folder."""

    def __init__(self, spark: SparkSession, path: str, fold_every: int = FOLD_EVERY):
        log = lambda name, schema, merge: MergeLog(spark, f"{path.rstrip('/')}/{name}", schema, merge, fold_every)
        self.reviews = log("reviews", "category string, productid string, reviewerid string, n bigint", _summed(*PRODUCT, "reviewerid"))
        self.catalog = log("catalog", "category string, productid string, ingest_time timestamp, delivery_id bigint, categories array<string>", _latest)
        self.affinity = log("affinity", "category string, reviewerid string, tag string, n bigint", _summed("category", "reviewerid", "tag"))

    def published(self) -> DataFrame:
        """(category, reviewerid, tag, n) as of the last complete micro-batch."""
        return self.affinity.before(self.affinity.changes())

    def apply(self, reviews: DataFrame, deliveries: DataFrame, number: int) -> None:
        """Add micro-batch ``number`` of review lines and catalog deliveries."""
        known = self.catalog.before(number)
        self.reviews.write(number, _summed(*PRODUCT, "reviewerid")(
            reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
            .select("category", F.col("asin").alias("productid"), F.col("reviewerID").alias("reviewerid"), F.lit(1).cast("bigint").alias("n"))))
        self.catalog.write(number, _latest(build_product_catalog(deliveries, "ingest_time", "delivery_id")))
        new_reviews = self.reviews.spark.read.schema(self.reviews.schema).parquet(f"{self.reviews.path}/change={number}")
        said = self.catalog.spark.read.schema(self.catalog.schema).parquet(f"{self.catalog.path}/change={number}")

        touched = said.select(*PRODUCT)
        before, after = _member_tags(known.join(touched, PRODUCT, "left_semi")), _member_tags(_latest(known.join(touched, PRODUCT, "left_semi").unionByName(said)))
        swapped = _summed(*PRODUCT, "tag")(after.unionByName(before.withColumn("n", -F.col("n"))))
        moved = self.reviews.before(number).join(swapped.withColumnRenamed("n", "times"), PRODUCT)
        current = _member_tags(_latest(known.unionByName(said).join(new_reviews.select(*PRODUCT).distinct(), PRODUCT, "left_semi")))
        added = new_reviews.join(current.withColumnRenamed("n", "times"), PRODUCT)
        changes = moved.unionByName(added).select("category", "reviewerid", "tag", (F.col("n") * F.col("times")).alias("n"))
        self.affinity.write(number, _summed("category", "reviewerid", "tag")(changes))


def _member_tags(catalog: DataFrame) -> DataFrame:
    """(category, productid, tag, n): how often each tag stands on a member product."""
    members = catalog.where(T.is_member("categories", "category")).select(*PRODUCT, F.explode("categories").alias("tag"))
    return members.groupBy(*PRODUCT, "tag").agg(F.count(F.lit(1)).alias("n"))


def follow_catalog(spark: SparkSession, reviews_dir: str, deliveries_dir: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the affinity right while reviews and catalog deliveries land in two folders; see ``AffinityStore.published``.

    The two streams may be interleaved in any way: the result is the affinity of
    all reviews read with each product's latest delivery.
    """
    store = AffinityStore(spark, out_dir)
    lines = _source(spark, reviews_dir, REVIEWS, max_files_per_trigger).select(F.struct("category", "reviewerID", "asin").alias("review"))
    deliveries = _source(spark, deliveries_dir, CATALOG_DELIVERIES, max_files_per_trigger).select(
        F.struct("category", "asin", "title", "categories", "ingest_time", "delivery_id").alias("delivery"))
    both = lines.unionByName(deliveries, allowMissingColumns=True)

    def write(batch: DataFrame, number: int) -> None:
        batch.persist()
        store.apply(batch.where("review IS NOT NULL").select("review.*"), batch.where("delivery IS NOT NULL").select("delivery.*"), number)
        batch.unpersist()

    return _run(both.writeStream.foreachBatch(write), checkpoint, available_now)
