"""Serving tables published together, as numbered snapshots.

A publication writes its tables to a folder of its own. Only when all of them
are complete does it create one empty file, whose name holds the snapshot's
number and folder. Creating a file is atomic on every storage system, so
readers switch to all new tables at once and a stopped publication stays
invisible. Earlier snapshots stay until you delete them. One publisher may
write at a time; there may be any number of readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import affinity as A
from reviewscope.operators import profiles as P
from reviewscope.plans.history import CatalogHistory
from reviewscope.plans.jobs import SPLIT_TIME
from reviewscope.session import run_scoped_dir, stored
from reviewscope.sources import tables as S
from reviewscope.sources.publish import hadoop_path, path_exists, read_serving_table

TABLES = ["catalog", "profiles", "affinity"]


class Snapshots:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def published(self) -> dict[int, str]:
        """The folder of each complete snapshot by number."""
        markers = f"{self.path}/published"
        if not path_exists(self.spark, markers):
            return {}
        fs, folder = hadoop_path(self.spark, markers)
        names = [entry.getPath().getName() for entry in fs.listStatus(folder)]
        return {int(name.split("-")[0]): f"{self.path}/{name}" for name in sorted(names)}

    def publish(self, number: int, tables: dict[str, DataFrame]) -> None:
        """Publish ``tables``, each with a ``category`` column; a snapshot that is already complete stays as it is."""
        if number in self.published():
            return
        name = f"{number}-{uuid.uuid4().hex}"
        for table, rows in tables.items():
            rows.write.partitionBy("category").parquet(f"{self.path}/{name}/{table}")
        fs, marker = hadoop_path(self.spark, f"{self.path}/published/{name}")
        fs.create(marker, False).close()

    def folder(self, number: int | None = None) -> str:
        """The folder of a snapshot, the latest by default. Read all tables of a request from one such folder."""
        complete = self.published()
        return complete[max(complete) if number is None else number]


def serving_tables(reviews: DataFrame, catalog: DataFrame, lexicon: DataFrame) -> dict[str, DataFrame]:
    """Catalog, reviewer profiles and affinity that belong together."""
    return {"catalog": catalog, "profiles": P.build_reviewer_profiles(reviews, lexicon),
            "affinity": A.all_category_affinity(reviews, catalog)}


def table_sizes(snapshots: Snapshots, categories: DataFrame) -> DataFrame:
    """(snapshot, category, catalog_rows, profile_rows, affinity_rows) of every complete snapshot."""
    spark, numbers = snapshots.spark, sorted(snapshots.published())
    rows = None
    for number in numbers:
        for table in TABLES:
            part = read_serving_table(spark, snapshots.folder(number), table).select(
                F.lit(number).alias("snapshot"), "category", F.lit(table).alias("table"))
            rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("snapshot", "category").agg(*(F.count_if(F.col("table") == t).alias(t) for t in TABLES))
    every = categories.select("category").distinct().select(
        F.explode(F.array(*map(F.lit, numbers))).alias("snapshot"), "category")
    return every.join(counts, ["snapshot", "category"], "left").na.fill(0, TABLES).select(
        "snapshot", "category", F.col("catalog").alias("catalog_rows"), F.col("profiles").alias("profile_rows"),
        F.col("affinity").alias("affinity_rows"))


def publish_serving_snapshots(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish what was known before 2014 as snapshot 1 and everything as snapshot 2; returns the size of each table."""
    snapshots = Snapshots(spark, out_dir or run_scoped_dir(spark, "snapshots"))
    history = CatalogHistory(spark, run_scoped_dir(spark, "catalog-history"))
    lexicon = S.sentiment_lexicon(spark, base_dir)
    for number, known in ((1, F.col("ingest_time") < SPLIT_TIME), (2, F.lit(True))):
        history.merge(S.catalog_deliveries(spark, base_dir).where(known))
        current = history.versions().where("valid_to IS NULL").select("category", "productid", "productname", "categories")
        snapshots.publish(number, serving_tables(S.reviews(spark, base_dir).where(known), stored(current, "catalog"), lexicon))
    return table_sizes(snapshots, S.category_stems(spark, base_dir))
