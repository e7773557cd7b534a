"""Scheduled rebuild of the serving tables, resumable after a stop.

A refresh rebuilds the catalog, reviewer profiles and affinity of every
category in ``category_stems`` and publishes them as three tables partitioned
by category. Work is done in *waves* of categories (filters reach the scans).
As soon as one table of a wave is published, its categories are entered in the
run's ledger. A restarted run with the same ``run_id`` skips what the ledger
lists, so finished work is neither redone nor rewritten; since publishing
replaces whole category partitions, the result is that of one uninterrupted
run. The next scheduled refresh takes a new ``run_id`` and rebuilds everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import affinity as A
from reviewscope.operators import catalog as C
from reviewscope.operators import profiles as P
from reviewscope.operators import quality as Q
from reviewscope.session import run_scoped_dir
from reviewscope.sources import tables as S
from reviewscope.sources.publish import path_exists, publish_by_category

LEDGER_SCHEMA = "run_id string, table_name string, category string, rows bigint, finished_at timestamp"
TABLES = ("catalog", "profiles", "affinity")


def _ledger(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).where(F.col("run_id") == run_id)


def refresh_all_categories(spark: SparkSession, base_dir: str, out_dir: str, run_id: str,
                           wave_size: int = 8) -> DataFrame:
    """Rebuild and publish catalog, profiles and affinity; return rows published per category."""
    out = out_dir.rstrip("/")
    ledger = f"{out}/_ledger"
    stems = S.category_stems(spark, base_dir)
    scope = sorted(r.category for r in stems.select("category").distinct().collect())
    done = {(r.table_name, r.category) for r in _ledger(spark, ledger, run_id).collect()}
    todo = [c for c in scope if any((t, c) not in done for t in TABLES)]

    lexicon = S.sentiment_lexicon(spark, base_dir)
    for start in range(0, len(todo), wave_size):
        for table in TABLES:
            wave = [c for c in todo[start:start + wave_size] if (table, c) not in done]
            if not wave:
                continue
            in_wave = F.col("category").isin(wave)
            reviews = S.reviews(spark, base_dir).where(in_wave)
            catalog = C.build_product_catalog(S.product_meta(spark, base_dir).where(in_wave))
            if table == "catalog":
                rows = catalog
                publish_by_category(Q.repeated_keys(catalog, "productid"), f"{out}/_key_report", wave)
            elif table == "profiles":
                rows = P.build_reviewer_profiles(reviews, lexicon)
                bad = Q.repeated_keys(rows, "reviewerid").limit(1).collect()
                if bad:
                    raise ValueError(f"reviewer profiles repeat a key: {bad[0]}")
            else:
                rows = A.all_category_affinity(reviews, catalog)
            counts = publish_by_category(rows, f"{out}/{table}", wave)
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            entries = [(run_id, table, c, counts[c], now) for c in wave]
            spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)

    def published(table: str):
        return F.max(F.when(F.col("table_name") == table, F.col("rows")))

    counts = _ledger(spark, ledger, run_id).groupBy("category").agg(
        published("catalog").alias("catalog_rows"), published("profiles").alias("profile_rows"),
        published("affinity").alias("affinity_rows"))
    return stems.select("category").distinct().join(counts, "category", "left")


def refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One refresh into a fresh folder under the shared checkpoint folder."""
    return refresh_all_categories(spark, base_dir, run_scoped_dir(spark, "serving"), "first")
