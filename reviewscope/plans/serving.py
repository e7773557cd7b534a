"""Answering product requests from published tables, without reading raw reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewscope.operators import catalog as C
from reviewscope.operators import ranking as R
from reviewscope.operators.quality import repeated_keys
from reviewscope.plans import jobs
from reviewscope.session import run_scoped_dir
from reviewscope.sources import tables as S
from reviewscope.sources.publish import path_exists, publish_by_category, read_serving_table


def _categories(spark: SparkSession, base_dir: str) -> list[str]:
    return sorted(r.category for r in S.category_stems(spark, base_dir).select("category").distinct().collect())


def _publish(spark: SparkSession, base_dir: str, out_dir: str | None, name: str, rows: DataFrame,
             unique: str | None = None) -> DataFrame:
    """Publish ``rows`` as table ``name`` and return the table; categories left without rows are emptied."""
    out = (out_dir or run_scoped_dir(spark, "serving")).rstrip("/")
    publish_by_category(rows, f"{out}/{name}", _categories(spark, base_dir), unique)
    if not path_exists(spark, f"{out}/{name}"):
        return spark.createDataFrame([], rows.schema)
    return read_serving_table(spark, out, name).select(*rows.columns)


# Without ``out_dir`` these publish to a fresh folder under the shared checkpoint folder.

def publish_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the product catalog; ids that repeat within a category are listed in ``repeated_product_ids`` first."""
    out = (out_dir or run_scoped_dir(spark, "serving")).rstrip("/")
    catalog = jobs.build_product_catalog(spark, base_dir)
    publish_by_category(repeated_keys(catalog, "productid"), f"{out}/repeated_product_ids", _categories(spark, base_dir))
    return _publish(spark, base_dir, out, "catalog", catalog)


def publish_profiles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the reviewer profiles, unless a reviewer appears twice in a category."""
    return _publish(spark, base_dir, out_dir, "profiles", jobs.build_reviewer_profiles(spark, base_dir), "reviewerid")


def publish_affinity(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish how often reviewers reviewed products of each tag."""
    return _publish(spark, base_dir, out_dir, "affinity", jobs.build_all_category_affinity(spark, base_dir))


def publish_rankings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the top reviewers of every product."""
    return _publish(spark, base_dir, out_dir, "rankings", jobs.top_reviewers_all_products(spark, base_dir))


def publish_serving_tables(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Publish the catalog, profiles and affinity of every category under ``out_dir``."""
    for publish in (publish_catalog, publish_profiles, publish_affinity):
        publish(spark, base_dir, out_dir)


def recommend_from_tables(spark: SparkSession, tables_dir: str, category: str = jobs.DEFAULT_CATEGORY,
                          productid: str | None = None, k: int = R.DEFAULT_K) -> DataFrame:
    """A product's top reviewers from the published tables; only its category's partitions are read."""
    catalog, profiles, affinity = (read_serving_table(spark, tables_dir, name, category)
                                   for name in ("catalog", "profiles", "affinity"))
    target = (C.products_with_distinct_tags(catalog, category) if productid is None else
              spark.createDataFrame([(category, productid)], "category string, productid string"))
    ranked = R.rank_for_one_key(affinity, R.target_rank_key(catalog, target), k)
    return R.with_measures(ranked, profiles.select("category", "reviewerid", "avg_star", "count", "helpful"))


def recommend_from_published_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the serving tables to a fresh folder and answer one request from them."""
    out = run_scoped_dir(spark, "serving")
    publish_serving_tables(spark, base_dir, out)
    return recommend_from_tables(spark, out)
