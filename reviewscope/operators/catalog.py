"""Product catalog: raw metadata -> (category, productid, productname, tags).

Everything here is a narrow projection or a single aggregation; the catalog
build itself never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions import tags as T


def build_product_catalog(product_meta: DataFrame, *extra: str) -> DataFrame:
    """One catalog row per metadata line with a product id; repeats kept, no tag filter.

    ``extra`` names columns of ``product_meta`` to keep as they are.
    """
    return product_meta.where(F.col("asin").isNotNull()).select(
        F.col("category"),
        F.col("asin").alias("productid"),
        F.col("title").alias("productname"),
        T.catalog_tags("categories").alias("categories"),
        *extra,
    )


def one_row_per_product(catalog: DataFrame) -> DataFrame:
    """The catalog with unique ids: of rows that disagree, the one whose rank key leads, tagged rows first."""
    kept = F.min_by(F.struct("productname", "categories"), F.struct(F.size("categories") == 0, T.rank_key("categories"), "productname"))
    return catalog.groupBy("category", "productid").agg(kept.alias("kept")).select("category", "productid", "kept.*")


def list_category_products(catalog: DataFrame, category: str) -> DataFrame:
    """Every catalog row of a category as (productid, productname), unordered and unlimited."""
    return catalog.where(F.col("category") == category).select("productid", "productname")


def lookup_product_tags(catalog: DataFrame, category: str, productid: str) -> DataFrame:
    """Tag lists of a product's catalog rows in a category, repeats kept."""
    return catalog.where((F.col("category") == category) & (F.col("productid") == productid)) \
        .select("categories")


def products_with_distinct_tags(catalog: DataFrame, category: str, min_tags: int = 2) -> DataFrame:
    """(category, productid) of the lowest product id holding at least ``min_tags`` distinct tags.

    A one-row DataFrame (or empty), computed in the plan; used as the default
    product of single-product requests.
    """
    return (catalog.where((F.col("category") == category)
                          & (F.size(F.array_distinct("categories")) >= min_tags))
            .groupBy("category").agg(F.min("productid").alias("productid")))


def tag_vocabulary(catalog: DataFrame) -> DataFrame:
    """(category, tag, products, occurrences) over all catalog rows, repeats counted."""
    per_row = catalog.select(
        "category",
        F.explode(F.array_distinct("categories")).alias("tag"),
        F.col("categories"),
    ).select(
        "category", "tag",
        F.size(F.filter("categories", lambda t: t == F.col("tag"))).alias("occ"),
    )
    return per_row.groupBy("category", "tag").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("occ").cast("bigint").alias("occurrences"),
    )


def dropped_tag_labels(product_meta: DataFrame) -> DataFrame:
    """Raw root labels that normalization drops for holding non-ASCII text, with counts."""
    labels = product_meta.where(F.col("asin").isNotNull()).select(
        "category", F.explode(T.root_labels("categories")).alias("label"))
    return (labels.where(~T.is_ascii(T.normalize_label("label")))
            .groupBy("category", "label").agg(F.count(F.lit(1)).alias("n")))


def category_membership_audit(catalog: DataFrame, category_stems: DataFrame) -> DataFrame:
    """Per category key: catalog rows, untagged rows, exact and canonical members."""
    per_category = catalog.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.size("categories") == 0).alias("untagged"),
        F.count_if(T.is_member("categories", "category", "exact")).alias("exact_members"),
        F.count_if(T.is_member("categories", "category", "canonical")).alias("canonical_members"),
    )
    keys = category_stems.select("category").distinct()
    counts = ["products", "untagged", "exact_members", "canonical_members"]
    return keys.join(per_category, "category", "left").select(
        "category", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def catalog_quality_report(product_meta: DataFrame) -> DataFrame:
    """Per category: lines, lost ids, lost names, lost tags, repeated and conflicting ids."""
    row = F.struct(*[F.col(c) for c in product_meta.columns])
    per_id = product_meta.groupBy("category", "asin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("title").isNull()).alias("null_title"),
        F.count_if(F.size(T.catalog_tags("categories")) == 0).alias("no_tags"),
        F.min(row).alias("lo"),
        F.max(row).alias("hi"),
    )
    keyed = F.col("asin").isNotNull()
    repeated = keyed & (F.col("rows") > 1)
    return per_id.groupBy("category").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~keyed, F.col("rows"))), F.lit(0)).cast("bigint").alias("null_asin"),
        F.coalesce(F.sum(F.when(keyed, F.col("null_title"))), F.lit(0)).cast("bigint").alias("null_title"),
        F.coalesce(F.sum(F.when(keyed, F.col("no_tags"))), F.lit(0)).cast("bigint").alias("no_tags"),
        F.count_if(repeated).alias("repeated_ids"),
        F.count_if(repeated & ~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting_ids"),
    )


def category_tag_drift(deliveries: DataFrame, category_stems: DataFrame) -> DataFrame:
    """Per category and UTC month of ingest: catalog rows, and those with a tag that names another category.

    Copies of a delivery count once. One grouping by delivery removes copies
    and brings a row's tags back together.
    """
    keys = F.broadcast(category_stems.select(F.col("category").alias("named")))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingest_time") / F.lit(86_400_000_000)).cast("int"))
    tags = deliveries.where(F.col("asin").isNotNull()).select(
        "delivery_id", "category", F.trunc(day, "month").alias("month"),
        F.explode_outer(F.array_distinct(T.catalog_tags("categories"))).alias("tag"))
    rows = (tags.join(keys, T.canonical_key("tag") == F.col("named"), "left")
            .groupBy("delivery_id", "category", "month")
            .agg(F.coalesce(F.max(F.col("named") != F.col("category")), F.lit(False)).alias("stray")))
    return (rows.groupBy("category", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("stray").alias("stray_rows"))
            .withColumn("stray_share", F.col("stray_rows") / F.col("rows")))
