"""Publishing tables partitioned by category.

``publish_by_category`` replaces, in one table folder, exactly the categories
a job is responsible for:

1. The result is first written once to a run-scoped staging folder under the
   shared checkpoint folder. That cuts the lineage (a lost executor re-reads
   the staged files instead of recomputing the job) and lets the row count
   per category be read cheaply.
2. The staged rows are dealt to tasks of bounded size and written with dynamic
   partition overwrite, so the categories present are replaced and all others
   are left alone.
3. In-scope categories without rows are emptied through a static-partition
   ``INSERT OVERWRITE`` with no rows, so they never keep stale rows.
4. The staging folder, made by this run, is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators.quality import repeated_keys
from reviewscope.session import run_scoped_dir

ROWS_PER_TASK = 500_000


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging, scratch)."""
    fs, hpath = hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def empty_partitions(spark: SparkSession, path: str, schema, categories: list[str]) -> None:
    """Replace the given category partitions of the table at ``path`` with no rows."""
    if not categories or not path_exists(spark, path):
        return
    table = f"publish_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name != "category"]
    ddl = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in data_cols)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({ddl}, category string) USING parquet "
              f"PARTITIONED BY (category) LOCATION '{location}'")
    try:
        empty = spark.createDataFrame([], ", ".join(
            f"{_quote(f.name)} {f.dataType.simpleString()}" for f in data_cols))
        view = f"{table}_rows"
        empty.createOrReplaceTempView(view)
        cols = ", ".join(_quote(f.name) for f in data_cols)
        for category in categories:
            literal = category.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (category = '{literal}') "
                      f"SELECT {cols} FROM {view}")
        spark.catalog.dropTempView(view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def _dealt_by_category(rows: DataFrame, count: int) -> DataFrame:
    """The rows dealt evenly to tasks of at most about ``ROWS_PER_TASK``, each category to as few as possible.

    Writing partitions sorts each task's rows, and a compressed file may hold very many.
    """
    place = "__place"
    return (rows.withColumn(place, F.monotonically_increasing_id())
            .repartitionByRange(-(-count // ROWS_PER_TASK), "category", place).drop(place))


def publish_by_category(df: DataFrame, path: str, scope: list[str] | None = None,
                        unique: str | None = None) -> dict[str, int]:
    """Replace the categories of ``df`` (and empty the rest of ``scope``) in the table at ``path``.

    With ``unique``, nothing is published if that column is null or repeated within a category.

    Returns the number of rows published per in-scope category (0 for
    emptied ones). The per-category count list is bounded by the number of
    categories, the table's partition count.
    """
    spark = df.sparkSession
    stage = run_scoped_dir(spark, "publish-stage")
    try:
        df.write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
        counts = {r.category: r.n for r in
                  staged.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
        if None in counts:
            raise ValueError("rows without a category cannot be published")
        bad = repeated_keys(staged, unique).head() if unique else None
        if bad:
            raise ValueError(f"{path} needs unique keys: {bad.n} rows of {bad.category} have {unique} {bad.id}")
        if counts:
            (_dealt_by_category(staged, sum(counts.values())).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("category").parquet(path))
        missing = sorted(set(scope or []) - set(counts))
        empty_partitions(spark, path, staged.schema, missing)
        result = {c: counts.get(c, 0) for c in (scope if scope is not None else counts)}
    finally:
        remove_own_dir(spark, stage)
    return result


SERVING_TABLES = {
    "catalog": "productid string, productname string, categories array<string>, category string",
    "profiles": ("reviewerid string, avg_star double, count bigint, helpful bigint, unhelpful bigint, "
                 "avg_pol double, pos double, pos_review_count bigint, neg double, "
                 "neg_review_count bigint, subjectivity double, category string"),
    "affinity": "reviewerid string, tag string, n bigint, category string",
    "rankings": "productid string, rank_key array<string>, rank int, reviewerid string, category string",
}


def declare_serving_tables(spark: SparkSession, out_dir: str, database: str = "default",
                           prefix: str = "") -> list[str]:
    """Register the published folders as typed catalog tables partitioned by category.

    Idempotent (``CREATE TABLE IF NOT EXISTS``); partitions already on disk are
    picked up. Returns the table names.
    """
    names = []
    for name, ddl in SERVING_TABLES.items():
        table = f"{database}.{prefix}{name}"
        location = f"{out_dir.rstrip('/')}/{name}".replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet "
                  f"PARTITIONED BY (category) LOCATION '{location}'")
        if path_exists(spark, f"{out_dir.rstrip('/')}/{name}"):
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        names.append(table)
    return names


def read_serving_table(spark: SparkSession, out_dir: str, name: str,
                       category: str | None = None) -> DataFrame:
    """A published table; with ``category`` only that partition's files are listed and read."""
    schema = SERVING_TABLES[name]
    df = spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/{name}")
    return df if category is None else df.where(F.col("category") == category)
