"""Stored top rankings that follow new reviews, rewriting only the lists that change.

The catalog stays fixed, so counts only grow. A reviewer who gained nothing and
was outside a ranking then stays outside it: everyone ahead of them is still
ahead. A new ranking therefore consists of the old list and of reviewers that
gained, and only keys whose last place they can reach are ranked again (see
``operators.ranking.reachable_keys``). Each increment adds its changed lists to
a log that readers merge, with what changed in each.

Every increment joins the catalog, counts and lists anew, so these joins are
hinted to shuffle: broadcasts would send the tables through the driver each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import affinity as A
from reviewscope.operators import ranking as R
from reviewscope.operators.catalog import build_product_catalog
from reviewscope.plans.jobs import SPLIT_TIME
from reviewscope.session import run_scoped_dir, stored
from reviewscope.sources import tables as S
from reviewscope.sources.merge_log import FOLD_EVERY, MergeLog
from reviewscope.sources.publish import hadoop_path, path_exists

KEY = ["category", "rank_key"]
AFFINITY = "category string, reviewerid string, tag string, n bigint"
# ``reviewers`` is the ranking; ``cut`` holds the last one's counts when the list was written, if the list is full.
RANKINGS = ("category string, rank_key array<string>, increment string, number int, reviewers array<string>, cut array<bigint>, "
            "entered bigint, dropped bigint, moved bigint")


def _latest(lists: DataFrame) -> DataFrame:
    rest = [c for c in lists.columns if c not in KEY]
    return lists.groupBy(*KEY).agg(F.max_by(F.struct(*rest), "number").alias("last")).select(*KEY, "last.*")


class RankingStore:
    """Rankings of all products of a fixed ``catalog``. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, catalog: DataFrame, k: int = R.DEFAULT_K, fold_every: int = FOLD_EVERY):
        self.spark, self.path, self.k, self.catalog = spark, path.rstrip("/"), k, stored(catalog, "catalog")
        counts = lambda rows: rows.groupBy("category", "reviewerid", "tag").agg(F.sum("n").alias("n"))
        self.affinity = MergeLog(spark, f"{self.path}/affinity", AFFINITY, counts, fold_every)
        self.lists = MergeLog(spark, f"{self.path}/lists", RANKINGS, _latest, fold_every)

    def applied(self) -> list[str]:
        """Names of the complete increments."""
        if not path_exists(self.spark, f"{self.path}/applied"):
            return []
        fs, folder = hadoop_path(self.spark, f"{self.path}/applied")
        return [entry.getPath().getName() for entry in fs.listStatus(folder)]

    def apply(self, increment: str, reviews: DataFrame) -> None:
        """Add new reviews. An increment whose name was applied before changes nothing; a stopped one starts again."""
        applied = self.applied()
        if increment in applied:
            return
        number = len(applied)
        self.affinity.write(number, A.all_category_affinity(reviews, self.catalog.hint("merge")))
        affinity = self.affinity.before(number + 1)
        gained = self.spark.read.schema(AFFINITY).parquet(f"{self.affinity.path}/change={number}").select("category", "reviewerid").distinct()
        changed = stored(affinity.join(gained.hint("merge"), ["category", "reviewerid"], "left_semi"), "changed-affinity")
        self.lists.write(number, self._changed_lists(affinity, changed, increment, number))
        fs, marker = hadoop_path(self.spark, f"{self.path}/applied/{increment}")
        fs.create(marker, False).close()

    def _changed_lists(self, affinity: DataFrame, changed: DataFrame, increment: str, number: int) -> DataFrame:
        keys = R.product_rank_keys(self.catalog).select(*KEY).distinct()
        before = keys.join(self.lists.before(number).select(*KEY, F.col("reviewers").alias("old"), "cut").hint("merge"), KEY, "left")
        reached = stored(R.reachable_keys(before, changed, self.k), "reachable-rankings")
        pairs = (R.candidate_pairs(changed, reached.select(*KEY), self.k).select(*KEY, "reviewerid")
                 .union(reached.select(*KEY, F.explode("old"))).distinct())
        place = F.struct("rank", "reviewerid", "counts")
        ranked = (R.rank_pairs(affinity, pairs, self.k).groupBy(*KEY).agg(F.sort_array(F.collect_list(place)).alias("top"))
                  .select(*KEY, F.col("top.reviewerid").alias("reviewers"),
                          F.when(F.size("top") == self.k, F.element_at("top", -1)["counts"]).alias("cut")))
        old = F.coalesce("old", F.array().cast("array<string>"))
        lists = reached.select(*KEY, old.alias("old")).join(ranked.hint("merge"), KEY).where("reviewers != old")
        moved = F.filter("reviewers", lambda r: F.array_contains("old", r)
                         & (F.array_position("old", r) != F.array_position("reviewers", r)))
        return lists.select(
            *KEY, F.lit(increment).alias("increment"), F.lit(number).alias("number"), "reviewers", "cut",
            F.size(F.array_except("reviewers", "old")).cast("bigint").alias("entered"),
            F.size(F.array_except("old", "reviewers")).cast("bigint").alias("dropped"), F.size(moved).cast("bigint").alias("moved"))

    def rankings(self) -> DataFrame:
        """(category, rank_key, rank, reviewerid) after all complete increments."""
        return self.lists.before(len(self.applied())).select(*KEY, F.posexplode("reviewers").alias("rank", "reviewerid")).withColumn(
            "rank", F.col("rank") + 1)

    def changes(self) -> DataFrame:
        """(increment, category, rank_key, entered, dropped, moved) of every list that an increment after the first changed."""
        later = [f"{self.lists.path}/change={n}" for n in range(1, len(self.applied()))]
        lists = self.spark.read.schema(RANKINGS).parquet(*later) if later else self.spark.createDataFrame([], RANKINGS)
        return lists.select("increment", *KEY, "entered", "dropped", "moved")


def refresh_changed_rankings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank on the reviews known before 2014, then add each later month; returns what each month changed."""
    store = RankingStore(spark, out_dir or run_scoped_dir(spark, "rankings"), build_product_catalog(S.product_meta(spark, base_dir)))
    reviews = S.reviews(spark, base_dir)
    store.apply("start", reviews.where(F.col("ingest_time") < SPLIT_TIME))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingest_time") / F.lit(86_400_000_000)).cast("int"))
    later = reviews.where(F.col("ingest_time") >= SPLIT_TIME).withColumn("month", F.trunc(day, "month"))
    for month in sorted(r.month for r in later.select("month").distinct().collect()):
        store.apply(str(month), later.where(F.col("month") == month).drop("month"))
    return store.changes().select(F.to_date("increment").alias("month"), *KEY, "entered", "dropped", "moved")
