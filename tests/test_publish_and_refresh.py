"""Publishing by category, resumable refresh, and incremental profile merges."""

import os

import pytest
from pyspark.sql import functions as F

import fixtures
from reviewscope.plans import jobs, refresh, serving
from reviewscope.plans.incremental import ProfileStore
from reviewscope.plans.refresh import refresh_all_categories
from reviewscope.operators import profiles as P
from reviewscope.sources import publish
from reviewscope.sources.publish import publish_by_category
from compare import diff, normalize


def test_publish_replaces_present_and_empties_scope(spark, scratch):
    path = os.path.join(scratch, "table")
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "category string, x int")
    publish_by_category(first, path, ["a", "b", "c"])
    second = spark.createDataFrame([("a", 10)], "category string, x int")
    counts = publish_by_category(second, path, ["a", "b"])
    assert counts == {"a": 1, "b": 0}
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("category", "x").collect())
    assert got == [("a", 10), ("c", 3)]


def _published(spark, out):
    return {t: normalize(spark.read.parquet(os.path.join(out, t)).collect())
            for t in ("catalog", "profiles", "affinity")}


def test_refresh_resumes_between_tables_without_redoing_work(spark, data_root, scratch, monkeypatch):
    base = os.path.join(data_root, "sf0.001")
    interrupted = os.path.join(scratch, "interrupted")

    def stop_at_affinity(rows, path, scope):
        if path.endswith("/affinity"):
            raise RuntimeError("stopped")
        return publish_by_category(rows, path, scope)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "publish_by_category", stop_at_affinity)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh_all_categories(spark, base, interrupted, "run-1", wave_size=12)
    stamps = {}
    for table in ("catalog", "profiles"):
        for d in os.listdir(os.path.join(interrupted, table)):
            if d.startswith("category="):
                path = os.path.join(interrupted, table, d)
                stamps[path] = os.path.getmtime(path)
    assert stamps
    resumed = refresh_all_categories(spark, base, interrupted, "run-1", wave_size=12)
    assert all(os.path.getmtime(path) == stamp for path, stamp in stamps.items())
    clean = os.path.join(scratch, "clean")
    straight = refresh_all_categories(spark, base, clean, "run-1", wave_size=12)
    assert resumed.where(F.col("affinity_rows").isNull()).count() == 0
    assert normalize(resumed.collect()) == normalize(straight.collect())
    assert _published(spark, interrupted) == _published(spark, clean)


def test_answer_from_published_tables(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    serving.publish_serving_tables(spark, base, scratch)
    answer = serving.recommend_from_tables(spark, scratch)
    assert not diff(answer.collect(), jobs.recommend_reviewers(spark, base).collect())
    assert all("reviews.parquet" not in f and "product_meta" not in f for f in answer.inputFiles())
    assert serving.recommend_from_tables(spark, scratch, productid="no such product").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("publish, rows", [
    (serving.publish_catalog, jobs.build_product_catalog), (serving.publish_profiles, jobs.build_reviewer_profiles),
    (serving.publish_affinity, jobs.build_all_category_affinity), (serving.publish_rankings, jobs.top_reviewers_all_products)])
def test_published_tables_hold_what_was_built(spark, data_root, folder, publish, rows):
    base = os.path.join(data_root, folder)
    got, expected = publish(spark, base), rows(spark, base)
    assert got.columns == expected.columns and not diff(got.collect(), expected.collect())


def test_repeated_keys_stop_publishing(spark, scratch):
    twice = spark.createDataFrame([("a", 1), ("a", 1)], "category string, x int")
    with pytest.raises(ValueError, match="unique keys"):
        publish_by_category(twice, f"{scratch}/table", unique="x")
    assert not os.path.exists(f"{scratch}/table")


def test_incremental_merge_equals_rebuild_and_retry_is_noop(spark, scratch):
    lexicon = fixtures.lexicon(spark)
    reviews = fixtures.reviews(spark)
    rows = reviews.collect()
    store = ProfileStore(spark, os.path.join(scratch, "store"))
    store.initialize(spark.createDataFrame(rows[:3], reviews.schema), lexicon)
    store.merge(spark.createDataFrame(rows[3:5], reviews.schema), lexicon, "inc-1")
    before = store.published().collect()
    assert store.merge(spark.createDataFrame(rows[3:5], reviews.schema), lexicon, "inc-1") is None
    assert not diff(store.published().collect(), before)
    store.merge(spark.createDataFrame(rows[5:], reviews.schema), lexicon, "inc-2")
    expected = P.build_reviewer_profiles(reviews, lexicon).collect()
    assert not diff(ProfileStore(spark, store.path).published().collect(), expected)


def test_profiles_of_rows_in_any_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    spread = jobs.build_reviewer_profiles(spark, base).collect()
    from reviewscope.sources import tables as S
    reshuffled = P.build_reviewer_profiles(S.reviews(spark, base).repartition(13),
                                           S.sentiment_lexicon(spark, base)).collect()
    assert not diff(spread, reshuffled)


def test_serving_tables_declared_and_pruned(spark, data_root, scratch):
    from reviewscope.sources.publish import declare_serving_tables, read_serving_table
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "serving")
    refresh_all_categories(spark, base, out, "run-x", wave_size=24)
    names = declare_serving_tables(spark, out, prefix="t_" + os.path.basename(scratch).replace("-", "_") + "_")
    books = spark.table(names[1]).where("category = 'books'")
    assert books.count() == read_serving_table(spark, out, "profiles", "books").count() > 0
    plan = read_serving_table(spark, out, "profiles", "books")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category" in plan and "books" in plan
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_rankings_published_by_category(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "rankings")
    counts = jobs.publish_top_reviewers(spark, base, out)
    assert len(counts) == 24
    published = spark.read.parquet(out)
    expected = jobs.top_reviewers_all_products(spark, base)
    assert published.count() == expected.count() == sum(counts.values())


def test_publishing_bounds_the_rows_of_a_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(publish, "ROWS_PER_TASK", 100)
    rows = spark.range(1000, numPartitions=1).selectExpr("id", "IF(id < 900, 'books', 'baby') AS category")
    assert publish.publish_by_category(rows, f"{scratch}/t") == {"books": 900, "baby": 100}
    written = spark.read.parquet(f"{scratch}/t")
    assert sorted(r.id for r in written.collect()) == list(range(1000))
    sizes = [r["count"] for r in written.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 300 and len(sizes) < 15
