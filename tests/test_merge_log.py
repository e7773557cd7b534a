"""Tables kept up to date by small changes: bounded reads, harmless retries, affinity that follows retagged products."""

import datetime as dt
import random

from pyspark.sql import functions as F

import fixtures
from compare import diff
from reviewscope.operators import affinity as A
from reviewscope.operators import catalog as C
from reviewscope.plans.incremental import ProfileStore
from reviewscope.operators import profiles as P
from reviewscope.schemas import CATALOG_DELIVERIES
from reviewscope.sources.merge_log import MergeLog
from reviewscope.streaming.catalog_changes import AffinityStore, follow_catalog


def test_reads_stay_bounded_and_retries_replace(spark, scratch):
    total = lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n"))
    log = MergeLog(spark, f"{scratch}/log", "key string, n bigint", total, fold_every=4)
    assert log.changes() == 0 and log.before(0).count() == 0
    for number in range(11):
        for _ in range(1 + number % 2):
            log.write(number, spark.createDataFrame([("a", 1), (f"k{number % 3}", 10)], "key string, n bigint"))
        assert len(log.parts(number + 1)) <= 5
    assert log.changes() == 11
    assert sorted(map(tuple, log.before(11).collect())) == [("a", 11), ("k0", 40), ("k1", 40), ("k2", 30)]
    assert sorted(map(tuple, log.before(5).collect())) == [("a", 5), ("k0", 20), ("k1", 20), ("k2", 10)]


def test_profiles_of_many_increments(spark, scratch):
    reviews, lexicon = fixtures.reviews(spark), fixtures.lexicon(spark)
    store, rows = ProfileStore(spark, f"{scratch}/store", fold_every=3), reviews.collect()
    for i, row in enumerate(rows):
        store.merge(spark.createDataFrame([row], reviews.schema), lexicon, f"line {i}")
    assert len(store.log.parts(len(rows))) <= 4
    assert not diff(store.published().collect(), P.build_reviewer_profiles(reviews, lexicon).collect())


def _deliveries(spark, rows):
    """Made-up deliveries of ``(id, day, product, labels)``."""
    return spark.createDataFrame([(i, dt.datetime(2014, 1, day), asin, "t", None, None, [[label] for label in labels], "books")
                                  for i, day, asin, labels in rows], CATALOG_DELIVERIES)


def _rebuilt(reviews, deliveries):
    latest = F.max(F.struct("ingest_time", "delivery_id", "categories")).alias("said")
    catalog = (C.build_product_catalog(deliveries, "ingest_time", "delivery_id").groupBy("category", "productid")
               .agg(latest).select("category", "productid", "said.categories"))
    return A.all_category_affinity(reviews, catalog).collect()


def test_affinity_equals_a_rebuild_after_any_mix_of_changes(spark, scratch):
    rng = random.Random(1)
    store = AffinityStore(spark, f"{scratch}/affinity", fold_every=2)
    reviews, deliveries = fixtures.reviews(spark, []), _deliveries(spark, [])
    for number in range(5):
        lines = fixtures.reviews(spark, [(rng.choice(["R1", "R2", "R3", None]), rng.choice(["B1", "B2", None]), 5.0, [1, 1], "x") for _ in range(6)])
        told = [(rng.randrange(50) + 100 * number, rng.randrange(1, 28), rng.choice(["B1", "B2", None]),
                 rng.sample(["Books", "Books", "Arts", "Maps", "Travel"], rng.randrange(4))) for _ in range(4)]
        told = _deliveries(spark, told + told[:1])
        if number == 3:
            store.apply(lines.limit(2), _deliveries(spark, []), number)  # a stopped attempt, which the next replaces
        store.apply(lines, told, number)
        reviews, deliveries = reviews.unionByName(lines), deliveries.unionByName(told)
        assert not diff(store.published().collect(), _rebuilt(reviews, deliveries))


def test_stream_takes_back_counts_of_replaced_tags(spark, scratch):
    lines, told, out, ckpt = (f"{scratch}/{name}" for name in ("lines", "told", "out", "ckpt"))
    reviews = fixtures.reviews(spark, [("R1", "B1", 5.0, [1, 1], "x"), ("R1", "B1", 5.0, [1, 1], "x"), ("R2", "B2", 5.0, [1, 1], "x")])
    steps = [_deliveries(spark, [(1, 1, "B1", ["Books", "Arts"])]), _deliveries(spark, [(2, 2, "B1", ["Books", "Maps"]), (3, 2, "B2", ["Books"])]),
             _deliveries(spark, [(4, 3, "B2", ["Toys"]), (1, 1, "B1", ["Books", "Arts"])])]
    expected = [{("R1", "books", 2), ("R1", "arts", 2)}, {("R1", "books", 4), ("R1", "maps", 4), ("R2", "books", 2)}, {("R1", "books", 6), ("R1", "maps", 6)}]
    for number, (step, counts) in enumerate(zip(steps, expected)):
        reviews.write.parquet(f"{lines}/{number}")
        step.write.parquet(f"{told}/{number}")
        follow_catalog(spark, lines, told, out, ckpt).awaitTermination()
        assert {(r.reviewerid, r.tag, r.n) for r in AffinityStore(spark, out).published().collect()} == counts
