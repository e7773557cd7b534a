"""Streaming jobs stopped and restarted on hand-built landing data: nothing lost, nothing doubled."""

import os

import fixtures
from compare import diff
from reviewscope.operators import affinity as A
from reviewscope.operators import catalog as C
from reviewscope.operators import profiles as P
from reviewscope.streaming import jobs as stream


def _land(df, landing, number):
    df.write.mode("overwrite").parquet(os.path.join(landing, f"piece-{number:04d}"))


def test_profiles_and_affinity_survive_restart(spark, scratch):
    reviews = fixtures.reviews(spark)
    rows = reviews.collect()
    # Made-up late line: an old review date landing after the others, and a repeated line.
    late = rows[0].asDict()
    late.update(unixReviewTime=900_000_000)
    rows = rows + [type(rows[0])(**late), rows[1]]
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    aout, ackpt = os.path.join(scratch, "aout"), os.path.join(scratch, "ackpt")
    members = os.path.join(scratch, "members")
    catalog = C.build_product_catalog(fixtures.product_meta(spark))
    stream.write_member_tags(catalog, members)
    lexicon = fixtures.lexicon(spark)

    def run():
        stream.maintain_profiles(spark, landing, lexicon, out, ckpt).awaitTermination()
        stream.maintain_affinity(spark, landing, members, aout, ackpt).awaitTermination()

    _land(spark.createDataFrame(rows[:4], reviews.schema), landing, 0)
    run()
    _land(spark.createDataFrame(rows[4:], reviews.schema), landing, 1)
    run()
    run()
    everything = spark.createDataFrame(rows, reviews.schema)
    assert not diff(stream.published_profiles(spark, out).collect(),
                    P.build_reviewer_profiles(everything, lexicon).collect())
    assert not diff(stream.published_affinity(spark, aout).collect(),
                    A.all_category_affinity(everything, catalog).collect())


def test_ingest_keeps_every_line_once(spark, scratch):
    reviews = fixtures.reviews(spark)
    rows = reviews.collect()
    # Made-up line without a reviewer id, to be quarantined.
    broken = rows[2].asDict()
    broken.update(reviewerID=None)
    rows = rows + [type(rows[0])(**broken)]
    landing, out, ckpt = (os.path.join(scratch, d) for d in ("landing", "out", "ckpt"))
    _land(spark.createDataFrame(rows[:3], reviews.schema), landing, 0)
    stream.ingest_reviews(spark, landing, out, ckpt).awaitTermination()
    _land(spark.createDataFrame(rows[3:], reviews.schema), landing, 1)
    stream.ingest_reviews(spark, landing, out, ckpt).awaitTermination()
    stream.ingest_reviews(spark, landing, out, ckpt).awaitTermination()
    valid = stream.read_sink(spark, os.path.join(out, "valid"), reviews.schema).collect()
    quarantined = stream.read_sink(spark, os.path.join(out, "quarantine"), reviews.schema).collect()
    assert not diff(valid, [r for r in rows if r.reviewerID is not None])
    assert not diff(quarantined, [r for r in rows if r.reviewerID is None])
