"""Tag drift against plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reviewscope.functions import tags as T
from reviewscope.plans import jobs
from reviewscope.sources import tables as S


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tag_drift_equals_plain_python(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    keys = {r.category for r in S.category_stems(spark, base).collect()}
    rows = S.catalog_deliveries(spark, base).select(
        "delivery_id", "asin", "category", F.unix_micros("ingest_time").alias("at"), T.catalog_tags("categories").alias("tags"))
    expected = {}
    for r in {r.delivery_id: r for r in rows.collect() if r.asin is not None}.values():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r["at"] // 86_400_000_000)
        named = {t.replace("_", "") for t in r.tags or []} & keys
        total = expected.setdefault((r.category, day.replace(day=1)), [0, 0])
        total[0] += 1
        total[1] += bool(named - {r.category})
    got = {(r.category, r.month): [r.rows, r.stray_rows] for r in jobs.category_tag_drift(spark, base).collect()}
    assert got == expected and sum(stray for _, stray in got.values()) > 0
