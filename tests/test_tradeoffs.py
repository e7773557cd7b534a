"""Trade-offs of random rows against a comparison of all pairs."""

import random

import pytest

from reviewscope.operators.tradeoffs import unbeaten


@pytest.mark.parametrize("batch", [7, 10_000])
def test_equals_comparing_all_pairs(spark, batch):
    draw = random.Random(5)
    rows = [("books", draw.choice("aaab"), i, draw.randint(0, 9), draw.randint(0, 9) / 7, draw.randint(0, 9) / 3) for i in range(600)]
    rows += [("books", "a", 1000, 99, float("nan"), 1.0), ("books", "a", 1001, 99, None, 1.0), ("books", "a", 1002, 99, float("inf"), 1.0)]
    rows += [(*rows[0][:2], 2000, 9, 9 / 7, 0.0), (*rows[0][:2], 2001, 9, 9 / 7 + 1e-15, 0.0)]

    def beats(x, y):
        return x[1] == y[1] and all(p >= q - 1e-9 for p, q in zip(x[3:], y[3:])) and any(p > q + 1e-9 for p, q in zip(x[3:], y[3:]))

    valid = [r for r in rows if r[2] not in (1000, 1001, 1002)]
    expected = sorted(r[2] for r in valid if not any(beats(o, r) for o in valid))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        table = spark.createDataFrame(rows, "category string, tag string, id long, x long, y double, z double").repartition(5)
        assert sorted(r.id for r in unbeaten(table, ["category", "tag"], ["x", "y", "z"]).collect()) == expected
        assert unbeaten(table.where("id < 0"), ["category", "tag"], ["x", "y", "z"]).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
