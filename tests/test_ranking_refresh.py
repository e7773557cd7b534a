"""Rankings that follow new reviews equal a full build after every increment."""

import random
import re

import fixtures
from compare import diff
from reviewscope.operators import affinity as A
from reviewscope.operators import ranking as R
from reviewscope.operators.catalog import build_product_catalog
from reviewscope.plans.ranking_refresh import KEY, RankingStore


def test_equals_a_full_build_after_every_increment(spark, scratch):
    draw = random.Random(3)
    catalog = build_product_catalog(fixtures.product_meta(spark))
    store = RankingStore(spark, f"{scratch}/rankings", catalog, k=3, fold_every=2)
    known, lists = fixtures.reviews(spark, []), {}
    for number, size in enumerate([12, 2, 0, 3, 8]):
        # Made-up reviews by a few reviewers, some without a reviewer or product.
        lines = fixtures.reviews(spark, [(draw.choice(["R1", "R2", "R3", "R4", "R5", "R6", None]), draw.choice(["B1", "B2", "B3", None]), 5.0, [1, 1], "x")
                                         for _ in range(size)])
        known = known.unionByName(lines)
        store.apply(f"part {number}", lines)
        if number == 1:
            store.apply("part 1", lines)
        expected = R.rank_reviewers(A.all_category_affinity(known, catalog), R.product_rank_keys(catalog), 3).drop("counts").collect()
        assert not diff(store.rankings().select(*KEY, "rank", "reviewerid").collect(), expected)

        before, lists = lists, {}
        for row in sorted(expected, key=lambda r: r["rank"]):
            lists.setdefault(tuple(row.rank_key), []).append(row.reviewerid)
        logged = {tuple(r.rank_key): (r.entered, r.dropped, r.moved) for r in store.changes().where(f"increment = 'part {number}'").collect()}
        told = {}
        for key, new in lists.items():
            old = before.get(key, [])
            if new != old:
                told[key] = (len(set(new) - set(old)), len(set(old) - set(new)), sum(r in old and old.index(r) != new.index(r) for r in new))
        assert logged == (told if number else {})


def test_no_join_on_reviewers_or_keys_broadcasts(spark, scratch):
    catalog = build_product_catalog(fixtures.product_meta(spark))
    store = RankingStore(spark, f"{scratch}/rankings", catalog, k=3)
    # Made-up reviews.
    store.apply("part 0", fixtures.reviews(spark, [(f"R{n}", "B1", 5.0, [1, 1], "x") for n in range(5)]))
    affinity = store.affinity.before(1)
    plan = store._changed_lists(affinity, affinity, "part 1", 1)._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+Join) \[category#\d+, (?:reviewerid|rank_key)#", plan)
    assert joins and "BroadcastHashJoin" not in joins
