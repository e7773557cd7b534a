"""Reviewer rankings: the k most relevant reviewers for a product.

A product's *rank key* is its tag list reversed with repeats removed (the last
tag leads). Each candidate reviewer of the category gets a vector holding its
affinity count for every rank-key tag (0 when absent). Candidates are ordered
by that vector, compared element by element with larger first, then by
reviewer id; the first ``k`` win. Sums play no part: ``[3, 0]`` beats ``[2, 9]``.

Products sharing a rank key share a ranking, so rankings are computed once per
distinct ``(category, rank_key)`` and joined back to products. A reviewer is
compared with a key only if they can reach its top ``k`` (see
``candidate_pairs``), so the work follows the number of keys times ``k``, not
keys times reviewers. ``row_number`` under a window limit then keeps the top
``k`` per key; Spark applies that limit inside each task before the shuffle.

Joins with tables that grow with the reviewers or keys are hinted to shuffle. A
broadcast goes through the driver, and jobs that rank again and again would send
such a table there each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewscope.functions import tags as T
from reviewscope.operators.profiles import rating_measures

DEFAULT_K = 100


def reviewer_count_maps(affinity: DataFrame) -> DataFrame:
    """(category, reviewerid, counts): a reviewer's affinity rows folded into one map.

    Each map holds one entry per distinct tag of the reviewer, bounded by the
    tag vocabulary of the category.
    """
    return affinity.groupBy("category", "reviewerid").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "n"))).alias("tag_counts"))


def product_rank_keys(catalog: DataFrame) -> DataFrame:
    """Distinct (category, productid, rank_key) over catalog rows with tags."""
    return (catalog.where(F.size("categories") > 0)
            .select("category", "productid", T.rank_key("categories").alias("rank_key"))
            .distinct())


def single_rank_key(catalog: DataFrame) -> DataFrame:
    """(category, productid, rank_key): one rank key per product (the least when rows disagree)."""
    return (catalog.where(F.size("categories") > 0)
            .groupBy("category", "productid")
            .agg(F.min(T.rank_key("categories")).alias("rank_key")))


def tag_leaders(affinity: DataFrame, k: int) -> DataFrame:
    """(category, tag, reviewerid, holders): the ``k`` highest counts of each tag, ties at the cut included.

    ``holders`` is the number of leaders of the tag; it is below ``k`` only
    when fewer than ``k`` reviewers hold the tag at all.
    """
    tag = Window.partitionBy("category", "tag")
    leaders = affinity.withColumn("place", F.rank().over(tag.orderBy(F.col("n").desc()))).where(F.col("place") <= k)
    return leaders.select("category", "tag", "reviewerid", F.count(F.lit(1)).over(tag).alias("holders"))


def candidate_pairs(affinity: DataFrame, keys: DataFrame, k: int) -> DataFrame:
    """(category, rank_key, reviewerid, counts) for every reviewer that can make a key's top ``k``.

    Take a reviewer of the top ``k`` and the first key tag they hold. Whoever
    has a larger count for that tag, or any count for an earlier one, is ahead
    of them. So they lead that tag, and no earlier tag has ``k`` holders. A
    reviewer who holds no key tag is behind everyone with a lower id, so they
    are among the category's ``k`` lowest ids. Each reviewer is paired with a
    key at the first tag they hold, hence once.
    """
    leaders = tag_leaders(affinity, k)
    holders = leaders.select("category", "tag", "holders").distinct()
    before = Window.partitionBy("category", "rank_key").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow - 1)
    key_tags = (keys.select("category", "rank_key", F.posexplode("rank_key").alias("pos", "tag"))
                .join(holders, ["category", "tag"])
                .withColumn("filled", F.coalesce(F.max("holders").over(before) >= k, F.lit(False)))
                .where(~F.col("filled")))
    by_tag = key_tags.join(leaders.drop("holders").hint("merge"), ["category", "tag"]).select(
        "category", "rank_key", "pos", "reviewerid")

    lowest = Window.partitionBy("category").orderBy("reviewerid")
    first_ids = (affinity.select("category", "reviewerid").distinct()
                 .withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= k))
    by_id = keys.join(F.broadcast(first_ids), "category").select(
        "category", "rank_key", F.size("rank_key").alias("pos"), "reviewerid")

    counted = by_tag.unionByName(by_id).join(reviewer_count_maps(affinity).hint("merge"), ["category", "reviewerid"]).select(
        "category", "rank_key", "pos", "reviewerid", _key_counts().alias("counts"))
    return counted.where(~F.exists(F.slice("counts", F.lit(1), F.col("pos")), lambda n: n > 0)).drop("pos")


def _key_counts():
    return F.transform("rank_key", lambda t: F.coalesce(
        F.try_element_at(F.col("tag_counts"), t), F.lit(0).cast("bigint")))


def _top_k(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("category", "rank_key").orderBy(
        F.col("counts").desc(), F.col("reviewerid").asc())
    return (pairs.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("category", "rank_key", "rank", "reviewerid", "counts"))


def rank_reviewers(affinity: DataFrame, keys: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(category, rank_key, rank, reviewerid, counts): top ``k`` candidates per rank key.

    ``keys`` holds (category, rank_key). Every reviewer in the category's
    affinity is a candidate, even with zero on every key tag.
    """
    return _top_k(candidate_pairs(affinity, keys.select("category", "rank_key").distinct(), k), k)


def rank_pairs(affinity: DataFrame, pairs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """As ``rank_reviewers``, among the given distinct (category, rank_key, reviewerid) only."""
    reviewers = ["category", "reviewerid"]
    counts = reviewer_count_maps(affinity.join(pairs.select(*reviewers).distinct().hint("merge"), reviewers, "left_semi"))
    return _top_k(pairs.join(counts.hint("merge"), reviewers).select("category", "rank_key", "reviewerid", _key_counts().alias("counts")), k)


def reachable_keys(rankings: DataFrame, changed: DataFrame, k: int) -> DataFrame:
    """The rows of ``rankings`` whose top ``k`` may change when some reviewers' counts have grown.

    ``rankings`` has (category, rank_key, cut), ``cut`` being the counts of the
    last of ``k`` ranked reviewers, or null if there are fewer; ``changed`` is
    the whole affinity of the reviewers that grew. To get past the cut, a
    reviewer must reach its count for a tag up to the first one where it isn't
    zero. So each key is tested against one number per tag, the highest count.
    """
    key = ["category", "rank_key"]
    first = F.coalesce(F.array_position(F.transform("cut", lambda n: n > 0), F.lit(True)), F.lit(0))
    highest = changed.groupBy("category", "tag").agg(F.max("n").alias("highest"))
    limits = (rankings.where(first > 0)
              .select(*key, F.explode(F.slice(F.arrays_zip(F.col("rank_key").alias("tag"), F.col("cut").alias("least")), F.lit(1), first)).alias("limit"))
              .select(*key, "limit.*"))
    reached = limits.join(highest, ["category", "tag"]).where("highest >= least").select(*key).distinct()
    open_ended = rankings.where(first == 0).join(changed.select("category").distinct(), "category", "left_semi")
    return open_ended.unionByName(rankings.join(reached.hint("merge"), key, "left_semi"))


def rank_for_one_key(affinity: DataFrame, key: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """As ``rank_reviewers`` for the one-row ``key``: one pass over the category's reviewers."""
    pairs = reviewer_count_maps(affinity).join(F.broadcast(key), "category")
    return _top_k(pairs.select("category", "rank_key", "reviewerid", _key_counts().alias("counts")), k)


def top_reviewers_all_products(catalog: DataFrame, affinity: DataFrame,
                               k: int = DEFAULT_K) -> DataFrame:
    """Top ``k`` reviewers for every (category, productid, rank_key) of the catalog."""
    products = product_rank_keys(catalog)
    ranked = rank_reviewers(affinity, products, k)
    return products.join(ranked, ["category", "rank_key"]).select(
        "category", "productid", "rank_key", "rank", "reviewerid")


def target_rank_key(catalog: DataFrame, target: DataFrame) -> DataFrame:
    """(category, rank_key) of the product in the one-row ``target`` (category, productid).

    The catalog is narrowed to the target's rows before anything is grouped;
    when those rows disagree the least rank key is used.
    """
    rows = catalog.join(F.broadcast(target.select("category", "productid")), ["category", "productid"])
    return (rows.where(F.size("categories") > 0)
            .groupBy("category").agg(F.min(T.rank_key("categories")).alias("rank_key")))


def top_reviewers_for_product(catalog: DataFrame, affinity: DataFrame, target: DataFrame,
                              k: int = DEFAULT_K) -> DataFrame:
    """(rank, reviewerid, counts) for the product in the one-row ``target`` (category, productid)."""
    key = target_rank_key(catalog, target)
    return rank_for_one_key(affinity, key, k).select("rank", "reviewerid", "counts")


def recommend_for_product(catalog: DataFrame, affinity: DataFrame, reviews: DataFrame,
                          target: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """A product's top ``k`` reviewers with avg_star, count, avg_helpful and position.

    ``position`` orders the chosen reviewers by ``count`` ascending, then id.
    Rating measures are computed only for the (at most ``k``) chosen
    reviewers, whose ids are broadcast into the review scan.
    """
    ranked = rank_for_one_key(affinity, target_rank_key(catalog, target), k)
    chosen = F.broadcast(ranked.select("category", F.col("reviewerid").alias("reviewerID")))
    return with_measures(ranked, rating_measures(reviews.join(chosen, ["category", "reviewerID"], "left_semi")))


def with_measures(ranked: DataFrame, measures: DataFrame) -> DataFrame:
    """The reviewers ranked for one product with their rating measures and position."""
    answers = (ranked.select("category", "rank", "reviewerid")
               .join(measures, ["category", "reviewerid"])
               .withColumn("avg_helpful", F.try_divide(F.col("helpful"), F.col("count"))))
    position = Window.partitionBy("category").orderBy(F.col("count").asc(), F.col("reviewerid").asc())
    return answers.withColumn("position", F.row_number().over(position)).select(
        "rank", "reviewerid", "avg_star", "count", "avg_helpful", "position")


def answer_requests(requests: DataFrame, catalog: DataFrame, affinity: DataFrame,
                    reviews: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Rankings with rating measures for each (request_id, category, productid).

    Output: request_id, rank, reviewerid, avg_star, count, avg_helpful and
    position, the order of the chosen reviewers by ``count`` ascending then
    reviewer id. Requests whose product is unknown in that category or has no
    tags get no rows. Rating measures are computed only for chosen reviewers.
    """
    targets = requests.select("request_id", "category", "productid").dropDuplicates(["request_id"])
    request_keys = single_rank_key(catalog).join(targets, ["category", "productid"])
    ranked = rank_reviewers(affinity, request_keys, k)
    chosen = ranked.select("category", "reviewerid").distinct()
    chosen_reviews = reviews.join(
        chosen.withColumnRenamed("reviewerid", "reviewerID"), ["category", "reviewerID"], "left_semi")
    measures = rating_measures(chosen_reviews)
    position = Window.partitionBy("category", "rank_key").orderBy(F.col("count").asc(), F.col("reviewerid").asc())
    rankings = (ranked.join(measures, ["category", "reviewerid"])
                .withColumn("avg_helpful", F.try_divide(F.col("helpful"), F.col("count")))
                .withColumn("position", F.row_number().over(position)))
    return request_keys.join(rankings, ["category", "rank_key"]).select(
        "request_id", "rank", "reviewerid", "avg_star", "count", "avg_helpful", "position")


def rank_stability(catalog: DataFrame, before: DataFrame, after: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """How many of each product's top ``k`` under affinity ``before`` stay under affinity ``after``."""
    products = product_rank_keys(catalog)
    key = ["category", "rank_key"]
    old = rank_reviewers(before, products, k).select(*key, "reviewerid", F.col("rank").alias("old"))
    new = rank_reviewers(after, products, k).select(*key, "reviewerid", F.col("rank").alias("new"))
    counts = old.join(new, [*key, "reviewerid"], "full").groupBy(*key).agg(
        F.count("old").alias("ranked_before"), F.count("new").alias("ranked_after"),
        F.count(F.col("old") + F.col("new")).alias("stayed"))
    return products.join(counts.where("ranked_after > 0"), key).select(
        "category", "productid", "rank_key", "ranked_before", "ranked_after", "stayed")


def backtest(reviews: DataFrame, catalog: DataFrame, affinity: DataFrame, since, k: int = DEFAULT_K) -> DataFrame:
    """Per category: how many first reviews of a product from ``since`` on its ranking foretold.

    ``affinity`` comes from the reviews before ``since``. ``chance_hits`` is
    what ``k`` reviewers drawn at random from the candidates would hit.
    """
    products = product_rank_keys(catalog)
    pair = ["category", "reviewerid", "productid"]
    new_pairs = (reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
                 .groupBy("category", F.col("reviewerID").alias("reviewerid"), F.col("asin").alias("productid"))
                 .agg(F.min("ingest_time").alias("first")).where(F.col("first") >= since)
                 .join(products, ["category", "productid"]))
    candidates = affinity.select("category", "reviewerid").distinct()
    ranked = rank_reviewers(affinity, products, k).select("category", "rank_key", "reviewerid", "rank")
    judged = (new_pairs.join(candidates.withColumn("known", F.lit(1)), ["category", "reviewerid"], "left")
              .join(ranked, ["category", "rank_key", "reviewerid"], "left")
              .groupBy(*pair).agg(F.max("known").alias("known"), F.max("rank").alias("rank")))
    totals = judged.groupBy("category").agg(
        F.count(F.lit(1)).alias("new_pairs"), F.count("known").alias("known_pairs"), F.count("rank").alias("hits"))
    sizes = candidates.groupBy("category").agg(F.count(F.lit(1)).alias("size"))
    chance = F.col("known_pairs") * F.least(F.lit(1.0), F.lit(float(k)) / F.col("size"))
    return totals.join(sizes, "category", "left").select(
        "category", "new_pairs", "known_pairs", "hits", F.coalesce(chance, F.lit(0.0)).alias("chance_hits"))


def unanswered_requests(requests: DataFrame, catalog: DataFrame, affinity: DataFrame) -> DataFrame:
    """Distinct request ids that get no ranking rows, with their category and product.

    A request is answerable when its product has a tagged catalog row in the
    requested category and that category has at least one candidate reviewer.
    """
    targets = requests.select("request_id", "category", "productid").dropDuplicates(["request_id"])
    keyed = single_rank_key(catalog).select("category", "productid")
    with_candidates = affinity.select("category").distinct()
    answerable = keyed.join(with_candidates, "category", "left_semi")
    return targets.join(answerable, ["category", "productid"], "left_anti")
