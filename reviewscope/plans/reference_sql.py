"""Reference SQL for the batch jobs, written for DuckDB.

Each constant states in plain SQL what one job returns, over views named
after the stored tables (``reviews``, ``product_meta``, ``ranking_requests``,
``category_stems``, ``sentiment_lexicon``). The tests run these statements
in DuckDB on small tables and compare them with the Spark jobs; they are an
independent second statement of the same definitions, not a code path of the
library. Arrays are compared as arrays; rankings carry their position as a
column.
"""

from __future__ import annotations

# Unicode White_Space code points (RE2 syntax) and the ASCII test.
_WS = (r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

CATALOG_CTE = rf"""
catalog AS (
  SELECT category, asin AS productid, title AS productname,
    coalesce(list_filter(
      list_transform(
        list_filter(list_transform(categories, lambda p: p[1]), lambda h: h IS NOT NULL),
        lambda h: lower(replace(replace(replace(
               regexp_replace(h, '^[{_WS}]+|[{_WS}]+$', '', 'g'), ',', ''), '&', ''), ' ', '_'))),
      lambda t: NOT regexp_matches(t, '[^\x{{0000}}-\x{{007F}}]')), []::VARCHAR[]) AS categories
  FROM product_meta WHERE asin IS NOT NULL)"""

# Score of every distinct non-null text: hits with the modifiers right before them.
TEXT_SCORES_CTE = r"""
texts AS (SELECT DISTINCT reviewText AS t FROM reviews WHERE reviewText IS NOT NULL),
toks AS (SELECT t, regexp_extract_all(lower(t), '[a-z'']+|[.!?,;]') AS tk FROM texts),
positions AS (SELECT t, tk, unnest(range(1, len(tk) + 1)) AS i FROM toks),
hits AS (
  SELECT ps.t, h.polarity AS p0, h.subjectivity AS s0,
         m1.role AS r1, m1.multiplier AS f1, m2.role AS r2
  FROM positions ps
  JOIN sentiment_lexicon h ON h.word = ps.tk[ps.i] AND h.role = 'score'
  LEFT JOIN sentiment_lexicon m1 ON ps.i > 1 AND m1.word = ps.tk[ps.i - 1]
  LEFT JOIN sentiment_lexicon m2 ON ps.i > 2 AND m2.word = ps.tk[ps.i - 2]),
hit_scores AS (
  SELECT t,
    (CASE WHEN r1 = 'intensifier' THEN least(greatest(p0 * f1, -1.0::DOUBLE), 1.0::DOUBLE) ELSE p0 END)
      * (CASE WHEN r1 = 'negator' OR (r1 = 'intensifier' AND r2 = 'negator')
              THEN -0.5::DOUBLE ELSE 1.0::DOUBLE END) AS p,
    CASE WHEN r1 = 'intensifier' THEN least(greatest(s0 * f1, 0.0::DOUBLE), 1.0::DOUBLE) ELSE s0 END AS s
  FROM hits),
text_scores AS (
  SELECT texts.t AS reviewText,
         coalesce(avg(p), 0.0::DOUBLE) AS polarity, coalesce(avg(s), 0.0::DOUBLE) AS subjectivity
  FROM texts LEFT JOIN hit_scores USING (t) GROUP BY texts.t),
scored AS (
  SELECT r.*, ts.polarity, ts.subjectivity
  FROM reviews r LEFT JOIN text_scores ts ON ts.reviewText = r.reviewText)"""

_PROFILE_MEASURES = """
    avg(overall) AS avg_star,
    count(overall)::BIGINT AS count,
    sum(helpful[1])::BIGINT AS helpful,
    sum(helpful[2])::BIGINT AS unhelpful,
    avg(polarity) AS avg_pol,
    coalesce(sum(CASE WHEN polarity > 0 THEN polarity END), 0.0::DOUBLE) AS pos,
    count(CASE WHEN polarity > 0 THEN 1 END)::BIGINT AS pos_review_count,
    coalesce(sum(CASE WHEN polarity < 0 THEN polarity END), 0.0::DOUBLE) AS neg,
    count(CASE WHEN polarity < 0 THEN 1 END)::BIGINT AS neg_review_count,
    avg(subjectivity) AS subjectivity"""

PROFILES_CTE = f"""
profiles AS (
  SELECT category, reviewerID AS reviewerid, {_PROFILE_MEASURES}
  FROM scored WHERE reviewerID IS NOT NULL GROUP BY category, reviewerID)"""


def _affinity_cte(name: str, member_test: str) -> str:
    return f"""
{name} AS (
  SELECT c.category, r.reviewerID AS reviewerid, tag, count(*)::BIGINT AS n
  FROM reviews r
  JOIN (SELECT category, productid, unnest(categories) AS tag FROM catalog
        WHERE {member_test}) c
    ON c.category = r.category AND c.productid = r.asin
  WHERE r.reviewerID IS NOT NULL
  GROUP BY c.category, r.reviewerID, tag)"""


CANONICAL_MEMBER = "len(list_filter(categories, lambda t: replace(t, '_', '') = category)) > 0"
EXACT_MEMBER = "list_contains(categories, category)"

AFFINITY_CTE = _affinity_cte("affinity", CANONICAL_MEMBER)
EXACT_AFFINITY_CTE = _affinity_cte("affinity", EXACT_MEMBER)

# Top 100 per (category, rank_key) by the lexicographic count vector.
_RANKINGS_CTE = """
keys AS (
  SELECT DISTINCT category, productid, list_distinct_ordered AS rank_key FROM (
    SELECT category, productid,
      list_filter(list_reverse(categories), lambda t, i:
        list_position(list_reverse(categories), t) = i) AS list_distinct_ordered
    FROM catalog WHERE len(categories) > 0)),
distinct_keys AS (SELECT DISTINCT category, rank_key FROM keys),
maps AS (
  SELECT category, reviewerid, map_from_entries(list(struct_pack(k := tag, v := n))) AS m
  FROM affinity GROUP BY category, reviewerid),
ranked AS (
  SELECT category, rank_key, reviewerid, counts,
    row_number() OVER (PARTITION BY category, rank_key ORDER BY counts DESC, reviewerid ASC) AS rank
  FROM (
    SELECT k.category, k.rank_key, m.reviewerid,
      list_transform(k.rank_key, lambda t: coalesce(m.m[t], 0::BIGINT)) AS counts
    FROM distinct_keys k JOIN maps m ON m.category = k.category))"""

PRODUCT_CATALOG_SQL = f"""
WITH {CATALOG_CTE}
SELECT category, productid, productname, categories FROM catalog"""

TEXT_SCORES_SQL = f"""
WITH {TEXT_SCORES_CTE}
SELECT reviewText, polarity, subjectivity FROM text_scores"""

SCORED_REVIEWS_SQL = f"""
WITH {TEXT_SCORES_CTE}
SELECT category, reviewerID, asin, overall, ingest_time,
  helpful[1]::BIGINT AS helpful_vote, helpful[2]::BIGINT AS unhelpful_vote,
  polarity, subjectivity,
  CASE WHEN polarity > 0 THEN polarity ELSE 0.0::DOUBLE END AS pos_polarity,
  CASE WHEN polarity < 0 THEN polarity ELSE 0.0::DOUBLE END AS neg_polarity,
  CASE WHEN polarity > 0 THEN 1 ELSE 0 END::INTEGER AS pos_review_count,
  CASE WHEN polarity < 0 THEN 1 ELSE 0 END::INTEGER AS neg_review_count
FROM scored"""

REVIEWER_PROFILES_SQL = f"""
WITH {TEXT_SCORES_CTE}, {PROFILES_CTE}
SELECT * FROM profiles"""

POOLED_REVIEWER_PROFILES_SQL = f"""
WITH {TEXT_SCORES_CTE}
SELECT reviewerID AS reviewerid, {_PROFILE_MEASURES}
FROM scored WHERE reviewerID IS NOT NULL GROUP BY reviewerID"""

ALL_CATEGORY_AFFINITY_SQL = f"""
WITH {CATALOG_CTE}, {AFFINITY_CTE}
SELECT category, reviewerid, tag, n FROM affinity"""

EXACT_CATEGORY_AFFINITY_SQL = f"""
WITH {CATALOG_CTE}, {EXACT_AFFINITY_CTE}
SELECT category, reviewerid, tag, n FROM affinity"""

BOOKS_AFFINITY_SQL = f"""
WITH {CATALOG_CTE}, {AFFINITY_CTE}
SELECT category, reviewerid, tag, n FROM affinity WHERE category = 'books'"""

REVIEWER_TAG_LISTS_SQL = f"""
WITH {CATALOG_CTE}, {AFFINITY_CTE}
SELECT category, reviewerid,
  list_sort(flatten(list(list_transform(range(n::INTEGER), lambda x: tag)))) AS tags
FROM affinity GROUP BY category, reviewerid"""

ALL_PRODUCT_RANKINGS_SQL = f"""
WITH {CATALOG_CTE}, {AFFINITY_CTE}, {_RANKINGS_CTE}
SELECT k.category, k.productid, k.rank_key, r.rank::INTEGER AS rank, r.reviewerid
FROM keys k JOIN ranked r ON r.category = k.category AND r.rank_key = k.rank_key
WHERE r.rank <= 100"""

EXACT_ALL_PRODUCT_RANKINGS_SQL = f"""
WITH {CATALOG_CTE}, {EXACT_AFFINITY_CTE}, {_RANKINGS_CTE}
SELECT k.category, k.productid, k.rank_key, r.rank::INTEGER AS rank, r.reviewerid
FROM keys k JOIN ranked r ON r.category = k.category AND r.rank_key = k.rank_key
WHERE r.rank <= 100"""

# The product used by single-product jobs: lowest id of books with two distinct tags.
_TARGET_CTE = """
target AS (
  SELECT category, min(productid) AS productid FROM catalog
  WHERE category = 'books' AND len(list_distinct(categories)) >= 2 GROUP BY category),
target_key AS (
  SELECT k.category, min(k.rank_key) AS rank_key FROM keys k JOIN target t USING (category, productid)
  GROUP BY k.category)"""

BOOKS_PRODUCT_TOP_REVIEWERS_SQL = f"""
WITH {CATALOG_CTE}, {AFFINITY_CTE}, {_RANKINGS_CTE}, {_TARGET_CTE}
SELECT r.rank::INTEGER AS rank, r.reviewerid, r.counts
FROM ranked r JOIN target_key t ON r.category = t.category AND r.rank_key = t.rank_key
WHERE r.rank <= 100"""

BOOKS_PRODUCT_RECOMMENDATION_SQL = f"""
WITH {CATALOG_CTE}, {AFFINITY_CTE}, {_RANKINGS_CTE}, {_TARGET_CTE},
chosen AS (
  SELECT r.category, r.rank, r.reviewerid
  FROM ranked r JOIN target_key t ON r.category = t.category AND r.rank_key = t.rank_key
  WHERE r.rank <= 100),
measures AS (
  SELECT category, reviewerID AS reviewerid, avg(overall) AS avg_star,
         count(overall)::BIGINT AS count, sum(helpful[1])::BIGINT AS helpful
  FROM reviews WHERE reviewerID IS NOT NULL GROUP BY category, reviewerID)
SELECT c.rank::INTEGER AS rank, c.reviewerid, m.avg_star, m.count,
  CASE WHEN m.count = 0 THEN NULL ELSE m.helpful / m.count END AS avg_helpful,
  (row_number() OVER (ORDER BY m.count ASC, c.reviewerid ASC))::INTEGER AS position
FROM chosen c JOIN measures m USING (category, reviewerid)"""

LIST_BOOKS_PRODUCTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT productid, productname FROM catalog WHERE category = 'books'"""

TAG_VOCABULARY_SQL = f"""
WITH {CATALOG_CTE},
occ AS (SELECT category, categories, unnest(list_distinct(categories)) AS tag FROM catalog)
SELECT category, tag, count(*)::BIGINT AS products,
  sum(len(list_filter(categories, lambda t: t = tag)))::BIGINT AS occurrences
FROM occ GROUP BY category, tag"""

DROPPED_TAG_LABELS_SQL = rf"""
WITH heads AS (
  SELECT category, unnest(list_filter(list_transform(categories, lambda p: p[1]), lambda h: h IS NOT NULL)) AS label
  FROM product_meta WHERE asin IS NOT NULL)
SELECT category, label, count(*)::BIGINT AS n FROM heads
WHERE regexp_matches(lower(replace(replace(replace(
        regexp_replace(label, '^[{_WS}]+|[{_WS}]+$', '', 'g'), ',', ''), '&', ''), ' ', '_')),
      '[^\x{{0000}}-\x{{007F}}]')
GROUP BY category, label"""

MEMBERSHIP_AUDIT_SQL = f"""
WITH {CATALOG_CTE}
SELECT s.category,
  count(c.productid)::BIGINT AS products,
  count(CASE WHEN len(c.categories) = 0 THEN 1 END)::BIGINT AS untagged,
  count(CASE WHEN list_contains(c.categories, c.category) THEN 1 END)::BIGINT AS exact_members,
  count(CASE WHEN len(list_filter(c.categories, lambda t: replace(t, '_', '') = c.category)) > 0
        THEN 1 END)::BIGINT AS canonical_members
FROM category_stems s LEFT JOIN catalog c ON c.category = s.category
GROUP BY s.category"""

CATALOG_QUALITY_SQL = f"""
WITH {CATALOG_CTE},
rows_per AS (
  SELECT category, count(*)::BIGINT AS rows,
    count(CASE WHEN asin IS NULL THEN 1 END)::BIGINT AS null_asin,
    count(CASE WHEN asin IS NOT NULL AND title IS NULL THEN 1 END)::BIGINT AS null_title
  FROM product_meta GROUP BY category),
tags_per AS (SELECT category, count(CASE WHEN len(categories) = 0 THEN 1 END)::BIGINT AS no_tags
             FROM catalog GROUP BY category),
ids AS (
  SELECT category, asin, count(*) AS c,
    count(DISTINCT (title, price, brand, categories)) AS variants,
    count(*) FILTER (WHERE title IS NULL) AS nt, count(*) FILTER (WHERE price IS NULL) AS np,
    count(*) FILTER (WHERE brand IS NULL) AS nb, count(*) FILTER (WHERE categories IS NULL) AS nc
  FROM product_meta WHERE asin IS NOT NULL GROUP BY category, asin),
id_per AS (
  SELECT category, count(CASE WHEN c > 1 THEN 1 END)::BIGINT AS repeated_ids,
    count(CASE WHEN c > 1 AND (variants > 1
      OR nt NOT IN (0, c) OR np NOT IN (0, c) OR nb NOT IN (0, c) OR nc NOT IN (0, c)) THEN 1 END)::BIGINT
      AS conflicting_ids
  FROM ids GROUP BY category)
SELECT r.category, r.rows, r.null_asin, r.null_title, coalesce(t.no_tags, 0)::BIGINT AS no_tags,
  coalesce(i.repeated_ids, 0)::BIGINT AS repeated_ids, coalesce(i.conflicting_ids, 0)::BIGINT AS conflicting_ids
FROM rows_per r LEFT JOIN tags_per t USING (category) LEFT JOIN id_per i USING (category)"""

REVIEW_QUALITY_SQL = rf"""
SELECT category, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE reviewerID IS NULL)::BIGINT AS null_reviewer,
  count(*) FILTER (WHERE asin IS NULL)::BIGINT AS null_asin,
  count(*) FILTER (WHERE overall IS NULL)::BIGINT AS null_overall,
  count(*) FILTER (WHERE overall < 1 OR overall > 5)::BIGINT AS bad_overall,
  count(*) FILTER (WHERE helpful IS NULL OR len(helpful) <> 2)::BIGINT AS bad_helpful,
  count(*) FILTER (WHERE len(helpful) = 2 AND helpful[1] > helpful[2])::BIGINT AS helpful_over_total,
  count(*) FILTER (WHERE reviewText IS NULL)::BIGINT AS null_text,
  count(*) FILTER (WHERE regexp_full_match(reviewText, '[{_WS}]*'))::BIGINT AS blank_text
FROM reviews GROUP BY category"""

REPEATED_REVIEWS_SQL = """
SELECT reviewerID, asin, overall, helpful, reviewText, summary, unixReviewTime, reviewTime, category,
  count(*)::BIGINT AS copies, count(DISTINCT ingest_time)::BIGINT AS arrivals
FROM reviews
GROUP BY reviewerID, asin, overall, helpful, reviewText, summary, unixReviewTime, reviewTime, category
HAVING count(*) > 1"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH {CATALOG_CTE}, {TEXT_SCORES_CTE}, {PROFILES_CTE}
SELECT 'products' AS table_name, category, productid AS id, count(*)::BIGINT AS n
FROM catalog GROUP BY category, productid HAVING productid IS NULL OR count(*) > 1
UNION ALL
SELECT 'profiles', category, reviewerid, count(*)::BIGINT
FROM profiles GROUP BY category, reviewerid HAVING reviewerid IS NULL OR count(*) > 1"""

ORPHAN_REVIEWS_SQL = f"""
WITH {CATALOG_CTE}
SELECT r.category, r.asin, count(*)::BIGINT AS n,
  (r.asin IS NOT NULL AND r.asin IN (SELECT productid FROM catalog)) AS in_other_category
FROM reviews r
WHERE r.reviewerID IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.category = r.category AND c.productid = r.asin)
GROUP BY r.category, r.asin"""

LATE_ARRIVALS_SQL = """
SELECT category, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE epoch_us(ingest_time) - unixReviewTime * 1000000 > 7 * 86400 * 1000000::BIGINT)::BIGINT
    AS late_rows,
  max(epoch_us(ingest_time) - unixReviewTime * 1000000) / 86400000000.0::DOUBLE AS max_lag_days
FROM reviews WHERE unixReviewTime IS NOT NULL GROUP BY category"""

CATEGORY_OVERVIEW_SQL = f"""
WITH {CATALOG_CTE}, {TEXT_SCORES_CTE},
rv AS (
  SELECT category, count(*)::BIGINT AS review_rows, count(DISTINCT reviewerID)::BIGINT AS reviewers,
    count(DISTINCT asin)::BIGINT AS reviewed_products, avg(overall) AS avg_star,
    count(*) FILTER (WHERE polarity > 0) / nullif(count(polarity), 0) AS positive_share
  FROM scored GROUP BY category),
cv AS (
  SELECT category, count(DISTINCT productid)::BIGINT AS catalog_products,
    count(DISTINCT CASE WHEN len(list_filter(categories, lambda t: replace(t, '_', '') = category)) > 0
                        THEN productid END)::BIGINT AS member_products
  FROM catalog GROUP BY category)
SELECT s.category, coalesce(rv.review_rows, 0)::BIGINT AS review_rows,
  coalesce(rv.reviewers, 0)::BIGINT AS reviewers, coalesce(rv.reviewed_products, 0)::BIGINT AS reviewed_products,
  coalesce(cv.catalog_products, 0)::BIGINT AS catalog_products,
  coalesce(cv.member_products, 0)::BIGINT AS member_products,
  rv.avg_star, rv.positive_share::DOUBLE AS positive_share
FROM category_stems s LEFT JOIN rv USING (category) LEFT JOIN cv USING (category)"""

PRODUCT_REVIEW_SUMMARY_SQL = f"""
WITH {CATALOG_CTE}, {TEXT_SCORES_CTE}
SELECT category, asin, count(*)::BIGINT AS reviews, count(overall)::BIGINT AS rated,
  avg(overall) AS avg_star, avg(polarity) AS avg_polarity,
  sum(helpful[1])::BIGINT AS helpful_votes, sum(helpful[2])::BIGINT AS total_votes,
  count(DISTINCT reviewerID)::BIGINT AS reviewers,
  EXISTS (SELECT 1 FROM catalog c WHERE c.category = s.category AND c.productid = s.asin) AS in_catalog
FROM scored s WHERE asin IS NOT NULL GROUP BY category, asin"""

SENTIMENT_RATING_AGREEMENT_SQL = f"""
WITH {TEXT_SCORES_CTE}
SELECT category, overall, count(*)::BIGINT AS n, avg(polarity) AS avg_polarity,
  avg(subjectivity) AS avg_subjectivity,
  (count(*) FILTER (WHERE polarity > 0) / count(*))::DOUBLE AS pos_share,
  (count(*) FILTER (WHERE polarity < 0) / count(*))::DOUBLE AS neg_share
FROM scored WHERE reviewText IS NOT NULL GROUP BY category, overall"""

REVIEWER_FOOTPRINT_SQL = """
SELECT reviewerID AS reviewerid, count(DISTINCT category)::BIGINT AS categories,
  count(*)::BIGINT AS reviews, count(DISTINCT asin)::BIGINT AS products,
  (DATE '1970-01-01' + (floor(min(unixReviewTime) / 86400))::INTEGER) AS first_review,
  (DATE '1970-01-01' + (floor(max(unixReviewTime) / 86400))::INTEGER) AS last_review
FROM reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID"""

APPROX_DISTINCT_REVIEWERS_EXACT_SQL = """
SELECT category, count(DISTINCT reviewerID)::DOUBLE AS approx_reviewers FROM reviews GROUP BY category"""

_SERVE_CTE = f"""
{CATALOG_CTE}, {AFFINITY_CTE}, {_RANKINGS_CTE},
product_key AS (SELECT category, productid, min(rank_key) AS rank_key FROM keys GROUP BY category, productid),
requests AS (SELECT DISTINCT request_id, category, productid FROM ranking_requests),
request_keys AS (SELECT q.request_id, q.category, pk.rank_key
                 FROM requests q JOIN product_key pk USING (category, productid)),
measures AS (
  SELECT category, reviewerID AS reviewerid, avg(overall) AS avg_star,
         count(overall)::BIGINT AS count, sum(helpful[1])::BIGINT AS helpful
  FROM reviews WHERE reviewerID IS NOT NULL GROUP BY category, reviewerID),
answers AS (
  SELECT q.request_id, r.rank::INTEGER AS rank, r.reviewerid, m.avg_star,
    CASE WHEN m.count = 0 THEN NULL ELSE m.helpful / m.count END AS avg_helpful,
    (row_number() OVER (PARTITION BY q.request_id ORDER BY m.count, r.reviewerid))::INTEGER AS position
  FROM request_keys q
  JOIN ranked r ON r.category = q.category AND r.rank_key = q.rank_key AND r.rank <= 100
  JOIN measures m ON m.category = r.category AND m.reviewerid = r.reviewerid)"""

SERVED_REQUESTS_SQL = f"""
WITH {_SERVE_CTE}
SELECT request_id, rank, reviewerid, avg_star, avg_helpful, position FROM answers"""

REQUEST_DEMAND_SQL = f"""
WITH {_SERVE_CTE},
answered AS (SELECT DISTINCT q.category, q.productid FROM requests q
             WHERE q.request_id IN (SELECT request_id FROM answers))
SELECT d.category, d.productid, count(DISTINCT d.request_id)::BIGINT AS requests,
  min(d.requested_at) AS first_at, max(d.requested_at) AS last_at,
  EXISTS (SELECT 1 FROM answered a WHERE a.category = d.category AND a.productid = d.productid)
    AS answerable
FROM ranking_requests d GROUP BY d.category, d.productid"""

BOOKS_PRODUCT_TAGS_SQL = f"""
WITH {CATALOG_CTE},
target AS (
  SELECT category, min(productid) AS productid FROM catalog
  WHERE category = 'books' AND len(list_distinct(categories)) >= 2 GROUP BY category)
SELECT c.categories FROM catalog c JOIN target t USING (category, productid)"""

REVIEWER_TRADEOFFS_SQL = f"""
WITH {CATALOG_CTE}, {AFFINITY_CTE}, {TEXT_SCORES_CTE}, {PROFILES_CTE},
candidates AS (
    SELECT category, tag, reviewerid, n, avg_star, helpful / nullif(count, 0) AS avg_helpful,
           pos / nullif(pos_review_count, 0) AS positivity
    FROM affinity JOIN profiles USING (category, reviewerid)
    WHERE isfinite(avg_star) AND isfinite(avg_helpful) AND isfinite(positivity))
SELECT * FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM candidates o
    WHERE o.category = c.category AND o.tag = c.tag AND o.n >= c.n AND o.avg_star > c.avg_star - 1e-9
      AND o.avg_helpful > c.avg_helpful - 1e-9 AND o.positivity > c.positivity - 1e-9
      AND (o.n > c.n OR o.avg_star >= c.avg_star + 1e-9 OR o.avg_helpful >= c.avg_helpful + 1e-9
           OR o.positivity >= c.positivity + 1e-9))"""
