"""Structured Streaming jobs over landed review lines and ranking requests.

Sources are folders of Parquet files (any Hadoop URI) read with a declared
schema; ``max_files_per_trigger`` bounds a micro-batch. Every sink is
exactly-once across stops and restarts:

* stateless outputs use Spark's file sink, whose commit log lists only
  finished files;
* ``foreachBatch`` outputs are written to ``<sink>/batch_id=<n>`` with
  overwrite, so a micro-batch replayed after a failure replaces its own
  earlier attempt instead of adding to it.

Stateful jobs (profiles, affinity) keep mergeable sums in Spark's state
store and emit, after each micro-batch, the new totals of every key it
touched (``update`` mode). Those rows are appended to an update log; the
published table is the latest row per key, which always reflects every line
read so far. Late lines simply update their key; nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewscope.functions.sentiment import Lexicon
from reviewscope.operators import affinity as A
from reviewscope.operators import profiles as P
from reviewscope.operators import ranking as R
from reviewscope.schemas import PROFILE_COLUMNS, RANKING_REQUESTS, REVIEWS


def _source(spark: SparkSession, landing_dir: str, schema, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_dir(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def read_sink(spark: SparkSession, sink: str, schema=None) -> DataFrame:
    """All rows written by a ``foreachBatch`` sink, without the batch column."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(sink).drop("batch_id")


def latest_per_key(spark: SparkSession, log: str, keys: list[str]) -> DataFrame:
    """The published view of an update log: each key's row from its latest micro-batch."""
    updates = spark.read.parquet(log)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col("v").getField(c).alias(c) for c in values])


# Ingest --------------------------------------------------------------------

def ingest_reviews(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Append usable lines to ``<out>/valid`` and the rest to ``<out>/quarantine``, unchanged.

    No line is dropped for being late: there is no watermark.
    """
    out = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        usable = F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()
        batch.where(usable).write.mode("overwrite").parquet(_batch_dir(f"{out}/valid", batch_id))
        batch.where(~usable).write.mode("overwrite").parquet(_batch_dir(f"{out}/quarantine", batch_id))
        batch.unpersist()

    source = _source(spark, landing_dir, REVIEWS, max_files_per_trigger)
    return _run(source.writeStream.foreachBatch(write), checkpoint, available_now)


# Sentiment -----------------------------------------------------------------

def score_reviews(spark: SparkSession, landing_dir: str, lexicon: DataFrame, out_dir: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Append every arriving line, enriched as the per-review table, to a Parquet file sink."""
    scored = P.scored_reviews(_source(spark, landing_dir, REVIEWS, max_files_per_trigger),
                              Lexicon.from_table(lexicon))
    writer = scored.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _run(writer, checkpoint, available_now)


# Profiles ------------------------------------------------------------------

def maintain_profiles(spark: SparkSession, landing_dir: str, lexicon: DataFrame, out_dir: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-category reviewer profiles current; see ``published_profiles``."""
    keys = ["category", "reviewerid"]
    state = P.profile_state(_source(spark, landing_dir, REVIEWS, max_files_per_trigger),
                            Lexicon.from_table(lexicon))
    log = f"{out_dir.rstrip('/')}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        P.finalize_profiles(batch, keys).write.mode("overwrite").parquet(_batch_dir(log, batch_id))

    writer = state.writeStream.outputMode("update").foreachBatch(write)
    return _run(writer, checkpoint, available_now)


def published_profiles(spark: SparkSession, out_dir: str) -> DataFrame:
    keys = ["category", "reviewerid"]
    return latest_per_key(spark, f"{out_dir.rstrip('/')}/updates", keys).select(*PROFILE_COLUMNS)


# Affinity ------------------------------------------------------------------

def maintain_affinity(spark: SparkSession, landing_dir: str, member_tags_path: str, out_dir: str,
                      checkpoint: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Keep affinity counts current against a fixed table of member-product tags.

    ``member_tags_path`` holds ``(category, productid, tag)`` as written by
    ``write_member_tags``; it is read once and joined to every micro-batch.
    """
    members = spark.read.parquet(member_tags_path)
    keys = A.review_keys(_source(spark, landing_dir, REVIEWS, max_files_per_trigger)) \
        .withColumnRenamed("asin", "productid")
    counts = (keys.join(members, ["category", "productid"])
              .groupBy("category", "reviewerid", "tag").agg(F.count(F.lit(1)).alias("n")))
    log = f"{out_dir.rstrip('/')}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(log, batch_id))

    return _run(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, available_now)


def write_member_tags(catalog: DataFrame, path: str, match: str = "canonical") -> None:
    A.member_product_tags(catalog, match).write.mode("overwrite").parquet(path)


def published_affinity(spark: SparkSession, out_dir: str) -> DataFrame:
    view = latest_per_key(spark, f"{out_dir.rstrip('/')}/updates", ["category", "reviewerid", "tag"])
    return view.select("category", "reviewerid", "tag", "n")


# Ranking requests ----------------------------------------------------------

def precompute_rankings(catalog: DataFrame, affinity: DataFrame, reviews: DataFrame, out_dir: str,
                        k: int = R.DEFAULT_K) -> None:
    """Write ``<out>/product_keys`` and ``<out>/rankings`` (with rating measures) for every product."""
    out = out_dir.rstrip("/")
    product_keys = R.single_rank_key(catalog)
    product_keys.write.mode("overwrite").parquet(f"{out}/product_keys")
    keys = catalog.sparkSession.read.parquet(f"{out}/product_keys")
    ranked = R.rank_reviewers(affinity, keys, k)
    ranked.write.mode("overwrite").parquet(f"{out}/ranked")
    ranked = catalog.sparkSession.read.parquet(f"{out}/ranked")
    chosen = ranked.select("category", F.col("reviewerid").alias("reviewerID")).distinct()
    from reviewscope.operators.profiles import rating_measures
    measures = rating_measures(reviews.join(chosen, ["category", "reviewerID"], "left_semi"))
    position = Window.partitionBy("category", "rank_key").orderBy(F.col("count").asc(), F.col("reviewerid").asc())
    (ranked.join(measures, ["category", "reviewerid"])
     .withColumn("avg_helpful", F.try_divide(F.col("helpful"), F.col("count")))
     .withColumn("position", F.row_number().over(position))
     .select("category", "rank_key", "rank", "reviewerid", "avg_star", "avg_helpful", "position")
     .write.mode("overwrite").parquet(f"{out}/rankings"))


def answer_request_stream(spark: SparkSession, landing_dir: str, rankings_dir: str, out_dir: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Answer each request id once from precomputed rankings.

    Retried requests (same id) are removed by streaming deduplication, whose
    state survives restarts in the checkpoint. Answers go to
    ``<out>/answers``; ids that get no rows go to ``<out>/unanswered``.
    """
    out = out_dir.rstrip("/")
    product_keys = spark.read.parquet(f"{rankings_dir.rstrip('/')}/product_keys")
    rankings = spark.read.parquet(f"{rankings_dir.rstrip('/')}/rankings")
    requests = (_source(spark, landing_dir, RANKING_REQUESTS, max_files_per_trigger)
                .dropDuplicates(["request_id"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keyed = batch.join(product_keys, ["category", "productid"])
        answers = keyed.join(rankings, ["category", "rank_key"]).select(
            "request_id", "rank", "reviewerid", "avg_star", "avg_helpful", "position")
        answers.write.mode("overwrite").parquet(_batch_dir(f"{out}/answers", batch_id))
        answered = answers.select("request_id").distinct()
        (batch.join(answered, "request_id", "left_anti")
         .select("request_id", "category", "productid")
         .write.mode("overwrite").parquet(_batch_dir(f"{out}/unanswered", batch_id)))
        batch.unpersist()

    return _run(requests.writeStream.foreachBatch(write), checkpoint, available_now)
