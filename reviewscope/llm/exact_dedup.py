"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is first
reduced to one row per digest, then compared with the index by a sort-merge
anti-join that reads the index without shuffling it, and the digests not found
are appended. Texts never travel: only digests and ids are shuffled.

Two texts are equal when they are identical after lower-casing A to Z; a null
text counts as empty.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.storage import stored
from reviewscope.session import run_scoped_dir

DEFAULT_BUCKETS = 64


def text_digest(text: Column) -> Column:
    """SHA-256, in lower-case hex, of the text with A to Z lower-cased."""
    plain = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.sha2(plain, 256)


class DigestIndex:
    """The digests of all texts kept so far: ``(text_sha256, keep_id)``.

    ``name`` is the table's name in the session's catalog, ``path`` the shared
    folder with its files. The bucket count is fixed when the index is created;
    choose it so that one bucket of digests fits in a task's memory.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        if not spark.catalog.tableExists(name):
            self._writer(spark.createDataFrame([], "text_sha256 string, keep_id long")).saveAsTable(name)

    def _writer(self, rows: DataFrame):
        return (rows.write.mode("append").format("parquet").option("path", self.path)
                .bucketBy(self.buckets, "text_sha256").sortBy("text_sha256"))

    def table(self) -> DataFrame:
        """The index with its bucketing: joins on the digest read it unshuffled."""
        return self.spark.table(self.name)

    def files(self) -> DataFrame:
        """The same rows as plain files, for joins whose other side is skewed."""
        return self.spark.read.schema("text_sha256 string, keep_id long").parquet(self.path)

    def append_new(self, groups: DataFrame) -> None:
        """Add the digests of ``groups`` (unique, with their keep_id) that the index lacks."""
        new = groups.join(self.table().hint("merge"), "text_sha256", "left_anti")
        self._writer(new.select("text_sha256", "keep_id").repartition(self.buckets, "text_sha256")).saveAsTable(self.name)


def mark_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deduplicate a batch within itself and against ``index``, which learns its new texts.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. ``keep_id`` is the document that stands for the text: the one
    already indexed, else the batch's largest id. ``group_size`` counts the
    batch's rows with that text. Running a batch again gives the same rows, so a
    job stopped halfway can simply be repeated.

    Rows without an id sort below all others; if a text has only such rows its
    ``keep_id`` is null and they count as kept. Rows repeated with the same id
    are all marked kept (``distinct_documents`` leaves one). An empty batch
    gives no rows.
    """
    keys = stored(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")),
                  "text-digests")
    groups = keys.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = stored(groups, "text-groups")
    index.append_new(groups)
    # Both sides are plain scans, so adaptive execution can split the partition of a text with very many copies.
    known = stored(groups.drop("keep_id").join(index.files(), "text_sha256"), "text-keepers")
    return (keys.join(known, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def new_index(spark: SparkSession, buckets: int = DEFAULT_BUCKETS) -> DigestIndex:
    """An empty index of its own, in the shared folder."""
    path = run_scoped_dir(spark, "digest-index")
    return DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets)


def distinct_documents(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with all their columns, each once."""
    key = lambda doc_id: F.coalesce(doc_id.cast("long"), F.lit(-(2**63)).cast("long")).alias("key")
    keep = mark_copies(docs, index).where("kept").select(key(F.col("doc_id")), F.col("text_sha256").alias("digest")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), key(F.col("doc_id")), text_digest(F.col("text")).alias("digest"))
    return keyed.join(keep, ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"]).select("row.*")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stands for its text, starting from an empty index."""
    return mark_copies(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"), new_index(spark))
