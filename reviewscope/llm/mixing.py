"""Mix the sources of a corpus to target weights by Poisson replication.

Every document is repeated a whole number of times, drawn from a Poisson
distribution whose mean is its source's repetition rate: the share the source
should have, over the share it has. The draw inverts the distribution at a
number hashed from the document's id and a seed, so it needs no state, gives
the same result when a task is repeated, and is independent between documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewscope.llm.storage import stored

# Target share of a source without an explicit weight: its size to this power.
# 1 keeps the corpus as it is, 0 gives every source the same share.
DEFAULT_EXPONENT = 0.5


def _uniform(seed: int, *parts: Column) -> Column:
    """A number in (0, 1) hashed from ``parts`` and ``seed``."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None,
                     exponent: float = DEFAULT_EXPONENT, total_chars: int | None = None) -> DataFrame:
    """``(source, chars, rate)``: how often each source's documents are to be repeated on average.

    ``weights`` gives each source's part of the mix (sources it leaves out get
    none); without it the part is the source's size to the power ``exponent``.
    ``total_chars`` is the size of the mix, by default that of the corpus.
    A null source is a source of its own, named by the empty string.
    """
    size = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(
        F.sum(F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1))).alias("chars"))
    if weights is None:
        part = F.pow(F.col("chars").cast("double"), F.lit(float(exponent)))
    else:
        table = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, part double")
        size = size.join(table, "source", "left")
        part = F.coalesce("part", F.lit(0.0))
    size = stored(size.select("source", "chars", part.alias("part")), "source-sizes")
    all_parts, all_chars = size.agg(F.sum("part"), F.sum("chars")).first()
    wanted = float(total_chars if total_chars is not None else all_chars or 0)
    rate = F.col("part") * wanted / ((all_parts or 1.0) * F.col("chars"))
    return size.select("source", "chars", rate.alias("rate"))


def _quantiles(rates: DataFrame) -> DataFrame:
    """Add ``steps``: the cumulative Poisson probabilities of 0, 1, 2, ... repeats, up to where they reach 1.

    Summed in logarithms, so that large rates don't underflow.
    """
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 20).cast("int")
    terms = rates.where("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    log_p = F.sum(F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log("rate") - F.log(F.greatest("k", F.lit(1))))).over(upto)
    terms = terms.select("source", "k", log_p.alias("log_p")).select("source", "k", F.sum(F.exp("log_p")).over(upto).alias("below"))
    return terms.groupBy("source").agg(F.array_sort(F.collect_list("below")).alias("steps"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = DEFAULT_EXPONENT,
                total_chars: int | None = None, seed: int = 0) -> DataFrame:
    """Repeat ``docs`` to the target weights and shuffle the result globally.

    Returns the columns of ``docs`` and ``copy``, counted from 0 for each
    document. Documents drawn zero times are absent. The order is random over
    the whole mix: rows are dealt to partitions and sorted within them by a hash
    of document, copy and seed. Rows without an id are told apart by their text.
    A column of ``docs`` that is itself named ``copy`` is replaced.
    """
    steps = stored(_quantiles(repetition_rates(docs, weights, exponent, total_chars)), "mixing-rates")
    identity = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    rows = docs.drop("copy").select(F.struct("*").alias("row"), F.coalesce("source", F.lit("")).alias("source"), identity.alias("identity"))
    # The rates' stored size decides whether they are broadcast or both sides are shuffled.
    repeats = F.size(F.filter("steps", lambda below: below <= _uniform(seed, F.col("identity"))))
    drawn = rows.join(steps, "source").select("row", "identity", repeats.alias("repeats")).where("repeats > 0")
    copies = drawn.select("row", "identity", F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "identity", "copy")
    width = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return copies.select("row", "copy", place.alias("place")).repartition(width, "place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus with its small sources repeated and its large ones thinned, in random order."""
    return mix_sources(spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet"))
