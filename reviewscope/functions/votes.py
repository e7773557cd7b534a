"""Column expressions for helpful votes and signed sentiment parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def helpful_vote(helpful: Column | str = "helpful") -> Column:
    """First element of the vote pair: votes that found the review helpful."""
    return F.get(F.col(helpful) if isinstance(helpful, str) else helpful, 0).cast("bigint")


def unhelpful_vote(helpful: Column | str = "helpful") -> Column:
    """Second element of the vote pair.

    Named "unhelpful" for compatibility with the published profile table, but
    in the source data it is the *total* number of votes cast. Null when the
    pair is missing or too short.
    """
    return F.get(F.col(helpful) if isinstance(helpful, str) else helpful, 1).cast("bigint")


def positive_part(polarity: Column | str = "polarity") -> Column:
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.when(p > 0, p).otherwise(F.lit(0.0))


def negative_part(polarity: Column | str = "polarity") -> Column:
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.when(p < 0, p).otherwise(F.lit(0.0))


def positive_flag(polarity: Column | str = "polarity") -> Column:
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.when(p > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def negative_flag(polarity: Column | str = "polarity") -> Column:
    p = F.col(polarity) if isinstance(polarity, str) else polarity
    return F.when(p < 0, F.lit(1)).otherwise(F.lit(0)).cast("int")
