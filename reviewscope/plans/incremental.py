"""Reviewer profiles kept up to date by merging increments instead of rebuilding.

The store holds profiles in mergeable form (sums and counts per
``(category, reviewerid)``, see ``operators.profiles``). An increment adds the
sums of its own review lines only, as a small change to the stored ones, and
readers add the changes up (see ``sources.merge_log``). So an increment costs as
much as its lines, not as the whole store. A ledger records each increment once
its change is complete: only recorded changes are read, and an increment already
in the ledger (a retry) is skipped. Because every measure is a sum or a count,
the merged profiles equal a rebuild over all lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession

from reviewscope.functions.sentiment import Lexicon
from reviewscope.operators import profiles as P
from reviewscope.schemas import PROFILE_COLUMNS
from reviewscope.sources.merge_log import FOLD_EVERY, MergeLog
from reviewscope.sources.publish import path_exists

KEYS = ["category", "reviewerid"]
LEDGER_SCHEMA = "increment_id string, version int, applied_at timestamp"
STATE_SCHEMA = ("category string, reviewerid string, star_sum double, star_n bigint, helpful bigint, unhelpful bigint, pol_sum double, "
                "pol_n bigint, pos double, pos_review_count bigint, neg double, neg_review_count bigint, subj_sum double, subj_n bigint")


class ProfileStore:
    def __init__(self, spark: SparkSession, path: str, fold_every: int = FOLD_EVERY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = MergeLog(spark, f"{self.path}/sums", STATE_SCHEMA, lambda rows: P.merge_partial_profiles(rows, KEYS), fold_every)
        self.ledger = f"{self.path}/_ledger"
        self._cached: list | None = None

    def _entries(self) -> list:
        """Ledger rows (one per applied increment), read once per store object."""
        if self._cached is None:
            self._cached = ([] if not path_exists(self.spark, self.ledger) else
                            self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger).collect())
        return self._cached

    def latest_version(self) -> int | None:
        versions = [e.version for e in self._entries()]
        return max(versions) if versions else None

    def applied(self, increment_id: str) -> bool:
        return any(e.increment_id == increment_id for e in self._entries())

    def state(self) -> DataFrame:
        """The merged sums of all recorded increments."""
        version = self.latest_version()
        if version is None:
            raise ValueError(f"profile store at {self.path} holds no version yet")
        return self.log.before(version + 1)

    def _record(self, increment_id: str, version: int) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(increment_id, version, now)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.ledger)
        self._entries().append(Row(increment_id=increment_id, version=version, applied_at=now))

    def initialize(self, reviews: DataFrame, lexicon: Lexicon | DataFrame,
                   increment_id: str = "base") -> int | None:
        """Store profiles built from ``reviews`` as the first version (skipped if done)."""
        return self.merge(reviews, lexicon, increment_id)

    def merge(self, increment: DataFrame, lexicon: Lexicon | DataFrame, increment_id: str) -> int | None:
        """Upsert the profiles of new review lines; a repeated ``increment_id`` changes nothing."""
        if self.applied(increment_id):
            return None
        latest = self.latest_version()
        version = 0 if latest is None else latest + 1
        self.log.write(version, P.profile_state(increment, lexicon))
        self._record(increment_id, version)
        return version

    def published(self) -> DataFrame:
        """The stored profiles in published form."""
        return P.finalize_profiles(self.state(), KEYS).select(*PROFILE_COLUMNS)
