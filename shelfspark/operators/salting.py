"""Salted joins that handle key skew without relying on adaptive query execution."""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.frequent import (
    estimate_hot_key_shares,
    get_shuffle_partitions,
)
from shelfspark.operators.joins import attach, is_broadcastable

# Salt buckets are this many times smaller than an average shuffle partition, so a few of them
# can hash to the same task without causing skew.
PARTS_PER_PARTITION = 8

_SALT = "_salt"


@dataclass(frozen=True)
class SaltedJoin:
    """A join on ``key`` that splits each hot key into salt buckets in proportion to its frequency.

    ``parts`` maps each hot key to its bucket count. Each left row is assigned to one bucket, and
    the matching right rows are replicated to all of them. The total bucket count is a small
    multiple of the shuffle partition count. Salting affects only partitioning, never the result.
    """

    key: str
    parts: Mapping[object, int]

    @classmethod
    def sampled(cls, df: DataFrame, key: str) -> "SaltedJoin":
        """Build a salting plan from a sample of ``df``, reusable for DataFrames derived from it."""
        total_buckets = PARTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        shares = estimate_hot_key_shares(df, key)
        return cls(
            key, {value: ceil(share * total_buckets) for value, share in shares.items()}
        )

    @classmethod
    def between(cls, df: DataFrame, lookup_df: DataFrame, key: str) -> "SaltedJoin":
        """Like ``sampled``, but skip sampling and salting if Spark will broadcast ``lookup_df``."""
        threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        if not threshold.startswith("-") and is_broadcastable(lookup_df):
            return cls(key, {})
        return cls.sampled(df, key)

    def attach(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a table with few rows per key, using an inner, left, semi or anti join."""
        if not self.parts:
            return attach(df, lookup_df, self.key, how)
        # Unlike a random salt, a hash is deterministic across task retries. Including the partition
        # ID spreads identical rows across buckets.
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), "*"), self._parts_of_key())
        all_salts = F.sequence(F.lit(0).cast("long"), self._parts_of_key() - 1)
        replicated_df = lookup_df.withColumn(_SALT, F.explode(all_salts))
        return attach(
            df.withColumn(_SALT, salt), replicated_df, [self.key, _SALT], how
        ).drop(_SALT)

    def _parts_of_key(self) -> Column:
        key = F.col(self.key)
        bucket_counts = F.create_map(
            *(F.lit(item) for entry in self.parts.items() for item in entry)
        )
        return F.when(key.isin(*self.parts), bucket_counts[key]).otherwise(1)
