"""Hash bucketing for large tables, so that key lookups scan only a subset of the files."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from martwright.session import DENSE_CODEC

BUCKET_ROWS_SETTING = "spark.martwright.bucketRows"
DEFAULT_BUCKET_ROWS = 4_000_000


class BucketLayout(NamedTuple):
    """A layout with one bucket partition level per lookup column in `found_by`, and files sorted by `sorted_by`."""

    found_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()

    def buckets_for(self, spark: SparkSession, row_count: int) -> int:
        """Return the number of buckets per level for `row_count` rows, or 1 if bucketing is unnecessary."""
        num_partitions = max(
            row_count
            / int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS))),
            1,
        )
        return ceil(num_partitions ** (1 / len(self.found_by))) if self.found_by else 1

    def write(self, df: DataFrame, path: str, num_buckets: int) -> None:
        """Write `df` partitioned by bucket. Rebalancing splits a hot key's bucket across several tasks."""
        bucket_cols = {
            f"{col_name}_bucket": _bucket(col_name, num_buckets)
            for col_name in self.found_by
        }
        bucketed_df = (
            df.withColumns(bucket_cols)
            .hint("rebalance", *bucket_cols)
            .sortWithinPartitions(*bucket_cols, *self.sorted_by)
        )
        bucketed_df.write.partitionBy(*bucket_cols).parquet(
            path, compression=DENSE_CODEC
        )

    def folders_with(self, keys_df: DataFrame, num_buckets: int) -> str:
        """Return a glob pattern for the bucket directories that may contain rows matching `keys_df`."""

        def build_partition_glob(col_name: str) -> str:
            if col_name not in keys_df.columns:
                return f"{col_name}_bucket=*"
            bucket_ids = keys_df.agg(
                collect_set(_bucket(col_name, num_buckets))
            ).first()[0]
            return f"{col_name}_bucket={{{','.join(map(str, bucket_ids))}}}"

        return "/".join(map(build_partition_glob, self.found_by))


def _bucket(col_name: str, num_buckets: int) -> Column:
    return pmod(xxhash64(col_name), lit(num_buckets))
