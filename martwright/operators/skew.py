"""Hot key detection and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.martwright.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
PROBE_ROWS_PER_HOT_KEY = 200
SALT = "_salt"

HotKeys = frozenset


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether a table with `row_count` rows is too small to have a hot key."""
    return row_count <= _get_hot_key_threshold(spark)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Return the values of `key` (including null) that would cause a straggler if sorted in one task.

    A hot key has more rows than both the configured threshold and the average shuffle partition, so
    there are fewer hot keys than partitions. They only affect the query plan, never the
    result, so they are estimated from a small sample of the key column.
    """
    threshold = _get_hot_key_threshold(df.sparkSession)
    num_partitions = get_shuffle_partitions(df)
    fraction = min(1.0, PROBE_ROWS_PER_HOT_KEY / threshold)
    sample = df.select(col(key).alias("value")).sample(fraction, seed=0)
    key_counts = sample.rollup("value").agg(
        count("*").alias("size"), grouping("value").alias("is_total")
    )
    candidates = key_counts.filter(col("size") > threshold * fraction).orderBy(
        desc("is_total"), desc("size")
    )
    if not (top_rows := candidates.take(num_partitions)):
        return HotKeys()
    total_row, *key_rows = top_rows
    return HotKeys(
        row.value for row in key_rows if row.size * num_partitions > total_row.size
    )


def is_hot(key: str, hot: HotKeys) -> Column:
    """Return whether the row's key is in `hot`. The result is never null."""
    in_hot_keys = col(key).isin(sorted(hot - {None}))
    return isnull(key) | in_hot_keys if None in hot else isnotnull(key) & in_hot_keys


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a 64-bit hash of all columns. Spark cannot hash maps, so columns containing them are hashed as JSON."""
    return xxhash64(
        lit(seed),
        *(to_json(name) if "map<" in dtype else name for name, dtype in df.dtypes),
    )


def salt_hot_keys(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT` to both sides, spreading hot-key rows of `skewed_df` and replicating those of `lookup_df` per salt."""
    num_salts = get_shuffle_partitions(skewed_df)
    is_hot_key = is_hot(key, hot)
    return (
        skewed_df.withColumn(
            SALT,
            when(is_hot_key, pmod(row_hash(skewed_df), lit(num_salts))).otherwise(0),
        ),
        lookup_df.withColumn(
            SALT,
            explode(sequence(lit(0), when(is_hot_key, num_salts - 1).otherwise(0))),
        ),
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which has one row per join key.

    The join is null-safe. This also forces a separate shuffle on both sides, which adaptive query
    execution (AQE) needs to split a skewed partition: it skips the join if `lookup_df` comes directly
    from an aggregation on the same key. If `lookup_df` turns out to be small, it is broadcast instead.
    """
    aliases = {
        name: f"_lookup_{name}" for name in ([key] if isinstance(key, str) else key)
    }
    join_conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like `lookup_join`, but salt hot keys to spread their rows across all tasks without relying on AQE.

    For a composite key, the first column determines which rows are hot. `hot` lists its hot values; by
    default they are detected by sampling `df`, which costs an extra scan of that column.
    """
    join_keys = [key] if isinstance(key, str) else list(key)
    hot = find_hot_keys(df, join_keys[0]) if hot is None else hot
    if not hot:
        return lookup_join(df, lookup_df, join_keys, how)
    return lookup_join(
        *salt_hot_keys(df, lookup_df, join_keys[0], hot), [*join_keys, SALT], how
    ).drop(SALT)


def semi_join_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps the rows matching `keys`, using a null-safe semi join on all of its columns."""
    return lambda df: lookup_join(df, keys, keys.columns, "left_semi")
