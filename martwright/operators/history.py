"""SCD Type 2 histories: one row per version of a key, valid from `valid_from` (inclusive) to `valid_to` (exclusive)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from martwright.operators.frames import alias_columns, union_by_name
from martwright.operators.ordered import (
    SlicedWindowFunction,
    lead,
    preceding_max,
    group_size,
    forward_fill,
    nulls_last,
    row_number,
    lag,
    scan,
)
from martwright.operators.skew import SALT, HotKeys, find_hot_keys, salt_hot_keys
from martwright.operators.versions import earliest_per_key


def history_from_versions(
    versions: DataFrame,
    key: str,
    version: str,
    effective_at: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build the SCD Type 2 history that taking a snapshot after every change would produce.

    A version is kept only if its `effective_at` is later than that of all the key's earlier versions.
    Corrections, backdated entries and duplicates are therefore dropped.
    """
    hot = find_hot_keys(versions, key) if hot is None else hot
    dated_versions = versions.withColumnRenamed(effective_at, "valid_from").filter(
        col("valid_from").isNotNull()
    )
    # Range partitioning cannot split rows with identical sort keys, so deduplicate first.
    candidates = (
        earliest_per_key(dated_versions, [key, "valid_from"], version)
        if hot
        else dated_versions
    )
    with_prior_max = scan(
        candidates, key, [version], {"_latest": preceding_max("valid_from")}, hot
    )
    effective_versions = with_prior_max.filter(
        col("_latest").isNull() | (col("valid_from") > col("_latest"))
    ).drop("_latest")
    return scan(
        effective_versions, key, [version], {"valid_to": lead("valid_from")}, hot
    )


def history_from_events(
    events: DataFrame,
    key: str,
    at: str,
    attributes: Sequence[str],
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Collapse each run of a key's consecutive events with equal `attributes` (null-safe) into one version.

    Versions are numbered from 1 and include an `events` count. Zero-duration versions are kept.
    """
    hot = find_hot_keys(events, key)
    attribute_struct = struct(*attributes)
    with_previous = scan(
        events,
        key,
        [at, *then_by],
        {
            "_before": lag(attribute_struct),
            "_place": row_number(),
            "_size": group_size(),
        },
        hot,
    )
    run_starts = with_previous.filter(
        ~attribute_struct.eqNullSafe(col("_before"))
    ).select(key, at, *attributes, "_place", "_size")
    window_functions = {
        "version_no": row_number(),
        "valid_to": lead(at),
        "_next": lead("_place"),
    }
    versions = scan(
        run_starts, key, ["_place"], window_functions, hot
    ).withColumnRenamed(at, "valid_from")
    run_length = coalesce("_next", col("_size") + 1) - col("_place")
    return versions.select(
        key,
        "version_no",
        *attributes,
        "valid_from",
        "valid_to",
        run_length.alias("events"),
    )


def snapshot_changes(
    history: DataFrame | None, current: DataFrame, key: str, effective_at: str
) -> DataFrame:
    """Return the rows to upsert into `history`, on `key` and `valid_from`, so that it reflects `current`.

    `current` has one row per key. A row opens a version if its key is new or its `effective_at` is
    later than the start of the open version, which it then closes. Unchanged versions are not returned.
    """
    incoming = current.withColumnRenamed(effective_at, "valid_from").filter(
        col("valid_from").isNotNull()
    )
    incoming = incoming.withColumn(
        "valid_to", lit(None).cast(incoming.schema["valid_from"].dataType)
    )
    if history is None:
        return incoming

    row_struct = struct(*incoming.columns)
    open_versions = history.filter(col("valid_to").isNull()).select(
        key, row_struct.alias("_open")
    )
    changes = incoming.join(open_versions, key, "left").filter(
        col("_open").isNull() | (col("valid_from") > col("_open.valid_from"))
    )
    closed_version = col("_open").withField("valid_to", col("valid_from"))
    return changes.select(inline(array_compact(array(row_struct, closed_version))))


def point_in_time_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    *,
    hot: HotKeys | None = None,
    busy: HotKeys = HotKeys(),
    then_by: Sequence[str] = (),
    scans: Mapping[str, SlicedWindowFunction] | None = None,
) -> DataFrame:
    """Add to each event the attributes of the `history` version valid at its `at` timestamp, or nulls if none is.

    Events and versions are unioned and sorted per key, then the latest version is forward-filled.
    The work is linear, whereas a range join would pair every event with every version of its key.
    Additional window functions in `scans`, ordered by (`at`, *`then_by`), share the same sort; they
    must ignore nulls, because the event columns are null in version rows.

    `hot` keys are range-partitioned into slices. Without `scans`, salting is cheaper for `busy` keys,
    which have many events but few versions: their versions are replicated to every salt bucket.
    """
    if busy and scans:
        raise ValueError(
            "further scans need each key's events in one sequence; name such keys as hot"
        )
    attributes = [
        name for name in history.columns if name not in (key, "valid_from", "valid_to")
    ]
    valid_history = history.dropna(subset=[key, "valid_from"]).filter(
        "valid_to IS NULL OR valid_to > valid_from"
    )
    version_struct = struct("valid_to", *attributes)
    versions = valid_history.select(
        key,
        *alias_columns(_at=col("valid_from"), _is_event=False, _version=version_struct),
    )
    dfs = [events.select("*", *alias_columns(_at=col(at), _is_event=True)), versions]

    order_by = [*nulls_last("_at"), "_is_event", *then_by]
    timeline, salt_columns = (
        (union_by_name(salt_hot_keys(*dfs, key, busy)), [SALT])
        if busy
        else (union_by_name(dfs), [])
    )
    filled = scan(
        timeline,
        key,
        order_by,
        {"_latest": forward_fill("_version"), **(scans or {})},
        hot,
        salt_columns,
    )
    is_effective = isnotnull(at) & coalesce(
        col(at) < col("_latest.valid_to"), lit(True)
    )
    return filled.filter("_is_event").select(
        *events.columns,
        *(when(is_effective, col("_latest")[name]).alias(name) for name in attributes),
        *(scans or {}),
    )


def find_history_violations(
    history: DataFrame,
    key: str,
    starts_at: str = "valid_from",
    then_by: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return keys that have gaps or overlaps between versions, or do not have exactly one open version.

    `breaks` counts the versions whose `valid_to` differs from the start of the next version.
    """
    with_next_start = scan(
        history,
        key,
        [*nulls_last(starts_at), *then_by],
        {"_next_start": lead(starts_at)},
        hot,
    )
    counts = with_next_start.groupBy(key).agg(
        count("*").alias("versions"),
        count_if(col("valid_to").isNull()).alias("open_versions"),
        count_if(~col("valid_to").eqNullSafe(col("_next_start"))).alias("breaks"),
    )
    return counts.filter((col("open_versions") != 1) | (col("breaks") > 0))
