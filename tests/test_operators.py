"""Tests for operators against brute-force reference implementations, with and without skew handling."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import desc

from martwright.operators import ordered
from martwright.operators.frames import literal_rows
from martwright.operators.history import (
    point_in_time_join,
    find_history_violations,
    history_from_events,
    history_from_versions,
)
from martwright.operators.quantiles import median_of_counts
from martwright.operators.ranking import top_n_per_group, with_rank
from martwright.operators.skew import HOT_KEY_ROWS_SETTING, HotKeys, find_hot_keys
from martwright.operators.versions import flag_newer, latest_per_key, drop_superseded
from tests.comparing import assert_same_rows, rows


@pytest.fixture
def numbers(spark):
    """Return a factory that builds an integer DataFrame from space-separated column names and row values."""
    return lambda column_names, values: literal_rows(
        spark, dict.fromkeys(column_names.split(), "int"), values
    )


@pytest.fixture(params=[20, 1_000_000], ids=["sliced", "plain"])
def either_plan(request, configure):
    configure(HOT_KEY_ROWS_SETTING, request.param)


def make_skewed_events() -> list[tuple]:
    """Return (key, time, value) tuples where key 0 and the null key each hold about a third of the rows."""
    rng, values = Random(3), [None, None, 1, 1, 2, 7]
    return [
        (rng.choice([0, None, rng.randint(1, 30)]), time, rng.choice(values))
        for time in range(300)
    ]


def group_by_key(events: list[tuple]) -> list[list[tuple]]:
    return [
        [event for event in events if event[0] == key]
        for key in {event[0] for event in events}
    ]


def test_hot_keys_include_null(numbers, configure):
    configure(HOT_KEY_ROWS_SETTING, 50)
    assert find_hot_keys(numbers("key time value", make_skewed_events()), "key") == {
        0,
        None,
    }


def test_uniformly_distributed_keys_are_not_hot(numbers, configure):
    configure(HOT_KEY_ROWS_SETTING, 5)
    assert (
        find_hot_keys(numbers("key", [(n % 20,) for n in range(300)]), "key") == set()
    )
    assert find_hot_keys(numbers("key", [(None,)] * 300), "key") == {None}


@pytest.mark.usefixtures("either_plan")
def test_scans_match_per_key_reference_loop(numbers):
    expected = []
    for group in group_by_key(make_skewed_events()):
        values = [value for _, _, value in group]
        for index, event in enumerate(group):
            preceding = [value for value in values[:index] if value is not None]
            cumulative = [value for value in values[: index + 1] if value is not None]
            running_aggs = (
                sum(cumulative),
                min(cumulative, default=None),
                max(preceding, default=None),
                [None, *cumulative][-1],
            )
            lag_and_lead = [None, *values][index], [*values, None][index + 1]
            expected.append(
                (*event, index + 1, len(group), *running_aggs, *lag_and_lead)
            )

    scans = {
        "position": ordered.row_number(),
        "size": ordered.group_size(),
        "total": ordered.running_total("value"),
        "least": ordered.running_min("value"),
        "greatest": ordered.preceding_max("value"),
        "known": ordered.forward_fill("value"),
        "previous": ordered.lag("value"),
        "following": ordered.lead("value"),
    }
    assert_same_rows(
        rows(
            ordered.scan(
                numbers("key time value", make_skewed_events()), "key", ["time"], scans
            )
        ),
        expected,
    )


@pytest.mark.parametrize(
    "treatment",
    [{"hot": HotKeys()}, {"hot": HotKeys({0, None})}, {"busy": HotKeys({0, None})}],
)
def test_point_in_time_join_matches_range_join(numbers, treatment):
    # Every fifth version of a key is missing. Key 0 also has a zero-length version and an open-ended last version.
    history = [
        (key, start, start + 10, start)
        for key in (0, 1, None)
        for start in range(10, 250, 10)
        if start % 50
    ]
    history += [(0, 20, 20, -1), (0, 280, None, 280)]
    events = [(key, time) for key, time, _ in make_skewed_events()] + [
        (0, None),
        (0, 20),
        (0, 20),
    ]

    def find_version_at(key: int | None, time: int | None) -> int | None:
        if key is None or time is None:
            return None
        return next(
            (
                tag
                for version_key, start, end, tag in history
                if version_key == key and start <= time < (end or 999)
            ),
            None,
        )

    versions_df = numbers("key valid_from valid_to tag", history)
    joined_df = point_in_time_join(
        numbers("key time", events), versions_df, "key", "time", **treatment
    )
    assert_same_rows(
        rows(joined_df), [(*event, find_version_at(*event)) for event in events]
    )


@pytest.mark.usefixtures("either_plan")
def test_history_from_events_collapses_consecutive_equal_values(numbers):
    expected = []
    for group in group_by_key(make_skewed_events()):
        runs = [list(run) for _, run in groupby(group, key=lambda event: event[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        for version_number, (run, end) in enumerate(zip(runs, end_times), start=1):
            key, start, value = run[0]
            expected.append((key, version_number, value, start, end, len(run)))
    history_df = history_from_events(
        numbers("key time value", make_skewed_events()), "key", "time", ["value"]
    )
    assert_same_rows(rows(history_df), expected)


@pytest.mark.usefixtures("either_plan")
def test_history_from_versions_ignores_duplicates_corrections_and_backdating(numbers):
    versions = [(1, 1, 10)] * 30 + [
        (1, 2, 10),
        (1, 3, None),
        (1, 4, 30),
        (1, 5, 20),
        (1, 6, 40),
        (2, 1, None),
    ]
    history_df = history_from_versions(
        numbers("key version since", versions), "key", "version", "since"
    )
    assert rows(history_df) == [(1, 1, 10, 30), (1, 4, 30, 40), (1, 6, 40, None)]


def test_find_history_violations_detects_gaps_overlaps_and_missing_open_version(
    numbers,
):
    valid = [(1, 0, 5), (1, 5, None)]
    gap = [(2, 0, 4), (2, 5, None)]
    overlap = [(3, 0, None), (3, 5, None)]
    closed = [(4, 0, 5)]
    violations_df = find_history_violations(
        numbers("key valid_from valid_to", valid + gap + overlap + closed), "key"
    )
    assert rows(violations_df, "key", "open_versions", "breaks") == [
        (2, 1, 1),
        (3, 2, 1),
        (4, 0, 1),
    ]


@pytest.mark.usefixtures("either_plan")
def test_ties_share_a_rank_and_leave_a_gap(numbers):
    data = [(key, time % 17) for key, time, _ in make_skewed_events()]
    expected = [
        (
            key,
            value,
            1 + sum(v > value for _, v in data),
            1 + sum(v > value for k, v in data if k == key),
        )
        for key, value in data
    ]
    assert_same_rows(
        rows(
            with_rank(numbers("key value", data), "value", {"all": [], "own": ["key"]})
        ),
        expected,
    )


def test_top_n_limits_rows_per_group(numbers):
    df = numbers("key value", [(1, 5), (1, 9), (1, 7), (None, 3)])
    assert rows(top_n_per_group(df, 2, [desc("value")], ["key"])) == [
        (None, 1, 3),
        (1, 1, 9),
        (1, 2, 7),
    ]


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize(
    "values", [[1, 1, 2, 9], [-4, 3, 3, 3, 8], [n * n % 101 for n in range(150)]]
)
def test_median_is_exact(spark, numbers, values):
    counts_df = numbers("value count", [*Counter(values).items(), (None, 50)])
    assert spark.range(1).select(median_of_counts(counts_df, "value", "count")).first()[
        0
    ] == median(values)


def test_latest_per_key_keeps_entire_latest_row(numbers):
    versions_df = numbers(
        "key version value", [(1, 2, None), (1, 1, 5), (1, 2, None), (2, 1, 6)]
    )
    assert rows(latest_per_key(versions_df, ["key"], "version")) == [
        (1, 2, None),
        (2, 1, 6),
    ]


def test_only_strictly_newer_versions_are_flagged(numbers):
    stored_df = numbers("key version", [(1, 1), (1, 5), (2, 5), (3, 5)])
    flagged_df = flag_newer(
        numbers("key version", [(1, 4), (2, 5), (3, 6), (4, 0)]),
        stored_df,
        ["key"],
        "version",
    )
    assert rows(flagged_df, "key", "is_newer") == [
        (1, False),
        (2, False),
        (3, True),
        (4, True),
    ]


def test_drop_superseded_requires_newer_version_of_same_composite_key(numbers):
    stored_df = numbers(
        "head line version", [(1, 1, 1), (1, 2, 1), (1, 1, 2), (2, 1, 3)]
    )
    updates_df = numbers("head line version", [(1, 1, 2), (2, 1, 2), (2, 1, 3)])
    assert rows(
        drop_superseded(stored_df, updates_df, ["head", "line"], "version")
    ) == [(1, 1, 2), (1, 2, 1), (2, 1, 3)]
