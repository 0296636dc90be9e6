from __future__ import annotations

import time
from datetime import timedelta
from pathlib import Path
from random import Random

import pytest

from martwright.operators.frames import literal_rows
from martwright.session import job_scratch, materialize, new_scratch_path
from martwright.sources.warehouse import (
    LEASE_MINUTES_SETTING,
    MAX_PARTS,
    ConcurrentRunError,
    SchemaChangeError,
)
from tests.comparing import rows


@pytest.fixture
def pairs(spark):
    return lambda values: literal_rows(
        spark, {"key": "int", "value": "int"}, values.items()
    )


def test_readers_see_only_committed_tables_and_state(warehouse, pairs):
    with warehouse.run() as run:
        run.replace("t", pairs({1: 1}), ["key"])
        run.state["clock"] = 1
        assert "t" not in warehouse.latest() and not warehouse.latest().state
        run.commit()
        run.merge("t", pairs({1: 2}), ["key"])
        run.state["clock"] = 2
    assert rows(warehouse.read("t")) == [(1, 1)]
    assert warehouse.latest().state == {"clock": 1}
    assert len(warehouse.unused_folders()) == 1


@pytest.mark.parametrize(
    "sizes, spared",
    [([150] + [3] * 10, True), ([60] * 11, False)],
    ids=["small changes", "large changes"],
)
def test_merge_matches_dict_update_semantics(warehouse, pairs, sizes, spared):
    rng = Random(5)
    batches = [
        dict.fromkeys(rng.sample(range(200), size), batch_id)
        for batch_id, size in enumerate(sizes)
    ]
    with warehouse.run() as run:
        assert [run.merge("t", pairs(batch), ["key"]) for batch in batches] == list(
            map(len, batches)
        )
        run.commit()

    expected = sorted(
        {key: value for batch in batches for key, value in batch.items()}.items()
    )
    snapshot = warehouse.latest()
    assert rows(snapshot.read("t")) == expected
    assert rows(snapshot.changes("t", since=4)) == [
        pair for pair in expected if pair[1] >= 4
    ]
    assert rows(snapshot.unchanged("t", since=4)) == [
        pair for pair in expected if pair[1] < 4
    ]
    assert snapshot.changes("t", since=snapshot.version("t")).isEmpty()
    parts = snapshot.tables["t"]["parts"]
    assert len(parts) <= MAX_PARTS
    assert (parts[0]["version"] == 1) == spared


def test_filtered_read_excludes_superseded_rows(warehouse, pairs):
    with warehouse.run() as run:
        run.merge("t", pairs({1: 5, 2: 5, 3: 6}), ["key"])
        run.merge("t", pairs({2: 6, 3: 5}), ["key"])
        assert rows(run.read("t", only=lambda df: df.filter("value = 5"))) == [
            (1, 5),
            (3, 5),
        ]


def test_compaction_preserves_rows_and_change_tracking(warehouse, pairs):
    with warehouse.run() as run:
        run.merge("t", pairs({1: 1, 2: 2}), ["key"])
        run.merge("t", pairs({2: 9}), ["key"])
        run.compact("t")
        assert (run.version("t"), run.rows_written("t")) == (2, 2)
        assert rows(run.written("t")) == [(1, 1), (2, 9)]
        assert rows(run.changes("t", since=1)) == [(2, 9)]


def test_merge_writes_only_upserted_rows(warehouse, pairs):
    with warehouse.run() as run:
        run.merge("t", pairs({1: 1, 2: 2, 3: 3}), ["key"])
        files_before = set(run.read("t").inputFiles())
        run.merge("t", pairs({2: 9}), ["key"])
        assert files_before < set(run.read("t").inputFiles())
        assert run.written("t").count() == 4


def test_merge_rejects_schema_change(warehouse, pairs):
    with warehouse.run() as run:
        run.merge("t", pairs({1: 1}), ["key"])
        with pytest.raises(SchemaChangeError):
            run.merge(
                "t", pairs({1: 1}).selectExpr("key", "bigint(value) AS value"), ["key"]
            )


def test_concurrent_runs_are_rejected(warehouse):
    with warehouse.run(), pytest.raises(ConcurrentRunError), warehouse.run():
        pass
    with warehouse.run():
        pass


def test_heartbeat_keeps_lease_alive_during_long_running_step(warehouse, configure):
    configure(LEASE_MINUTES_SETTING, 3 / 60)
    with warehouse.run() as run:
        time.sleep(4)
        with pytest.raises(ConcurrentRunError), warehouse.run():
            pass
        run.commit()
    assert list(Path(warehouse.root, "heartbeats").iterdir()) == []


def test_new_run_waits_for_stale_lease_to_expire(warehouse):
    abandoned_run = warehouse.hold("dead", timedelta(seconds=1))
    with warehouse.run():
        assert time.time() >= abandoned_run.lease["until"]


@pytest.mark.parametrize("successor, lease_minutes", [("nightly", 60), ("other", 0)])
def test_run_cannot_commit_after_losing_lease(
    warehouse, configure, successor, lease_minutes
):
    configure(LEASE_MINUTES_SETTING, lease_minutes)
    with warehouse.run("nightly") as stalled_run, warehouse.run(successor) as run:
        run.state["by"] = "successor"
        run.commit()
        with pytest.raises(ConcurrentRunError):
            stalled_run.commit()
    assert warehouse.latest().state == {"by": "successor"}


def test_scratch_space_uses_checkpoint_dir_and_cleanup_is_job_scoped(spark):
    unscoped_path = Path(new_scratch_path(spark, "kept").removeprefix("file:"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_path.parent == Path(checkpoint_dir.removeprefix("file:"))
    unscoped_path.mkdir(parents=True)
    with job_scratch(spark):
        job_scoped_path = Path(
            materialize(spark.range(3), "rows").inputFiles()[0].removeprefix("file:")
        )
        assert job_scoped_path.exists()
    assert unscoped_path.exists() and not job_scoped_path.exists()
