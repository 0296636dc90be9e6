"""Tests for control files on a mounted disk and through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

import pytest

from martwright.sources.files import Folder


@pytest.fixture(params=["mounted", "hadoop"])
def folder(request, spark, tmp_path) -> Folder:
    if request.param == "mounted":
        return Folder(spark, str(tmp_path))
    # Mount the local directory under viewfs:// to simulate a distributed file system.
    mount_table = f"t{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return Folder(spark, f"viewfs://{mount_table}/data")


def test_create_once_does_not_overwrite_existing_file(folder):
    assert (
        folder.create_once("claim", "first"),
        folder.create_once("claim", "second"),
    ) == (True, False)
    assert folder.read_text("claim") == "first"
    assert folder.names("*") == ["claim"]


def test_write_text_overwrites_existing_file(folder):
    for text in ("a longer text", "são"):
        folder.write_text("pointer", text)
        assert folder.read_text("pointer") == text
    assert folder.names("*") == ["pointer"]


def test_cleanup_after_failure_removes_only_temporary_folder(folder):
    folder.write_text("kept", "")
    with pytest.raises(InterruptedError), folder.temporary("work") as name:
        assert folder.has(name)
        raise InterruptedError
    assert folder.names("*") == ["kept"]
