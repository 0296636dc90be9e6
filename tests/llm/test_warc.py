"""Test WARC reading and writing. All pages and URLs in this file are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest

from martwright.llm import warc, warc_records
from martwright.llm.__main__ import main
from martwright.operators.skew import HOT_KEY_ROWS_SETTING
from tests.comparing import sort_rows, rows
from tests.llm.corpora import create_documents_df

PAGE_SCHEMA = "page_id long, url string, html string"


def round_trip_warc(spark, output_dir, pages, **options):
    written_df = warc.write_archives(
        create_documents_df(spark, pages, PAGE_SCHEMA), f"{output_dir}/whole", **options
    )
    status_df = warc.normalise_archives(
        spark, f"{output_dir}/whole", f"{output_dir}/seekable"
    )
    assert rows(status_df, "records", "error") == [
        (record_count, None) for (record_count,) in rows(written_df, "records")
    ]
    return warc.read_records(
        warc.read_index(spark, f"{output_dir}/seekable"), split_bytes=2000
    )


def test_edge_case_pages_round_trip_as_response_and_revisit_records(
    spark, configure, tmp_path
):
    configure(HOT_KEY_ROWS_SETTING, 5)
    adversarial_html = "é" * 40 + "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    original_id_by_page = {
        (5, "http://a.example/ü x\r\nWARC-Type: revisit", adversarial_html): 3,
        (3, None, adversarial_html): None,
        (None, "http://a.example/", adversarial_html): 3,
        (None, "", "unnamed" * 20): None,
        (6, "", None): None,
        (7, "", ""): None,
        (8, "", "s" * 99): None,
        (9, "", "s" * 99): None,
        (10, "", "long " * 1_000_000): None,
        **{
            (page_id, "", "é" * 50): 100 if page_id > 100 else None
            for page_id in range(100, 140)
        },
    }
    pages = [*original_id_by_page, (3, None, adversarial_html)]
    expected = []
    for page in pages:
        payload = (page[2] or "").encode()
        original_id = original_id_by_page[page]
        record_type = "response" if original_id is None else "revisit"
        expected.append(
            (
                page[0],
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    records_df = round_trip_warc(
        spark, tmp_path / "a folder with 100%", pages, file_bytes=3000
    )
    assert rows(warc.compute_page_digests(records_df)) == sort_rows(expected)


def test_normalise_preserves_external_archives_and_reports_corrupt_files(
    spark, tmp_path
):
    records = [
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Folded: one\r\n two\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n",
        warc_records.serialise_record(
            {"WARC-Type": "resource", "WARC-Target-URI": "urn:x"},
            bytes(range(256)) * 9000,
        ),
        warc_records.serialise_record({"WARC-Type": "metadata"}, b""),
    ]
    valid_gzip = gzip.compress(b"".join(records))
    # The last three files are deliberately corrupted.
    files = {
        "good": valid_gzip,
        "cut": valid_gzip[:-200],
        "plain": b"not gzip",
        "short": gzip.compress(records[1][:-10]),
    }
    (tmp_path / "crawl/segment").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / f"crawl/segment/{name}.warc.gz").write_bytes(content)

    status_df = warc.normalise_archives(
        spark, str(tmp_path / "crawl"), str(tmp_path / "out")
    )
    assert rows(status_df.selectExpr("records", "error IS NULL")) == [
        (0, False)
    ] * 3 + [(3, True)]
    archive, sidecar = sorted((tmp_path / "out").iterdir())
    assert sidecar.name == f"{archive.name}.idx" and gzip.decompress(
        archive.read_bytes()
    ) == b"".join(records)
    index_df = warc.read_index(spark, str(tmp_path / "out"))
    gzip_members = [
        archive.read_bytes()[offset:][:length]
        for offset, length in rows(index_df, "offset", "length")
    ]
    assert [zlib.decompress(member, 31) for member in gzip_members] == records

    (warcinfo,) = warc.read_records(
        index_df.filter("record_type = 'warcinfo'")
    ).collect()
    assert (warcinfo.payload, warcinfo.fields["x-folded"]) == (b"info", "one two")
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(tmp_path / "crawl"), str(tmp_path / "out"))
    assert (
        main(["normalise_archives", str(tmp_path / "crawl"), str(tmp_path / "again")])
        == 1
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    assert rows(warc.compute_page_digests(round_trip_warc(spark, tmp_path, []))) == []
