"""Write pages to WARC archives, make monolithic gzip files seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
`normalise_archives` does that once: it decompresses each file as a stream, writes every record as a separate gzip
member, and stores the member offsets in a sidecar index. Records then support parallel random access. The result is
still a standard `.warc.gz`.

Tasks open the files directly, so folders must be on storage that all executors can access through `pyarrow.fs`.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, regexp_replace, sha2, struct, when

from martwright.llm import warc_records
from martwright.llm.tables import arrow_schema, stepwise, text_or_empty
from martwright.operators.skew import get_shuffle_partitions, salted_lookup_join
from martwright.session import materialize
from martwright.sources.files import Folder

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_OUTCOME_SCHEMA = "source string, archive string, records long, error string"
_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_RECORD_SCHEMA = "archive string, offset long, record_type string, record_id string, fields map<string, string>, payload binary"


@stepwise
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to monolithic gzip files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a response and the
    others become revisits of it. Files roll over after about `file_bytes` of uncompressed records. Returns each
    `archive` with its number of `records`; empty input produces no archives.

    Null html is written as empty, a null url as `about:blank`, and null ids rank last. Rows that tie for the smallest
    id are all responses. The id is stored in the `Page-ID` field. Other columns are ignored.
    """
    _create_output_folder(pages.sparkSession, folder)
    payloads = pages.select(
        "page_id",
        col("url").cast("string"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    dedup_candidates = payloads.filter(F.length("payload") >= min_revisit_bytes)
    originals = dedup_candidates.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(
        originals.filter(col("copies") > 1).drop("copies"), "originals"
    )
    date = (
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, folder, file_bytes, date)
    sorted_pages = salted_lookup_join(
        payloads, originals, "digest", "left"
    ).sortWithinPartitions("page_id", "digest", "url")
    return sorted_pages.mapInArrow(write, "archive string, records long")


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each `*.warc.gz` under `source` into the new folder `target`, one gzip member per record.

    Each output file has a `<name>.idx` sidecar with one JSON line per record: `offset`, `length`, type, id and url.
    Headers and blocks are copied byte for byte, in bounded memory. Multi-member input files are supported.

    Returns each file's `source`, output `archive`, number of `records` and `error`. A corrupt or truncated file
    produces no archive, and its error is reported rather than raised, so one bad file does not fail a whole crawl.
    """
    _create_output_folder(spark, target)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    files = reader.load(source).select(col("_metadata.file_path").alias("source"))
    repartitioned = files.repartition(
        max(get_shuffle_partitions(files), spark.sparkContext.defaultParallelism)
    )
    normalise = partial(_normalise_files, target, level, arrow_schema(_OUTCOME_SCHEMA))
    return materialize(
        repartitioned.mapInArrow(normalise, _OUTCOME_SCHEMA), "normalised"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's sidecars as `archive`, `offset`, `length`, `record_type`, `record_id` and `url`."""
    entries = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter="*.idx", mode="FAILFAST")
        .json(folder)
    )
    return entries.select(
        regexp_replace("_metadata.file_path", r"\.idx$", "").alias("archive"), "*"
    )


def read_records(index: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read only the records listed in `index`. Records in the same file split are read by the same task.

    Returns `archive`, `offset`, `record_type`, `record_id`, the header `fields` with lower-case names, and `payload`.
    """
    locations = index.select("archive", "offset", "length")
    repartitioned = locations.repartition(
        get_shuffle_partitions(index), "archive", floor(col("offset") / split_bytes)
    )
    fetch = partial(_fetch_records, arrow_schema(_RECORD_SCHEMA))
    return repartitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch, _RECORD_SCHEMA
    )


def compute_page_digests(records: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response and revisit.

    Size and SHA-256 are computed from the stored payload. A revisit takes them from the response it references, or
    gets nulls if that response is not in `records`.
    """
    fields = col("fields")
    response_id = when(
        col("record_type") == "revisit", fields["warc-refers-to"]
    ).otherwise(col("record_id"))
    digests = records.filter(col("record_type").isin("response", "revisit")).select(
        fields["page-id"].try_cast("long").alias("page_id"),
        "record_type",
        response_id.alias("holder"),
        F.length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    digests = materialize(digests, "stored-pages")
    responses, revisits = (
        digests.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    payload_metadata = struct(
        col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    response_lookup = (
        responses.groupBy("holder")
        .agg(F.min(payload_metadata).alias("held"))
        .select("holder", "held.*")
    )
    resolved = salted_lookup_join(
        revisits.select("page_id", "record_type", "holder"),
        response_lookup,
        "holder",
        "left",
    )
    combined = responses.unionByName(resolved, allowMissingColumns=True)
    return combined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _create_output_folder(spark: SparkSession, folder: str) -> None:
    if Folder(spark, folder).names("*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives")
    Folder(spark, folder).create()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _record_id(page_id: object, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _serialise_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(page["payload"])).encode()
    return warc_records.serialise_record(
        fields, http_header if is_revisit else http_header + page["payload"]
    )


def _write_partition(
    folder: str, file_bytes: int, date: str, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archives. Files are named by partition id and rows are sorted, so retries are idempotent."""
    records = (_serialise_page_record(page, date) for page in _rows(batches))
    for file_number, first_record in zip(count(), records):
        archive = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{file_number:03d}.warc.gz"
        with (
            warc_records.new_file(archive) as file,
            gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
        ):
            for record_count, record in enumerate(chain([first_record], records), 1):
                stream.write(record)
                if stream.size >= file_bytes:
                    break
        yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _normalise_files(
    target: str, level: int, schema: pa.Schema, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for source in (unquote(row["source"]) for row in _rows(batches)):
        # Append a hash of the path, since files in different subfolders may have the same name.
        stem = source.rpartition("/")[2].removesuffix(".warc.gz")
        archive = f"{target}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        try:
            outcome = {
                "archive": archive,
                "records": _normalise_file(source, archive, level),
            }
        except (
            warc_records.MalformedArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            outcome = {"records": 0, "error": str(error)}
        yield pa.RecordBatch.from_pylist([{"source": source, **outcome}], schema)


def _normalise_file(source: str, archive: str, level: int) -> int:
    """Rewrite and index one archive, and return its record count.

    The sidecar is committed after its archive, so an index never references a missing file.
    """
    offset = record_count = 0
    with (
        warc_records.open_file(source) as source_file,
        gzip.GzipFile(fileobj=source_file, mode="rb") as stream,
        warc_records.new_file(f"{archive}.idx") as sidecar,
        warc_records.new_file(archive) as archive_file,
    ):
        while header := warc_records.read_header(stream):
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            length = sum(
                archive_file.write(compressor.compress(chunk))
                for chunk in warc_records.copy_record(stream, header)
            )
            length += archive_file.write(compressor.flush())
            url = header.fields.get("warc-target-uri")
            entry = {
                "offset": offset,
                "length": length,
                **_get_record_identity(header),
                "url": url,
            }
            sidecar.write(f"{json.dumps(entry)}\n".encode())
            offset, record_count = offset + length, record_count + 1
    return record_count


def _get_record_identity(header: warc_records.Header) -> dict[str, str | None]:
    return {
        "record_type": header.fields.get("warc-type"),
        "record_id": header.fields.get("warc-record-id"),
    }


def _fetch_records(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for archive, locations in groupby(
        _rows(batches), lambda location: location["archive"]
    ):
        with warc_records.open_file(unquote(archive)) as file:
            for location in locations:
                record = zlib.decompress(
                    file.read_at(location.pop("length"), location["offset"]),
                    _GZIP_WBITS,
                )
                header = warc_records.read_header(stream := io.BytesIO(record))
                payload = warc_records.extract_payload(
                    header, b"".join(warc_records.read_block(stream, header))
                )
                buffer.append(
                    {
                        **location,
                        **_get_record_identity(header),
                        "fields": header.fields,
                        "payload": payload,
                    }
                )
                if (buffered_bytes := buffered_bytes + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
