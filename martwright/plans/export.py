"""CSV export of the marts for reporting tools that have no warehouse access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from martwright.models.star import (
    MARTS,
    Star,
    StoredStar,
    compute_mart_totals,
    open_star,
    open_stored_star,
)
from martwright.session import map_concurrently, new_scratch_path
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.feeds import utc_now
from martwright.sources.files import Folder
from martwright.sources.tables import CUSTOMER_UNIQUE_ID, TEXT, TIME

RECORD, SUPERSEDED = "_export.json", "_superseded"
DEFAULT_AUDIENCE = "everybody"

# Schema that the reporting tools use to read the customer dimension.
REPORT_CUSTOMER_COLUMNS = {
    CUSTOMER_UNIQUE_ID: TEXT,
    "zip_code_prefix": TEXT,
    "city": TEXT,
    "state": TEXT,
    "address_effective_at": TIME,
    "valid_to": TIME,
    "is_current": "boolean",
    "version_count": "bigint",
}


def export_marts(
    spark: SparkSession,
    star: Star,
    output_dir: str,
    marts: Iterable[str] = MARTS,
    audience: str = DEFAULT_AUDIENCE,
) -> None:
    """Write each mart to `<output_dir>/<mart>`, replacing its previous export.

    All marts are staged first, so a failed write leaves the previous export intact. The `_export.json` manifest marks
    the export as `complete` except while the folders are being swapped. Previous folders are archived under
    `_superseded`, never deleted. Folders not created by an export are never modified. Each output directory serves a
    single `audience`, so a restricted export cannot end up next to a less restricted one.
    """
    folder, marts = Folder(spark, output_dir), list(marts)
    previous_manifest = (
        json.loads(folder.read_text(RECORD))
        if folder.has(RECORD)
        else {"audience": audience, "marts": []}
    )
    if previous_manifest["audience"] != audience:
        raise PermissionError(
            f"{output_dir} holds an export for {previous_manifest['audience']}; give {audience} another folder"
        )
    if unmanaged_dirs := [
        mart
        for mart in marts
        if folder.has(mart) and mart not in previous_manifest["marts"]
    ]:
        raise FileExistsError(
            f"{output_dir} has folders that no export wrote: {', '.join(unmanaged_dirs)}"
        )

    export_id = f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    manifest = {
        "export": export_id,
        "audience": audience,
        "marts": sorted({*marts, *previous_manifest["marts"]}),
    }
    with folder.temporary("_draft") as staging_dir:
        map_concurrently(
            spark,
            marts,
            lambda mart: write_csv(star[mart], f"{output_dir}/{staging_dir}/{mart}"),
        )
        folder.write_text(RECORD, json.dumps(manifest | {"complete": False}))
        for mart in marts:
            if folder.has(mart):
                folder.move(mart, f"{SUPERSEDED}/before-{export_id}/{mart}")
            folder.move(f"{staging_dir}/{mart}", mart)
        folder.write_text(RECORD, json.dumps(manifest | {"complete": True}))


def import_mart(
    spark: SparkSession, output_dir: str, mart: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read the columns in `schema` from an exported mart, using their declared types."""
    return read_csv(spark, f"{output_dir}/{mart}", schema)


def export_marts_csv(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Export all ten marts, read the files back and return their totals."""
    star, output_dir = open_stored_star(spark, folder), output_dir or new_scratch_path(
        spark, "export"
    )
    export_marts(spark, star, output_dir)
    imported_marts = map_concurrently(
        spark,
        MARTS,
        lambda mart: import_mart(spark, output_dir, mart, dict(star[mart].dtypes)),
    )
    return compute_mart_totals(StoredStar(imported_marts.__getitem__))


def import_mart_csv(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Return the customer dimension as the reporting tools read it after a CSV round trip."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    export_marts(spark, open_star(spark, folder), output_dir, ["dim_customer"])
    return import_mart(spark, output_dir, "dim_customer", REPORT_CUSTOMER_COLUMNS)
