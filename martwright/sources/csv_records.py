"""Splittable reader for raw, multiline CSV records.

In multiline mode, Spark's CSV reader uses a single task per file. This module reads files as text lines instead, which
is splittable. Each line is matched for both possible starting states, outside and inside a quoted field, and ordered
scans over the file resolve the actual state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    monotonically_increasing_id,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from martwright.functions.numbers import null_to_zero
from martwright.operators.frames import alias_columns
from martwright.operators.ordered import forward_fill, running_total, scan
from martwright.operators.skew import find_hot_keys
from martwright.session import materialize

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
# Matches complete fields followed by an unclosed quoted field. A quote only opens a field as its first character, so a
# stray quote corrupts only its own record.
_UNCLOSED_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}'
_UNCLOSED_FROM_UNQUOTED = rf"\A{_UNCLOSED_QUOTE}\z"
_UNCLOSED_FROM_QUOTED = rf'\A{_QUOTED_TEXT}(?:"[^,]*+,{_UNCLOSED_QUOTE})?\z'
_LINE_ORDER = ["split", "line_id"]


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read files or directories into one row per `line`, with its source `file` and `split` offset."""
    lines_df = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    return lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble the output of `read_lines` into one row per `record`, with `place` as its zero-based index in `file`.

    Records end with LF or CRLF. Empty records are dropped. Additional columns are preserved and must be constant
    within each file.
    """
    file_cols = lines_df.drop("split", "line").columns
    line_state_cols = alias_columns(
        line_id=monotonically_increasing_id(),
        opens=col("line").rlike(_UNCLOSED_FROM_UNQUOTED).cast("int"),
        stays_open=col("line").rlike(_UNCLOSED_FROM_QUOTED).cast("int"),
    )
    lines_df = materialize(lines_df.select("*", *line_state_cols), "lines")
    hot_keys = find_hot_keys(lines_df, "file")

    # Each line preserves the quote state, toggles it, or resets it to a fixed value. The current state is derived from
    # the most recent reset and the number of toggles since.
    opens = col("opens")
    stays_open = col("stays_open")
    flips = col("flips")
    lines_df = scan(
        lines_df,
        "file",
        _LINE_ORDER,
        {"flips": running_total((opens > stays_open).cast("int"))},
        hot_keys,
    )
    lines_df = scan(
        lines_df,
        "file",
        _LINE_ORDER,
        {"anchor": forward_fill(when(opens == stays_open, opens + flips))},
        hot_keys,
    )
    ends_record = 1 - (null_to_zero("anchor") + flips) % 2
    lines_df = scan(
        lines_df, "file", _LINE_ORDER, {"ended": running_total(ends_record)}, hot_keys
    )

    record_text = array_join(
        sort_array(collect_list(struct(*_LINE_ORDER, "line")))["line"], "\n"
    )
    grouped_lines = lines_df.groupBy(
        *file_cols, (col("ended") - ends_record).alias("place")
    )
    return grouped_lines.agg(
        regexp_replace(record_text, r"\r\z", "").alias("record")
    ).filter("record != ''")
