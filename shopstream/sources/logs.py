"""Parsers for tab-separated event logs with a header row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    split,
    substring_index,
    transform,
)

from shopstream.schemas import LOG_HEADINGS


def body_lines(files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per non-empty line after the header, with `passthrough_cols`, `line_no` and `line`.

    The header is line 0. Only LF is treated as a line terminator.
    """
    lines = posexplode(split("file_text", "\n")).alias("line_no", "line")
    return files.select(*passthrough_cols, lines).filter(
        (col("line_no") > 0) & (col("line") != "")
    )


def parse_log_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse log files into events, each with its file's `arrived_at`. Supports batch and streaming input.

    Fields are mapped by position and kept verbatim, since the format has no quoting. Missing and empty
    fields become null, extra fields are dropped, and lines containing only spaces and tabs are skipped.
    """
    lines = body_lines(files, "arrived_at").filter(_is_event_line(col("line")))
    split_df = lines.select("arrived_at", split("line", "\t").alias("values"))
    field_cols = [
        nullif(get("values", index), lit("")).alias(name)
        for index, name in enumerate(fields)
    ]
    return split_df.select(*field_cols, "arrived_at")


def describe_log_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Report per-file data quality issues that `parse_log_files` silently ignores, plus a content `digest`.

    `short_lines` and `long_lines` count the events with too few and too many fields. `has_header` is false
    if the first line is not the expected header; the parser skips that line regardless.
    """
    expected_header = "\t".join(LOG_HEADINGS.get(name, name) for name in fields)
    event_lines = F.filter(
        split("file_text", "\n"),
        lambda line, line_no: (line_no > 0) & _is_event_line(line),
    )
    field_counts_df = files.withColumn(
        "widths", transform(event_lines, lambda line: size(split(line, "\t")))
    )
    return field_counts_df.select(
        "file_name",
        "arrived_at",
        (substring_index("file_text", "\n", 1) == expected_header).alias("has_header"),
        size("widths").alias("event_count"),
        size(F.filter("widths", lambda field_count: field_count < len(fields))).alias(
            "short_lines"
        ),
        size(F.filter("widths", lambda field_count: field_count > len(fields))).alias(
            "long_lines"
        ),
        sha2("file_text", 256).alias("digest"),
    )


def _is_event_line(line: Column) -> Column:
    return line.rlike("[^ \t]")
