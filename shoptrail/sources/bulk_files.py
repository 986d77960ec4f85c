"""Read CSV files as line-numbered records, including very large or malformed files.

Lines are read as text because Spark's CSV reader silently repairs malformed quoting and reads each
multiline file in a single task. Here files are read in parallel splits, and a summary of each split
provides the starting line number and quote state for the next.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, substring_index, when, xxhash64

from shoptrail.functions.text import is_csv_line
from shoptrail.operators.skew import join_lookup
from shoptrail.sources.files import Folder
from shoptrail.sources.quoting import (
    resolve_split_states,
    track_quote_state,
    leaves_quote_open,
)
from shoptrail.sources.scratch import materialize

MAX_RECORD_BYTES = 64 << 20

_SPLIT_KEY = ["path", "split_start"]


def read_export_lines(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read each record of the exports at ``path`` as ``line_text``; see ``read_records``.

    An export is a file, or a subfolder containing consecutive parts of one file in name order.
    A multiline record with malformed quoting is truncated to its first line, which shows the error.
    """
    file_name = Folder(spark, path).entry_name(col("path"))
    records_df = read_records(spark, [path], file_name, multiline, max_record_bytes)
    line_text = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    if multiline:
        is_malformed = col("value").contains("\n") & ~is_csv_line(line_text)
        output_value = when(is_malformed, substring_index("value", "\n", 1)).otherwise(
            col("value")
        )
        records_df = records_df.withColumn("value", output_value)
    return records_df.select("file_name", "line_no", line_text.alias("line_text"))


def find_multiline_files(
    spark: SparkSession, folder: Folder, names: Sequence[str]
) -> set[str]:
    """Return the named files and subfolders that contain a line ending inside quotes.

    All others have one record per line. Every line up to a file's first match starts a record, so
    lines can be checked independently in a single scan without materializing anything.
    """
    lines_df = spark.read.text([f"{folder.path}/{name}" for name in names])
    entries_df = lines_df.filter(leaves_quote_open(col("value"))).select(
        folder.entry_name(col("_metadata.file_path"))
    )
    return {name for (name,) in entries_df.distinct().collect()}


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    file_name: Column,
    multiline: bool,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read each record as ``value``, with its ``file_name`` and starting ``line_no``.

    Without ``multiline``, every line is a record. With it, a line that ends inside quotes continues
    on the next line, and only those lines are shuffled. If a quote is not closed within
    ``max_record_bytes``, the record is truncated to its first line and flagged as ``cut_off``, so
    a single row never contains the rest of a file.

    Args:
        file_name: Expression that derives the file name from the URI in the ``path`` column.
    """
    text_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(
        list(paths)
    )
    scanned_df = text_df.selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS position",
    )
    if multiline:
        quote_state = track_quote_state(col("value"), xxhash64(*_SPLIT_KEY))
        scanned_df = scanned_df.withColumn("quotes", quote_state).select(
            *scanned_df.columns, "quotes.*"
        )
    # Materialize the scan: splits depend on cluster size, so positions are not stable across scans.
    lines_df = materialize(scanned_df)
    numbered_df = join_lookup(
        lines_df,
        materialize(_split_metadata(lines_df, file_name, multiline)),
        _SPLIT_KEY,
    ).withColumn("line_no", expr("lines_so_far - last_position + position"))
    # If no line leaves a quote open, every line is a record and later scans can skip the merge.
    if multiline and not lines_df.filter("outside.open = true").isEmpty():
        return _merge_multiline_records(numbered_df, max_record_bytes)
    return numbered_df.selectExpr("file_name", "line_no", "value", "false AS cut_off")


def _split_metadata(
    lines_df: DataFrame, file_name: Column, multiline: bool
) -> DataFrame:
    """Return one row per split with its cumulative line count and, if multiline, quote state."""
    agg_exprs = [
        "max(position) AS last_position",
        "max(position) - min(position) + 1 AS lines",
    ]
    if multiline:
        lines_df = lines_df.filter("edge")
        agg_exprs += [
            f"max_by({state}, position) AS {state}" for state in ("outside", "inside")
        ]
    file_window = Window.partitionBy("file_name").orderBy(*_SPLIT_KEY)
    splits_df = (
        lines_df.groupBy(*_SPLIT_KEY)
        .agg(*map(expr, agg_exprs))
        .withColumn("file_name", file_name)
        .withColumn("lines_so_far", F.sum("lines").over(file_window))
    )
    return resolve_split_states(splits_df, file_window) if multiline else splits_df


def _merge_multiline_records(lines_df: DataFrame, max_bytes: int) -> DataFrame:
    resolved_df = lines_df.withColumn(
        "state", expr("if(starts_inside, inside, outside)")
    ).selectExpr(
        "file_name",
        "if(state.carried, carried_from, line_no - state.lines + 1) AS start",
        "state.bytes + if(state.carried, carried_bytes, 0) AS reach",
        "line_no",
        "state.open",
        "value",
    )
    is_single_line = expr("line_no = start AND (NOT open OR start = unclosed_from)")
    is_mergeable = expr(
        f"start <> unclosed_from AND (line_no = start OR reach <= {max_bytes})"
    )
    merged_df = (
        resolved_df.filter(is_mergeable & ~is_single_line)
        .groupBy("file_name", "start")
        .agg(expr("sort_array(collect_list(struct(line_no, open, value))) AS parts"))
        .withColumn("open", element_at("parts", -1)["open"])
        .withColumn(
            "value", expr(r"if(open, parts[0].value, array_join(parts.value, '\n'))")
        )
        .select("file_name", "start", "value", "open")
    )
    records_df = merged_df.union(
        resolved_df.filter(is_single_line).select(*merged_df.columns)
    )
    return records_df.toDF("file_name", "line_no", "value", "cut_off")
