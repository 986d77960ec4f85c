"""Strict RFC 4180 parsing and validation of CSV records with any schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr

from shoptrail.functions.text import split_csv_line, unquote_sql
from shoptrail.operators.skew import join_lookup
from shoptrail.sources.scratch import materialize


def decode_and_validate(lines: DataFrame) -> DataFrame:
    """Parse numbered records into ``file_name``, ``start_line``, ``status`` and ``fields``.

    Empty lines are skipped, and a file's first record is its header. A valid file yields one row
    per data record, with status ``read`` and untrimmed values. A record is malformed if it has a
    quote in an unquoted field, text after a closing quote, an unclosed quote, or a field count that
    differs from the header's. An invalid file yields a single ``refused`` row that points to its
    first malformed record.
    """
    records = lines.filter("line_text <> ''").select(
        "file_name", "line_no", split_csv_line(col("line_text")).alias("fields")
    )
    # The first line of each field count locates the first error without joining to the header.
    file_stats = materialize(
        records.groupBy("file_name", array_size("fields").alias("width"))
        .agg(F.min("line_no").alias("first"))
        .withColumn("header", F.min("first").over(Window.partitionBy("file_name")))
        .groupBy("file_name", "header")
        .agg(expr("min(if(width IS NULL OR first > header, first, NULL)) AS broken"))
    )
    valid_records = (
        join_lookup(records, file_stats, ["file_name"])
        .filter("broken IS NULL AND line_no > header")
        .selectExpr(
            "file_name",
            "line_no AS start_line",
            "'read' AS status",
            f"transform(fields, field -> {unquote_sql('field')}) AS fields",
        )
    )
    rejected_files = file_stats.filter("broken IS NOT NULL")
    return valid_records.union(
        rejected_files.selectExpr("file_name", "broken", "'refused'", "NULL")
    )
