"""Daily CSV files of events: the shop's feed and our own exports."""

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, lit, regexp_extract
from pyspark.sql.types import StringType

from shoptrail import schemas
from shoptrail.errors import DataError, MissingColumnsError
from shoptrail.operators.columns import (
    escape_column_name,
    unique_column_name,
    quoted,
    rename_columns,
    unescape_reserved_columns,
)
from shoptrail.sources.bulk_files import read_records, find_multiline_files
from shoptrail.sources.files import Folder
from shoptrail.sources.scratch import create_local_df

_DAY_PATTERN = r"\d{4}-\d\d-\d\d"

# Follow RFC 4180: double quotes instead of Spark's backslash escape, and keep surrounding spaces.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default, NUL, would drop a NUL character that precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_event_files(
    spark: SparkSession,
    paths: Sequence[str],
    multiline: bool = False,
    get_batch_date: Callable[[Column], Column] = lambda uri: lit(None).cast("date"),
    own_parts: bool = False,
) -> DataFrame:
    """Read CSV files or folders of part files as string columns, each using its own header.

    Spark maps columns by position within a scan, so there is one scan per distinct header. Empty or
    duplicate column names get their position appended. A source column named ``batch_date`` is
    renamed to ``extra_batch_date`` until the events are cleaned or written back to CSV.

    Args:
        multiline: Whether values may contain line breaks. Spark's reader would use one task per
            file and let an unclosed quote consume the rest of it. Instead, a pre-scan finds the
            multiline files, and only those go through ``read_records``. All files stay splittable.
        get_batch_date: Derives the leading ``batch_date`` column from a row's source file URI.
        own_parts: Whether the files come from ``CsvDays.write``. Each has valid quoting and
            was written by a single task, so Spark's reader is used without a pre-scan.
    """
    names_by_folder = defaultdict(list)
    for path in paths:
        parent, slash, name = path.rstrip("/").rpartition("/")
        names_by_folder[parent if slash else "."].append(name)

    scan_groups = defaultdict(list)
    native_scan = partial(_scan, multiline=multiline and own_parts)
    for parent, entries in names_by_folder.items():
        folder = Folder(spark, parent)
        headers = {
            name: header for name in entries if (header := _read_header(folder, name))
        }
        needs_prescan = headers and multiline and not own_parts
        multiline_files = (
            find_multiline_files(spark, folder, list(headers)) if needs_prescan else ()
        )
        for name, header in headers.items():
            scan = _scan_records if name in multiline_files else native_scan
            scan_groups[header, scan].append(f"{parent}/{name}")

    dfs = []
    for (header, scan), files in scan_groups.items():
        df, uri, values = scan(spark, files, header)
        names = (
            escape_column_name(name, "batch_date")
            for name in _deduplicate_column_names(header)
        )
        columns = (value.alias(name) for value, name in zip(values, names, strict=True))
        dfs.append(df.select(get_batch_date(uri).alias("batch_date"), *columns))
    if not dfs:
        return create_local_df(spark, [], schemas.FEED_EVENTS)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _scan(
    spark: SparkSession, paths: list[str], header: tuple[str, ...], multiline: bool
) -> tuple[DataFrame, Column, list[Column]]:
    """Read files that share a header; return the data rows, file URI column and value columns."""
    names = _deduplicate_column_names(header)
    df = (
        spark.read.options(
            **CSV_OPTIONS, multiLine=multiline, enforceSchema=names != header
        )
        .option(
            "columnNameOfCorruptRecord", unique_column_name("_corrupt_record", names)
        )
        .schema(schemas.schema_of(**dict.fromkeys(names, StringType())))
        .csv(paths)
    )
    uri = df.metadataColumn("_metadata")["file_path"]
    return df, uri, [col(quoted(name)) for name in names]


def _scan_records(
    spark: SparkSession, paths: list[str], header: tuple[str, ...]
) -> tuple[DataFrame, Column, list[Column]]:
    """Like ``_scan``, but find record boundaries first, then pass each record to the same parser.

    An unclosed quote is an error, since it would consume the rest of the file. So is a header that
    ends in a bare carriage return, which is not a record delimiter here.
    """
    fields = [f"field{position}" for position in range(len(header))]
    options = {name: str(value) for name, value in CSV_OPTIONS.items()}
    # Match Spark's reader, which normalizes line breaks inside values to LF in CRLF files.
    normalized_text = (
        r"if(endswith(value, '\r'), replace(btrim(value, '\r'), '\r\n', '\n'), value)"
    )
    parsed_row = from_csv(
        expr(normalized_text), ", ".join(f"{field} string" for field in fields), options
    )
    records_df = read_records(spark, paths, col("path"), multiline=True).withColumn(
        "row", parsed_row
    )
    has_bare_cr = r"""contains(regexp_replace(value, '"[^"]*"|\r$', ''), '\r')"""
    header_count, unclosed_record, bare_cr_file = (
        records_df.filter("line_no = 1 OR cut_off")
        .selectExpr(
            "count(DISTINCT row)",
            "min(if(cut_off, struct(file_name, line_no), NULL))",
            f"min(if({has_bare_cr}, file_name, NULL))",
        )
        .first()
    )
    if unclosed_record:
        raise DataError(
            f"{unclosed_record.file_name} leaves a quote open at line {unclosed_record.line_no}"
        )
    if bare_cr_file:
        raise DataError(f"{bare_cr_file} ends its header with a bare carriage return")
    if header_count > 1:
        raise DataError(
            f"the parts of one of {', '.join(paths)} have different headers"
        )
    # Like Spark's reader, skip lines that contain only spaces and control characters.
    data_df = records_df.filter((col("line_no") > 1) & col("value").rlike(r"[^\x00- ]"))
    return data_df, col("file_name"), [col("row")[field] for field in fields]


def _read_header(folder: Folder, name: str) -> tuple[str, ...]:
    """Return the header of a file or a subfolder's first part file, or ``()`` if it is empty."""
    files = (
        [f"{name}/{part}" for part in folder.names(name)]
        if folder.is_folder(name)
        else [name]
    )
    for file in files:
        with closing(folder.lines(file)) as lines:
            try:
                header = next(
                    csv.reader(line.removeprefix("\ufeff") + "\n" for line in lines), []
                )
            except csv.Error as error:
                raise DataError(
                    f"{folder.path}/{file} has no readable header: {error}"
                ) from error
        if header:
            if missing := ", ".join(
                c for c in schemas.EVENT_COLUMNS if c not in header
            ):
                raise MissingColumnsError(
                    f"{folder.path}/{name} lacks the columns {missing}"
                )
            return tuple(header)
    return ()


def _deduplicate_column_names(header: Sequence[str]) -> tuple[str, ...]:
    """Make names unique, ignoring case. The first occurrence of each event column is unchanged."""
    names = []
    used_names = {"", *schemas.EVENT_COLUMNS}
    for position, name in enumerate(header, 1):
        if name in names or name not in schemas.EVENT_COLUMNS:
            while name.lower() in used_names:
                name += f"_{position}"
        used_names.add(name.lower())
        names.append(name)
    return tuple(names)


class CsvDays:
    """A folder with one CSV file, or one folder of part files, per day.

    The date is parsed from the name: ``events_2024-05-01.csv`` and ``event_date=2024-05-01`` both
    contain the batch for 1 May. For ``multiline`` and ``own_parts``, see ``read_event_files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        multiline: bool = False,
        own_parts: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.multiline = multiline
        self.own_parts = own_parts

    def days(self) -> list[date]:
        """Return the available days in ascending order."""
        return sorted(set(self._days_by_name().values()))

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read raw events with their ``batch_date`` for the given days (default: all)."""
        requested_days = None if days is None else set(days)
        paths = [
            f"{self.path}/{name}"
            for name, day in self._days_by_name().items()
            if requested_days is None or day in requested_days
        ]
        folder = Folder(self.spark, self.path)

        def extract_batch_date(uri: Column) -> Column:
            return regexp_extract(folder.entry_of(uri), _DAY_PATTERN, 0).cast("date")

        return read_event_files(
            self.spark, paths, self.multiline, extract_batch_date, self.own_parts
        )

    def write(self, events_df: DataFrame) -> None:
        """Write all columns, partitioned by ``batch_date``, using dynamic partition overwrite.

        The partition column is renamed to ``event_date``, which cannot collide with an extra lake
        column. There is no shuffle: each task writes a part file for every day in its input.
        """
        (
            unescape_reserved_columns(
                rename_columns(events_df, batch_date="event_date"), "batch_date"
            )
            .write.partitionBy("event_date")
            .options(
                **CSV_OPTIONS, timeZone="UTC", timestampFormat="yyyy-MM-dd HH:mm:ssxxx"
            )
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .csv(self.path)
        )

    def path_of(self, day: date) -> str:
        """Return the partition path that ``write`` uses for the given day."""
        return f"{self.path}/event_date={day}"

    def _days_by_name(self) -> dict[str, date]:
        matches = {
            name: re.search(_DAY_PATTERN, name)
            for name in Folder(self.spark, self.path).names()
        }
        return {
            name: date.fromisoformat(match[0])
            for name, match in matches.items()
            if match
        }
