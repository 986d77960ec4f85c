import gzip
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from shoptrail import schemas
from shoptrail.errors import EmptyLakeError, MissingColumnsError, MissingDayError
from shoptrail.operators.slicing import lake_profile, nearest_day
from shoptrail.plans.export import export_days
from shoptrail.sources.bulk_files import read_export_lines
from shoptrail.sources.csv_days import CsvDays
from tests.support import (
    CSV_HEADER,
    parse_utc,
    frame,
    make_lake_event,
    may,
    collect_sorted_rows,
)


def make_csv_line(event_time, user_id="u1"):
    return f"{event_time},view,p1,c1,a.b,acme,1.5,{user_id},s1"


def write_export(folder: Path, name: str, *lines: str) -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("\r\n".join([CSV_HEADER, *lines]).encode())


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, conf):
    lines = [f"line {n}" * (n % 4) for n in range(400)]
    write_export(tmp_path, "a b+c.csv", *lines)
    conf("spark.sql.files.maxPartitionBytes", "500")
    assert sorted(collect_sorted_rows(read_export_lines(spark, str(tmp_path)))) == [
        ("a b+c.csv", line_no, text)
        for line_no, text in enumerate([CSV_HEADER, *lines], start=1)
    ]


def test_reads_single_file_and_multipart_exports_by_directory_glob_or_file_path(
    spark, tmp_path
):
    source = tmp_path / "exports"
    write_export(source, "whole.csv", "x")
    write_export(source / "exports", "piece-0", "y")
    (source / "exports" / "piece-1").write_text("z")
    single_file_rows = {("whole.csv", 2, "x")}
    multipart_rows = {("exports", 2, "y"), ("exports", 3, "z")}
    for path, expected in {
        "/.": single_file_rows | multipart_rows,
        "/*.csv": single_file_rows,
        "/whole.csv": single_file_rows,
    }.items():
        lines = read_export_lines(spark, f"{source}{path}").filter("line_no > 1")
        assert set(collect_sorted_rows(lines)) == expected


@pytest.mark.parametrize(
    ("wanted", "source"), [(1, 5), (5, 5), (7, 5), (8, 9), (31, 20)]
)
def test_nearest_day_returns_closest_date_preferring_earlier_on_ties(wanted, source):
    assert nearest_day([may(5), may(9), may(20)], may(wanted)) == may(source)


def test_export_preserves_text_and_shifts_events_to_batch_date(
    spark, layout, settings, caplog
):
    brands = [
        'a "b", c',
        "back\\slash\\",
        " padded ",
        "two\nlines",
        "ends\r\n",
        "ブルノ",
        "#x",
    ]
    brands += ["lone\rreturn", "\tnul\0", "\\N", "null", '""']
    events = [make_lake_event("2024-03-10 02:30:59.9", brand=brand) for brand in brands]
    layout.lake.append(frame(spark, schemas.LAKE_EVENTS, events))
    leap_day = date(2024, 2, 29)

    for _ in range(2):
        source_dates = export_days(
            layout.lake, [leap_day, leap_day], layout.exports, settings
        )

    assert source_dates == {leap_day: date(2024, 3, 10)}
    assert "using those of 2024-03-10" in caplog.text
    assert Path(layout.exports.path_of(leap_day)).is_dir()
    assert collect_sorted_rows(
        layout.exports.read(), "batch_date", "event_time", "brand"
    ) == sorted(
        ((leap_day, "2024-02-29 02:30:59+00:00", brand) for brand in brands), key=repr
    )
    no_fill_settings = replace(settings, fill_missing_days=False)
    with pytest.raises(MissingDayError):
        export_days(layout.lake, [may(1)], layout.exports, no_fill_settings)


def test_empty_lake_raises_error(layout, settings):
    with pytest.raises(EmptyLakeError):
        export_days(layout.lake, [may(1)], layout.exports, settings)
    with pytest.raises(EmptyLakeError):
        lake_profile(layout.lake.read())


def test_each_daily_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "events_2024-05-01.csv").write_text(
        f"{CSV_HEADER}\n{make_csv_line('t', '007')}\n"
    )
    extra_column_lines = [f"{CSV_HEADER},ref", f"{make_csv_line('t')},ad"]
    reordered_csv = "\n".join(
        ",".join(line.split(",")[::-1]) for line in extra_column_lines
    )
    (tmp_path / "events_2024-05-02.csv.gz").write_bytes(
        gzip.compress(reordered_csv.encode())
    )
    (tmp_path / "events_2024-05-03.csv").write_text("")
    (tmp_path / "events_2024-05-04.csv").write_text("event_time,price\n")
    feed = CsvDays(spark, str(tmp_path))

    events = feed.read([may(1), may(2), may(3)])
    assert collect_sorted_rows(events, "batch_date", "user_id", "price", "ref") == [
        (may(1), "007", "1.5", None),
        (may(2), "u1", "1.5", "ad"),
    ]
    with pytest.raises(MissingColumnsError, match="user_session"):
        feed.read([may(4)])
