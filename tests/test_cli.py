import pytest

from shoptrail import cli, schemas
from tests.support import CSV_HEADER, frame, make_lake_event, may, make_staged_session


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([*args, "--root", str(tmp_path / "root")])


def test_end_to_end_from_bulk_export_to_report(run, tmp_path, capsys, caplog):
    export_path = tmp_path / "may.csv"
    export_path.write_text(
        f"{CSV_HEADER}\n"
        "2024-05-01 10:00:00 UTC,view,p1,c1,a.b,acme,9.99,u1,s1\n"
        "2024-05-01 10:05:00 UTC,purchase,p1,c1,a.b,acme,19.99,u1,s1\n"
    )
    assert run("daily-run", "--clock", "2024-05-03") == cli.FAILED
    assert run("ingest", str(export_path)) == cli.OK
    assert run("daily-run", "--clock", "2024-05-03") == cli.OK
    assert run("validate", "2024-05-01..2024-05-02") == cli.OK
    assert run("load", "2024-05-02") == cli.REFUSED

    capsys.readouterr()
    assert run("sql", "SELECT etl_date, total_revenue FROM daily_summary") == cli.OK
    assert "|2024-05-02|20 " in capsys.readouterr().out

    assert run("export", "2024-05-01") == run("transform", "2024-05-01") == cli.OK
    assert run("validate", "2024-05-01") == cli.FAILED
    assert "2024-05-01: 1 rows sent, 0 stored" in caplog.text


def test_ingest_with_type_inference_then_records_and_replay_commands(
    run, exports, capsys
):
    record = '2024-05-01T10:00:00Z,view,p1,c1,a.b,"two\nlines",9.99,u1,s1,1.5'
    export_dir = exports(**{"events_2024-05-01": f"{CSV_HEADER},weight\n{record}\n"})
    assert run("ingest", export_dir, "--multiline", "--infer-types") == cli.OK
    assert "|weight     |double   |double " in capsys.readouterr().out
    assert run("records", exports(a='size\n5" tv\n')) == cli.REFUSED
    assert "|a.csv    |2         |refused" in capsys.readouterr().out
    assert (
        run("quarantine", "2024-05-01", "--feed", export_dir, "--multiline") == cli.OK
    )
    assert run("replay", "2024-05-01") == cli.OK
    assert "|2024-05-01|s1 " in capsys.readouterr().out


def test_stream_deduplicates_events_from_landing_directory(
    run, spark, tmp_path, capsys
):
    landing_dir = str(tmp_path / "landing")
    frame(spark, schemas.LAKE_EVENTS, [make_lake_event()] * 2).write.parquet(
        landing_dir
    )
    assert run("stream", "dedupe-events", landing_dir) == cli.OK
    assert capsys.readouterr().out.count("garden.hose") == 1


def test_load_and_validate_support_jdbc_warehouse(run, spark, layout, tmp_path):
    layout.session_facts.append(
        frame(spark, schemas.SESSION_FACTS, [make_staged_session()])
    )
    properties_path = tmp_path / "database.properties"
    properties_path.write_text("create=true\n")
    jdbc_args = [
        "--jdbc-url",
        "jdbc:derby:memory:from_cli",
        "--jdbc-properties",
        str(properties_path),
    ]
    assert run("load", "2024-05-01", *jdbc_args) == cli.OK
    assert run("validate", "2024-05-01", *jdbc_args) == cli.OK
    assert run("validate", "2024-05-01") == cli.FAILED


def test_day_range_is_inclusive_and_rejects_reversed_bounds():
    assert cli.day_range("2024-05-01..2024-05-03") == [may(1), may(2), may(3)]
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["backfill", "2024-05-03..2024-05-01"])


@pytest.mark.parametrize(
    "args",
    [
        ["query", "clean_events", "snapshot", "--clock", "2030-01-01"],
        ["query", "drop_rate_check", "snapshot", "--threshold", "0.5"],
        ["upsert", "2024-05-01", "--jdbc-url", "jdbc:derby:memory:unused"],
        ["late-events", "2024-05-01", "--jdbc-url", "jdbc:derby:memory:unused"],
        ["stream", "visits", "landing", "--strict"],
    ],
)
def test_commands_reject_unsupported_options(run, args, capsys):
    with pytest.raises(SystemExit):
        run(*args)
    assert "does not take --" in capsys.readouterr().err
