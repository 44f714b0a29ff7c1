"""End-to-end tests for the report job through the library API and the CLI."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from spokework import cli
from spokework.plans import publish
from spokework.plans.report import ReportJob
from spokework.queries import terms
from spokework.schemas import RIDE_COLUMNS
from spokework.sinks.database import URL_SETTING, Database
from tests import plain, town
from tests.builders import make_arrow_table, make_feature_collection, make_zip
from tests.compare import assert_rows_equal, connect


def _rides_in_default_range(data_dir: str) -> list[tuple]:
    return [
        record
        for name, (first, *_) in plain.group_intact_deliveries(data_dir).items()
        if name.startswith(("202201", "202202"))
        for record in first.rides
    ]


def _run_report_sql(rides: list[tuple], data_dir: str, sql: str) -> list[tuple]:
    """Query the `profile` and `ranking` CTEs built from `rides` and the latest feed and zones."""
    with connect(data_dir) as connection:
        ride_dicts = [dict(zip(RIDE_COLUMNS, record)) for record in rides]
        connection.from_arrow(make_arrow_table("rides", ride_dicts)).create_view(
            "rides"
        )
        connection.sql(
            f"WITH {terms.FEED_ENTRIES_CTE} FROM entries QUALIFY position = max(position) OVER ()"
        ).create_view("stations")
        connection.sql(
            f"WITH {terms.EDITION_ZONES_CTE} FROM edition_zones QUALIFY edition = max(edition) OVER ()"
        ).create_view("zones")
        return connection.sql(
            f"WITH {terms.PROFILE_CTE}, {terms.RANKING_CTE} {sql}"
        ).fetchall()


@pytest.fixture
def downloaded(tmp_path) -> list[str]:
    """Write the `town` dataset as source files and return the CLI arguments that point to them."""
    for name in {row["source_file"] for row in town.RIDES}:
        lines = [
            f"{row['start_station_id'] or ''},{row['started_at']}"
            for row in town.RIDES
            if row["source_file"] == name
        ]
        csv_text = "\n".join(["Start Station ID,Started At", *lines])
        (tmp_path / f"{name}.zip").write_bytes(make_zip({name: csv_text}))
        (tmp_path / name).write_text(csv_text)
    (tmp_path / "feed.json").write_text(
        json.dumps({"data": {"stations": town.STATIONS}})
    )
    features = [
        ({"NTACode": z["ntacode"]}, "MultiPolygon", z["geometry"]) for z in town.ZONES
    ]
    (tmp_path / "map.geojson").write_text(make_feature_collection(*features))
    return [
        f"--ride-archives={tmp_path}/*.zip",
        f"--station-feeds={tmp_path}/feed.json",
        f"--zone-files={tmp_path}/map.geojson",
    ]


def test_cli_runs_individual_stages_then_extends_date_range(
    spark, downloaded, tmp_path, configure, capsys
):
    work_arg = f"--work={tmp_path}/work"
    out_args = [f"--out={tmp_path}/out", "--single-documents"]
    cli.main(["fetch", work_arg, *downloaded, "--start=2022-02", "--end=2022-02"])
    cli.main(["summarize", work_arg])
    cli.main(["export", work_arg, *out_args])
    profile_path = tmp_path / "out" / publish.PROFILE_JSON
    assert list(json.loads(profile_path.read_text())) == ["100.30", "200.10"]

    configure(URL_SETTING, Database.in_process(spark).url)
    cli.main(["report", work_arg, *downloaded, *out_args])
    records = [
        row for rows in json.loads(profile_path.read_text()).values() for row in rows
    ]
    assert_rows_equal(records, town.PROFILE)
    partition_counts = Counter(
        path.name for path in (tmp_path / "work").rglob("file_month=*")
    )
    assert partition_counts == {"file_month=202201": 1, "file_month=202202": 1}

    capsys.readouterr()
    for source_args in ([work_arg], []):
        cli.main(["lookup", "200.10", *source_args])
        assert json.loads(capsys.readouterr().out) == {
            "data": [{"start_hour": 2, "counts": 1}]
        }


def test_cli_loads_extracted_csv_files(spark, downloaded, tmp_path):
    (tmp_path / "202203-cut.csv").write_text("started_at\nsoon")
    csv_args = [f"--trip-folder={tmp_path}", "--pattern=*.csv"]
    cli.main(["fetch", f"--work={tmp_path}/_work", *csv_args, *downloaded[1:]])
    job = ReportJob(spark, f"{tmp_path}/_work")
    assert job.last_fetched().rides.count() == len(town.RIDES)
    assert_rows_equal(job.last_bad_records(), [("202203-cut.csv", 2, "time", "soon")])


def test_cli_runs_query_and_reports_usage_errors(spark, data_dir, tmp_path, capsys):
    query_name = "profiles.filter_station_profile"
    cli.main(["query", query_name, "--data", data_dir, f"--out={tmp_path}/a"])
    assert spark.read.parquet(f"{tmp_path}/a").count() == 24
    for invalid_args, expected_error in [
        (["query", "profiles.nothing", "--data", data_dir], "no query"),
        (["summarize", f"--work={tmp_path}/empty"], "no finished 'fetched'"),
    ]:
        with pytest.raises(SystemExit):
            cli.main(invalid_args)
        assert expected_error in capsys.readouterr().err
