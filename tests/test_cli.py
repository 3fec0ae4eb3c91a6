"""End-to-end tests that run the CLI commands in sequence against a single lake."""

from __future__ import annotations

import pytest

from skyledger.cli import main
from skyledger.sources.lake import Lake, Layout
from tests.building import (
    time_at,
    make_city,
    make_document,
    make_reading,
    request,
    make_response,
    values,
    write_inputs,
)


def test_commands_build_and_maintain_a_lake(spark, catalog, tmp_path, capsys):
    history = [
        make_reading(time_at(hours=-hour), city_name="Aldby" if hour > 1 else None)
        for hour in range(1, 30)
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        cities=[make_city()],
        provider_payloads=[request(make_response())],
        readings=history * 2,
    )
    lake = Lake(spark, str(tmp_path / "lake"), Layout.BY_DAY)
    lake_args = f"--lake {lake.root}"
    catalog_args = f"{lake_args} --schema {catalog.name}"
    cities_args = f"--cities {data_dir}/cities.parquet"

    def run(command: str) -> int:
        return main(command.split(), spark)

    run(
        f"land --requests {data_dir}/provider_payloads.parquet {cities_args} --landing {tmp_path}/lines {lake_args}"
    )
    run(f"refresh --landing {tmp_path}/lines --form lines {catalog_args}")
    assert catalog.table("hourly").count() == 1

    run(f"backfill --readings {data_dir}/readings.parquet {catalog_args}")
    assert catalog.table("hourly").count() == 29
    run(f"replay {cities_args} {catalog_args}")
    assert catalog.table("hourly").count() == 30

    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.json").write_text(
        make_document(make_reading(time_at(hours=1)))
    )
    run(f"merge --landing {tmp_path}/files --since 2020-01-01 {catalog_args}")
    (tmp_path / "files" / "b.json").write_text(
        make_document(make_reading(time_at(hours=2), wind_speed_mps=30.0))
    )
    run(f"compact --landing {tmp_path}/files --archive {tmp_path}/archive")
    run(f"stream --landing {tmp_path}/archive --form archive {catalog_args}")
    assert catalog.table("anomalies").count() == 32
    assert time_at(hours=2) in values(lake.alerts.read(), "event_timestamp")

    run(f"train forecast {lake_args}")
    assert lake.forecast.read().count() == 24
    capsys.readouterr()
    run(f"dashboard {catalog_args}")
    assert "thin cloud" in capsys.readouterr().out
    run(f"dashboard {catalog_args} --out {tmp_path}/served")
    assert spark.read.parquet(f"{tmp_path}/served/widget_hourly_trend").count() == 32
    run(f"verify {catalog_args}")
    assert "hottest" in capsys.readouterr().out
    (tmp_path / "files" / "c.json").write_text(make_document(make_reading()))
    run(f"unloaded --landing {tmp_path}/files {lake_args} --out {tmp_path}/unloaded")
    unloaded_df = spark.read.parquet(f"{tmp_path}/unloaded")
    assert unloaded_df.select("source_file", "status").collect() == [
        ("c.json", "not_loaded")
    ]
    run(f"inspect retained --landing {tmp_path}/files")
    assert "b.json" in capsys.readouterr().out

    run(
        f"report city_freshness {lake_args} --with-cities {data_dir}/cities.parquet --out {tmp_path}/freshness"
    )
    assert values(spark.read.parquet(f"{tmp_path}/freshness"), "last_reading") == [
        time_at(hours=2)
    ]

    run(f"tidy {lake_args} --dates 2025-01-31 2025-02-01")
    assert run(f"audit {lake_args}") == 0
    lake.hourly.clear()
    assert run(f"audit {lake_args} --out {tmp_path}/unbalanced") == 1
    assert spark.read.parquet(f"{tmp_path}/unbalanced").count() == 3


@pytest.mark.parametrize(
    "command", ["audit --lake {0}", "merge --landing {0} --lake {0}"]
)
def test_missing_directory_is_rejected_and_not_created(
    spark, tmp_path, capsys, command
):
    with pytest.raises(SystemExit):
        main(command.format(tmp_path / "misspelt").split(), spark)
    assert "There is no" in capsys.readouterr().err
    assert not (tmp_path / "misspelt").exists()


def test_error_message_names_missing_option(capsys):
    with pytest.raises(SystemExit):
        main(["refresh", "--landing", "somewhere"])
    assert "--lake" in capsys.readouterr().err
