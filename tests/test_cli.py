import pytest

from footfall.cli import main
from footfall.sources import dataset
from tests.builders import raw_event, write_parquet_file


@pytest.fixture
def footfall(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to ``tmp_path/name`` and returns stdout."""

    def run(command):
        namespaces = [
            "--curated-namespace",
            "cli_curated",
            "--marts-namespace",
            "cli_marts",
        ]
        main([*namespaces, *command.replace("@", f"{tmp_path}/").split()])
        return capsys.readouterr().out

    return run


def test_rebuild_merge_and_drop(spark, footfall, tmp_path):
    write_parquet_file(tmp_path / "raw/a.parquet", [raw_event("a")])
    write_parquet_file(
        tmp_path / "again/b.parquet", [raw_event("a"), raw_event("b", day=1)]
    )
    table_args = "--curated @curated --marts @marts --by-date"

    assert "dim_visitor_profile" in footfall(f"rebuild --raw @raw {table_args}")
    footfall(f"merge --raw @again {table_args}")
    assert spark.table("cli_curated.analytics").count() == 2
    assert spark.table("cli_marts.fact_daily_events").count() == 2
    footfall(f"refresh {table_args}")
    assert "dim_users/00000001" in footfall("superseded --marts @marts")

    assert "2025-01" not in footfall(f"reconcile {table_args}")
    write_parquet_file(tmp_path / "late/c.parquet", [raw_event("c", day=2)])
    footfall("ingest --raw @late --curated @curated --progress @progress")
    reconcile_output = footfall(f"reconcile {table_args}")
    assert "2025-01-08" in reconcile_output and "2025-01-07" not in reconcile_output

    write_parquet_file(tmp_path / "raw/a.parquet", [raw_event("corrected")])
    footfall(f"reload --raw @raw {table_args} --dates 2025-01-06")
    visitors = {
        row.user_pseudo_id for row in spark.table("cli_marts.dim_users").collect()
    }
    assert visitors == {"corrected", "b", "c"}

    footfall(f"drop {table_args}")
    assert not spark.catalog.databaseExists("cli_marts")


def test_sync_audit_forget_and_compact(spark, footfall, tmp_path):
    export_args = "--raw @raw --curated @curated"
    mart_args = "--marts @marts"
    write_parquet_file(tmp_path / "raw/a.parquet", [raw_event("a"), raw_event("b")])
    footfall(f"sync {export_args} {mart_args} --progress @progress")
    opt_out = {"user_pseudo_id": "b", "analytics_storage": "No"}
    write_parquet_file(
        tmp_path / "consent/a.parquet", [opt_out], dataset.SCHEMAS["consent_changes"]
    )
    footfall(f"forget --consent @consent --curated @curated {mart_args}")
    assert spark.table("cli_marts.dim_users").count() == 1
    assert "2025-01-06" not in footfall(f"audit {export_args}")

    write_parquet_file(tmp_path / "raw/a.parquet", [raw_event("corrected")])
    assert "differs" in footfall(f"audit {export_args}")
    assert "files_after" in footfall("compact --curated @curated")
    with pytest.raises(FileNotFoundError):
        footfall(f"update --curated @mistyped {mart_args}")
    footfall(f"drop --curated @curated {mart_args}")


def test_ingest_then_query(spark, footfall, tmp_path):
    write_parquet_file(tmp_path / "raw/a.parquet", [raw_event("a"), raw_event("b")])
    footfall(
        "ingest --raw @raw --curated @data/curated_events.parquet --progress @progress"
    )
    footfall("query daily_overview --data @data --out @overview")
    assert spark.read.parquet(str(tmp_path / "overview")).first().visitors == 2


def test_report_accepts_date_range_and_parameters(spark, footfall, tmp_path):
    write_parquet_file(
        tmp_path / "raw/a.parquet",
        [raw_event(f"v{day}", day=day) for day in range(3)] * 2,
    )
    footfall("ingest --raw @raw --curated @curated --progress @progress")
    single_day_args = "--curated @curated --since 2025-01-07 --until 2025-01-07"
    footfall(f"report robot_visitors {single_day_args} --set views=2 --out @robots")
    bots_df = spark.read.parquet(str(tmp_path / "robots"))
    assert bots_df.select("user_pseudo_id", "event_share").collect() == [("v1", 1.0)]


def test_reach_requires_only_summaries(spark, footfall, tmp_path):
    write_parquet_file(
        tmp_path / "raw/a.parquet", [raw_event("a"), raw_event("a", day=1)]
    )
    footfall("ingest --raw @raw --curated @curated --progress @progress")
    footfall("summarise --curated @curated --marts @marts --until 2025-01-06")
    footfall("summarise --curated @curated --marts @marts --since 2025-01-07")
    footfall("drop --curated @curated --marts @marts")
    assert not spark.catalog.databaseExists("cli_marts")
    footfall("reach --marts @marts --out @reach")
    assert spark.read.parquet(str(tmp_path / "reach")).where("grain = 'week'").first()[
        3:
    ] == (2, 1)


def test_live_tables_and_triggers(spark, footfall, tmp_path):
    write_parquet_file(tmp_path / "raw/a.parquet", [raw_event(usd=2.0)])
    footfall("live session-outcomes --raw @raw --target @sessions --progress @progress")
    assert spark.read.parquet(str(tmp_path / "sessions")).first().outcome == "converted"

    detail = {"bucket": {"name": "inbox"}, "object": {"key": "a.parquet"}}
    notification = {
        "notice_source": "store",
        "detail_type": "Object Created",
        "detail": detail,
    }
    write_parquet_file(
        tmp_path / "notices/a.parquet",
        [notification] * 2,
        dataset.SCHEMAS["file_notices"],
    )
    source_args = "--sender store --bucket inbox"
    footfall(
        f"triggers --notices @notices --target @runs --progress @seen {source_args}"
    )
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 1


def test_catalog_and_deduplicate(spark, footfall, tmp_path):
    write_parquet_file(tmp_path / "raw/2025/a.parquet", [raw_event()] * 2)
    assert "in_recent" in footfall(
        "catalog --raw @raw --table cli_exports --layout recent=2025"
    )
    footfall("deduplicate --raw @raw --target @distinct")
    assert spark.table("cli_exports").count() == 2
    assert spark.read.parquet(str(tmp_path / "distinct")).count() == 1
