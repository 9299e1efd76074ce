"""Tests for reading exports and for writing, registering and merging into the curated table."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, spark_partition_id
from pyspark.sql.types import StructType

from footfall.concurrency import run_concurrently
from footfall.plans.curate import flatten_exports
from footfall.plans.loads import reload_dates
from footfall.plans.merge import merge_arrivals
from footfall.quality.exports import drop_repeated_events
from footfall.quality.fields import catalog_raw_exports, query_catalog_raw_exports
from footfall.schemas import RAW_SCHEMA
from footfall.sources import dataset, partitions, scratch
from footfall.sources.curated import VIEW_COLUMNS
from footfall.sources.files import Location
from tests.builders import (
    timestamp_at,
    collect_multiset,
    collect_by_key,
    read_data_files,
    event,
    make_df,
    param,
    raw_event,
    write_parquet_file,
)

EVOLVED_RAW_SCHEMA = RAW_SCHEMA.replace(
    "int_value: bigint", "double_value: double, int_value: bigint"
)
EVOLVED_RAW_SCHEMA += ", privacy_info struct<analytics_storage: string>"


def test_flatten_reads_both_schemas_recursively_and_overwrites_table(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    target_dir = tmp_path / "curated"
    write_parquet_file(tmp_path / "earlier/a.parquet", [raw_event(day=9)])
    write_parquet_file(
        raw_dir / "a.parquet", [raw_event("old"), raw_event("undated", event_date="")]
    )
    write_parquet_file(
        raw_dir / "x=1/late rows/b.parquet",
        [raw_event("new", 5, day=1)],
        EVOLVED_RAW_SCHEMA,
    )
    write_parquet_file(raw_dir / "stray.parquet.tmp", [raw_event("stray")])
    raw_files = read_data_files(raw_dir)

    flatten_exports(spark, str(tmp_path / "earlier"), str(target_dir))
    curated_df = flatten_exports(spark, str(raw_dir), str(target_dir))

    sessions = dict(curated_df.select("user_pseudo_id", "session_id").collect())
    assert sessions == {"old": 1, "undated": 1, "new": 5}
    files = list(read_data_files(target_dir))
    dates = ["2025-01-06", "2025-01-07", "__HIVE_DEFAULT_PARTITION__"]
    assert sorted(name.split("/")[0] for name in files) == [
        f"event_date={day}" for day in dates
    ]
    assert (
        pq.read_metadata(target_dir / files[0]).row_group(0).column(0).compression
        == "SNAPPY"
    )
    assert read_data_files(raw_dir) == raw_files


@pytest.mark.parametrize("target", ["", "raw", "raw/curated", "documents"])
def test_flatten_rejects_target_overlapping_other_data(spark, tmp_path, target):
    write_parquet_file(tmp_path / "raw/a.parquet", [raw_event()])
    write_parquet_file(tmp_path / "documents/keep.parquet", [])
    files_before = read_data_files(tmp_path)
    with pytest.raises(ValueError):
        flatten_exports(spark, str(tmp_path / "raw"), str(tmp_path / target))
    assert read_data_files(tmp_path) == files_before


@pytest.mark.parametrize("days_per_task, files", [(2, 40), (20, 20)])
def test_load_shuffles_only_when_tasks_span_many_dates(
    spark, curated, monkeypatch, days_per_task, files
):
    monkeypatch.setattr(partitions, "ROWS_PER_FILE", 100)
    offset = (spark_partition_id() + col("id") % days_per_task) % 20
    event_date = date_add(lit(timestamp_at().date()), offset.cast("int")).alias(
        "event_date"
    )
    df = spark.range(400, numPartitions=20).select(
        event_date, col("id").alias("session_id")
    )
    curated.replace(df)
    assert len(read_data_files(curated.folder)) == files
    assert collect_multiset(curated.read().select("session_id")) == {
        (n,): 1 for n in range(400)
    }


def test_reload_applies_corrections_only_to_requested_dates(spark, curated, tmp_path):
    write_parquet_file(
        tmp_path / "a.parquet", [raw_event("wrong"), raw_event("kept", day=1)]
    )
    flatten_exports(spark, str(tmp_path), curated.folder)
    write_parquet_file(tmp_path / "late.parquet", [raw_event("late")])
    curated.append(make_df(spark, [event("late")]))
    write_parquet_file(
        tmp_path / "a.parquet", [raw_event("right"), raw_event("not asked for", day=1)]
    )
    files_before = read_data_files(curated.folder)

    reload_dates(str(tmp_path), curated, [timestamp_at(day=2).date()])
    assert read_data_files(curated.folder) == files_before

    reload_dates(str(tmp_path), curated, [timestamp_at().date()])
    assert collect_by_key(curated.read(), "user_pseudo_id").keys() == {
        "right",
        "late",
        "kept",
    }
    files_after = read_data_files(curated.folder)
    assert (
        len(files_before),
        len(files_after),
        len(files_before.items() & files_after.items()),
    ) == (3, 2, 1)


def test_register_syncs_table_and_view_with_partitions_on_disk(spark, curated):
    def get_dates(name):
        return {
            row.event_date for row in spark.table(name).select("event_date").collect()
        }

    curated.replace(make_df(spark, [event(day=0), event(day=1)]))
    curated.register()
    assert get_dates(curated.view) == {
        timestamp_at().date(),
        timestamp_at(day=1).date(),
    }

    curated.replace(
        make_df(spark, [event(day=1), event(day=2), event(event_date=None)])
    )
    curated.register()
    curated.register()
    assert (
        get_dates(curated.table)
        == get_dates(curated.view)
        == {timestamp_at(day=1).date(), timestamp_at(day=2).date(), None}
    )
    assert spark.sql(f"SHOW PARTITIONS {curated.table}").count() == 3
    assert len(spark.table(curated.table).columns) == 33
    assert tuple(spark.table(curated.view).columns) == VIEW_COLUMNS


def test_register_preserves_existing_catalog_entry(spark, curated):
    curated.replace(make_df(spark, [event()]))
    curated.register()
    spark.sql(f"COMMENT ON TABLE {curated.table} IS 'set by an analyst'")
    curated.append(make_df(spark, [event(), event(day=1)]))
    curated.register()
    assert spark.catalog.getTable(curated.table).description == "set by an analyst"
    assert spark.table(curated.view).count() == 3


def test_register_changes_syncs_only_changed_partitions(spark, curated):
    def get_dates():
        return {row.event_date for row in spark.table(curated.view).collect()}

    first, second, third, untracked_date = (
        timestamp_at(day=day).date() for day in range(4)
    )
    curated.replace(make_df(spark, [event(day=0), event(day=1)]))
    curated.register_changes()
    untracked_df = make_df(spark, [event(day=3)]).drop("event_date")
    untracked_df.write.parquet(f"{curated.folder}/event_date={untracked_date}")

    for _ in range(2):
        curated.append(make_df(spark, [event(day=2), event(event_date=None)]))
        curated.register_changes()
        assert get_dates() == {first, second, third, None}
    assert spark.table(curated.view).count() == 6

    curated.register()
    assert get_dates() == {first, second, third, None, untracked_date}

    replacement_df = make_df(spark, [event(day=1)])
    curated.replace_dates(replacement_df, [first, second, None], replacement_df)
    curated.register_changes()
    assert get_dates() == {second, third, untracked_date}
    assert spark.sql(f"SHOW PARTITIONS {curated.table}").count() == 3


def test_register_does_not_replace_managed_table(spark, curated):
    spark.range(3).write.saveAsTable(curated.table)
    with pytest.raises(ValueError, match="not an external table"):
        curated.register()
    assert spark.table(curated.table).count() == 3


def test_merge_is_idempotent_and_preserves_unaffected_partitions(spark, curated):
    existing = [
        event("twice"),
        event("twice"),
        event(None, None, day=1),
        event(event_date=None),
    ]
    new = [event("new"), event("new"), event("undated", event_date=None)]
    curated.replace(make_df(spark, existing))
    files_before = read_data_files(curated.folder)

    result = merge_arrivals(curated, make_df(spark, existing + new))
    files_after = read_data_files(curated.folder)
    assert collect_by_key(result.inserted, "user_pseudo_id").keys() == {
        "new",
        "undated",
    }
    assert files_before.items() <= files_after.items()
    assert not any(
        "2025-01-07" in name for name in files_after.keys() - files_before.keys()
    )

    assert merge_arrivals(curated, make_df(spark, existing + new)).inserted.isEmpty()
    assert read_data_files(curated.folder) == files_after


def test_field_catalog_covers_all_schema_versions(spark, tmp_path):
    write_parquet_file(
        tmp_path / "old/a.parquet", [raw_event(event_params=[param("a", ""), None]), {}]
    )
    numeric_params = [
        {"key": "value", "value": {"double_value": 1.5}},
        param("b", number=2),
    ]
    consent = {"analytics_storage": "Yes"}
    evolved_events = [raw_event(event_params=numeric_params, privacy_info=consent)] * 2
    write_parquet_file(
        tmp_path / "deep/er/b.parquet", evolved_events, EVOLVED_RAW_SCHEMA
    )
    table = f"{scratch.create_scratch_namespace(spark)}.exports"
    dirs_by_schema = {"old": str(tmp_path / "old"), "new": str(tmp_path / "deep")}

    fields = catalog_raw_exports(spark, str(tmp_path), table, dirs_by_schema).collect()

    assert spark.table(table).where("privacy_info IS NULL").count() == 2
    assert len(fields) == 32
    assert set(fields) >= {
        ("event_name", "string", True, True, 3),
        ("event_params.key", "string", True, True, 5),
        ("event_params.value.string_value", "string", True, True, 1),
        ("event_params.value.int_value", "bigint", True, True, 2),
        ("event_params.value.double_value", "double", False, True, 2),
        ("privacy_info.analytics_storage", "string", False, True, 2),
        ("device.web_info.hostname", "string", True, True, 0),
    }


def count_populated_leaf_fields(values: pa.ChunkedArray, path: str) -> dict[str, int]:
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if pa.types.is_list(values.type):
        return count_populated_leaf_fields(values.flatten(), path)
    if not pa.types.is_struct(values.type):
        return {path: len(values) - values.null_count}
    children = zip(values.type, values.flatten())
    child_counts = [
        count_populated_leaf_fields(child, f"{path}.{field.name}")
        for field, child in children
    ]
    return {
        leaf: count
        for leaf_counts in child_counts
        for leaf, count in leaf_counts.items()
    }


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir", "empty_dir"])
def test_field_catalog_matches_pyarrow_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    old, new = {}, {}
    for leaf_counts, name in ((old, "raw_events"), (new, "raw_arrivals")):
        table = pq.read_table(dataset.path(data_dir, name))
        for column in set(table.column_names) - {"file_path", "arrived_at"}:
            leaf_counts.update(count_populated_leaf_fields(table[column], column))

    actual = query_catalog_raw_exports(spark, data_dir).drop("data_type").collect()

    assert sorted(actual) == sorted(
        (path, path in old, path in new, old.get(path, 0) + new.get(path, 0))
        for path in old.keys() | new.keys()
    )


def test_drops_only_exact_duplicates(spark, tmp_path):
    a, b = param("a"), param("b")
    unique_rows = [
        raw_event(event_params=params, usd=2.5) for params in (None, [], [a, b], [b, a])
    ]
    unique_rows += [raw_event(geo=None), raw_event(geo={}), raw_event(second=0.000001)]
    write_parquet_file(tmp_path / "raw/a.parquet", unique_rows + unique_rows[:2])
    raw_dir, first_dir, second_dir = (
        str(tmp_path / name) for name in ("raw", "once", "twice")
    )

    (first,) = drop_repeated_events(spark, raw_dir, first_dir).collect()
    (second,) = drop_repeated_events(spark, first_dir, second_dir).collect()

    assert (first.events, first.kept, first.dropped, first.dropped_revenue_usd) == (
        9,
        7,
        2,
        5.0,
    )
    assert (second.kept, second.dropped) == (7, 0)
    assert spark.read.parquet(first_dir).schema == StructType.fromDDL(RAW_SCHEMA)


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_iteration_retains_only_latest_checkpoint(spark):
    checkpoints = scratch.IterationCheckpoints()
    first_df, _ = checkpoints.save(spark.range(2), size=F.count("*"))
    second_df, (row_count,) = checkpoints.save(
        first_df.union(first_df), size=F.count("*")
    )
    assert row_count == second_df.count() == 4
    assert not any(Location(spark, file).exists() for file in first_df.inputFiles())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_removes_only_tables_written_in_scope(spark):
    outer_df = scratch.materialize(spark.range(1))
    with pytest.raises(KeyError), scratch.cleaned_up():
        (inner_df,) = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(1))]
        )
        raise KeyError
    assert outer_df.count() == 1
    assert not any(Location(spark, file).exists() for file in inner_df.inputFiles())
