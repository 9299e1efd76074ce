"""Tests for the per-file overhead of jobs that process many export files."""

from hashlib import sha256

from pyspark.sql.functions import col, floor, spark_partition_id

from footfall.operators.flatten import flatten
from footfall.plans.loads import reload_dates
from footfall.schemas import NOTICE_SCHEMA
from footfall.sources import partitions
from footfall.sources.files import Location, format_file_paths, get_file_versions
from footfall.sources.raw import list_exports, read_exports, stream_files
from footfall.streaming.ingest import ingest_new_files, load_on_notice
from tests.builders import (
    timestamp_at,
    collect_multiset,
    event,
    make_df,
    raw_event,
    write_parquet_file,
)
from tests.costs import jvm_calls


def write_exports(directory, count):
    file_names = [f"export-{i}.parquet" for i in range(count)]
    for file_name in file_names:
        write_parquet_file(directory / file_name, [raw_event(file_name)])
    return file_names


def test_list_exports_jvm_calls_do_not_grow_with_file_count(spark, inbox):
    call_counts = []
    for num_files in (2, 60):
        write_exports(inbox / "day", num_files)
        with jvm_calls() as calls:
            exports = list_exports(spark, str(inbox))
        call_counts.append(len(calls))
        assert len(exports) == num_files and exports == get_file_versions(
            spark, exports
        )
    assert call_counts[1] <= call_counts[0]


def test_batch_path_formatting_matches_per_file_formatting(spark, inbox):
    prefixes = [
        "",
        "/",
        "file:/",
        "file:///",
        "near/",
        f"{inbox}/",
        f"file://{inbox}/50% é//",
    ]
    paths = [
        prefix + name
        for prefix in prefixes
        for name in ("a.parquet", "_b=1", ".c", "d %20#")
    ]
    for formatter in (Location.uri, Location.url):
        assert format_file_paths(spark, paths, formatter) == [
            formatter(Location(spark, path)) for path in paths
        ]


def test_streaming_ingest_does_not_launch_one_task_per_file(spark, curated, inbox, run):
    def get_next_job_id():
        spark.range(1).collect()
        return max(tracker.getJobIdsForGroup()) + 1

    tracker = spark.sparkContext.statusTracker()
    file_names = write_exports(inbox, 40 + 4 * spark.sparkContext.defaultParallelism)
    first_job_id = get_next_job_id()
    assert ingest_new_files(str(inbox), curated, run).count() == len(file_names)

    jobs = filter(None, map(tracker.getJobInfo, range(first_job_id, get_next_job_id())))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(file_names) / 2


def test_load_on_notice_looks_up_each_file_once(
    spark, curated, store, inbox, run, tmp_path
):
    file_names = write_exports(inbox, 3)
    envelope = {"notice_source": "object.store", "detail_type": "Object Created"}
    details = [
        {"bucket": {"name": "raw-exports"}, "object": {"key": name}}
        for name in file_names
    ]
    notifications = [{**envelope, "detail": detail} for detail in details]
    write_parquet_file(tmp_path / "notices/a.parquet", notifications, NOTICE_SCHEMA)
    stream_df = stream_files(spark, str(tmp_path / "notices"), NOTICE_SCHEMA)
    with jvm_calls() as calls:
        load_on_notice(stream_df, str(inbox), curated, store, run)

    assert curated.read().count() == len(file_names)
    # The path is sent to the JVM twice: once for the lookup and once for the read.
    assert sum(f"/{file_names[0]}\n" in call for call in calls) == 2


def test_many_exports_per_date_do_not_trigger_repartition(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_FILE", 100)
    columns = {"day": floor(col("id") / 100), "export": col("id").cast("string")}
    df = spark.range(200, numPartitions=2).withColumns(columns)
    distribution = partitions.spread_of(df, "day", "export")
    assert distribution.by_origin == {str(i): [i // 100] for i in range(200)}
    assert not distribution.is_worth_gathering


def test_mixed_export_sizes_do_not_cause_task_skew(spark, curated, inbox):
    cores = spark.sparkContext.defaultParallelism
    write_exports(inbox, 8 * cores)
    user_ids = [sha256(str(i).encode()).hexdigest() for i in range(8000)]
    for name in "abcd":
        write_parquet_file(
            inbox / f"{name}.parquet",
            [raw_event("large", user_id=user_id) for user_id in user_ids],
        )

    events_df = flatten(read_exports(spark, list_exports(spark, str(inbox))))
    curated.replace(
        events_df.withColumn("stream_id", spark_partition_id().cast("string"))
    )
    rows_per_task = collect_multiset(
        curated.read().where("user_pseudo_id = 'large'").select("stream_id")
    )
    assert rows_per_task.total() == 4 * len(user_ids) and len(rows_per_task) >= min(
        cores // 2, 4
    )


def test_reload_does_not_reread_exports_after_staging(
    spark, curated, inbox, monkeypatch
):
    def corrupt_export_and_get_distribution(*args):
        # The export is deliberately corrupted once its rows are staged.
        (inbox / file_name).write_bytes(b"not Parquet")
        return original_spread_of(*args)

    (file_name,), original_spread_of = write_exports(inbox, 1), partitions.spread_of
    curated.replace(make_df(spark, [event("old")]))
    state_before = curated.journal.state()
    monkeypatch.setattr(partitions, "spread_of", corrupt_export_and_get_distribution)
    reload_dates(str(inbox), curated, [timestamp_at().date()])

    assert collect_multiset(curated.read().select("user_pseudo_id")) == {
        (file_name,): 1
    }
    changed_visitors_df = curated.journal.visitors(curated.journal.since(state_before))
    assert collect_multiset(changed_visitors_df) == {("old",): 1, (file_name,): 1}
