"""Full rebuild of the curated table and all five marts from the complete raw history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from footfall.functions import measures
from footfall.marts.store import MartStore
from footfall.plans.curate import flatten_exports
from footfall.plans.refresh import (
    table_control_totals,
    control_totals,
    refresh_from_curated,
)
from footfall.plans.stages import Reporter, log_report, stage
from footfall.sources.curated import CuratedTable
from footfall.sources.raw import require_disjoint_paths


def rebuild_all(
    raw_root: str | Sequence[str],
    curated: CuratedTable,
    store: MartStore,
    strict: bool = False,
    session_param: str = "session_id",
    report: Reporter = log_report,
) -> DataFrame:
    """Rebuild all six stored tables from the exports and return their control totals.

    The job stops at the first failed stage. Each stage fully overwrites its output, so rerunning
    after an interruption at any point produces the same tables as an uninterrupted run.
    """
    spark = curated.spark
    require_disjoint_paths(spark, raw_root, store.location)
    with stage("flatten exports", report):
        events = flatten_exports(spark, raw_root, curated.folder, session_param)
    with stage("register curated table", report):
        curated.register()
    refresh_from_curated(curated, store, strict, report)
    curated_totals = table_control_totals(
        events, "curated", count("*"), measures.revenue()
    )
    return curated_totals.unionByName(control_totals(store))
