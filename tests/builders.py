"""Builders for synthetic test events, and helpers to convert them to DataFrames and files."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import CURATED_SCHEMA, RAW_SCHEMA

# A Monday.
START = datetime(2025, 1, 6, tzinfo=timezone.utc)


def timestamp_at(second: float = 0, day: int = 0) -> datetime:
    return START + timedelta(days=day, seconds=second)


def event(
    visitor: str | None = "v",
    session: int | None = 1,
    name: str | None = "page_view",
    *,
    day: int = 0,
    second: float = 0,
    usd: float | None = None,
    **columns: object,
) -> dict:
    """Build a curated event. Unspecified columns are null."""
    return {
        "event_date": timestamp_at(day=day).date(),
        "event_timestamp": timestamp_at(second, day),
        "event_name": name,
        "user_pseudo_id": visitor,
        "session_id": session,
        "purchase_revenue_usd": usd,
        **columns,
    }


def param(key: str | None, text: str | None = None, number: int | None = None) -> dict:
    return {"key": key, "value": {"string_value": text, "int_value": number}}


def raw_event(
    visitor: str | None = "v",
    session: int | None = 1,
    name: str | None = "page_view",
    *,
    day: int = 0,
    second: float = 0,
    usd: float | None = None,
    order: str | None = None,
    **columns: object,
) -> dict:
    """Build the raw, nested form of an :func:`event`."""
    return {
        "event_date": f"{timestamp_at(day=day):%Y%m%d}",
        "event_timestamp": round(timestamp_at(second, day).timestamp() * 1_000_000),
        "event_name": name,
        "user_pseudo_id": visitor,
        "event_params": [param("session_id", number=session)],
        "ecommerce": {"purchase_revenue_in_usd": usd, "transaction_id": order},
        **columns,
    }


def make_arrow_table(rows: Sequence[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, rows: Sequence[dict], schema: str = CURATED_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_parquet_file(
    path: Path, rows: Sequence[dict], schema: str = RAW_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict[object, dict]:
    """Collect rows into a dict indexed by the ``key`` column, which must be unique."""
    records = collect_records(df)
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records), f"{key} is not unique"
    return records_by_key


def collect_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(tuple(row.values()) for row in collect_records(df))


def read_data_files(folder: str | Path) -> dict[str, bytes]:
    """Read every non-hidden file under a local folder, keyed by relative path."""
    root = Path(str(folder).removeprefix("file:"))
    names = [path.relative_to(root) for path in root.rglob("*") if path.is_file()]
    data_files = [
        name for name in names if not any(part[0] in "._" for part in name.parts)
    ]
    return {str(name): (root / name).read_bytes() for name in data_files}
