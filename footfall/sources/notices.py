"""Object store event notifications for new export files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.sources.raw import is_export

SENDER = "object.store"
RAW_BUCKET = "raw-exports"


def filter_export_notices(
    notices: DataFrame, sender: str = SENDER, bucket: str = RAW_BUCKET
) -> DataFrame:
    """Return notifications from ``sender`` for new exports in ``bucket``, including duplicates."""
    return notices.where(
        (col("notice_source") == sender)
        & (col("detail_type") == "Object Created")
        & (col("detail.bucket.name") == bucket)
        & is_export("detail.object.key")
    ).select(
        "notice_id",
        "notice_time",
        col("detail.object.key").alias("file_path"),
        col("detail.object.size").alias("size_bytes"),
    )
