"""Time parsing: epoch seconds, zoned local text and the two log formats, all to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PACIFIC = "America/Los_Angeles"
CENTRAL = "America/Chicago"

# The two layouts the ingest log has been written in.
LOG_TIME_FORMATS = ("yyyy-MM-dd HH-mm-ss", "yyyy-MM-dd HH:mm:ss")


def parse_log_time(col: Column) -> Column:
    """UTC timestamp from either written log layout; NULL when neither parses."""
    text = F.trim(col)
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in LOG_TIME_FORMATS])


def local_text_to_utc(col: Column, zone: str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """UTC instant of local wall-clock text in ``zone``.

    An ambiguous wall time (the repeated hour when clocks go back) takes the
    later instant; a wall time inside the spring gap moves forward by the gap.
    """
    local = F.try_to_timestamp(F.trim(col), F.lit(fmt))
    earlier = F.to_utc_timestamp(local, zone)
    later = earlier + F.expr("INTERVAL 1 HOUR")
    return F.when(F.from_utc_timestamp(later, zone) == local, later).otherwise(earlier)


def epoch_seconds(col: Column) -> Column:
    """Timestamp from epoch seconds given as text or number."""
    return F.timestamp_seconds(col.try_cast("bigint"))


def format_utc(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a UTC timestamp (session zone is UTC)."""
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")


def run_id_of(run_ts: str) -> str:
    """'rYYYYMMDD' partition name of a run time such as '2017-12-15 06:00:00'."""
    return "r" + run_ts[:10].replace("-", "")


def run_unit(run_ts: str) -> str:
    """'rYYYYMMDDTHHMMSS', which tells two runs of one day apart and sorts by time."""
    clock = run_ts[10:].strip().replace(":", "").ljust(6, "0")
    return f"{run_id_of(run_ts)}T{clock}"
