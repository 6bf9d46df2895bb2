"""Partition pruning for logs partitioned by event date, such as ``event_date=2026-03-01``."""

from datetime import date, datetime, time, timedelta

from plantlake.sources.files import HadoopFileSystem

EVENT_DATE = "event_date"


def list_date_partitions(
    fs: HadoopFileSystem, path: str, start: date | datetime, end: date | datetime
) -> list[str] | None:
    """Return the partition paths that overlap ``[start, end)``, or None if ``path`` has no date partitions."""
    partitions = fs.names_in(path, f"{EVENT_DATE}=*")
    start, end = (
        bound if isinstance(bound, datetime) else datetime.combine(bound, time())
        for bound in (start, end)
    )
    days = range(start.toordinal(), (end - timedelta.resolution).toordinal() + 1)
    partitions_in_range = {f"{EVENT_DATE}={date.fromordinal(day)}" for day in days}
    return (
        [f"{path}/{name}" for name in partitions if name in partitions_in_range]
        if partitions
        else None
    )
