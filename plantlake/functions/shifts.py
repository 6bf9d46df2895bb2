"""Shift windows, and schedules whose shifts cover every hour of the week exactly once."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, greatest, least, lit, pmod, when

from plantlake.functions import ColumnOrName, as_column
from plantlake.functions.clock import DAY, HOUR, WEEK

MON, TUE, WED, THU, FRI, SAT, SUN = EVERY_DAY = tuple(range(7))
WEEKDAYS = (MON, TUE, WED, THU, FRI)


@dataclass(frozen=True)
class Shift:
    """A time window that starts at ``start_hour`` on the given weekdays and ends at the next ``end_hour``."""

    name: str
    start_hour: int
    end_hour: int
    days: tuple[int, ...] = EVERY_DAY

    @property
    def hours(self) -> int:
        """Shift duration in hours."""
        return (self.end_hour - self.start_hour) % 24 or 24

    def overlap(self, weekday: Column, start: Column, end: Column) -> Column:
        """Return the overlap in seconds between an interval and this shift on the interval's start day.

        ``start`` and ``end`` are seconds since that day's midnight. An overnight shift intersects the day
        twice, ending in the morning and starting in the evening; the larger overlap is returned.
        """
        overlaps = []
        for day_offset in (0, -1) if self.start_hour + self.hours > 24 else (0,):
            shift_start = day_offset * DAY + self.start_hour * HOUR
            duration = least(end, lit(shift_start + self.hours * HOUR)) - greatest(
                start, lit(shift_start)
            )
            active_days = {(day - day_offset) % 7 for day in self.days}
            overlaps.append(
                duration
                if len(active_days) == 7
                else when(weekday.isin(active_days), duration)
            )
        return greatest(lit(0), *overlaps)


@dataclass(frozen=True)
class ShiftSchedule:
    """A set of shifts that covers the week without gaps or overlaps.

    Shift occurrences are numbered sequentially, so the shifts that overlap an interval form a contiguous
    range and no calendar table join is needed. Times are in seconds since ``clock.ORIGIN``.
    """

    shifts: tuple[Shift, ...]

    def __post_init__(self) -> None:
        covered_hours = sorted(
            (start + hour) % 168
            for start, shift in self._week
            for hour in range(shift.hours)
        )
        if covered_hours != list(range(168)):
            raise ValueError(
                "the shifts of a roster must cover every hour of the week exactly once"
            )

    @cached_property
    def _week(self) -> list[tuple[int, Shift]]:
        """The week's ``(start hour of the week, shift)`` pairs in chronological order."""
        starts = [
            (day * 24 + shift.start_hour, shift)
            for shift in self.shifts
            for day in shift.days
        ]
        return sorted(starts, key=lambda entry: entry[0])

    def _of_shift(self, number: ColumnOrName, values: list) -> Column:
        return get(lit(values), pmod(number, lit(len(self._week))).cast("int"))

    def number_at(self, seconds: ColumnOrName) -> Column:
        """Return the sequence number of the shift that contains the given time."""
        seconds = as_column(seconds)
        position_by_hour = [
            sum(start <= hour for start, _ in self._week) - 1 for hour in range(168)
        ]
        position = get(lit(position_by_hour), floor(seconds % WEEK / HOUR).cast("int"))
        return floor(seconds / WEEK) * len(self._week) + position

    def start_of(self, number: ColumnOrName) -> Column:
        """Return the start time of shift ``number``, which is also the end time of the previous shift."""
        week = floor(as_column(number) / len(self._week))
        return week * WEEK + self._of_shift(
            number, [start * HOUR for start, _ in self._week]
        )

    def name_of(self, number: ColumnOrName) -> Column:
        """Return the name of shift ``number``."""
        return self._of_shift(number, [shift.name for _, shift in self._week])


# Shift schedule used for production delay and equipment utilization reports.
PLANT_SCHEDULE = ShiftSchedule(
    (
        Shift("Day", 6, 14, WEEKDAYS),
        Shift("Swing", 14, 22, WEEKDAYS),
        Shift("Night", 22, 6, (SUN, MON, TUE, WED, THU)),
        Shift("Weekend Swing", 10, 22, (SAT, SUN)),
        Shift("Weekend Night", 22, 10, (FRI, SAT)),
    )
)
