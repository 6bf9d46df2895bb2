"""Attribution of sessions to shifts based on their overlap with each shift window."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, to_date, weekday, when

from plantlake.functions.clock import DAY, HOUR, MINUTE, rounded_hours, period_index
from plantlake.functions.logic import case_when
from plantlake.functions.shifts import FRI, SAT, SUN, WEEKDAYS, Shift


@dataclass(frozen=True)
class ShiftRules:
    """Configuration for attributing sessions to shifts.

    Attributes:
        shifts: Shift windows, in tie-break order.
        minor_candidates: Maps a primary shift to its candidate minor shifts, in tie-break order.
            Defaults to all other shifts for a primary shift that isn't listed.
        minor_hours: Minimum and maximum overlap, inclusive, for the best candidate to be reported.
        require_overlap: Whether a session that overlaps no shift gets a null shift instead of the first one.
    """

    shifts: tuple[Shift, ...]
    minor_candidates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    minor_hours: tuple[float, float] = (1, 4)
    require_overlap: bool = False

    @property
    def names(self) -> list[str]:
        """Shift names, in tie-break order."""
        return [shift.name for shift in self.shifts]

    @property
    def hours_columns(self) -> list[str]:
        """Names of the columns that hold each shift's overlap in hours."""
        return [f"hours_in_{_slugify(name)}" for name in self.names]

    def candidates_under(self, primary_shift: str) -> Sequence[str]:
        """Return the candidate minor shifts for a primary shift."""
        return self.minor_candidates.get(
            primary_shift, [name for name in self.names if name != primary_shift]
        )


# Shift windows and tie-break orders for the standard reports. Both night windows apply on every day of the week.
REPORTING_SHIFTS = ShiftRules(
    shifts=(
        Shift("Day", 6, 14, WEEKDAYS),
        Shift("Swing", 14, 22, WEEKDAYS),
        Shift("Night", 22, 6),
        Shift("Weekend Swing", 10, 22, (SAT, SUN)),
        Shift("Weekend Night", 22, 10),
    ),
    minor_candidates={
        "Night": ("Swing", "Day", "Weekend Swing", "Weekend Night"),
        "Weekend Swing": ("Weekend Night",),
        "Weekend Night": ("Weekend Swing",),
    },
)

# Shift windows as documented by the business: each night window applies only on specific days of the week.
DOCUMENTED_SHIFTS = ShiftRules(
    shifts=(
        Shift("Day", 6, 14, WEEKDAYS),
        Shift("Swing", 14, 22, WEEKDAYS),
        Shift("Night", 22, 6, WEEKDAYS),
        Shift("Weekend Swing", 10, 22, (SAT, SUN)),
        Shift("Weekend Night", 22, 10, (FRI, SAT)),
    ),
    require_overlap=True,
)


def _slugify(shift_name: str) -> str:
    return shift_name.lower().replace(" ", "_")


def _overlap_column_name(shift_name: str) -> str:
    return f"_seconds_in_{_slugify(shift_name)}"


def _largest_overlap(names: Sequence[str]) -> Column:
    return greatest(lit(0), *map(_overlap_column_name, names)) if names else lit(0)


def _first_shift_with_overlap(names: Sequence[str], overlap_col: str) -> Column:
    return case_when(
        (col(_overlap_column_name(name)) == col(overlap_col), name) for name in names
    )


def attribute_shifts(
    sessions: DataFrame, rules: ShiftRules = REPORTING_SHIFTS
) -> DataFrame:
    """Add per-shift overlap hours, the primary ``shift`` and the ``minor_shift`` to the output of ``flag_sessions``.

    Timestamps are truncated to minutes. A session with ``data_quality_flag`` set has zero overlap with every shift.
    """
    midnight = period_index("begin_session_time", DAY) * DAY
    begin_offset, end_offset = (
        period_index(time_col, MINUTE) * MINUTE - midnight
        for time_col in ("begin_session_time", "end_session_time")
    )
    interval_columns = {
        "_weekday": weekday(to_date("begin_session_time")),
        "_begin": begin_offset,
        "_end": when(col("data_quality_flag") == 0, end_offset).otherwise(begin_offset),
    }
    overlaps = {
        _overlap_column_name(shift.name): shift.overlap(*map(col, interval_columns))
        for shift in rules.shifts
    }

    def apply_to_minor_candidates(
        build_expr: Callable[[Sequence[str]], Column],
    ) -> Column:
        return case_when(
            (col("shift") == name, build_expr(rules.candidates_under(name)))
            for name in rules.names
        )

    primary_shift = _first_shift_with_overlap(rules.names, "_most")
    minor_shift = when(
        col("_next_most").between(*(hours * HOUR for hours in rules.minor_hours)),
        apply_to_minor_candidates(
            lambda names: _first_shift_with_overlap(names, "_next_most")
        ),
    )
    return (
        sessions.withColumns(interval_columns)
        .withColumns(overlaps)
        .withColumn("_most", _largest_overlap(rules.names))
        .withColumn(
            "shift",
            (
                when(col("_most") > 0, primary_shift)
                if rules.require_overlap
                else primary_shift
            ),
        )
        .withColumn("_next_most", apply_to_minor_candidates(_largest_overlap))
        .withColumns(
            {
                **dict(zip(rules.hours_columns, map(rounded_hours, overlaps))),
                "minor_shift": minor_shift,
            }
        )
        .drop(*interval_columns, *overlaps, "_most", "_next_most")
    )
