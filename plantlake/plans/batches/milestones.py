"""Milestone rules and the aggregation that pivots a batch's events into a single row of milestones."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, lit, when
from pyspark.sql.types import StringType, StructType

from plantlake.functions.patterns import (
    starts_with_like,
    contains_like,
    common_literal_prefix,
    common_literal_words,
)


@dataclass(frozen=True)
class Signal:
    """Matches events whose description starts with one of ``codes`` and whose action path contains one of ``phases``.

    Both may contain wildcards. If ``phases`` is empty, any path matches.
    """

    codes: tuple[str, ...]
    phases: tuple[str, ...]


@dataclass(frozen=True)
class Milestone:
    """The minimum or maximum ``value`` over a batch's events that match any of the signals.

    ``value`` is an event column name or a function that returns a column expression. If ``signals`` is empty,
    every event matches.
    """

    name: str
    takes_greatest: bool
    signals: tuple[Signal, ...]
    value: str | Callable[[], Column] = "event_time"

    @property
    def is_event_time(self) -> bool:
        """Whether the milestone is an event timestamp rather than a parsed or derived value."""
        return self.value == "event_time"

    def reading(self) -> Column:
        """Return the column expression for the per-event value."""
        return col(self.value) if isinstance(self.value, str) else self.value()

    def choice(self, values: Column | None = None) -> Column:
        """Return the min or max aggregate of ``values``, which defaults to the milestone's own column."""
        return (F.max if self.takes_greatest else F.min)(
            self.name if values is None else values
        ).alias(self.name)


def on_event(codes: str | Sequence[str], *phases: str) -> Signal:
    """Create a signal that matches any of ``codes`` in any of ``phases``."""
    return Signal((codes,) if isinstance(codes, str) else tuple(codes), phases)


def first(
    name: str, *signals: Signal, value: str | Callable[[], Column] = "event_time"
) -> Milestone:
    """Create a milestone that takes the earliest matching event time, or the minimum ``value``."""
    return Milestone(name, takes_greatest=False, signals=signals, value=value)


def last(
    name: str, *signals: Signal, value: str | Callable[[], Column] = "event_time"
) -> Milestone:
    """Create a milestone that takes the latest matching event time, or the maximum ``value``."""
    return Milestone(name, takes_greatest=True, signals=signals, value=value)


def _derive_prefilter(signal: Signal) -> Signal:
    """Derive a looser, cheap signal that rejects most events, using the codes and the first word common to the phases."""
    return Signal(signal.codes, tuple(common_literal_words(signal.phases)[:1]))


def _matches_prefilter(prefilter: Signal) -> Column:
    has_code = starts_with_like("event_description", prefilter.codes)
    return (
        has_code & col("action_path").contains(*prefilter.phases)
        if prefilter.phases
        else has_code
    )


def _matches_phases(passes_prefilter: Column, phases: Sequence[str]) -> Column:
    return (
        passes_prefilter & contains_like("action_path", phases)
        if phases
        else passes_prefilter
    )


def _group_signals_by_prefilter(
    milestones: Sequence[Milestone],
) -> dict[Signal, list[Signal]]:
    grouped = defaultdict(list)
    for milestone in milestones:
        for signal in milestone.signals:
            grouped[_derive_prefilter(signal)].append(signal)
    return grouped


def _build_milestone_conditions(
    events: DataFrame, milestones: Sequence[Milestone]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the events with a boolean column per shared prefilter, and each milestone's match condition on them."""
    shared_prefilters = [
        prefilter
        for prefilter, signals in _group_signals_by_prefilter(milestones).items()
        if len(signals) > 1
    ]
    prefilter_cols = {
        prefilter: f"_gate_{index}" for index, prefilter in enumerate(shared_prefilters)
    }

    def matches_signal(signal: Signal) -> Column:
        prefilter = _derive_prefilter(signal)
        return _matches_phases(
            (
                col(prefilter_cols[prefilter])
                if prefilter in prefilter_cols
                else _matches_prefilter(prefilter)
            ),
            signal.phases,
        )

    conditions = {
        m.name: reduce(or_, map(matches_signal, m.signals)) if m.signals else lit(True)
        for m in milestones
    }
    return (
        events.withColumns(
            {
                name: _matches_prefilter(prefilter)
                for prefilter, name in prefilter_cols.items()
            }
        ),
        conditions,
    )


def matches_any_milestone(milestones: Sequence[Milestone]) -> Column:
    """Return whether an event matches a signal of any of the milestones."""
    condition = lit(False)
    for prefilter, signals in _group_signals_by_prefilter(milestones).items():
        phases = {phase for signal in signals for phase in signal.phases or [""]}
        condition |= _matches_phases(_matches_prefilter(prefilter), sorted(phases))
    return condition


def filter_candidate_events(
    events: DataFrame, milestones: Sequence[Milestone]
) -> DataFrame:
    """Drop events that a cheap prefilter rules out. Milestone values are unchanged, but event counts are lower."""
    prefilters = _group_signals_by_prefilter(milestones)
    if not all(milestone.signals for milestone in milestones) or not all(
        prefilter.phases for prefilter in prefilters
    ):
        return events
    code_prefixes = dict.fromkeys(
        common_literal_prefix(prefilter.codes) for prefilter in prefilters
    )
    phase_words = dict.fromkeys(
        word
        for prefilter in sorted(prefilters, key=lambda p: -len(prefilters[p]))
        for word in prefilter.phases
    )
    has_code = reduce(or_, map(col("event_description").startswith, code_prefixes))
    return events.filter(
        has_code & reduce(or_, map(col("action_path").contains, phase_words))
    )


def match_events_to_milestones(
    events: DataFrame, milestones: Sequence[Milestone]
) -> DataFrame:
    """Explode events into one row per matching rule, with the rule's name in the ``milestone`` column."""
    flagged_events, conditions = _build_milestone_conditions(
        filter_candidate_events(events, milestones), milestones
    )
    matched_names = array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    return flagged_events.select(
        *events.columns, explode(matched_names).alias("milestone")
    )


def combine_milestones(
    partial_rows: DataFrame, milestones: Sequence[Milestone], *extra_aggs: Column
) -> DataFrame:
    """Merge partial aggregates into one row per batch, appending ``extra_aggs`` as additional columns."""
    milestone_aggs = [milestone.choice() for milestone in milestones]
    return partial_rows.groupBy("batch_id").agg(
        *milestone_aggs, F.sum("raw_event_count").alias("raw_event_count"), *extra_aggs
    )


def extract_milestones(events: DataFrame, milestones: Sequence[Milestone]) -> DataFrame:
    """Aggregate events into one row per batch, with a column per milestone (null if unmatched) and ``raw_event_count``.

    A single string or struct aggregate would force a sort-based aggregation over all events. Those values are
    therefore grouping keys in the first aggregation, and are reduced in the second over the few remaining rows per batch.
    """
    flagged_events, conditions = _build_milestone_conditions(events, milestones)
    values = {m.name: when(conditions[m.name], m.reading()) for m in milestones}
    value_schema = events.select([m.reading().alias(m.name) for m in milestones]).schema
    grouping_cols = [
        field.name
        for field in value_schema
        if isinstance(field.dataType, StringType | StructType)
    ]
    partial_rows = flagged_events.groupBy(
        "batch_id", *(values[name].alias(name) for name in grouping_cols)
    ).agg(
        *(m.choice(values[m.name]) for m in milestones if m.name not in grouping_cols),
        count("*").alias("raw_event_count"),
    )
    return combine_milestones(partial_rows, milestones)
