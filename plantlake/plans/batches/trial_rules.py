"""Learn milestone rules for a trial recipe by aligning its events with the live recipe's milestones.

A *case* is a live milestone of a batch that also appears in the trial log. A proposal selects the batch's first or last
trial event that matches any of its alternatives, each an (event code, phase) pair. It *hits* the case if that event is
within tolerance of the live time. Alternatives are selected greedily, by the number of training hits they add.

The (case, alternative) pairs far outnumber the events, so they are recomputed and aggregated per batch on demand,
and never materialized or shuffled.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from plantlake.functions.clock import (
    MINUTE,
    interval,
    timestamp_literal,
    interval_since_origin,
)
from plantlake.functions.logic import flag
from plantlake.operators.joins import Lookup, join_lookup
from plantlake.operators.ranking import top_per_group
from plantlake.plans.batches.audit import trace_milestones
from plantlake.plans.batches.events import (
    normalize_events,
    filter_events_with_batch_id,
    read_events,
    with_event_pattern,
)
from plantlake.sources.checkpoints import checkpoint_partitioned_by, materialize
from plantlake.sources.tables import TRIAL_LOG
from plantlake.sources.warehouse import Warehouse

PROPOSAL_TABLE = "milestone_rule_proposal"
TRAINING_END = datetime(2026, 3, 15)
MAX_ALTERNATIVES = 5
TOLERANCE_SECONDS = MINUTE

_PROPOSAL_KEY = ("milestone", "pick")
_CASE_KEY = ("batch_id", *_PROPOSAL_KEY)
_ALTERNATIVE_KEY = (*_PROPOSAL_KEY, "event_code", "phase")


def _is_hit(offset: Column) -> Column:
    return F.abs(offset) <= interval(TOLERANCE_SECONDS)


def _signed_offset() -> Column:
    """Return an event's offset from the live milestone time, signed so that either pick selects the minimum."""
    return expr("if(pick = 'first', first - milestone_time, milestone_time - last)")


def _with_picked_offset(
    cases: DataFrame, occurrences: DataFrame, selected: DataFrame
) -> DataFrame:
    """Add ``picked``, the offset of the event that the selected alternatives pick for each case, or null if none."""
    matched = join_lookup(
        occurrences,
        selected.select(*_ALTERNATIVE_KEY),
        ["event_code", "phase"],
        "inner",
    )
    time_bounds = matched.groupBy(*_CASE_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return cases.join(time_bounds, list(_CASE_KEY), "left").select(
        *cases.columns, _signed_offset().alias("picked")
    )


def _offsets(cases: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Join each case to every alternative that occurs in its batch, and add the event's ``offset``."""
    return occurrences.join(cases.hint("merge"), "batch_id").withColumn(
        "offset", _signed_offset()
    )


def _select_alternatives(
    train_cases: DataFrame, occurrences: DataFrame, max_alternatives: int
) -> DataFrame:
    """Greedily select alternatives per milestone and pick, with each one's ``position`` and ``gain`` in hits.

    Alternatives that hit no training case on their own can't add a hit, so they are pruned. A proposal with no
    gain in one iteration can't gain in the next, so it is not extended further.
    """
    hits = _offsets(train_cases, occurrences).filter(_is_hit(col("offset")))
    candidates = Lookup(
        hits.groupBy(*_ALTERNATIVE_KEY).agg(avg(F.abs("offset")).alias("distance")),
        _ALTERNATIVE_KEY,
    )
    zero_gain = lit(0).cast("long").alias("gain")
    selected = candidates.rows.select(
        *_ALTERNATIVE_KEY, zero_gain, lit(0).alias("position")
    ).limit(0)
    gain = flag(_is_hit(least("offset", "picked"))) - flag(_is_hit(col("picked")))
    active_cases = train_cases
    for position in range(max_alternatives):
        changed_cases = _offsets(
            _with_picked_offset(active_cases, occurrences, selected), occurrences
        ).filter(gain != 0)
        by_candidate = candidates.join(changed_cases, "inner").groupBy(
            *_ALTERNATIVE_KEY, "distance"
        )
        gains = by_candidate.agg(F.sum(gain).alias("gain")).filter("gain > 0")
        best = top_per_group(
            gains,
            _PROPOSAL_KEY,
            [desc("gain"), "distance", "event_code", "phase"],
            1,
            "rank",
        )
        if (
            added := materialize(best.select(*_ALTERNATIVE_KEY, "gain", lit(position)))
        ).isEmpty():
            break
        selected = selected.union(added)
        # Safe to broadcast: at most one row per milestone and pick.
        active_cases = train_cases.join(
            broadcast(added.select(*_PROPOSAL_KEY)), list(_PROPOSAL_KEY), "left_semi"
        )
    return selected


def learn_trial_rules(
    events: DataFrame,
    trial_events: DataFrame,
    training_end: datetime = TRAINING_END,
    max_alternatives: int = MAX_ALTERNATIVES,
) -> DataFrame:
    """Return one row per milestone with cases: its proposal, and its case and hit counts for the train and test sets.

    Batches with no trial events before ``training_end`` are held out and don't affect training. A proposal must hit over
    half its training cases; otherwise ``pick`` is null and the arrays are empty. Duplicate events have no effect.
    """
    by_event_type = with_event_pattern(
        filter_events_with_batch_id(trial_events)
    ).groupBy("batch_id", "event_code", "phase")
    # Represent times as intervals since the origin, which are much cheaper to subtract than timestamps.
    first_time, last_time = (
        interval_since_origin(agg_fn("event_time")) for agg_fn in (F.min, F.max)
    )
    live_time = interval_since_origin("milestone_time").alias("milestone_time")
    is_held_out = (
        F.min("first") >= interval_since_origin(timestamp_literal(training_end))
    ).alias("held_out")

    def count_by_split(suffix: str) -> list[Column]:
        return [
            count_if(~col("held_out")).alias(f"train_{suffix}"),
            count_if("held_out").alias(f"test_{suffix}"),
        ]

    with checkpoint_partitioned_by(
        by_event_type.agg(first_time.alias("first"), last_time.alias("last")),
        "batch_id",
    ) as occurrences:
        live_milestones = trace_milestones(events).select(
            "batch_id", "milestone", live_time
        )
        cases = materialize(
            live_milestones.join(
                occurrences.groupBy("batch_id").agg(is_held_out), "batch_id"
            )
        )
        cases_with_pick = cases.withColumn("pick", explode(lit(["first", "last"])))
        selected = _select_alternatives(
            cases_with_pick.filter("NOT held_out"), occurrences, max_alternatives
        )
        hit_cases = _with_picked_offset(cases_with_pick, occurrences, selected).filter(
            _is_hit(col("picked"))
        )
        hit_counts = materialize(
            hit_cases.groupBy(*_PROPOSAL_KEY).agg(*count_by_split("hits"))
        )

    alternatives = sort_array(
        collect_list(struct("position", "event_code", "phase"))
    ).alias("alternatives")
    proposals = (
        selected.groupBy(*_PROPOSAL_KEY)
        .agg(alternatives)
        .join(hit_counts, list(_PROPOSAL_KEY))
    )
    best_proposals = top_per_group(
        proposals,
        ["milestone"],
        [desc("train_hits"), size("alternatives"), "pick"],
        1,
        "rank",
    )
    is_accepted = expr("milestone = proposed AND 2 * train_hits > train_cases")
    case_counts = cases.groupBy("milestone").agg(*count_by_split("cases"))
    return case_counts.join(
        best_proposals.withColumnRenamed("milestone", "proposed"), is_accepted, "left"
    ).selectExpr(
        *_PROPOSAL_KEY,
        "nvl(alternatives.event_code, array()) AS event_codes",
        "nvl(alternatives.phase, array()) AS phases",
        "train_cases",
        "nvl(train_hits, 0) AS train_hits",
        "test_cases",
        "nvl(test_hits, 0) AS test_hits",
    )


def milestone_rule_discovery(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Learn milestone rules for the trial recipe, evaluate them on later batches, and publish the proposals."""
    trial_events = normalize_events(TRIAL_LOG.read_if_present(spark, input_dir))
    proposals = learn_trial_rules(
        read_events(spark, input_dir), trial_events, training_end
    )
    return Warehouse(spark, output_dir).publish(PROPOSAL_TABLE, proposals)
