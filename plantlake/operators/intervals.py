"""Interval overlap joins and greedy one-to-one matching between two DataFrames.

A row's interval is its ``span`` column: a struct of the join ``key`` and a non-negative integer ``start`` and ``end``.
Intervals are half-open, so ``end`` is exclusive.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    arrays_overlap,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    struct,
    when,
)

from plantlake.operators.joins import Lookup, salted_join
from plantlake.operators.ordered import Ordering, apply_ordered
from plantlake.operators.ranking import top_per_group
from plantlake.sources.checkpoints import materialize

_SIDES = ("left", "right")
# Number of top-ranked pairs scanned per key in one pass; the rest are deferred to the next. Up to this limit, Spark
# applies the top-k filter before the shuffle.
_PAIRS_PER_PASS = 1000


def span(key: Column, start: Column, end: Column) -> Column:
    """Build the ``span`` struct column that defines a row's interval."""
    return struct(key.alias("key"), start.alias("start"), end.alias("end")).alias(
        "span"
    )


def join_overlapping_spans(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_span``, ``right_span`` and ``overlap`` for row pairs with the same key and a positive overlap.

    If two intervals overlap, one starts inside the other. Each interval is binned on a grid whose cell size is between
    one and two times its length, and each start point probes its cell on every grid in use. Intervals are therefore
    compared only if they are close relative to their length, regardless of how many share a key or how their lengths
    vary. Skewed cells are salted across several tasks. Both inputs are read repeatedly, so pass materialized DataFrames.
    """
    combined_df = left.selectExpr("span", "true AS is_left").union(
        right.selectExpr("span", "false")
    )
    spans_df = combined_df.filter("span.end > span.start").selectExpr(
        "*", "length(bin(span.end - span.start)) AS grid"
    )
    cells_expr = "explode(sequence(span.start >> grid, (span.end - 1) >> grid)) AS cell"
    binned_df = spans_df.selectExpr(
        "span.key", "grid", cells_expr, "is_left", "span AS host"
    )
    replicated_df = spans_df.withColumn(
        "grids", spans_df.agg(collect_set("grid")).scalar()
    ).withColumn("grid", explode("grids"))
    probes_df = replicated_df.selectExpr(
        "span.key",
        "grid",
        "span.start >> grid AS cell",
        "NOT is_left AS is_left",
        "span",
    )
    return (
        salted_join(probes_df, binned_df, ["key", "grid", "cell", "is_left"], "inner")
        .filter(
            "span.start < host.end AND (span.start > host.start OR span.start = host.start AND is_left)"
        )
        .selectExpr(
            "if(is_left, host, span) AS left_span",
            "if(is_left, span, host) AS right_span",
            "least(span.end, host.end) - span.start AS overlap",
        )
    )


def _build_span_queues(left: DataFrame, right: DataFrame) -> DataFrame:
    """Group rows with the same side and span into a ``queue``, with ``turn`` as the zero-based position by id."""

    def with_queue_key(side: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(f"struct('{side}' AS side, span) AS queue", "id")

    def with_queue_position(df: DataFrame, ordering: Ordering) -> DataFrame:
        return ordering.with_prior(df, turn=(F.sum, lit(1))).fillna({"turn": 0})

    return apply_ordered(
        with_queue_key("left", left).union(with_queue_key("right", right)),
        ["queue"],
        ["id"],
        with_queue_position,
    )


def _with_queue_heads(pairs: DataFrame, waiting: DataFrame) -> DataFrame:
    """Keep pairs whose queues are both non-empty, adding each queue's ``_size`` and first row (``_head``, ``_turn``)."""
    aggs = {"head": F.min("id"), "turn": F.min("turn"), "size": count("*")}
    head_lookup = Lookup(
        waiting.groupBy("queue").agg(*(agg.alias(name) for name, agg in aggs.items())),
        "queue",
    )
    pairs = pairs.select("left_queue", "right_queue", "overlap")
    for side in _SIDES:
        joined_df = head_lookup.join(
            pairs.withColumnRenamed(f"{side}_queue", "queue"), "inner"
        )
        pairs = joined_df.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("queue", *aggs)}
        )
    return pairs


def _select_best_pairs(pairs: DataFrame, side: str, other_side: str) -> DataFrame:
    """Select each queue's best ``pair``. ``rival`` is the head of the second-best partner queue if it ties on overlap."""
    order_by = [desc("overlap"), col(f"{other_side}_head")]
    top_two_df = top_per_group(pairs, [f"{side}_queue"], order_by, 2, "choice")
    window = Window.partitionBy(f"{side}_queue").orderBy(*order_by)
    tied_head = when(
        lead("overlap").over(window) == col("overlap"),
        lead(f"{other_side}_head").over(window),
    )
    best_df = top_two_df.withColumn("rival", tied_head).filter("choice = 1")
    pair_expr = "struct(left_queue, right_queue) AS pair"
    return best_df.selectExpr(
        f"{side}_queue AS queue", pair_expr, f"{side}_turn AS first_turn", "rival"
    )


def _safe_matches(pairs: DataFrame, waiting: DataFrame) -> DataFrame:
    """Match rows of mutually best queues by position, until the head of a tied queue would take precedence."""
    best_pairs_df = _select_best_pairs(pairs, "left", "right").union(
        _select_best_pairs(pairs, "right", "left")
    )
    proposals_df = Lookup(best_pairs_df, "queue").join(waiting, "inner")
    side_aggs = [
        F.max(when(col("queue.side") == side, struct("id", "rival"))).alias(side)
        for side in _SIDES
    ]
    return (
        proposals_df.groupBy("pair", col("turn") - col("first_turn"))
        .agg(*side_aggs, count("*").alias("offers"))
        .filter(
            "offers = 2 AND nvl(left.id < right.rival, true) AND nvl(right.id < left.rival, true)"
        )
        .selectExpr("left.id AS left_id", "right.id AS right_id")
    )


def _advance_match_state(state: Column, ends: Column) -> Column:
    """Fold the next ranked pair into the state. ``met`` holds queues that may have matched, ``spent`` exhausted ones.

    A queue in ``met`` but not in ``spent`` may or may not match a later partner, so that partner is also left undecided.
    """
    undecided_state = state.withField("met", array_union(state["met"], ends))
    exhausted_queues = F.filter(ends, lambda end: end["size"] == 1)
    matched_state = undecided_state.withField(
        "spent", concat(state["spent"], exhausted_queues)
    )
    return (
        when(arrays_overlap(state["spent"], ends), state)
        .when(arrays_overlap(state["met"], ends), undecided_state)
        .otherwise(
            matched_state.withField("matches", array_append(state["matches"], ends))
        )
    )


def _match_top_pairs(pairs: DataFrame) -> DataFrame:
    """Greedily match each key's top pairs in rank order, including pairs that depend on earlier matches."""
    keyed_df = pairs.withColumn("key", col("left_queue.span.key"))
    top_pairs_df = top_per_group(
        keyed_df,
        ["key"],
        [desc("overlap"), "left_head", "right_head"],
        _PAIRS_PER_PASS,
        "place",
    )
    ends_sql = ", ".join(
        f"struct({side}_head AS id, '{side}' AS side, {side}_size AS size)"
        for side in _SIDES
    )
    collected_df = top_pairs_df.groupBy("key").agg(
        expr(
            f"sort_array(collect_list((place, array({ends_sql}) AS ends))).ends AS pairs"
        )
    )
    empty_array_sql = "slice(pairs[0], 1, 0)"
    initial_state = expr(
        f"struct({empty_array_sql} AS met, {empty_array_sql} AS spent, slice(pairs, 1, 0) AS matches)"
    )
    matches_df = collected_df.select(
        explode(
            aggregate("pairs", initial_state, _advance_match_state)["matches"]
        ).alias("ends")
    )
    return matches_df.selectExpr("ends[0].id AS left_id", "ends[1].id AS right_id")


def _get_remaining_candidates(
    waiting: DataFrame, pairs: DataFrame, matches_df: DataFrame
) -> DataFrame:
    """Return the unmatched rows that had a candidate partner, so that later passes skip all other rows."""
    queues_df = pairs.selectExpr(
        "stack(2, left_queue, right_queue) AS queue"
    ).distinct()
    candidates_df = Lookup(queues_df, "queue").join(waiting, "inner")
    matched_ids_df = matches_df.selectExpr(
        "stack(2, 'left', left_id, 'right', right_id) AS (side, id)"
    )
    return (
        candidates_df.select("*", "queue.side")
        .join(matched_ids_df, ["side", "id"], "left_anti")
        .drop("side")
    )


def match_by_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_id`` and ``right_id`` of the one-to-one matches between rows with a ``span`` and a unique ``id``.

    Equivalent to greedy matching: sort overlapping pairs by longest overlap, then smallest left and right id, and accept
    each pair unless either row is already matched. Each pass accepts all mutually best pairs at once, since they sort
    ahead of any competing pair. Rows with the same span are grouped, so duplicates never cause join fan-out.
    Each pass also scans every key's top 1,000 pairs in that order, so a chain of successively better pairs takes
    one pass per 1,000 links, and most inputs need only a single pass.
    """
    waiting = materialize(_build_span_queues(left, right))
    span_dfs = [
        waiting.filter(f"turn = 0 AND queue.side = '{side}'").select("queue.span")
        for side in _SIDES
    ]
    queue_exprs = [
        f"struct('{side}' AS side, {side}_span AS span) AS {side}_queue"
        for side in _SIDES
    ]
    pairs = join_overlapping_spans(*span_dfs).selectExpr(*queue_exprs, "overlap")
    match_dfs = [waiting.selectExpr("id AS left_id", "id AS right_id").limit(0)]
    while not (pairs := materialize(_with_queue_heads(pairs, waiting))).isEmpty():
        match_dfs.append(
            materialize(
                _safe_matches(pairs, waiting).union(_match_top_pairs(pairs)).distinct()
            )
        )
        waiting = materialize(_get_remaining_candidates(waiting, pairs, match_dfs[-1]))
    return reduce(DataFrame.union, match_dfs)
