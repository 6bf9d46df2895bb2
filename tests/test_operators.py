"""Compare the operators with brute-force references on random rows with ties, duplicates, nulls and a skewed key."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lead, lit, spark_partition_id

from plantlake.config import BROADCAST_BYTES, HOT_GROUP_ROWS
from plantlake.operators.joins import (
    broadcast_if_small,
    semi_join_keys,
    join_catalog,
    anti_join_keys,
)
from plantlake.operators.ordered import DUPLICATE_COUNT_COLUMN, apply_ordered
from plantlake.operators.pattern_lookup import match_best_pattern
from plantlake.operators.percentiles import exact_percentiles
from plantlake.operators.ranking import greatest_per_key
from plantlake.operators.sessions import merge_spans, sessionize
from plantlake.operators.totals import with_group_totals
from plantlake.sources.tables import TRAINING_ITEMS
from tests.support import add_input_file, at, get_physical_plan, values

START = at("2026-03-07 20:00")
KEYS = ["hot"] * 12 + ["a", "b", None, None]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


@pytest.mark.parametrize("hot_rows", [1, 100, 10_000])
def test_window_results_are_independent_of_hot_key_threshold(
    frame, configure, hot_rows
):
    configure({HOT_GROUP_ROWS: hot_rows})
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), START + timedelta(minutes=int(rng.expovariate(1 / 90))), n)
        for n in range(500)
    ]

    def add_window_columns(df, ordering):
        def build_neighbour_columns(window):
            return {
                "next": lead("n").over(window),
                "recent": F.sum("n").over(window.rowsBetween(-3, 0)),
            }

        return ordering.with_prior(
            ordering.with_neighbours(df, build_neighbour_columns, reach=3),
            sum=(F.sum, "n"),
            max=(F.max, "n"),
        )

    expected = {}
    for group in group_by_key(rows).values():
        ns = [n for _, n in sorted(group)]
        for i, n in enumerate(ns):
            next_n = ns[i + 1] if i + 1 < len(ns) else None
            prior = (sum(ns[:i]), max(ns[:i])) if i else (None, None)
            expected[n] = (next_n, sum(ns[max(0, i - 3) : i + 1]), *prior)
    result = apply_ordered(
        frame("key string, time timestamp_ntz, n int", rows),
        ["key"],
        ["time", "n"],
        add_window_columns,
    )
    assert values(result, "n", "next", "recent", "sum", "max") == [
        (n, *expected[n]) for n in range(500)
    ]


def test_hot_key_burst_is_split_across_partitions_and_deduplicated(frame, configure):
    configure({HOT_GROUP_ROWS: 100})
    rows = [
        ("hot", START + timedelta(microseconds=offset)) for offset in range(4000)
    ] + [("hot", START)] * 5000

    def add_prior_count_and_partition_id(df, ordering):
        counted_df = ordering.with_prior(df, earlier=(F.sum, DUPLICATE_COUNT_COLUMN))
        return counted_df.withColumn("task", spark_partition_id())

    result = apply_ordered(
        frame("key string, time timestamp_ntz", rows),
        ["key"],
        ["time"],
        add_prior_count_and_partition_id,
    ).collect()
    assert len(result) == 4000 and max(row.earlier or 0 for row in result) == 8999
    assert max(Counter(row.task for row in result).values()) < 1200


def reference_sessions(rows, gap_minutes):
    sessions = []
    for key, events in group_by_key(rows).items():
        key_sessions = []
        for event in sorted(
            events, key=lambda event: (event[0], event[1] is not None, event[1])
        ):
            minute = event[0].replace(second=0, microsecond=0)
            if not key_sessions or minute - key_sessions[-1][-1][0].replace(
                second=0, microsecond=0
            ) >= timedelta(minutes=gap_minutes):
                key_sessions.append([])
            key_sessions[-1].append(event)
        sessions += [
            (key, number, *session[0], *session[-1], len(session))
            for number, session in enumerate(key_sessions, start=1)
        ]
    return Counter(sessions)


@pytest.mark.parametrize("gap", [1, 7])
def test_sessionize_and_merge_spans_match_reference(frame, gap):
    rng = random.Random(gap)
    times = [
        START + timedelta(milliseconds=rng.randrange(40_000_000)) for _ in range(300)
    ]
    rows = [
        (rng.choice(KEYS), rng.choice(times), rng.choice(["x", "y", None]))
        for _ in range(600)
    ]

    def build_sessions(event_rows):
        events_df = frame("key string, time timestamp_ntz, door string", event_rows)
        return sessionize(events_df, ["key"], "time", gap, label="door")

    assert Counter(values(build_sessions(rows))) == reference_sessions(rows, gap)
    merged_df = merge_spans(
        build_sessions(rows[:450]).unionByName(build_sessions(rows[450:])), ["key"], gap
    )
    assert Counter(values(merged_df)) == reference_sessions(rows, gap)


@pytest.mark.parametrize("bin_width", [0.001, 2, 1000])
def test_percentiles_match_numpy(frame, bin_width):
    rng = random.Random(3)
    rows = [("spread", rng.gauss(0, 5)) for _ in range(400)] + [
        ("tied", float(rng.randrange(3))) for _ in range(51)
    ]
    rows += [("one", 4.0), ("one", None), ("two", 1.0), ("two", 100.0), ("none", None)]
    quantiles = {"low": 0.0, "p20": 0.2, "median": 0.5, "high": 1.0}
    result = exact_percentiles(
        frame("key string, x double", rows), ["key"], "x", quantiles, bin_width
    ).collect()
    assert {row.key for row in result} == {"spread", "tied", "one", "two"}
    for key, count, *percentiles in result:
        xs = [x for (x,) in group_by_key(rows)[key] if x is not None]
        assert (count, percentiles) == (
            len(xs),
            pytest.approx(np.quantile(xs, list(quantiles.values()))),
        )


def test_pattern_lookup_picks_longest_match_and_breaks_ties_by_greatest(
    frame, either_scale
):
    patterns = [
        ("A-%", 1),
        ("A-B-%", 2),
        ("A-_-%", 3),
        ("%-9", 4),
        ("A-C%    ", 5),
        ("C\\%", 6),
        ("A-B-12", None),
    ]
    names = ["A-B-1", "A-B-12", "A-C-1    ", "Z-9", "C\\D", "a-B-1", "A", ""]
    matched_df = match_best_pattern(
        frame("name string", zip(names)),
        "name",
        frame("pattern string, n int", patterns),
        "pattern",
    )
    assert {
        row.name: (row.n, row.matching_patterns) for row in matched_df.collect()
    } == {
        "A-B-1": (3, 3),
        "A-B-12": (None, 4),
        "A-C-1    ": (3, 3),
        "Z-9": (4, 1),
        "C\\D": (6, 1),
        "a-B-1": (None, 0),
        "A": (None, 0),
        "": (None, 0),
    }


def test_greatest_per_key_ranks_nulls_lowest_and_deduplicates_ties(frame):
    df = frame(
        "key string, a int, b int",
        [("k", None, 9), ("k", 1, None), ("k", 1, 0), (None, 2, 2), (None, 2, 2)],
    )
    assert values(greatest_per_key(df, ["key"], ["a", "b"])) == [
        (None, 2, 2),
        ("k", 1, 0),
    ]


def test_semi_and_anti_joins_are_null_safe(frame):
    df = frame("key string, n int", [("a", 1), ("b", 2), (None, 3)])
    keys_df = frame("key string", [("a",), (None,)])
    assert values(semi_join_keys(df, keys_df), "n") == [(1,), (3,)]
    assert values(anti_join_keys(df, keys_df), "n") == [(2,)]


def test_uses_skew_join_above_broadcast_threshold(spark, configure, as_if_huge):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "10k" for setting in size_settings})
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id < 40000, 0, id) AS key", "sha1(string(id)) AS text"
    )
    joined_df = df.join(broadcast_if_small(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("text_length", "join"), [(10, "BroadcastHashJoin"), (2000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(frame, configure, text_length, join):
    configure({BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    lookup_df = broadcast_if_small(
        frame("key int, texts array<string>", [(1, ["x" * text_length])])
    )
    assert join in get_physical_plan(frame("key int", [(1,)]).join(lookup_df, "key"))


def test_group_totals_are_added_to_every_row(frame, either_scale):
    rows = (
        [(None, n) for n in range(9)]
        + [("hot", 1)] * 8
        + [("a", 5), ("a", None), ("b", 7)]
    )
    totals_df = with_group_totals(
        frame("key string, n int", rows), ["key"], total=F.sum("n"), size=F.count("*")
    )
    assert values(totals_df.groupBy("key", "total", "size").count()) == [
        (None, 36, 9, 9),
        ("a", 5, 2, 2),
        ("b", 7, 1, 1),
        ("hot", 8, 8, 8),
    ]


def test_non_broadcast_catalog_join_avoids_skew_without_aqe(
    spark, configure, as_if_huge, tmp_path
):
    configure({"spark.sql.adaptive.enabled": False})
    items_df = TRAINING_ITEMS.read(
        spark,
        add_input_file(tmp_path, TRAINING_ITEMS, [("SOP", str(n)) for n in range(500)]),
    )
    item_id_expr = "CASE id % 3 WHEN 0 THEN '7' WHEN 1 THEN string(id % 1000) END AS training_item_id"
    df = spark.range(60_000).selectExpr(
        "id", "'SOP' AS training_item_type", item_id_expr
    )
    joined_df = join_catalog(
        df,
        items_df.withColumn("known", lit(1)),
        ["training_item_type", "training_item_id"],
    )
    _, partition_sizes, match_counts = zip(
        *joined_df.groupBy(spark_partition_id())
        .agg(F.count("*"), F.count("known"))
        .collect()
    )
    assert (sum(partition_sizes), sum(match_counts)) == (60_000, 30_000) and max(
        partition_sizes
    ) < 1.5 * 60_000 / 8
