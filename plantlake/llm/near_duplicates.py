"""Near-duplicate detection using MinHash LSH with tensored banding, verified against full shingle sets.

1. Documents with identical word sequences are deduplicated to one representative.
2. Representatives are bucketed in many hash tables, keyed by pairs drawn from a small set of half keys. A bucket's
   pivot is its document with the highest typicality (half-key collision count). All buckets with the same pivot
   form a candidate group.
3. Each candidate is assigned to a block by its anchor, the most typical of its pivots, and one task clusters each
   block. A cluster of near-duplicates of any size is therefore resolved in linear time.
4. Candidate groups that still span several blocks and clusters (the ``group`` column) are resolved by sending their
   unmatched members to the other members' blocks. Exact bounds first prune documents that only share a common
   passage. Normal-sized groups are pruned by set size and 128-byte parity sketches, and each unmatched document is
   compared with its most likely match first. That is too expensive for oversized groups, so these are pruned by a
   linear-time count of whether a document shares enough shingles with other clusters to have any match.

Bucket sizes are not capped, no task holds more than two blocks, and the pairs within a cluster are never enumerated.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from plantlake.config import get_shuffle_partitions
from plantlake.llm.bucket_mates import (
    CLOSEST_SCHEMA,
    MEMBER_FIELDS,
    ASSIGNMENT_SCHEMA,
    closest_leaders,
    plausible_seats,
)
from plantlake.llm.columns import unique_column_name
from plantlake.llm.shingles import (
    TensoredBanding,
    max_match_size,
    cluster_by_jaccard,
    shingle_set,
    compute_parity_sketch,
    tokenize_words,
)
from plantlake.llm.tasks import annotate_each
from plantlake.operators.components import connected_components
from plantlake.operators.joins import Lookup, join_lookup, salted_join
from plantlake.operators.ranking import top_per_group
from plantlake.operators.totals import with_group_totals
from plantlake.sources.checkpoints import materialize

# Below this row count, splitting a key or group across tasks costs more than it saves.
_SMALL_GROUP_ROWS = 32
_MAX_BLOCK_DOCUMENTS = 4000
_SLICES_PER_CANDIDATE_GROUP = 8
_HASH_LIST_TYPE = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"size": pa.int64(), "wording": pa.binary(), "halves": _HASH_LIST_TYPE}
)
_SHINGLE_SET_TYPE = pa.struct(
    {"size": pa.int64(), "summary": pa.binary(), "shingles": _HASH_LIST_TYPE}
)


def _sketch(length: int, banding: TensoredBanding, text: bytes) -> tuple:
    words = tokenize_words(text)
    if not words:
        return 0, None, None
    shingles = shingle_set(words, length)
    return (
        len(shingles),
        xxh3_128_digest(b" ".join(words)),
        banding.half_keys(shingles).view(np.int64),
    )


def _set(length: int, text: bytes) -> tuple:
    shingles = shingle_set(tokenize_words(text), length)
    return len(shingles), compute_parity_sketch(shingles), shingles.view(np.int64)


def _half_partition_rows(df: DataFrame) -> int:
    """Return half the average row count of a shuffle partition, but at least ``_SMALL_GROUP_ROWS``."""
    return max(
        _SMALL_GROUP_ROWS, df.count() // (2 * get_shuffle_partitions(df.sparkSession))
    )


def _build_candidate_groups(
    sketches: DataFrame, banding: TensoredBanding, hot_key_rows: int
) -> DataFrame:
    """Return one row per ``doc_id`` and ``pivot`` of its shared buckets, with the pivot's ``typicality``."""
    # A bucket key collides only if both its halves do, so most documents are filtered out before keys are built.
    half_keys = sketches.select(
        "doc_id", posexplode("halves").alias("position", "half")
    )
    shared_keys = with_group_totals(
        half_keys, ["half"], hot_key_rows, holders=count("*")
    ).filter("holders > 1")
    collection = floor(col("position") / banding.halves_per_collection).alias(
        "collection"
    )
    documents = shared_keys.groupBy("doc_id").agg(
        collect_set(struct(collection, "half")).alias("halves"),
        F.sum("holders").alias("typicality"),
    )
    paired_halves = expr(
        "filter(halves, other -> other.collection = collection AND other.half > half)"
    )
    bucketed = (
        materialize(documents)
        .select("*", inline("halves"))
        .withColumn("partner", explode(paired_halves["half"]))
        .selectExpr(
            "xxhash64(half, partner) AS bucket",
            "doc_id",
            "struct(typicality, doc_id) AS rank",
        )
    )
    members = with_group_totals(
        bucketed, ["bucket"], hot_key_rows, best=F.max("rank"), members=count("*")
    )
    return (
        members.filter("members > 1")
        .selectExpr("doc_id", "best.doc_id AS pivot", "best.typicality")
        .distinct()
    )


def _cluster_block(threshold: Fraction, block: pa.Table) -> pa.Table:
    """Add each document's cluster id as ``group``. The cluster containing the block's anchor takes the anchor's id."""
    shingle_sets = block["shingles"].combine_chunks()
    doc_ids = block["doc_id"].to_numpy()
    cluster_ids = cluster_by_jaccard(
        doc_ids, shingle_sets.flatten().to_numpy(), block["size"].to_numpy(), threshold
    )
    for anchor_index in np.flatnonzero(doc_ids == block["anchor"][0].as_py()):
        cluster_ids[cluster_ids == cluster_ids[anchor_index]] = doc_ids[anchor_index]
    return block.drop_columns("shingles").append_column("group", [cluster_ids])


@dataclass(frozen=True)
class _Blocks:
    """Clusters shingle ``sets`` by exact similarity, in blocks roughly bounded by ``documents`` and ``shingles``."""

    sets: DataFrame
    threshold: Fraction
    documents: int
    shingles: int
    hot_rows: int

    def _deal(self, df: DataFrame, key_col: str) -> DataFrame:
        weight = F.sum(col("size") * self.documents + self.shingles)
        num_blocks = ceil(col("weight") / (self.shingles * self.documents))
        weighted = with_group_totals(df, [key_col], self.documents, weight=weight).drop(
            "size"
        )
        return weighted.withColumn(
            "block", xxhash64(key_col, pmod(xxhash64("doc_id"), num_blocks))
        ).drop("weight")

    def _link(self, assignments: DataFrame) -> DataFrame:
        assigned_sets = self.sets.join(assignments, "doc_id")
        threshold = self.threshold
        schema = (
            assigned_sets.drop("shingles")
            .withColumn("group", col("doc_id"))
            .schema.toNullable()
        )
        return assigned_sets.groupBy("block").applyInArrow(
            lambda block: _cluster_block(threshold, block), schema
        )

    def link_around_anchors(self, candidates: DataFrame) -> DataFrame:
        """Return each candidate's ``block`` and ``group``. Each anchor is replicated to all its candidates' blocks."""
        home_blocks = self._deal(candidates, "anchor")
        replicated = home_blocks.withColumn("at_home", explode(lit([True, False])))
        assignments = replicated.withColumn(
            "doc_id", expr("if(at_home, doc_id, anchor)")
        ).groupBy(*home_blocks.columns)
        return (
            self._link(assignments.agg(F.max("at_home").alias("at_home")))
            .filter("at_home")
            .drop("at_home")
        )

    def link_visitors(self, assignments: DataFrame) -> DataFrame:
        """Cluster each ``host`` block with the documents sent to it, which are batched under the block size limits."""
        incoming = materialize(self._deal(assignments.filter("is_visitor"), "host"))
        host_members = assignments.filter("NOT is_visitor").join(
            incoming.select("host", "block").distinct(), "host"
        )
        combined = incoming.union(host_members.select(*incoming.columns)).distinct()
        return self._link(combined.withColumn("anchor", lit(None).cast("long")))


def _split_into_tiles(candidate_groups: DataFrame, docs_per_slice: int) -> DataFrame:
    """Split large candidate groups into slices. Each pair of slices, plus the pivot, forms one task's ``tile``."""
    num_slices = least(
        ceil(col("members") / docs_per_slice), lit(_SLICES_PER_CANDIDATE_GROUP)
    )
    is_slice_pair = "slices = 1 OR tile DIV slices < tile % slices"
    is_in_tile = "doc_id = pivot OR pmod(xxhash64(pivot, doc_id), slices) IN (tile DIV slices, tile % slices)"
    tiles = f"filter(sequence(0, slices * slices - 1), tile -> ({is_slice_pair}) AND ({is_in_tile}))"
    return candidate_groups.withColumn("slices", num_slices).selectExpr(
        "pivot", "doc_id", f"explode({tiles}) AS tile"
    )


def _resolve_by_parity_sketches(
    candidate_groups: DataFrame, clustered: DataFrame, linker: _Blocks
) -> tuple[DataFrame, DataFrame]:
    """For groups of bounded size, return verified edges to the most likely matches and pending block assignments."""

    def map_tiles(documents: DataFrame, func: Callable, schema: str) -> DataFrame:
        tiles = (
            _split_into_tiles(candidate_groups, linker.hot_rows)
            .join(documents, "doc_id")
            .groupBy("pivot", "tile")
        )
        members = tiles.agg(collect_list(struct(*MEMBER_FIELDS))).drop("tile")
        return members.mapInArrow(partial(func, linker.threshold), schema)

    tile_matches = map_tiles(clustered, closest_leaders, CLOSEST_SCHEMA)
    best_matches = top_per_group(
        tile_matches, ["doc_id"], ["difference", "anchor"], 1, "rank"
    ).drop("rank", "difference")
    verified = materialize(
        linker.link_around_anchors(materialize(best_matches))
        .filter("group = anchor")
        .drop("group")
    )
    # A merge target must keep its id, or it would be split from the clusters merged into it.
    merge_targets = verified.selectExpr("anchor_group AS group").distinct()
    merge_sources = (
        clustered.select("doc_id", "group").join(verified, "doc_id").groupBy("group")
    )
    merges = merge_sources.agg(F.min("anchor_group").alias("joined")).join(
        merge_targets, "group", "left_anti"
    )
    with_merges = join_lookup(clustered, merges, "group")
    assignments = map_tiles(
        with_merges.withColumn("group", coalesce("joined", "group")),
        plausible_seats,
        ASSIGNMENT_SCHEMA,
    )
    return verified.select("doc_id", "anchor"), assignments


def _find_unresolved_members(members: DataFrame, hot_key_rows: int) -> DataFrame:
    """Return members of candidate groups spanning several blocks and clusters. ``leading`` flags the pivot's cluster."""
    range_aggs = {
        f"{agg.__name__}_{name}": agg(name)
        for name in ("block", "group")
        for agg in (F.min, F.max)
    }
    pivot_group = F.min(expr("if(doc_id = pivot, group, NULL)"))
    with_ranges = with_group_totals(
        materialize(members),
        ["pivot"],
        hot_key_rows,
        pivot_group=pivot_group,
        **range_aggs,
    )
    unresolved = with_ranges.filter("min_block != max_block AND min_group != max_group")
    return unresolved.selectExpr(
        "pivot", "doc_id", "block", "group", "group = pivot_group AS leading"
    )


def _filter_by_shared_shingles(candidates: DataFrame, linker: _Blocks) -> DataFrame:
    """Keep candidates whose cluster shares enough shingles with others, with ``size`` and ``reach`` (max match size)."""
    candidate_sets = linker.sets.join(candidates, "doc_id")
    shingles = candidate_sets.select(
        "group", explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), count("*").alias("groups")
    )
    deltas = shingles.selectExpr("group", "1 AS change").union(
        shingle_counts.filter("groups = 1").selectExpr("group", "-1")
    )
    shared_counts = deltas.groupBy("group").agg(F.sum("change").alias("offer"))
    combined = materialize(
        candidate_sets.select("doc_id", "group", "size").unionByName(
            shared_counts, allowMissingColumns=True
        )
    )
    with_counts = with_group_totals(
        combined, ["group"], linker.hot_rows, shared=F.max("offer")
    )
    threshold = linker.threshold
    eligible = with_counts.filter(
        col("shared") * threshold.denominator >= col("size") * threshold.numerator
    )
    max_size = max_match_size(col("size"), least("size", "shared"), threshold)
    return eligible.select("doc_id", "size", max_size.alias("reach"))


def _assign_blocks_by_shared_shingles(
    candidate_groups: DataFrame, clustered: DataFrame, linker: _Blocks
) -> DataFrame:
    """Return the ``host`` block assignments needed to resolve candidate groups of any size."""
    members = candidate_groups.join(
        clustered.select("doc_id", "block", "group"), "doc_id"
    )
    members = materialize(_find_unresolved_members(members, linker.hot_rows))
    eligible = _filter_by_shared_shingles(
        members.select("doc_id", "group").distinct(), linker
    )
    members = materialize(members.join(eligible, "doc_id"))
    host_blocks = members.groupBy("pivot", col("block").alias("host")).agg(
        F.max("leading").alias("host_leads"),
        F.min("size").alias("host_size"),
        F.max("reach").alias("host_reach"),
    )
    incoming = salted_join(
        members.filter("NOT leading"), host_blocks.hint("merge"), "pivot", "inner"
    ).filter(
        "(host_leads OR block <= host) AND size <= host_reach AND host_size <= reach"
    )
    host_members = members.selectExpr("doc_id", "size", "block", "false")
    return incoming.selectExpr("doc_id", "size", "host", "true AS is_visitor").union(
        host_members
    )


def _link_candidate_groups(
    candidate_groups: DataFrame,
    candidates: DataFrame,
    linker: _Blocks,
    circle_documents: int,
) -> DataFrame:
    """Return edges that connect every near-duplicate pair in a candidate group, directly or transitively."""
    clustered = materialize(linker.link_around_anchors(candidates))
    candidate_groups = materialize(
        with_group_totals(
            candidate_groups.drop("typicality"),
            ["pivot"],
            linker.hot_rows,
            members=count("*"),
        )
    )
    is_oversized = col("members") > circle_documents
    verified_edges, assignments = _resolve_by_parity_sketches(
        candidate_groups.filter(~is_oversized), clustered, linker
    )
    if candidate_groups.filter(is_oversized).count():
        assignments = assignments.union(
            _assign_blocks_by_shared_shingles(
                candidate_groups.filter(is_oversized), clustered, linker
            )
        )
    cross_block_edges = linker.link_visitors(materialize(assignments.distinct()))
    return (
        clustered.select("doc_id", "group")
        .union(verified_edges)
        .union(cross_block_edges.select("doc_id", "group"))
    )


def near_duplicate_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    banding: TensoredBanding = TensoredBanding(),
    block_shingles: int = 500_000,
    circle_documents: int = 10_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row. Other columns are ignored.

    Two documents are linked if the Jaccard similarity of their full-text shingle sets is at least ``threshold``.
    ``component_id`` is the smallest integer id in the connected component, and that document is marked ``kept``.
    Shingles are compared as 64-bit hashes. The default banding has a false negative rate of one in twenty million
    at similarity 0.75, and far lower above it; for other thresholds, check ``TensoredBanding.miss_probability``.
    ``block_shingles`` and ``circle_documents`` limit per-task memory use and do not affect the result.

    Null texts and texts without words have no shingles and no links. Rows with the same id are treated as one
    document with the links of all its texts. A row with a null id has no links and a null component, and is kept.
    An empty input returns no rows.
    """
    texts = documents.select(
        col(doc_id).cast("long").alias("doc_id"), col(text).alias("text")
    )
    sketches = materialize(
        annotate_each(
            texts, "text", partial(_sketch, shingle_words, banding), _SKETCH_TYPE
        ).drop("text")
    )
    valid_sketches = sketches.filter("size > 0 AND doc_id IS NOT NULL")
    hot_key_rows = _half_partition_rows(sketches)
    valid_sketches = materialize(
        with_group_totals(
            valid_sketches, ["wording"], hot_key_rows, representative=F.min("doc_id")
        )
    )

    candidate_groups = materialize(
        _build_candidate_groups(
            valid_sketches.filter("doc_id = representative"), banding, hot_key_rows
        )
    )
    anchor = F.max(struct("typicality", "pivot"))["pivot"].alias("anchor")
    anchors = Lookup(candidate_groups.groupBy("doc_id").agg(anchor), "doc_id")
    candidate_texts = (
        anchors.join(texts, "inner").filter(col("text").rlike(r"\S")).distinct()
    )
    shingle_sets = materialize(
        annotate_each(
            candidate_texts, "text", partial(_set, shingle_words), _SHINGLE_SET_TYPE
        ).drop("text")
    )
    docs_per_block = min(_MAX_BLOCK_DOCUMENTS, _half_partition_rows(anchors.rows))
    linker = _Blocks(
        shingle_sets.drop("anchor"),
        Fraction(str(threshold)),
        docs_per_block,
        block_shingles,
        hot_key_rows,
    )
    edges = _link_candidate_groups(
        candidate_groups,
        materialize(shingle_sets.select("doc_id", "size", "anchor")),
        linker,
        circle_documents,
    )

    components = connected_components(
        valid_sketches.select("doc_id", "representative").union(edges)
    )
    min_ids = with_group_totals(
        components.toDF("doc_id", "component"),
        ["component"],
        hot_key_rows,
        smallest=F.min("doc_id"),
    )
    component_id = coalesce("smallest", "doc_id")
    return sketches.join(min_ids, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", **kwargs
) -> DataFrame:
    """Return the rows marked ``kept`` by ``near_duplicate_components`` with the given options, with all columns.

    If several rows share a kept id, one of them is chosen deterministically.
    """
    components = near_duplicate_components(documents, doc_id=doc_id, **kwargs).filter(
        "doc_id IS NOT NULL"
    )
    kept_col = unique_column_name(documents, "repeats")
    id_counts = components.groupBy(
        col("doc_id").alias(doc_id), col("kept").alias(kept_col)
    ).count()
    duplicate_ids = Lookup(
        id_counts.filter(~col(kept_col) | (col("count") > 1)).drop("count"), doc_id
    )
    flagged = duplicate_ids.join(documents)
    row = struct(*(documents[position] for position in range(len(documents.columns))))
    deduplicated = flagged.filter(col(kept_col).isNull()).select(row.alias("row"))
    if not duplicate_ids.rows.filter(kept_col).isEmpty():
        one_per_id = (
            flagged.filter(kept_col)
            .groupBy(doc_id)
            .agg(min_by(row, to_json(row)).alias("row"))
        )
        deduplicated = deduplicated.union(one_per_id.select("row"))
    return deduplicated.select("row.*")
