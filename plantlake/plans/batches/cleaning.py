"""Link clean-in-place (CIP) runs that are logged as separate batches to their production batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, substr, when

from plantlake.functions.logic import total
from plantlake.functions.text import before
from plantlake.operators.checks import DataQualityError, require_unique
from plantlake.operators.hierarchy import resolve_parent_chains
from plantlake.operators.joins import salted_join
from plantlake.plans.batches.events import read_events
from plantlake.plans.batches.milestones import (
    Milestone,
    combine_milestones,
    extract_milestones,
    last,
)
from plantlake.plans.batches.rules import GOLD_MILESTONES
from plantlake.sources.checkpoints import materialize
from plantlake.sources.warehouse import Warehouse

LINKED_GOLD_TABLE = "batch_gold_linked_cleaning"
CLEANING_ID_PREFIX = "BATCH_CIP_"
PARENT_REPORT_PREFIX = "REPORT_CIP_PARENT "

# Reassembly is excluded: it follows cleaning but is logged under the production batch.
CLEANING_MILESTONES = tuple(
    m for m in GOLD_MILESTONES if "_cip_" in m.name and "reassembly" not in m.name
)


def _is_cleaning_batch() -> Column:
    return col("batch_id").startswith(CLEANING_ID_PREFIX)


def _parent_report() -> Column:
    is_report = _is_cleaning_batch() & col("event_description").startswith(
        PARENT_REPORT_PREFIX
    )
    return when(is_report, struct("event_time", "event_description"))


def _extract_batches_with_parents(
    events: DataFrame, *milestones: Milestone
) -> DataFrame:
    """Return one row per batch, with each cleaning batch's ``parent_id`` parsed from its latest parent report."""
    batches = extract_milestones(
        events, [*milestones, last("report", value=_parent_report)]
    )
    parent_id = before(
        substr("report.event_description", lit(len(PARENT_REPORT_PREFIX) + 1)), " "
    )
    return materialize(batches.withColumn("parent_id", parent_id).drop("report"))


def _with_production_id(df: DataFrame, join_key: str, batches: DataFrame) -> DataFrame:
    """Add ``production_id`` to rows whose ``join_key`` column references a production batch."""
    production_ids = (
        batches.filter(~_is_cleaning_batch())
        .select("batch_id", "batch_id")
        .toDF(join_key, "production_id")
    )
    return salted_join(df, production_ids, join_key)


def _merge_into_production_batches(
    batches: DataFrame, milestones: Sequence[Milestone]
) -> DataFrame:
    """Merge each batch that has a ``production_id`` into the row of that production batch."""
    rekeyed = batches.withColumn("batch_id", coalesce("production_id", "batch_id"))
    combined = combine_milestones(
        rekeyed, milestones, count("production_id").alias("linked_cip_batches")
    )
    return combined.select(
        "batch_id",
        *(m.name for m in milestones),
        "linked_cip_batches",
        "raw_event_count",
    )


def _build_cleaning_chains(batches: DataFrame) -> DataFrame:
    chains = resolve_parent_chains(
        batches.filter(_is_cleaning_batch()).selectExpr(
            "batch_id AS node", "parent_id AS parent"
        )
    )
    return _with_production_id(chains, "end", batches)


def link_cleaning_batches(events: DataFrame) -> DataFrame:
    """Return cleaning milestones per batch, after merging cleaning batches into their parent production batches.

    Linking runs on aggregated batch rows rather than events, so the log is scanned once and never joined.
    """
    batches = _extract_batches_with_parents(events, *CLEANING_MILESTONES)
    return _merge_into_production_batches(
        _with_production_id(batches, "parent_id", batches), CLEANING_MILESTONES
    )


def resolve_cleaning_chains(events: DataFrame) -> DataFrame:
    """Return the outcome of each cleaning batch's parent chain and, if resolved, its root batch and hop count."""
    is_resolved = col("production_id").isNotNull()
    outcome = (
        when(is_resolved, "resolved")
        .when(col("loops"), "cycle")
        .when(col("end").isNull(), "unreported")
        .otherwise("unknown_parent")
    )
    return _build_cleaning_chains(_extract_batches_with_parents(events)).select(
        col("node").alias("cip_batch_id"),
        col("parent").alias("parent_id"),
        outcome.alias("outcome"),
        col("production_id").alias("root_batch_id"),
        when(is_resolved, col("hops").cast("int")).alias("hops"),
    )


def cip_linked_milestones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute separately logged cleaning milestones to the production batch referenced in the parent report."""
    return link_cleaning_batches(read_events(spark, input_dir))


def cip_chain_resolution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve chains of cleaning attempts, each referencing the previous one, to their root production batch."""
    return resolve_cleaning_chains(read_events(spark, input_dir))


def batch_gold_linked_cleaning(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish full gold rows with cleaning batches, including repeat attempts, merged into their production batches.

    A cleaning batch whose parent chain does not resolve to a production batch keeps its own row, so no events are lost.
    """
    batches = _extract_batches_with_parents(
        read_events(spark, input_dir), *GOLD_MILESTONES
    )
    cleaning_links = _build_cleaning_chains(batches).selectExpr(
        "node AS batch_id", "production_id"
    )
    gold = materialize(
        _merge_into_production_batches(
            batches.join(cleaning_links, "batch_id", "left"), GOLD_MILESTONES
        )
    )
    require_unique(gold, ["batch_id"], LINKED_GOLD_TABLE)
    source_event_count, gold_event_count = (
        df.agg(total("raw_event_count")).first()[0] for df in (batches, gold)
    )
    if gold_event_count != source_event_count:
        raise DataQualityError(
            f"{LINKED_GOLD_TABLE} accounts for {gold_event_count} of {source_event_count} events"
        )
    return Warehouse(spark, output_dir).publish(LINKED_GOLD_TABLE, gold)
