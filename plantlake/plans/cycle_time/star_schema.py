"""Build the cycle-time star schema and publish its six tables atomically."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from plantlake.config import AS_OF
from plantlake.operators.checks import require_empty
from plantlake.operators.joins import anti_join_keys
from plantlake.plans.cycle_time.lots import (
    LINE_STEP_KEY,
    MASTER_MILESTONES,
    MICRO_STEPS,
    STEPS,
    get_boundary_milestones,
    build_lot_dimension,
    read_lots,
    unpivot_steps,
)
from plantlake.plans.cycle_time.schedule import get_latest_lot_per_stage
from plantlake.plans.cycle_time.step_times import ROLLUP_KEY, build_weekly_rollup
from plantlake.plans.delays.messages import DELAY_KEY, read_delays
from plantlake.sources.checkpoints import materialize
from plantlake.sources.warehouse import Transaction, Warehouse

STAR_MILESTONES = (*get_boundary_milestones([*STEPS, *MICRO_STEPS]), *MASTER_MILESTONES)
GRAINS = {
    "micro_step_lookup": ("step", "micro_step"),
    "lot_master": ("batch_id",),
    "batch_step_fact": ("batch_id", "step", "micro_step"),
    "weekly_duration_rollup": ROLLUP_KEY,
    "latest_batch_per_step": LINE_STEP_KEY,
    "delay_unification": DELAY_KEY,
}

# (table, foreign key columns, referenced table). Delays may reference unknown lots, which are counted, not rejected.
_FOREIGN_KEYS = (
    ("batch_step_fact", ("batch_id",), "lot_master"),
    ("batch_step_fact", ("step", "micro_step", "step_type"), "micro_step_lookup"),
    ("weekly_duration_rollup", ("step", "micro_step"), "micro_step_lookup"),
    ("latest_batch_per_step", ("batch_id",), "lot_master"),
    ("latest_batch_per_step", ("step",), "micro_step_lookup"),
    ("delay_unification", ("step",), "micro_step_lookup"),
)


def micro_step_lookup(spark: SparkSession) -> DataFrame:
    """Build the dimension table of micro steps and their types."""
    fields = ("step", "micro_step", "step_type")
    rows = [
        struct(*(lit(getattr(step, field)).alias(field) for field in fields))
        for step in MICRO_STEPS
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def build_star_tables(
    lots: DataFrame, delays: DataFrame, as_of: datetime = AS_OF
) -> dict[str, DataFrame]:
    """Build the six star schema tables, keyed by table name. ``lots`` is read several times."""
    return {
        "micro_step_lookup": micro_step_lookup(lots.sparkSession),
        "lot_master": build_lot_dimension(lots),
        "batch_step_fact": unpivot_steps(lots, MICRO_STEPS),
        "weekly_duration_rollup": build_weekly_rollup(lots),
        "latest_batch_per_step": get_latest_lot_per_stage(lots, as_of),
        "delay_unification": delays,
    }


def check_foreign_keys(tables: dict[str, DataFrame]) -> None:
    """Raise an error if a table references a lot or step that is missing from its dimension."""
    for table, columns, dimension in _FOREIGN_KEYS:
        orphan_keys = anti_join_keys(
            tables[table].select(*columns).distinct(),
            tables[dimension].select(*columns),
        )
        require_empty(orphan_keys, f"keys of {table} missing from {dimension}")


def write_star_schema(
    transaction: Transaction, lots: DataFrame, delays: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Write the six tables, validate their grains and foreign keys, and return the stored tables."""
    tables = build_star_tables(lots, delays, as_of)
    stored_tables = {
        name: transaction.replace(name, df, key=GRAINS[name])
        for name, df in tables.items()
    }
    check_foreign_keys(stored_tables)
    return stored_tables


def compute_table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows in each table, plus distinct lots and orphan rows for tables with a ``batch_id``."""
    known_lots = tables["lot_master"].select("batch_id", lit(True).alias("known"))

    def count_rows(name: str, table: DataFrame) -> DataFrame:
        table_name = lit(name).alias("table_name")
        if "batch_id" not in table.columns:
            return table.agg(table_name, count("*").alias("row_count"))
        return table.join(known_lots, "batch_id", "left").agg(
            table_name,
            count("*").alias("row_count"),
            count_distinct("batch_id").alias("lot_count"),
            count_if(col("known").isNull()).alias("orphan_rows"),
        )

    table_counts = [count_rows(name, table) for name, table in tables.items()]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_counts
    )


def process_star_schema_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Validate grains and foreign keys, atomically replace all six cycle-time tables, and return their row counts."""
    lots = materialize(read_lots(spark, input_dir, STAR_MILESTONES))
    with Warehouse(spark, output_dir).change() as transaction:
        stored_tables = write_star_schema(
            transaction, lots, read_delays(spark, input_dir), as_of
        )
    return compute_table_counts(stored_tables)
