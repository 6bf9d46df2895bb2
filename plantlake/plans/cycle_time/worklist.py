"""Build the worklist of stages that still need a delay reason from a technician."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, least

from plantlake.functions.clock import HOUR, MINUTE
from plantlake.plans.cycle_time.capacity import compute_float_consumption
from plantlake.plans.cycle_time.lots import (
    STAGES,
    get_boundary_milestones,
    read_lots,
    unpivot_steps,
)
from plantlake.plans.delays.reasons import read_delays_with_reasons
from plantlake.sources.checkpoints import materialize
from plantlake.sources.warehouse import Warehouse

WORKLIST_TABLE = "delay_entry_worklist"
_LOT_STAGE_KEY = ["batch_id", "step"]


def build_delay_worklist(
    lots: DataFrame, delays_with_reasons: DataFrame, min_unexplained_seconds: int = HOUR
) -> DataFrame:
    """Return stages that have a delay without a reason code, or an unexplained overrun.

    An overrun is unexplained if the time over the line's median exceeds the reported delays by at least
    ``min_unexplained_seconds``. ``lots`` is read twice.
    """
    overrun_seconds = col("float_taken_seconds") + col("float_overspent_seconds")
    delay_totals = delays_with_reasons.groupBy(*_LOT_STAGE_KEY).agg(
        count("*").alias("delay_count"),
        F.sum("delay_minutes").alias("reported_minutes"),
        count_if(isnull("reason_code")).alias("uncoded_delays"),
    )
    explained_seconds = least(
        "overrun_seconds", col("reported_minutes") * float(MINUTE)
    )
    return (
        unpivot_steps(lots, STAGES)
        .drop("hours")
        .join(
            compute_float_consumption(lots).select(
                *_LOT_STAGE_KEY, overrun_seconds.alias("overrun_seconds")
            ),
            _LOT_STAGE_KEY,
            "left",
        )
        .join(delay_totals, _LOT_STAGE_KEY, "left")
        .fillna(0, ["delay_count", "reported_minutes", "uncoded_delays"])
        .withColumn("unexplained_seconds", col("overrun_seconds") - explained_seconds)
        .filter(
            (col("uncoded_delays") > 0)
            | (col("unexplained_seconds") >= min_unexplained_seconds)
        )
    )


def delay_entry_worklist(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_unexplained_seconds: int = HOUR,
) -> DataFrame:
    """Publish the entry form's worklist of stages with missing delay reasons or unexplained overruns."""
    lots = materialize(read_lots(spark, input_dir, get_boundary_milestones(STAGES)))
    worklist = build_delay_worklist(
        lots, read_delays_with_reasons(spark, input_dir), min_unexplained_seconds
    )
    return Warehouse(spark, output_dir).publish(WORKLIST_TABLE, worklist)
