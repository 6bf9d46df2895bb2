"""Milestone rules that map event codes and recipe phases to output columns."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import col, struct, substring, when

from plantlake.functions.clock import MINUTE, interval, timestamp_literal
from plantlake.functions.text import between, parse_number, parse_timestamp
from plantlake.plans.batches.milestones import Milestone, Signal, first, last, on_event

RUNNING = "STATE_RUNNING"
COMPLETE = "STATE_COMPLETE"
BEGIN_CIP = "PROMPT_BEGIN_CIP"


@dataclass(frozen=True)
class AgingHold:
    """Duration of the hold after buffer addition, which logs no events. The hold was shortened at ``cutoff``."""

    cutoff: datetime = datetime(2022, 3, 17)
    minutes_until_cutoff: int = 300
    minutes_after_cutoff: int = 120

    def end(self) -> Column:
        """Return the end time of a hold that starts at ``event_time``."""
        new_duration, old_duration = (
            interval(m * MINUTE)
            for m in (self.minutes_after_cutoff, self.minutes_until_cutoff)
        )
        return col("event_time") + when(
            col("event_time") > timestamp_literal(self.cutoff), new_duration
        ).otherwise(old_duration)


STANDARD_HOLD = AgingHold()


def _parse_volume() -> Column:
    return parse_number(between("event_description", " ", " UNITS "), "decimal(18,2)")


def _parse_recipe_variant() -> Column:
    return substring("event_description", 96, 2)


def _parse_time_after(code: str) -> Column:
    return parse_timestamp(
        substring("event_description", len(code) + 2, len("yyyy-MM-dd HH:mm")),
        with_seconds=False,
    )


def _on_either_tank(code: str, phase: str) -> Signal:
    return on_event(code, f"{phase}_PRIMARY", f"{phase}_ALTERNATE")


LOT_START_SIGNALS = (
    on_event(
        RUNNING, "PROCESS_INIT_PATH_A", "PROCESS_INIT_PATH_B", "PROCESS_INIT_PATH_C"
    ),
    on_event("PROMPT_LOT_VERIFY", "PROCESS_INIT_ALTERNATE"),
)
STAGE_A_START_SIGNALS = (
    on_event(RUNNING, "STAGE_A_PROCESS_PRIMARY", "STAGE_A_PROCESS_ALTERNATE"),
    on_event("PROMPT_LOT_VERIFY_ENTRY", "STAGE_A_INIT_VARIANT"),
)

BATCH_LEVEL_MILESTONES = (
    first("process_start_time", *LOT_START_SIGNALS),
    first(
        "process_unit",
        on_event(RUNNING, "PROCESS_INIT_PATH_A", "PROCESS_INIT_PATH_B"),
        value="equipment_unit",
    ),
    first(
        "batch_volume_liters",
        on_event("REPORT_BATCH_VOLUME", "VOLUME_ENTRY_PATH_A", "VOLUME_ENTRY_PATH_B"),
        value=_parse_volume,
    ),
)

# Stage A: thawing.
STAGE_A = (
    first("stage_a_cip_init_start", on_event(RUNNING, "STAGE_A_CIP_SKID_SELECT")),
    last("stage_a_cip_cycle_start", on_event(BEGIN_CIP, "STAGE_A_CIP_INIT")),
    last("stage_a_cip_cycle_end", on_event(COMPLETE, "STAGE_A_CIP_CYCLE")),
    last("stage_a_cip_release_end", on_event(COMPLETE, "STAGE_A_CIP_RELEASE")),
    first("stage_a_process_start", *STAGE_A_START_SIGNALS),
    last(
        "stage_a_init_end",
        on_event(
            ["PROMPT_STAGE_A_INIT_CONFIRM", COMPLETE],
            "STAGE_A_INIT_PRIMARY",
            "STAGE_A_INIT_ALTERNATE",
        ),
    ),
    first(
        "stage_a_fill_start",
        on_event("PROMPT_STAGE_A_FILL_READY", "STAGE_A_INIT_PRIMARY"),
    ),
    first("stage_a_fill_end", on_event(RUNNING, "STAGE_A_RECEIVE_INIT")),
    last("stage_a_transfer_end", on_event(RUNNING, "STAGE_A_POST_RINSE")),
    last("stage_a_post_rinse_end", on_event(COMPLETE, "STAGE_A_POST_RINSE")),
)


def stage_b(hold: AgingHold = STANDARD_HOLD) -> tuple[Milestone, ...]:
    """Return the stage B (precipitation) milestones. The aging end time depends on ``hold``."""
    return (
        first("stage_b_cip_init_start", _on_either_tank(RUNNING, "STAGE_B_CIP_SELECT")),
        first(
            "stage_b_cip_unit",
            _on_either_tank(RUNNING, "STAGE_B_CIP_SELECT"),
            value="equipment_unit",
        ),
        last("stage_b_cip_cycle_start", _on_either_tank(BEGIN_CIP, "STAGE_B_CIP_INIT")),
        last("stage_b_cip_cycle_end", _on_either_tank(COMPLETE, "STAGE_B_CIP_CYCLE")),
        last(
            "stage_b_cip_release_end", _on_either_tank(COMPLETE, "STAGE_B_CIP_RELEASE")
        ),
        first(
            "stage_b_process_start", _on_either_tank(RUNNING, "STAGE_B_RECEIVE_INIT")
        ),
        last("stage_b_receive_end", _on_either_tank(COMPLETE, "STAGE_B_RECEIVE_INIT")),
        last(
            "stage_b_recipe_variant",
            _on_either_tank("PROMPT_SELECT_RECIPE_VARIANT", "STAGE_B_PH_INIT"),
            value=_parse_recipe_variant,
        ),
        last(
            "stage_b_ph_init_start",
            _on_either_tank("PROMPT_STAGE_B_PH_SAMPLE_CONFIRM", "STAGE_B_PH_PROMPTS"),
        ),
        last("stage_b_ph_init_end", _on_either_tank(COMPLETE, "STAGE_B_PH_INIT")),
        last("stage_b_buffer_add_end", _on_either_tank(COMPLETE, "STAGE_B_BUFFER_ADD")),
        last(
            "stage_b_aging_end",
            _on_either_tank(COMPLETE, "STAGE_B_BUFFER_ADD"),
            value=hold.end,
        ),
        last("stage_b_send_end", _on_either_tank(COMPLETE, "STAGE_B_SEND")),
    )


# Stage C: separation. Load-clean times are entered manually, so they come from the report text, not its event time.
STAGE_C = (
    first(
        "stage_c_load_clean_start",
        on_event("REPORT_LOAD_CLEAN_START", "STAGE_C_REASSEMBLY"),
        value=partial(_parse_time_after, "REPORT_LOAD_CLEAN_START"),
    ),
    last(
        "stage_c_load_clean_end",
        on_event("REPORT_LOAD_CLEAN_END", "STAGE_C_REASSEMBLY"),
        value=partial(_parse_time_after, "REPORT_LOAD_CLEAN_END"),
    ),
    first("stage_c_cip_init_start", on_event(RUNNING, "STAGE_C_CIP_SKID_SELECT")),
    first("stage_c_cip_cycle_start", on_event(BEGIN_CIP, "STAGE_C_CIP_INIT")),
    first(
        "stage_c_cip_cycle_end",
        on_event("PROMPT_CIP_RELEASE_CONFIRM", "STAGE_C_CIP_RELEASE"),
    ),
    first(
        "stage_c_cip_reassembly_start",
        on_event("PROMPT_REASSEMBLY_INSPECT", "STAGE_C_REASSEMBLY"),
    ),
    last("stage_c_cip_reassembly_end", on_event(COMPLETE, "STAGE_C_REASSEMBLY")),
    first("stage_c_separation_start", on_event(RUNNING, "STAGE_C_CENT_INIT")),
    last("stage_c_init_end", on_event(COMPLETE, "STAGE_C_CENT_INIT")),
    first("stage_c_precool_end", on_event(RUNNING, "STAGE_C_CENTRIFUGATION")),
    last("stage_c_centrifugation_end", on_event(COMPLETE, "STAGE_C_CENTRIFUGATION")),
    last("stage_c_decel_end", on_event(COMPLETE, "STAGE_C_DECEL")),
    first(
        "stage_c_harvest_start",
        on_event("PROMPT_LOCKOUT_CONFIRM_BEFORE_HARVEST", "STAGE_C_HARVEST"),
    ),
    last(
        "stage_c_harvest_end",
        on_event(
            ["PROMPT_DRAIN_CONNECTION_CONFIRM_A", "PROMPT_DRAIN_CONNECTION_CONFIRM_B"],
            "STAGE_C_HARVEST",
        ),
    ),
    last("stage_c_weighing_end", on_event(COMPLETE, "STAGE_C_HARVEST")),
)


def phase_span_milestones(name: str, *phases: str) -> tuple[Milestone, Milestone]:
    """Build ``<name>_start`` and ``<name>_end`` milestones from the phases' first running and last complete events."""
    return first(f"{name}_start", on_event(RUNNING, *phases)), last(
        f"{name}_end", on_event(COMPLETE, *phases)
    )


def _final_volume_report() -> Column:
    return when(
        _parse_volume().isNotNull(),
        struct("event_time", _parse_volume().alias("liters")),
    )


ABORTED = first("aborted_time", on_event("STATE_ABORT"))
PRESS_START_MILESTONE = first("stage_d_press_start", on_event(RUNNING, "STAGE_D_PRESS"))

# After separation, the main log records the first filter press. Service phases have the same names on
# every unit, so they are qualified by their procedure.
LATER_STAGE_MILESTONES = (
    first("stage_d_press_unit", *PRESS_START_MILESTONE.signals, value="equipment_unit"),
    PRESS_START_MILESTONE,
    last("stage_d_press_end", on_event(COMPLETE, "STAGE_D_PRESS")),
    *phase_span_milestones("stage_d_pressure_hold", "UP_PRESS\\PRESSURE_HOLD"),
    *phase_span_milestones("stage_d_sample", "UP_PRESS\\SAMPLE_DRAW"),
    *phase_span_milestones("stage_d_line_flush", "UP_PRESS\\LINE_FLUSH"),
)

# The downstream log records the remaining steps: suspension, two more precipitations, polishing and lot closeout.
DOWNSTREAM_MILESTONES = (
    *phase_span_milestones("suspension_mix", "SUSPENSION_MIX"),
    *phase_span_milestones("suspension_transfer", "SUSPENSION_TRANSFER"),
    *phase_span_milestones("stage_e_receive", "STAGE_E_RECEIVE"),
    *phase_span_milestones("stage_e_buffer_add", "STAGE_E_BUFFER_ADD"),
    *phase_span_milestones("stage_e_press", "STAGE_E_PRESS"),
    *phase_span_milestones("stage_f_receive", "STAGE_F_RECEIVE"),
    *phase_span_milestones("stage_f_buffer_add", "STAGE_F_BUFFER_ADD"),
    *phase_span_milestones("stage_f_press", "STAGE_F_PRESS"),
    *phase_span_milestones("polishing", "POLISHING"),
    *phase_span_milestones("final_send", "FINAL_SEND"),
    last(
        "final_volume_liters",
        on_event("REPORT_FINAL_VOLUME", "FINAL_SEND"),
        value=_final_volume_report,
    ),
    last(
        "closeout_time", on_event([COMPLETE, "PROMPT_CLOSEOUT_CONFIRM"], "LOT_CLOSEOUT")
    ),
)


def gold_milestones(hold: AgingHold = STANDARD_HOLD) -> tuple[Milestone, ...]:
    """Return the gold table's 41 milestones in column order."""
    return (*BATCH_LEVEL_MILESTONES, *STAGE_A, *stage_b(hold), *STAGE_C)


GOLD_MILESTONES = gold_milestones()


def select_milestones(
    names: Iterable[str], milestones: Sequence[Milestone] = GOLD_MILESTONES
) -> list[Milestone]:
    """Return the named milestones, deduplicated, so that jobs compute only the ones they need."""
    by_name = {milestone.name: milestone for milestone in milestones}
    return [by_name[name] for name in dict.fromkeys(names)]
