"""Tests for workforce reports, using datasets small enough to verify by hand. All names and addresses are fictional."""

from datetime import date, timedelta

import pytest

from plantlake import streaming
from plantlake.plans import workforce
from plantlake.sources.tables import (
    COMPLIANCE_EVENTS,
    EMPLOYEES,
    HR_RECORDS,
    LABELS,
    SWIPES,
)
from tests.support import at, values
from tests.workforce_rows import TODAY, make_assignment, make_hr_record


@pytest.fixture
def team(company):
    """Return a factory that builds input tables for three employees.

    E1 is qualified, with a renewal due soon. E2 has two overdue records, and E3 has one that isn't due yet.
    """

    def days_ago(days):
        return TODAY - timedelta(days)

    standalone = [
        make_assignment("I", completed_at=TODAY),
        make_assignment("I", "E2", due_at=days_ago(5)),
        make_assignment("I", "E3"),
    ]
    linked = [
        make_assignment("J", completed_at=days_ago(300)),
        make_assignment("J", "E2", completed_at=days_ago(370)),
    ]
    employees = [
        ("E1", "A", "Operator", [(10, "Filling")]),
        ("E2", "A", None),
        ("E3", "B", "Operator"),
    ]
    return lambda extra_tables: company(
        standalone, linked, [("J", "1")], {EMPLOYEES: employees, **extra_tables}
    )


def test_method_mix_truncates_names_at_comma_and_excludes_inactive_rows(spark, company):
    def make_assignment_by(assigner_type, user, **fields):
        return make_assignment(
            "I", assigned_by_type=assigner_type, assigned_by_user=user, **fields
        )

    standalone = [
        make_assignment_by("SYSTEM", "CONNECTOR"),
        make_assignment_by("SYSTEM", "connector"),
        make_assignment_by(None, "x"),
        make_assignment_by("USER", None),
    ]
    standalone.append(make_assignment_by("MANAGER", "Moss , Bo"))
    linked = [make_assignment_by("MANAGER", "Moss ", employee_id="E2")] * 2 + [
        make_assignment_by("ADMIN", "x", active_flag="y")
    ]
    assert values(
        workforce.assignment_method_mix(spark, company(standalone, linked))
    ) == [
        ("CONNECTOR", "Connector", 1, 0, 1),
        ("MANAGER", "Manager: Moss ", 3, 2, 2),
        ("UNKNOWN", "Assigned - Unknown Source", 2, 0, 1),
        ("USER", "Assigned - Unknown Source", 1, 0, 1),
    ]


def test_label_gaps_report_reason_for_missing_english_text(spark, company):
    statuses = ["BLANK", "BLANK", "GONE", "FINE", None]
    linked = [
        make_assignment(str(item), completion_status_id=status)
        for item, status in enumerate(statuses)
    ]
    labels = [
        ("TITLE", "english", "x"),
        ("TITLE", "German", "x"),
        ("BLANK", "English", " "),
        ("FINE", "English", "x"),
    ]
    assert values(
        workforce.label_decode_gaps(
            spark, company(linked=linked, more={LABELS: labels})
        )
    ) == [
        ("certification_title", "TITLE", "other_locale_only", 5, 2),
        ("completion_status", "BLANK", "empty", 2, 0),
        ("completion_status", "GONE", "absent", 1, 0),
    ]


def test_enrichment_gaps_report_reason_for_missing_name_or_manager(spark, company):
    records = [
        make_hr_record("fine"),
        make_hr_record("empty_name", "(On Leave)", None),
        make_hr_record("no_manager", manager=" [Confidential]"),
    ]
    records += [
        make_hr_record("no_eligible_record", flag="N"),
        make_hr_record(" no_eligible_record"),
        make_hr_record("padded_id "),
    ]
    reasons = [
        "empty_name",
        "no_eligible_record",
        "no_manager",
        "no_record",
        "padded_id",
    ]
    assignments = [
        make_assignment(item, employee_id)
        for employee_id in ["fine", *reasons]
        for item in "IJ"
    ]
    extra_tables = {
        EMPLOYEES: [
            (employee_id, "SITE") for employee_id in ["fine", "unassigned", *reasons]
        ],
        HR_RECORDS: records,
    }
    gaps_df = workforce.hris_enrichment_gaps(
        spark, company(assignments, more=extra_tables)
    )
    assert values(gaps_df) == [(reason, "SITE", reason, 2) for reason in reasons]


def test_rollup_distinguishes_null_group_keys_from_rolled_up_columns(spark, team):
    rows = values(workforce.compliance_rollup(spark, team({})))
    assert {(row[0], *filter(None, row[1:6])): row[6:] for row in rows} == {
        ("total",): (5, 3, 1, 1, 1, 1, 1),
        ("site", "A"): (4, 2, 1, 1, 0, 1, 1),
        ("job", "Operator"): (3, 2, 1, 1, 1, 0, 0),
        ("department",): (3, 2, 0, 0, 1, 1, 1),
        **dict.fromkeys(
            [("site", "B"), ("site_job", "B", "Operator")], (1, 1, 0, 0, 1, 0, 0)
        ),
        **dict.fromkeys([("job",), ("site_job", "A")], (2, 1, 0, 0, 0, 1, 1)),
        **dict.fromkeys(
            [("site_job", "A", "Operator"), ("department", "Filling")],
            (2, 1, 1, 1, 0, 0, 0),
        ),
        **dict.fromkeys([("certification",), ("item", "I")], (3, 3, 1, 0, 1, 1, 0)),
        **dict.fromkeys(
            [("certification", "CERT"), ("item", "J")], (2, 2, 0, 1, 0, 0, 1)
        ),
    }


def test_manager_compliance_selects_most_overdue_record_and_breaks_ties_by_item(
    spark, team
):
    assert values(
        workforce.manager_compliance(
            spark, team({HR_RECORDS: [make_hr_record("E1"), make_hr_record("E2")]})
        )
    ) == [
        ("A", "Moss, Bo", 2, 1, 4, 2, 1, 50, "E2", "I", -5),
        ("B", "Missing", 1, 0, 1, 0, 0, 0, None, None, None),
    ]


def test_org_rollup_counts_managers_in_a_cycle_as_reports_of_each_other_but_not_themselves(
    spark, team
):
    manager_by_employee = {"E1": "E2", "E2": "E1", "E3": "E2", "E4": "E3", "E5": "E5"}
    records = [
        make_hr_record(
            employee_id,
            email=f"{employee_id}@example.com",
            boss=f"{manager_id}@example.com",
        )
        for employee_id, manager_id in manager_by_employee.items()
    ]
    input_dir = team(
        {HR_RECORDS: [*records, make_hr_record("E0", email="E3@example.com")]}
    )
    assert values(workforce.org_compliance_rollup(spark, input_dir)) == [
        ("E1", 3, 1, 3, 3, 2, 1),
        ("E2", 3, 2, 2, 3, 0, 0),
        ("E3", 1, 1, 1, 0, 0, 0),
    ]


def test_presence_uses_worst_compliance_status_per_person(spark, team):
    exit_hours = {"e1 ": 7, "E2": 8, "E3": 9, "VISITOR": 10}
    swipes = [
        (at(f"2026-02-02 {hour:02}:00"), "C", "D", person_id, at("2026-02-03"))
        for person_id in exit_hours
        for hour in (6, exit_hours[person_id])
    ]
    assert values(
        workforce.qualified_presence_by_shift(spark, team({SWIPES: swipes}))
    ) == [
        ("Day", "in_training", 1, 1, 3, 0.3),
        ("Day", "overdue", 1, 1, 2, 0.2),
        ("Day", "qualified", 1, 1, 1, 0.1),
        ("Day", "unknown", 1, 1, 4, 0.4),
    ]


def test_month_end_trend_tracks_record_through_all_five_statuses(spark, company):
    dates = {"assigned_at": date(2025, 5, 31), "completed_at": date(2025, 8, 1)}
    linked = [make_assignment("I", **dates), make_assignment("J", assigned_at=None)]
    extra_tables = {
        COMPLIANCE_EVENTS: [make_assignment("I", **dates, due_at=date(2025, 6, 30))]
    }
    trend = values(
        workforce.overdue_month_end_trend(
            spark, company([], linked, [("I", "180")], extra_tables)
        )
    )
    qualified = (1, 0, 0, 0, 0, 0)
    due_soon = (0, 1, 0, 0, 0, 0)
    not_yet_due = (0, 0, 1, 0, 0, 0)
    overdue = (0, 0, 0, 1, 0, 1)
    lapsed = (0, 0, 0, 0, 1, 1)
    assert trend[0][:3] == (date(2025, 5, 31), "SITE", 1)
    assert [row[3:] for row in trend] == [
        not_yet_due,
        *[overdue] * 2,
        *[qualified] * 2,
        *[due_soon] * 3,
        *[lapsed] * 3,
    ]


def test_worker_history_starts_new_period_when_normalized_name_changes(spark, inputs):
    changes = [
        ("01", "Ada Vale", None),
        ("02", "Ada Vale (On Leave)", None),
        ("03", "Ada Vale", "A"),
        ("03", "Ada Vale", "B"),
    ]
    records = [
        make_hr_record("E1", name, manager, updated=f"2026-01-{day}")
        for day, name, manager in changes
    ]
    records += [
        make_hr_record("E1", "Left", flag="N", updated="2026-01-04"),
        make_hr_record("E1", manager=None, updated=None),
    ]
    assert values(
        streaming.stream_worker_history(spark, inputs({HR_RECORDS: records}))
    ) == [
        ("E1", at("2026-01-01"), at("2026-01-03"), "Ada Vale", None),
        ("E1", at("2026-01-03"), at("2026-02-01"), "Ada Vale", "B"),
        ("E1", at("2026-02-01"), None, "Ada Vale", None),
    ]
