"""Tests for workforce business rules on handcrafted rows. All names and email addresses are fictional."""

from datetime import date, timedelta

import pytest

from plantlake.operators.checks import DataQualityError
from plantlake.plans import workforce
from plantlake.plans.workforce.access import Role, filter_visible_records
from plantlake.plans.workforce.compliance import compute_kpis, compute_team_compliance
from plantlake.plans.workforce.release import CONTROL_COLUMNS, check_no_excluded_sites
from plantlake.sources import tables
from plantlake.sources.checkpoints import materialize
from plantlake.sources.warehouse import Warehouse
from plantlake.sql_forms import build_sql_query
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_table,
    at,
    expected_rows,
    run_sql,
    values,
)
from tests.workforce_rows import REVISION_DATE, TODAY, make_assignment, make_hr_record


def test_renewal_interval_is_parsed_as_years_below_ten_and_days_otherwise(
    spark, company
):
    expected_days = {
        "1": 365,
        "2": 730,
        " 365 ": 365,
        "730": 730,
        "9.5": 3468,
        "0.7": 256,
        "10": 10,
        "547.5": 548,
        "0.001": 0,
    }
    expected_days |= dict.fromkeys(["0", "-1", "n/a", "", "NaN", "1000000"])
    linked = [
        make_assignment(interval, completed_at=TODAY, renewal_interval="5")
        for interval in expected_days
    ]
    input_dir = company(
        linked=linked,
        intervals=[(interval, interval) for interval in expected_days] + [("1", "3")],
    )
    assert (
        dict(
            values(
                workforce.qualification_status(spark, input_dir),
                "training_item_id",
                "days_until_due",
            )
        )
        == expected_days
    )


def test_compliance_status_at_due_date_boundaries(spark, company):
    linked = [
        make_assignment(f"renews {n}", completed_at=TODAY + timedelta(n - 100))
        for n in (-38, -1, 0, 90, 91)
    ]
    intervals = [(row["training_item_id"], "100") for row in linked] + [("open", "1")]
    linked.append(make_assignment("open", due_at=TODAY))
    standalone = [
        make_assignment(f"due {n}", due_at=TODAY + timedelta(n)) for n in (0, 1)
    ] + [make_assignment("undated")]
    status_df = workforce.qualification_status(
        spark, company(standalone, linked, intervals)
    )
    rows = {row.training_item_id: row for row in status_df.collect()}
    actual = {
        item: (row.normalized_compliance_status, row.assignment_due_date_display)
        for item, row in rows.items()
    }
    assert actual == {
        "renews -38": ("Renewal Overdue", date(2026, 3, 8)),
        "renews -1": ("Renewal Overdue", TODAY - timedelta(1)),
        "renews 0": ("Qualified - Renewal Due Soon", TODAY),
        "renews 90": ("Qualified - Renewal Due Soon", TODAY + timedelta(90)),
        "renews 91": ("Qualified", None),
        "open": ("Overdue", None),
        "due 0": ("Overdue", TODAY),
        "due 1": ("Assigned - Not Yet Qualified", TODAY + timedelta(1)),
        "undated": ("Assigned - Not Yet Qualified", None),
    }
    assert rows["renews -38"].renewal_due_display == "Mar 08, 2026, 12:00 AM"


def test_completed_training_uses_due_date_from_compliance_events(spark, company):
    completed_fields = {"completed_at": date(2025, 3, 1), "due_at": date(2025, 1, 1)}
    standalone = [
        make_assignment("with events", **completed_fields),
        make_assignment("without", **completed_fields),
    ]
    events = [
        {**standalone[0], "due_at": due_date}
        for due_date in (date(2025, 2, 1), date(2025, 3, 1), None)
    ]
    input_dir = company(standalone, more={tables.COMPLIANCE_EVENTS: events})
    columns = ("training_item_id", "training_due_at", "source_system_compliance_status")
    finalized_row = ("with events", date(2025, 3, 1), "Completed on time")
    gold_job = workforce.workforce_qualification_gold
    documented_job = workforce.qualification_documented_rules
    assert values(gold_job(spark, input_dir), *columns) == [
        finalized_row,
        ("without", None, "Completed on time"),
    ]
    assert values(documented_job(spark, input_dir), *columns) == [
        finalized_row,
        ("without", date(2025, 1, 1), "Completed Late"),
    ]


def test_label_and_name_joins_preserve_gold_row_count(spark, company):
    attributes = [(10, "a"), (10, "b"), (10, None), None, (80, "unreported")]
    extra_tables = {
        tables.EMPLOYEES: [
            ("E1", "SITE", None, attributes),
            ("E2", "SITE"),
            ("E3", "REGION-EXCLUDED-X"),
            ("E4", None),
        ],
        tables.LABELS: [
            ("TITLE", "english", "no"),
            ("TITLE", "German", "nein"),
            ("S", "English", "Done"),
        ],
        tables.HR_RECORDS: [
            make_hr_record(
                "E1",
                "[Confidential] Ada de Vale (On Leave)",
                " Moss , Bo",
                updated=None,
            ),
            make_hr_record("E1", "Older Name"),
            make_hr_record("E1", "Left Since", flag="N", updated="2026-04-01"),
            make_hr_record(" E2"),
        ],
    }
    input_dir = company(
        linked=[make_assignment("I", f"E{n}") for n in range(1, 6)], more=extra_tables
    )
    workforce.workforce_qualification_gold(spark, input_dir)
    columns = "employee_attribute_10 certification_title completion_status employee_last_name manager_last_name".split()
    assert values(
        spark.table("workforce_qualification_gold"), "employee_id", *columns
    ) == [
        ("E1", "b", "Missing", "Done", "Vale", "Moss"),
        ("E2", None, "Missing", "Done", "Missing", "Missing"),
    ]


def test_tie_out_assigns_one_outcome_per_row_and_audit_flags_inactive_overdue_rows(
    spark, company
):
    linked = [
        *[make_assignment("I", completed_at=TODAY)] * 3,
        make_assignment(
            "I", active_flag="y", due_at=REVISION_DATE, updated_at=at("2026-01-01")
        ),
        make_assignment("J", active_flag=None, assigned_by_type="USER"),
        make_assignment("J", assigned_by_type="USER"),
        make_assignment("J", assigned_by_type=None),
        make_assignment("J", revision_date=None),
        make_assignment("J", "e1", revision_date=None),
    ]
    input_dir = company(linked=linked)
    assert dict(
        values(workforce.assignment_tie_out(spark, input_dir), "outcome", "row_count")
    ) == {
        **{"reported": 1, "superseded": 2, "inactive": 2},
        **dict.fromkeys(
            ["self_assigned", "no_assigner", "unknown_item", "unknown_employee"], 1
        ),
    }
    assert values(workforce.phantom_overdue_audit(spark, input_dir)) == [
        ("SITE", 1, 0, 1, 1, 1)
    ]


def test_merge_keeps_latest_revision_resumes_and_recomputes_status(
    spark, company, output_dir, stop_before_publishing
):
    latest_revision = date(2019, 1, 1)
    standalone = [
        make_assignment("I", updated_at=None),
        make_assignment(
            "I",
            revision_date=latest_revision,
            updated_at=at("2026-02-01"),
            due_at=TODAY + timedelta(5),
        ),
        make_assignment("I", updated_at=at("2026-04-10")),
    ]
    revisions = [
        ("SOP", "I", REVISION_DATE, "9"),
        ("SOP", "I", latest_revision, " 10 "),
    ]
    input_dir = company(standalone, more={tables.TRAINING_ITEMS: revisions})
    stop_before_publishing(2)
    with pytest.raises(Stopped):
        workforce.qualification_incremental_merge(spark, input_dir, output_dir)
    columns = ("revision_date", "first_load", "winning_load", "days_until_due")
    assert values(
        workforce.qualification_incremental_merge(spark, input_dir, output_dir),
        *columns,
    ) == [(latest_revision, 1, 2, 5)]
    refreshed_df = workforce.qualification_incremental_merge(
        spark, input_dir, output_dir, as_of=at("2026-04-25 12:00")
    )
    assert values(refreshed_df, *columns, "normalized_compliance_status") == [
        (latest_revision, 1, 2, -5, "Overdue")
    ]


def test_overlapping_site_prefixes_do_not_duplicate_records(spark, company, output_dir):
    employees = [("E1", "DE-1"), ("E2", "US-1"), ("E3", None)]
    input_dir = company(
        [make_assignment("I", employee_id) for employee_id, _ in employees],
        more={tables.EMPLOYEES: employees},
    )
    counts_df = workforce.region_scoped_publish(
        spark, input_dir, output_dir, excluded_sites=["DE", "D_-", "FR"]
    )
    assert values(counts_df, "site_code", "scope", "row_count") == [
        (None, "audit_only", 1),
        ("DE-1", "audit_only", 1),
        ("US-1", "reporting", 1),
    ]
    assert values(
        Warehouse(spark, output_dir).read("qualification_reporting"), "employee_id"
    ) == [("E2",)]


def test_access_scope_counts_match_visible_records_per_role(spark, company):
    employees = [("E1", "A"), ("E2", "B"), ("E3", "B"), ("E4", "REGION_EXCLUDED_1")]
    hr_records = [
        make_hr_record("E1", email=" One@example.com", boss="one@example.com"),
        make_hr_record("E2", email="two@example.com", boss="ONE@example.com"),
        make_hr_record("E3", boss="two@example.com"),
        make_hr_record("E4", boss="one@example.com"),
    ]
    assignments = [make_assignment("I", employee_id) for employee_id, _ in employees]
    input_dir = company(
        assignments, more={tables.EMPLOYEES: employees, tables.HR_RECORDS: hr_records}
    )

    records_df = materialize(workforce.current_assignments(spark, input_dir))
    directory_df = workforce.worker_directory(spark, input_dir)
    profiles_df = tables.EMPLOYEES.read(spark, input_dir)
    visible_counts = [
        filter_visible_records(
            records_df, role, "ONE@example.com", directory_df, profiles_df
        ).count()
        for role in Role
    ]
    assert visible_counts == [2, 1, 3, 4]
    assert values(workforce.access_scope_row_counts(spark, input_dir)) == [
        ("E1", "one@example.com", *visible_counts),
        ("E2", "two@example.com", 2, 2, 3, 4),
    ]


def test_computes_kpis_per_role_and_publishes_visible_records_for_principal(
    spark, company, output_dir
):
    employees = [
        ("BOSS", "A"),
        ("NEAR", "A"),
        ("FAR", "B"),
        ("HIDDEN", "X"),
        ("OTHER", "A"),
    ]
    hr_records = [
        make_hr_record("BOSS", email="boss@example.com"),
        make_hr_record("NO_PROFILE", email="new@example.com"),
    ]
    hr_records += [
        make_hr_record(employee_id, boss="boss@example.com")
        for employee_id in ("NEAR", "FAR", "HIDDEN")
    ]
    standalone = [
        make_assignment("I", employee_id, completed_at=TODAY)
        for employee_id, _ in employees
    ]
    linked = [
        make_assignment("I", "NEAR", due_at=REVISION_DATE),
        make_assignment("J", "FAR"),
    ]
    input_dir = company(
        standalone,
        linked,
        more={tables.EMPLOYEES: employees, tables.HR_RECORDS: hr_records},
    )
    assert values(
        workforce.signed_in_user_kpis(spark, input_dir, excluded_sites=["X"]).drop(
            "principal"
        )
    ) == [
        ("BOSS", "admin", 7, 6, 6, 4, 400 / 6, 5, 1, 3, 60),
        ("BOSS", "directs", 5, 5, 4, 2, 50, 3, 1, 1, 100 / 3),
        ("BOSS", "global", 6, 5, 5, 3, 60, 4, 1, 2, 50),
        ("BOSS", "site", 4, 3, 3, 2, 200 / 3, 3, 1, 2, 200 / 3),
        ("NO_PROFILE", "admin", 7, 0, 6, 4, 400 / 6, 5, 1, 3, 60),
        ("NO_PROFILE", "directs", 0, 0, 0, 0, None, 0, 0, 0, None),
        ("NO_PROFILE", "global", 6, 0, 5, 3, 60, 4, 1, 2, 50),
        ("NO_PROFILE", "site", 0, 0, 0, 0, None, 0, 0, 0, None),
    ]
    user_kpis_df = workforce.signed_in_user_kpis(
        spark, input_dir, output_dir, principal=" Boss@example.com", role="site"
    )
    assert values(user_kpis_df, "access_role", "row_count") == [("site", 4)]
    visible_df = Warehouse(spark, output_dir).read("visible_record")
    assert values(visible_df, "employee_id") == [
        ("BOSS",),
        ("NEAR",),
        ("NEAR",),
        ("OTHER",),
    ]


def test_release_matches_reference_sql_and_omits_excluded_employees(
    spark, tiny_dir, output_dir
):
    prefixes = [
        "REGION_EXCLUDED_",
        run_sql(tiny_dir, "SELECT mode(site_code) FROM employee_profile")[0][0].as_py(),
    ]
    site_filter = " AND ".join(f"site_code NOT LIKE '{prefix}%'" for prefix in prefixes)
    excluded_ids_sql = f"SELECT employee_id FROM employee_profile WHERE NOT coalesce({site_filter}, false)"
    release_df = workforce.workforce_reporting_release(
        spark, tiny_dir, output_dir, excluded_sites=prefixes
    )
    control_totals = {row[0]: row[1:] for row in values(release_df)}
    for name, column in CONTROL_COLUMNS.items():
        published = Warehouse(spark, output_dir).read(name).toArrow()
        query = build_sql_query(name).replace(
            "site_code NOT LIKE 'REGION_EXCLUDED_%'", site_filter
        )
        query += f" WHERE employee_id NOT IN ({excluded_ids_sql})" * (
            "employee_id" in published.column_names
        )
        assert_same_table(published, run_sql(tiny_dir, query))
        assert control_totals[name] == (
            len(published),
            sum(filter(None, published[column].to_pylist())),
        )


@pytest.mark.parametrize(
    ("column", "value"),
    [("site_code", "X-1"), ("employee_id", "E1"), ("worst_employee_id", "E2")],
)
def test_rejects_release_containing_excluded_site_or_employee(frame, column, value):
    employees_df = frame(
        "employee_id string, site_code string", [("E1", "X-2"), ("E2", None)]
    )
    with pytest.raises(DataQualityError, match="excluded"):
        check_no_excluded_sites(
            [frame(f"{column} string", [(value,), (None,)])], employees_df, ["X"]
        )


@pytest.mark.parametrize(
    "name", [name for name in CONTROL_COLUMNS if name != "workforce_qualification_gold"]
)
def test_each_report_filters_excluded_sites(spark, company, name):
    linked = [
        make_assignment("I", completed_at=TODAY),
        make_assignment("J", due_at=REVISION_DATE),
    ]
    hr_records = [
        make_hr_record(
            "E1", manager=None, email="one@example.com", boss="two@example.com"
        ),
        make_hr_record("E2", email="two@example.com"),
    ]
    input_dir = company(
        linked=linked, intervals=[("I", "1")], more={tables.HR_RECORDS: hr_records}
    )
    assert any(row[CONTROL_COLUMNS[name]] for row in expected_rows(input_dir, name))
    report_df = getattr(workforce, name)(spark, input_dir, excluded_sites=["SI_E"])
    assert not any(value for (value,) in values(report_df, CONTROL_COLUMNS[name]))


def test_backlog_is_due_today_and_unassigned_items_block_certification(spark, company):
    linked = [
        make_assignment("yearly", completed_at=date(2024, 1, 1)),
        make_assignment("instant", completed_at=TODAY),
    ]
    input_dir = company(
        linked=linked,
        intervals=[
            ("yearly", "1"),
            ("instant", "0.001"),
            ("never", None),
            (None, None),
        ],
    )
    assert values(
        workforce.renewal_forecast(spark, input_dir),
        "month_start",
        "renewals",
        "backlog_renewals",
    ) == [
        (date(2026, 4, 1), 2, 1),
        (date(2027, 4, 1), 1, 0),
        (date(2028, 4, 1), 1, 0),
    ]
    assert values(workforce.certification_readiness(spark, input_dir)) == [
        ("E1", "CERT", 3, 1, 1, 0, None)
    ]


def test_kpis_return_grand_total_row_for_empty_input(spark, inputs):
    assert values(workforce.qualification_kpis(spark, inputs({}))) == [
        (None, 0, 0, None, 0, 0, 0, None)
    ]


def test_reports_run_on_persisted_gold_table(spark, tiny_dir):
    gold_df = workforce.workforce_qualification_gold(spark, tiny_dir)
    assert_matches_sql(compute_kpis(gold_df), "qualification_kpis", tiny_dir)
    assert_matches_sql(compute_team_compliance(gold_df), "manager_compliance", tiny_dir)
