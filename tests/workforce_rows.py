"""Factories for synthetic training assignments and HR records."""

from datetime import date

from tests.support import at

TODAY = date(2026, 4, 15)
REVISION_DATE = date(2020, 1, 1)


def make_assignment(item, employee="E1", **fields):
    return {
        "employee_id": employee,
        "certification_id": "CERT",
        "training_item_type": "SOP",
        "training_item_id": item,
        "revision_date": REVISION_DATE,
        "assigned_by_type": "ADMIN",
        "assignment_type": "REQUIRED",
        "assigned_at": REVISION_DATE,
        "completion_status_id": "S",
        "active_flag": "Y",
        **fields,
    }


def make_hr_record(
    employee,
    name="Ada Vale",
    manager="Moss, Bo",
    email=None,
    boss=None,
    flag="Y",
    updated="2026-01-01",
):
    return (
        employee,
        name,
        manager,
        email,
        boss,
        flag,
        updated and at(updated),
        at("2026-02-01"),
    )
