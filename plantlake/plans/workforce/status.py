"""Derive the compliance status of training records as of a given date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, date_add, date_format, datediff, when

QUALIFIED = "Qualified"
RENEWAL_DUE_SOON = "Qualified - Renewal Due Soon"
NOT_YET_QUALIFIED = "Assigned - Not Yet Qualified"
OVERDUE = "Overdue"
RENEWAL_OVERDUE = "Renewal Overdue"

STATUS = "normalized_compliance_status"
DUE_SOON_DAYS = 90

# Maps each report column to the status it counts.
STATUS_COLUMNS = {
    "qualified": QUALIFIED,
    "renewal_due_soon": RENEWAL_DUE_SOON,
    "not_yet_qualified": NOT_YET_QUALIFIED,
    "overdue": OVERDUE,
    "renewal_overdue": RENEWAL_OVERDUE,
}


def is_qualified() -> Column:
    """Return whether the training is complete and still valid."""
    return col(STATUS).isin(QUALIFIED, RENEWAL_DUE_SOON)


def is_overdue() -> Column:
    """Return whether the training or its renewal is overdue."""
    return col(STATUS).isin(OVERDUE, RENEWAL_OVERDUE)


def status_counts() -> list[Column]:
    """Return one count aggregate per status."""
    return [
        count_if(col(STATUS) == status).alias(name)
        for name, status in STATUS_COLUMNS.items()
    ]


def with_status(records: DataFrame, as_of_date: Column) -> DataFrame:
    """Add ``renewal_due_at``, the normalized status and ``days_until_due`` to records with ``renewal_days``.

    Open training is overdue on its due date, whereas a renewal is overdue only after its due date.
    """
    is_open = col("completed_at").isNull()
    days_left = col("days_until_due")
    next_due = when(is_open, col("due_at")).otherwise(col("renewal_due_at"))
    open_status = when(days_left <= 0, OVERDUE).otherwise(NOT_YET_QUALIFIED)
    completed_status = (
        when(days_left < 0, RENEWAL_OVERDUE)
        .when(days_left <= DUE_SOON_DAYS, RENEWAL_DUE_SOON)
        .otherwise(QUALIFIED)
    )
    return (
        records.withColumn("renewal_due_at", date_add("completed_at", "renewal_days"))
        .withColumn("days_until_due", datediff(next_due, as_of_date))
        .withColumn(STATUS, when(is_open, open_status).otherwise(completed_status))
    )


def with_display_columns(
    records: DataFrame, show_open_renewals: bool = False
) -> DataFrame:
    """Add the learning system's display status and dates to records that have a status and a due date.

    A due date is displayed only when action is needed. The learning system hides it for open training that is
    renewable; set ``show_open_renewals`` to display it anyway.
    """
    status = col(STATUS)
    is_open = col("completed_at").isNull()
    display_status = (
        when(status == OVERDUE, "Overdue")
        .when(is_open, "Assigned")
        .when(col("completed_at") > col("training_due_at"), "Completed Late")
        .otherwise("Completed on time")
    )
    show_training_due_date = (
        is_open if show_open_renewals else is_open & col("renewal_days").isNull()
    )
    display_due_date = when(show_training_due_date, col("training_due_at")).when(
        status.isin(RENEWAL_DUE_SOON, RENEWAL_OVERDUE), col("renewal_due_at")
    )
    return records.withColumns(
        {
            # Hard-code the time of day: in some time zones, DST transitions skip midnight.
            "renewal_due_display": date_format(
                "renewal_due_at", "MMM dd, yyyy', 12:00 AM'"
            ),
            "source_system_compliance_status": display_status,
            "assignment_due_date_display": display_due_date,
        }
    )
