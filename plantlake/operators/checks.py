"""Data quality checks that fail a job before it publishes bad data. Error messages never include row values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from plantlake.functions import ColumnOrName


class DataQualityError(ValueError):
    """Raised when rows violate a table's data quality constraints."""


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` if ``violations_df`` has any rows."""
    if count := violations_df.count():
        raise DataQualityError(f"{message}: {count}")


def require_unique(df: DataFrame, key_columns: Sequence[str], table_name: str) -> None:
    """Raise ``DataQualityError`` if there are duplicate keys. Nulls are treated as equal."""

    def find_duplicates(*columns: ColumnOrName) -> DataFrame:
        return df.groupBy(*columns).agg(F.count("*").alias("_rows")).filter("_rows > 1")

    # Distinct hashes imply distinct keys, so the wide keys are shuffled only if a duplicate hash is found.
    if find_duplicates(xxhash64(*key_columns)).count():
        require_empty(
            find_duplicates(*key_columns),
            f"repeated keys ({', '.join(key_columns)}) in {table_name}",
        )
