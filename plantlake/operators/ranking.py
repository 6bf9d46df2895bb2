"""Top-N rows per group.

Spark optimizes a filter on ``row_number`` into a group limit that each task applies before the shuffle,
so a hot group shuffles only its top N rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last

from plantlake.functions import ColumnOrName


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the greatest row per key by the ``order`` columns, with nulls sorting lowest. Null keys form one group."""
    return top_per_group(
        df, keys, [desc_nulls_last(column) for column in order], 1, "_rank"
    ).drop("_rank")
