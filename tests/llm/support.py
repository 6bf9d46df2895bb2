"""Shared helpers for the corpus operator tests. All texts, pages and credentials in these tests are synthetic."""

import random
from collections import Counter
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row

from plantlake.llm.inputs import BENCHMARK, DOCUMENTS
from plantlake.sources.tables import RawTable
from plantlake.sql_forms import build_sql_query
from tests.support import assert_same_table, get_physical_plan

LONG_TEXT = "a rather long text goes on\n" * 40_000 + "until its very end"
EDGE_CASE_TEXTS = [
    " ",
    "  two  spaces\tand a tab\r\nat the end  ",
    "It's they'll 'quoted' don't\n\n\nx",
    "naïve café ΣΊΣΥΦΟΣ 你好世界 🙂 \U000e0041 ▁ ﬁ",
    "a\u00a0 b \u2003c \u3000\n d\x85e\x00f\x1cg",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "1234567890 " + "=" * 70 + " " * 40 + "z" * 3000,
]


def generate_random_words(count: int, seed: object) -> list[str]:
    """Generate random words that are very unlikely to collide, within or across seeds."""
    rng = random.Random(str(seed))
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def read_table_rows(table: RawTable, input_dir: str) -> list[dict]:
    """Read all rows of a table from an input directory."""
    return pq.read_table(table.path(input_dir)).to_pylist()


def apply_to_texts(
    frame,
    operator: Callable[[DataFrame], DataFrame],
    texts: Iterable,
    column: str = "text",
) -> list[Row]:
    """Apply an operator to the texts and return the result rows in input order."""
    return sorted(
        operator(frame(f"n int, {column} string", list(enumerate(texts)))).collect(),
        key=lambda row: row.n,
    )


def assert_handles_edge_case_tables(
    frame,
    operator: Callable[[DataFrame], DataFrame],
    column: str = "text",
    value: str = "Some words.",
) -> None:
    """Assert that an annotating operator handles nulls, duplicates, conflicting or unusual column names and empty input."""
    baseline_df = operator(
        frame(f"{column} string", [(value,), (value,), (None,), ("",)])
    )
    added_columns = [name for name in baseline_df.columns if name != column]
    passthrough_columns = ["x", "count", "value", "wrapper", "digest", "a.b"]
    schema = ", ".join(
        [
            f"{column} string",
            *(
                f"`{name}` string"
                for name in [*passthrough_columns, *map(str.upper, added_columns)]
            ),
        ]
    )
    conflicting_df = frame(
        schema,
        [(text, "kept", None, *"abcdefghij") for text in (value, value, None, "")],
    )

    result = operator(conflicting_df)
    assert result.columns == [column, *passthrough_columns, *added_columns]
    rows = result.collect()
    assert {tuple(row[1 : len(passthrough_columns) + 1]) for row in rows} == {
        ("kept", None, *"abcd")
    }
    assert Counter(
        str([row[name] for name in baseline_df.columns]) for row in rows
    ) == Counter(str(list(row)) for row in baseline_df.collect())
    empty_result = operator(conflicting_df.where("false"))
    assert empty_result.columns == result.columns and empty_result.collect() == []


def assert_uses_native_expressions(df: DataFrame) -> None:
    """Assert that the physical plan uses only native Spark expressions, with no UDFs or shuffles."""
    plan = get_physical_plan(df)
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "UDF", "Exchange")
        if keyword in plan
    ]


def assert_equals_sql(df: DataFrame, query_name: str, input_dir: str) -> None:
    """Assert that a DataFrame equals the result of the named SQL query over the input directory's corpus tables."""
    with duckdb.connect() as connection:
        for table in (DOCUMENTS, BENCHMARK):
            connection.read_parquet(str(Path(table.path(input_dir)))).create_view(
                table.name
            )
        assert_same_table(
            df.toArrow(), connection.sql(build_sql_query(query_name)).to_arrow_table()
        )
