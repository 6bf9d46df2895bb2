"""Represent a vector column as a tall MLlib ``BlockMatrix``, with the two matrix products needed for whitening.

``BlockMatrix.multiply`` sends all blocks that contribute to a result partition to one task, and partitions the
result as if it were square. By default, it would compute the scatter matrix of a tall matrix in a single task. Both
products are therefore laid out so that a task holds about ``_BLOCKS_PER_TASK`` blocks regardless of the row count.
The driver sees only the block indices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    mode,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from plantlake.functions import ColumnOrName, as_column
from plantlake.llm.tasks import prepare_workers
from plantlake.llm.words import lengths_to_offsets
from plantlake.sources.checkpoints import materialize

BLOCK_BYTES = 16 << 20
_BLOCKS_PER_TASK = 8
_DENSE_MATRIX_TYPE = 1
_ZSTD_WRITE_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=_ZSTD_WRITE_OPTIONS) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(content: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _rebatch_into_tables(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of at most ``max_rows`` rows, flushing early if wide rows exceed the byte limit."""
    pending, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            pending.append(batch[: max_rows - num_rows])
            batch = batch[len(pending[-1]) :]
            num_rows = num_rows + len(pending[-1])
            num_bytes = num_bytes + pending[-1].nbytes
            if num_rows == max_rows or num_bytes > 2 * BLOCK_BYTES:
                yield pa.Table.from_batches(pending)
                pending, num_rows, num_bytes = [], 0, 0
    if pending:
        yield pa.Table.from_batches(pending)


def _build_block_record(rows: bytes, values: np.ndarray) -> pa.RecordBatch:
    vectors = _serialize_table(pa.table({"value": values.ravel()}))
    return pa.record_batch(
        {
            "rows": [rows],
            "vectors": [vectors],
            "count": [len(values)],
            "sums": [values.sum(axis=0)],
        }
    )


def _pack_blocks(
    width: int, height: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows into blocks. The last column holds the vectors and is replaced by a not-null flag in the stored rows."""
    for table in _rebatch_into_tables(batches, height):
        vectors = table.columns[-1].combine_chunks()
        rows = table.set_column(
            table.num_columns - 1, table.column_names[-1], vectors.is_valid()
        )
        yield _build_block_record(
            _serialize_table(rows), vectors.flatten().to_numpy().reshape(-1, width)
        )


def _unpack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, vectors in zip(
            map(_deserialize_table, batch["rows"]),
            map(_deserialize_table, batch["vectors"]),
        ):
            has_vector = rows.columns[-1].to_numpy()
            values = vectors[0].combine_chunks()
            vector_array = pa.ListArray.from_arrays(
                lengths_to_offsets(has_vector * width),
                values,
                mask=pa.array(~has_vector),
            )
            yield from rows.set_column(
                rows.num_columns - 1, rows.column_names[-1], vector_array
            ).to_batches()


def _to_matrix_block(index: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    """Build one (index, matrix) record for an MLlib ``BlockMatrix``. MLlib marks row-major blocks as transposed."""
    matrix_type = to_arrow_type(MatrixUDT.sqlType())
    field_values = (_DENSE_MATRIX_TYPE, *values.shape, None, None, values.ravel(), True)
    matrix = pa.StructArray.from_arrays(
        [pa.array([v], field.type) for v, field in zip(field_values, matrix_type)],
        type=matrix_type,
    )
    return pa.record_batch({"index": index, "matrix": matrix})


def _center_blocks(
    mean: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for position, vectors in enumerate(map(_deserialize_table, batch["vectors"])):
            yield _to_matrix_block(
                batch["index"].slice(position, 1),
                vectors[0].to_numpy().reshape(-1, len(mean)) - mean,
            )


def _replicate_block(
    values: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        _to_matrix_block(batch[0].slice(position, 1), values)
        for batch in batches
        for position in range(len(batch))
    )


def _repack_blocks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert MLlib's column-major products back to block records. A block without vectors has a null product."""
    for batch in batches:
        for rows, product in zip(batch["rows"], batch["matrix"]):
            values = (
                product["values"].values.to_numpy() if product.is_valid else np.empty(0)
            )
            yield _build_block_record(rows.as_py(), values.reshape(width, -1).T)


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        matrix["values"].values.to_numpy()
        for batch in batches
        for matrix in batch["matrix"]
    )
    yield pa.record_batch({"value": sum(entries)})


def _block_index(row: Column, column: Column) -> Column:
    return struct(
        row.cast("long").alias("row"), column.cast("long").alias("column")
    ).alias("index")


def _build_block_matrix(
    indexed_df: DataFrame,
    fill: partial,
    block_shape: tuple[int, int],
    grid: tuple[int, int],
) -> BlockMatrix:
    # The RDD constructor would pickle every entry; a DataFrame reaches the JVM as Arrow buffers.
    blocks_df = indexed_df.mapInArrow(
        fill, StructType([indexed_df.schema["index"]]).add("matrix", MatrixUDT())
    )
    matrix_shape = (per_block * count for per_block, count in zip(block_shape, grid))
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", blocks_df, *block_shape, *matrix_shape),
        *block_shape,
    )


def _product_blocks(left: BlockMatrix, right: BlockMatrix, splits: int) -> DataFrame:
    """Compute ``left.multiply(right)`` with the inner dimension split across tasks, which only the JVM API supports."""
    product = left._java_matrix_wrapper.call(
        "multiply", right._java_matrix_wrapper._java_model, splits
    )
    return callMLlibFunc("getMatrixBlocks", product).selectExpr(
        "_1._1 AS row", "_1._2 AS column", "_2 AS matrix"
    )


def is_finite(vector: ColumnOrName) -> Column:
    """Return whether an array contains only finite numbers, or null for a null array."""
    doubles = as_column(vector).cast("array<double>")
    # Spark orders NaN above infinity, and array_contains returns null if there is no match but a null element.
    no_null_or_neg_inf = ~array_contains(doubles, float("-inf"))
    return no_null_or_neg_inf & (coalesce(array_max(doubles), lit(0.0)) < float("inf"))


@dataclass(frozen=True)
class RowBlocks:
    """Rows packed into blocks, each with a matrix of its rows' vectors. Materialized to keep row positions stable."""

    _SCHEMA = "rows binary, vectors binary, count bigint, sums array<double>"

    blocks: DataFrame
    row_schema: StructType
    width: int
    height: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        vector: str,
        width: int | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> RowBlocks:
        """Pack each partition into blocks without a shuffle. Matrices include only finite vectors of length ``width``.

        ``width`` defaults to the most common length of the finite, non-empty vectors; ties go to the larger length.
        """
        prepare_workers(rows.sparkSession)
        if width is None:
            lengths_df = rows.select(
                when(is_finite(vector), F.size(vector)).alias("length")
            ).where("length > 0")
            width = (
                lengths_df.agg(-mode(-col("length"), deterministic=True)).first()[0]
                or 1
            )
        valid_vector = when(
            is_finite(vector) & (F.size(vector) == width),
            col(vector).cast("array<double>"),
        )
        height = max(1, block_bytes // (8 * width))
        positional_df = rows.select("*", valid_vector).toDF(
            *(f"_{position}" for position in range(len(rows.columns) + 1))
        )
        blocks_df = positional_df.mapInArrow(
            partial(_pack_blocks, width, height), cls._SCHEMA
        )
        return cls(cls._store(blocks_df), rows.schema, width, height)

    @staticmethod
    def _store(blocks_df: DataFrame) -> DataFrame:
        id_columns = {
            "partition": spark_partition_id(),
            "serial": monotonically_increasing_id(),
        }
        return materialize(blocks_df.withColumns(id_columns))

    @cached_property
    def _totals(self) -> list[float]:
        partial_sums_df = self.blocks.select(
            posexplode(array_append("sums", col("count").cast("double")))
        )
        totals = dict(partial_sums_df.groupBy("pos").sum("col").collect())
        return [totals.get(position, 0.0) for position in range(self.width + 1)]

    @property
    def count(self) -> int:
        """The number of vectors."""
        return int(self._totals[-1])

    @property
    def sums(self) -> np.ndarray:
        """The element-wise sum of the vectors."""
        return np.array(self._totals[:-1])

    @property
    def mean(self) -> np.ndarray:
        """The mean of the vectors, or zeros if there are none."""
        return self.sums / max(self.count, 1)

    @cached_property
    def _numbered(self) -> tuple[DataFrame, int, int]:
        """The blocks with a consecutive 0-based ``number`` column, the block count, and the partition count."""
        partition_stats = (
            self.blocks.groupBy("partition")
            .agg(F.min("serial"), F.count("*"))
            .collect()
        )
        offsets = np.zeros(
            max((row.partition for row in partition_stats), default=0) + 1, np.int64
        )
        num_blocks = 0
        for partition, first_serial, size in sorted(partition_stats):
            offsets[partition], num_blocks = (
                num_blocks - first_serial,
                num_blocks + size,
            )
        offset_by_partition = from_json(lit(str(offsets.tolist())), "array<bigint>")
        block_id = col("serial") + offset_by_partition[col("partition")]
        return (
            self.blocks.withColumn("number", block_id),
            max(num_blocks, 1),
            max(len(partition_stats), 1),
        )

    def _centred(
        self, mean: np.ndarray, row: Column, column: Column, grid: tuple[int, int]
    ) -> BlockMatrix:
        """Build the mean-centered matrix. ``row`` and ``column`` map each block's ``number`` to its grid position."""
        indexed_df = (
            self._numbered[0]
            .where("count > 0")
            .select(_block_index(row, column), "vectors")
        )
        return _build_block_matrix(
            indexed_df, partial(_center_blocks, mean), (self.height, self.width), grid
        )

    def covariance(self) -> np.ndarray:
        """Return the covariance ``X.T @ X / count`` of the centered matrix ``X``, or zeros if there are no vectors.

        Every task produces a full scatter matrix, which for wide vectors is nearly as large as the task's input. To
        avoid summing them all in one task, the transposed operand is staggered across several block columns. The
        product has one block per column, giving a two-level aggregation with a fan-in of about sqrt(tasks) per level.
        """
        if not self.count:
            return np.zeros((self.width, self.width))
        (_, num_blocks, num_partitions), block_id = self._numbered, col("number")
        num_groups = isqrt(num_partitions)
        splits = ceil(max(num_partitions, num_blocks / _BLOCKS_PER_TASK) / num_groups)
        tall = self._centred(self.mean, block_id, lit(0), (num_blocks, 1))
        staggered = self._centred(
            self.mean,
            block_id,
            floor(block_id / splits) % num_groups,
            (num_blocks, num_groups),
        )
        partial_sums_df = _product_blocks(staggered.transpose(), tall, splits).select(
            "matrix"
        )
        scatter = (
            partial_sums_df.repartition(1)
            .mapInArrow(_sum_blocks, "value double")
            .toArrow()["value"]
            .to_numpy()
        )
        return scatter.reshape(self.width, self.width) / self.count

    def project(self, mean: np.ndarray, matrix: np.ndarray) -> RowBlocks:
        """Return the same rows with each vector replaced by ``(vector - mean) @ matrix``.

        The blocks are arranged in a square grid and multiplied by a block-diagonal matrix of copies of ``matrix``.
        """
        numbered_df, num_blocks, num_partitions = self._numbered
        grid_size = isqrt(num_blocks)
        width = matrix.shape[1]
        block_id = col("number")
        diagonal_df = self.blocks.sparkSession.range(grid_size, numPartitions=1).select(
            _block_index(col("id"), col("id"))
        )
        block_diagonal = _build_block_matrix(
            diagonal_df,
            partial(_replicate_block, matrix),
            matrix.shape,
            (grid_size, grid_size),
        )
        centered = self._centred(
            mean,
            floor(block_id / grid_size),
            block_id % grid_size,
            (ceil(num_blocks / grid_size), grid_size),
        )
        product_df = _product_blocks(
            centered,
            block_diagonal,
            ceil(num_blocks / (num_partitions * _BLOCKS_PER_TASK)),
        )
        projected_df = product_df.select(
            (col("row") * grid_size + col("column")).alias("number"), "matrix"
        )
        joined_df = numbered_df.select("number", "rows").join(
            projected_df.hint("merge"), "number", "left"
        )
        blocks_df = self._store(
            joined_df.mapInArrow(partial(_repack_blocks, width), self._SCHEMA)
        )
        return RowBlocks(blocks_df, self.row_schema, width, self.height)

    def to_rows(self, vector: str) -> DataFrame:
        """Unpack the rows with their vectors (null if missing) in column ``vector``, replacing any column of that name."""
        types = [
            *(field.dataType for field in self.row_schema),
            ArrayType(DoubleType()),
        ]
        positional_schema = StructType(
            [
                StructField(f"_{position}", data_type)
                for position, data_type in enumerate(types)
            ]
        )
        df = self.blocks.select("rows", "vectors").mapInArrow(
            partial(_unpack_blocks, self.width), positional_schema
        )
        other_columns = [
            df[i].alias(name)
            for i, name in enumerate(self.row_schema.names)
            if name.lower() != vector.lower()
        ]
        return df.select(*other_columns, df[len(self.row_schema)].alias(vector))
