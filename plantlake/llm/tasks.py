"""Helpers for applying Python functions to a partition's texts in slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import TypeVar
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from plantlake.llm.columns import text_or_empty, expand_struct
from plantlake.sources.checkpoints import get_checkpoint_dir
from plantlake.sources.files import HadoopFileSystem

SLICE_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20

State = TypeVar("State")
TextFunction = Callable[[pa.Array], pa.Array]

_contexts_with_library = WeakSet()
_worker_state: dict[str, object] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers, including on executors added later, and cap the Arrow batch size.

    Spark's default lets a batch of texts grow to tens of megabytes, and each task holds several copies of it
    off-heap. A limit already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the library was imported from an archive, it was already shipped with --py-files.
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid4().hex}.zip"
    HadoopFileSystem(spark, archive_path).create(archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
    _contexts_with_library.add(sc)


def per_worker(
    spark: SparkSession, factory: Callable[[], State]
) -> Callable[[], State]:
    """Return a getter that tasks call to lazily build expensive per-worker state, such as a model and its caches.

    ``factory`` is broadcast, so the caller must bound its size. Each Python worker caches the state across
    tasks and evicts it when another operator requests its own state on that worker.
    """
    prepare_workers(spark)
    cache_key = uuid4().hex
    broadcast_factory = spark.sparkContext.broadcast(factory)
    return lambda: _get_or_build_state(cache_key, lambda: broadcast_factory.value())


def _get_or_build_state(cache_key: str, factory: Callable[[], State]) -> State:
    if cache_key not in _worker_state:
        _worker_state.clear()
        _worker_state[cache_key] = factory()
    return _worker_state[cache_key]


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_size`` bytes (elements for list arrays), never splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    )
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def annotate(
    df: DataFrame,
    text_col: str,
    factory: Callable[[], TextFunction],
    result: pa.StructType,
) -> DataFrame:
    """Add the ``result`` fields that a vectorized function computes from ``text_col``. Null is treated as empty text.

    ``factory`` builds the function once per worker. Only the text column is serialized to Python.
    """
    get_function = per_worker(df.sparkSession, factory)

    @arrow_udf(from_arrow_type(result))
    def annotate_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(get_function(), iter_slices(batch))
        pa.default_memory_pool().release_unused()

    return expand_struct(df, annotate_texts(text_or_empty(text_col)))


def _vectorize_text_function(
    function: Callable[[bytes], tuple], result: pa.StructType
) -> TextFunction:
    return lambda texts: pa.array(
        map(function, texts.cast(pa.binary()).to_pylist()), result
    )


def annotate_each(
    df: DataFrame,
    text_col: str,
    function: Callable[[bytes], tuple],
    result: pa.StructType,
) -> DataFrame:
    """Run ``annotate`` with a stateless function that takes a single UTF-8 encoded text."""
    return annotate(
        df, text_col, partial(_vectorize_text_function, function, result), result
    )
