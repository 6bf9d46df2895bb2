"""Store token ids in compressed binary shards with random access to individual documents.

A store is a directory with three parts:

- ``data``: shards in the Zstandard seekable format, one frame of little-endian ids per document;
- ``index``: a Parquet table with the shard and frame of each document;
- ``shards``: a Parquet table of the shards in order, with each shard's starting token offset. It is written last.

Every task attempt writes a uniquely named file, and only attempts that Spark commits are recorded in the tables.
Lost executors and speculative tasks can therefore leave orphan files, but never corrupt the store.
"""

import json
import re
import string
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from plantlake.config import get_shuffle_partitions
from plantlake.llm.columns import text_or_empty
from plantlake.llm.seekable import SeekableReader, SeekableWriter
from plantlake.llm.tasks import SLICE_BYTES, per_worker, prepare_workers, iter_slices
from plantlake.llm.words import (
    WordCache,
    build_byte_mask,
    lengths_to_offsets,
    split_words,
)
from plantlake.operators.joins import broadcast_if_small, semi_join_keys
from plantlake.sources.files import HadoopFileSystem

_IS_SPACE = build_byte_mask(string.whitespace.encode())
_IS_LETTER = build_byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = build_byte_mask(string.punctuation.encode())


def _find_byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where byte-level BPE always splits: at the start of whitespace, and between letters and punctuation."""
    may_end_space = data <= ord(" ")
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    return (
        _IS_SPACE[data[1:]] & ~may_end_space[:-1]
        | _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
    )


def _supports_byte_level_split(config: dict) -> bool:
    """Check whether splitting a text at ``_find_byte_level_boundaries`` leaves the tokenizer's output unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not config["model"].get("dropout")
    )


def _encode_words(tokenizer: Tokenizer, id_type: np.dtype, words: pa.Array) -> pa.Array:
    encoding = tokenizer.encode(
        words.cast(pa.string()).to_pylist(),
        is_pretokenized=True,
        add_special_tokens=False,
    )
    lengths = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.array(encoding.ids, id_type)
    )


class _Encoder:
    """Tokenizes texts and serializes their ids into frame payloads."""

    def __init__(
        self, tokenizer_json: str, by_word: bool, end_id: int, read_special_tokens: bool
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = not read_special_tokens
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._added_token = "|".join(map(re.escape, added_tokens)) or r"\z."
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else "<u4"
        )
        self._end = np.array(end_id, self.id_type).tobytes()
        self._words = (
            WordCache(partial(_encode_words, self._tokenizer, self.id_type))
            if by_word
            else None
        )

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        ids_per_text = self._by_word(texts) if self._words else map(self._whole, texts)
        return (
            np.asarray(token_ids, self.id_type).tobytes() + self._end
            for token_ids in ids_per_text
        )

    def _whole(self, text: pa.Scalar) -> list[int]:
        return self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids

    def _by_word(self, texts: pa.Array) -> list:
        words, offsets = split_words(texts, _find_byte_level_boundaries)
        cached_ids, indices = self._words.lookup(words)
        ids_per_word = cached_ids.take(indices)
        ids_per_text = np.split(
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[offsets[1:-1]],
        )
        # Added tokens, such as special tokens, may span a word boundary, so re-encode those texts unsplit.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, self._added_token)
        ).to_pylist():
            ids_per_text[row] = self._whole(texts[row])
        return ids_per_text


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    uri = urlparse(path)
    if uri.scheme == "file":
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(
        uri._replace(scheme="s3").geturl() if uri.scheme == "s3a" else path
    )


def _write_shard(
    folder: str,
    encoder: Callable[[], _Encoder],
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encode = encoder()
    shard_id = TaskContext.get().partitionId()
    id_bytes = encode.id_type.itemsize
    file_name = f"{shard_id:06d}-{uuid4().hex}.u{8 * id_bytes}.zst"
    fs, data_dir = _resolve_filesystem(f"{folder}/data")
    fs.create_dir(data_dir)
    with fs.open_output_stream(
        f"{data_dir}/{file_name}", compression=None, buffer_size=1 << 20
    ) as stream:
        writer = SeekableWriter(stream, level)
        for batch in chain([first_batch], batches):
            payloads = chain.from_iterable(map(encode, iter_slices(batch["text"])))
            frame_indices, n_tokens = zip(
                *(
                    (writer.append(payload), len(payload) // id_bytes)
                    for payload in payloads
                )
            )
            shard_metadata = {
                "shard": shard_id,
                "file": file_name,
                "id_bytes": id_bytes,
            }
            columns = {
                "doc_id": batch["doc_id"],
                "frame": pa.array(frame_indices),
                "n_tokens": pa.array(n_tokens),
            }
            yield pa.record_batch(
                columns
                | {
                    name: pa.repeat(value, len(batch))
                    for name, value in shard_metadata.items()
                }
            )
        writer.finish()


def write_token_store(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int = 0,
    level: int = 3,
    read_special_tokens: bool = False,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode each full text with a ``tokenizers`` file, append ``end_id``, and write the ids to a new folder.

    Documents are sorted by ascending integer id, nulls first, with ties broken by text. Duplicate rows are
    preserved. Null and empty texts encode to just ``end_id``. Special token strings in a text are encoded as
    plain text unless ``read_special_tokens`` is set. Other columns are ignored, and an empty DataFrame
    produces a store with no shards.

    There is one shard per range partition, so ``spark.sql.shuffle.partitions`` controls shard size. Executors
    access the folder through ``pyarrow.fs``. ``level`` is the Zstandard compression level.
    """
    spark = documents_df.sparkSession
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = _supports_byte_level_split(json.loads(tokenizer_json))
    get_encoder = per_worker(
        spark, partial(_Encoder, tokenizer_json, by_word, end_id, read_special_tokens)
    )
    texts_df = documents_df.select(
        col(doc_id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = (
        "doc_id long, frame long, n_tokens long, shard long, file string, id_bytes long"
    )
    sorted_df.mapInArrow(
        partial(_write_shard, folder, get_encoder, level), schema
    ).write.parquet(f"{folder}/index")

    index_df = spark.read.parquet(f"{folder}/index")
    shards_df = index_df.groupBy("shard", "file", "id_bytes").agg(
        F.sum("n_tokens").alias("shard_tokens")
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shards_df.withColumn("shard_start", shard_start).write.parquet(f"{folder}/shards")


def _iter_stored_documents(
    folder: str, locations: Iterator[dict]
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    for file_name, file_locations in groupby(locations, itemgetter("file")):
        fs, path = _resolve_filesystem(f"{folder}/data/{file_name}")
        with fs.open_input_file(path) as stream:
            reader = SeekableReader(stream)
            for location in file_locations:
                frame_index, id_bytes = location["frame"], location["id_bytes"]
                start = (
                    location["shard_start"]
                    + reader.content_offsets.item(frame_index) // id_bytes
                )
                yield location["doc_id"], start, np.frombuffer(
                    reader.read(frame_index), f"<u{id_bytes}"
                ).astype("<i4")


def _read_frames(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(documents: list[tuple]) -> pa.RecordBatch:
        doc_ids, starts, token_arrays = zip(*documents)
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": list(starts),
            "n_tokens": list(map(len, token_arrays)),
        }
        return pa.record_batch(
            columns
            | {
                "ids": [
                    token_ids.tobytes() if packed else token_ids
                    for token_ids in token_arrays
                ]
            }
        )

    buffer, buffered_bytes = [], 0
    for document in _iter_stored_documents(
        folder, chain.from_iterable(batch.to_pylist() for batch in batches)
    ):
        buffer.append(document)
        buffered_bytes += document[-1].nbytes
        if buffered_bytes >= SLICE_BYTES:
            yield to_record_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield to_record_batch(buffer)


def read_token_store(
    spark: SparkSession,
    folder: str,
    doc_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read stored documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids_df`` is given, only the frames of the documents in its ``doc_id`` column are fetched and
    decompressed; unknown ids are ignored. ``packed`` returns the ids as bytes of little-endian 32-bit integers
    instead of an array. A frame checksum mismatch fails the job.
    """
    prepare_workers(spark)
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    index_df = spark.read.parquet(f"{folder}/index").select("doc_id", "shard", "frame")
    if doc_ids_df is not None:
        index_df = semi_join_keys(index_df, doc_ids_df.select("doc_id"))
    # Index rows are much smaller than the frames they reference, so their size must not determine the parallelism.
    locations_df = index_df.join(
        broadcast_if_small(spark.read.parquet(f"{folder}/shards")), "shard"
    )
    locations_df = locations_df.repartitionByRange(
        get_shuffle_partitions(spark), "shard", "frame"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return locations_df.sortWithinPartitions("shard", "frame").mapInArrow(
        partial(_read_frames, folder, packed), schema
    )
