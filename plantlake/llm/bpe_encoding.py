"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words to speed up encoding.

Spark counts the words in the corpus, and the most frequent ones are encoded once and compiled into a minimal
transducer that executors memory-map. All other words are encoded on the fly, so the lexicon only affects
performance: the ids always match those of the tokenizers library without added special tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, struct

from plantlake.llm.byte_pairs import ID_LIST_TYPE, BytePairModel
from plantlake.llm.columns import text_or_empty, expand_struct
from plantlake.llm.tasks import TextFunction, annotate, per_worker, iter_slices
from plantlake.llm.transducer import (
    Transducer,
    compile_transducer,
    concat_list_segments,
)
from plantlake.llm.words import from_raw_bytes, lengths_to_offsets, to_raw_bytes
from plantlake.sources.checkpoints import materialize, get_checkpoint_dir
from plantlake.sources.files import HadoopFileSystem

_PACKED_ID_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Lexicon:
    """The path of a compiled transducer on shared storage, and the SHA-256 of the tokenizer file it was built for."""

    path: str
    tokenizer_digest: str


def _count_words_in_batches(
    model: BytePairModel, max_word_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in iter_slices(batch[0]):
            word_counts = pa.record_batch(
                pc.value_counts(model.split(texts)[0]).flatten(), ["word", "count"]
            )
            yield word_counts.filter(
                pc.less_equal(pc.binary_length(word_counts["word"]), max_word_bytes)
            )
    pa.default_memory_pool().release_unused()


def count_words(
    documents: DataFrame, tokenizer: Path, max_word_bytes: int = 48, text: str = "text"
) -> DataFrame:
    """Return ``word`` and its corpus-wide ``count`` for every pre-tokenized word of at most ``max_word_bytes``."""
    get_model = per_worker(
        documents.sparkSession, partial(BytePairModel, Path(tokenizer).read_bytes())
    )
    partial_counts = documents.select(text_or_empty(text)).mapInArrow(
        lambda batches: _count_words_in_batches(get_model(), max_word_bytes, batches),
        "word binary, count bigint",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_top_words(counts: DataFrame, max_words: int) -> pa.Array:
    """Collect the most frequent words, first filtering on a minimum count derived from a histogram of the counts.

    Otherwise each partition would send its top words to one task. The histogram has under sqrt(2 * corpus words) rows.
    """
    counts = materialize(counts)
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(max_words)
        .toArrow()
    )
    top_counts = histogram["count"].to_numpy()[
        lengths_to_offsets(histogram["words"].to_numpy())[:-1] < max_words
    ]
    candidates = counts.filter(
        col("count") >= int(top_counts[-1] if top_counts.size else 0)
    )
    return (
        candidates.orderBy(desc("count"), "word")
        .limit(max_words)
        .toArrow()["word"]
        .combine_chunks()
    )


def compile_lexicon(
    documents: DataFrame,
    tokenizer: Path,
    folder: str | None = None,
    max_words: int = 100_000,
    max_word_bytes: int = 48,
    text: str = "text",
) -> Lexicon:
    """Compile and write a transducer of the most frequent words that occur at least twice, breaking ties by word.

    ``max_words`` and ``max_word_bytes`` bound the file size and driver memory. ``folder`` must be on shared storage
    and defaults to ``spark.checkpoint.dir``. Empty input produces an empty lexicon, which still encodes correctly.
    """
    spark = documents.sparkSession
    content = Path(tokenizer).read_bytes()
    model = BytePairModel(content)
    words = _collect_top_words(
        count_words(documents, tokenizer, max_word_bytes, text).filter("count > 1"),
        max_words,
    )
    path = f"{folder or get_checkpoint_dir(spark)}/lexicon-{uuid4().hex}.arrow"
    fs = HadoopFileSystem(spark, path)
    fs.create(
        path,
        compile_transducer(zip(words.to_pylist(), model.merge_all(words).to_pylist())),
    )
    return Lexicon(fs.qualified(path), sha256(content).hexdigest())


def _encode_texts(
    model: BytePairModel, transducer: Transducer, texts: pa.Array
) -> pa.ListArray:
    words, offsets = model.split(texts)
    distinct = words.dictionary_encode()
    lexicon_ids = transducer.translate(distinct.dictionary)
    misses = np.flatnonzero(lexicon_ids.value_lengths().to_numpy() == 0)
    merged_ids = model.merge_all(distinct.dictionary.take(misses))
    positions = np.arange(len(lexicon_ids))
    positions[misses] = len(lexicon_ids) + np.arange(len(misses))
    return concat_list_segments(
        pa.concat_arrays([lexicon_ids, merged_ids]).take(
            positions[distinct.indices.to_numpy()]
        ),
        offsets,
    )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    as_bytes = ids.values.to_numpy().astype(_PACKED_ID_DTYPE).view(np.uint8)
    return from_raw_bytes(as_bytes, ids.offsets.to_numpy() * _PACKED_ID_DTYPE.itemsize)


def _decode(token_bytes: pa.Array, ids: pa.Array) -> pa.Array:
    """Decode token ids to strings. ``token_bytes`` must end with an empty entry, which is used for unknown ids."""
    if pa.types.is_list(ids.type):
        flat_ids = ids.flatten().cast(pa.int64()).fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    else:
        width = _PACKED_ID_DTYPE.itemsize
        trimmed = [
            row[: len(row) - len(row) % width] for row in ids.fill_null(b"").to_pylist()
        ]
        flat_ids = np.frombuffer(b"".join(trimmed), _PACKED_ID_DTYPE)
        offsets = lengths_to_offsets(list(map(len, trimmed))) // width
    unknown_id = len(token_bytes) - 1
    data, token_offsets = to_raw_bytes(
        token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
    )
    texts = from_raw_bytes(data, token_offsets[offsets])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _build_encoder(
    content: bytes, lexicon_file: str, result: pa.StructType
) -> TextFunction:
    model = BytePairModel(content)
    transducer = Transducer(SparkFiles.get(lexicon_file))

    def encode(texts: pa.Array) -> pa.Array:
        ids = _encode_texts(model, transducer, texts)
        fields = [ids if result["ids"].type == ID_LIST_TYPE else _pack_ids(ids)]
        if "decoded" in result.names:
            fields.append(_decode(model.spellings, ids))
        return pa.StructArray.from_arrays(fields, type=result)

    return encode


def encode_bpe(
    documents: DataFrame,
    tokenizer: Path,
    lexicon: Lexicon | None = None,
    packed: bool = False,
    round_trip: bool = False,
    text: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids: an array, or little-endian 32-bit integers if ``packed``.

    ``lexicon`` may come from any corpus and is compiled from ``documents`` by default. ``round_trip`` also adds the
    output of ``decode_bpe`` without a second Python worker per task. A special token's text is encoded as that token.

    Null and empty texts produce no ids, duplicate texts and rows produce identical ids, and text and word length are
    unlimited. Empty input returns an empty result. Other columns are preserved, unless an output column replaces them.
    """
    content = Path(tokenizer).read_bytes()
    lexicon = lexicon or compile_lexicon(documents, tokenizer, text=text)
    if lexicon.tokenizer_digest != sha256(content).hexdigest():
        raise ValueError(f"{lexicon.path} was compiled for another tokenizer")
    documents.sparkSession.sparkContext.addFile(lexicon.path)
    result_type = pa.struct(
        {"ids": pa.binary() if packed else ID_LIST_TYPE}
        | ({"decoded": pa.string()} if round_trip else {})
    )
    return annotate(
        documents,
        text,
        partial(_build_encoder, content, lexicon.path.rpartition("/")[2], result_type),
        result_type,
    )


def decode_bpe(df: DataFrame, tokenizer: Path, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text for a packed or unpacked id list of any length, including special tokens.

    Null and empty lists decode to an empty string. Null, unknown and truncated ids are skipped, and invalid UTF-8
    becomes U+FFFD. Duplicate rows, empty input and other columns are handled as in ``encode_bpe``.
    """
    token_bytes = BytePairModel(Path(tokenizer).read_bytes()).spellings
    get_token_bytes = per_worker(df.sparkSession, partial(pa.array, token_bytes))

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                _decode(get_token_bytes(), chunk) for chunk in iter_slices(batch)
            )

    return expand_struct(df, struct(decode_ids(ids).alias("decoded")))
