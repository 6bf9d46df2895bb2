import io
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from plantlake.llm import jobs
from plantlake.llm.inputs import BPE_TOKENIZER_FILE, DOCUMENTS, get_tokenizer_path
from plantlake.llm.seekable import CorruptFileError, SeekableReader, SeekableWriter
from plantlake.llm.token_store import read_token_store, write_token_store
from tests.llm.support import EDGE_CASE_TEXTS, LONG_TEXT, read_table_rows
from tests.support import values

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def expected_token_rows(rows, tokenizer_file=BPE_TOKENIZER_FILE, end_id=0):
    """Yield ``(doc_id, start, n_tokens, ids)`` for each row in input order, using the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    start = 0
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), ids
        start += len(ids)


def read_rows_by_offset(spark, store_dir):
    return sorted(
        map(tuple, read_token_store(spark, store_dir).collect()), key=lambda row: row[1]
    )


def build_seekable_file(payloads):
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    assert list(map(writer.append, payloads)) == list(range(len(payloads)))
    writer.finish()
    return stream.getvalue()


def test_seekable_file_supports_random_access_and_standard_decompression():
    payloads = [b"first" * 100, b"", random.Random(0).randbytes(5000)]
    data = build_seekable_file(payloads)
    reader = SeekableReader(io.BytesIO(data))
    assert [reader.read(frame_index) for frame_index in (2, 0, 1)] == [
        payloads[2],
        *payloads[:2],
    ]
    assert zstandard.ZstdDecompressor().stream_reader(
        data, read_across_frames=True
    ).read() == b"".join(payloads)
    assert data[-9:] == bytes.fromhex("03000000 80 b1ea928f")


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-1],
        lambda data: data[-12:],
        lambda data: data.replace(b"q", b"x"),
    ],
)
def test_detects_corrupt_file(damage):
    # Simulated corruption: a truncated end, a truncated start, and a modified byte.
    with pytest.raises(CorruptFileError):
        SeekableReader(io.BytesIO(damage(build_seekable_file([b"a quiet text"])))).read(
            0
        )


def test_token_ids_match_tokenizer_across_texts_and_shards(
    spark, frame, configure, output_dir
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(2)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.!_",
        "  ",
        "s",
        "ll",
        "the",
        "É",
        "你",
        "1",
        "—",
    ]
    texts = [
        None,
        "",
        LONG_TEXT,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=25)) for _ in range(1500)),
    ]
    rows = [
        (None, "no id"),
        (-5, "a tie"),
        (-5, "tied"),
        (-5, "tied"),
        *enumerate(texts),
        (2**62, "last"),
    ]
    shuffled_df = frame(
        f"{DOCUMENT_SCHEMA}, shard string, frame int", rng.sample(rows, len(rows))
    )
    write_token_store(shuffled_df, output_dir, get_tokenizer_path(BPE_TOKENIZER_FILE))
    assert len(list(Path(output_dir, "data").iterdir())) > 3
    assert read_rows_by_offset(spark, output_dir) == list(expected_token_rows(rows))


def test_supports_other_tokenizers_and_ids_wider_than_16_bits(spark, frame, output_dir):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    write_token_store(
        frame(DOCUMENT_SCHEMA, rows),
        output_dir,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=70_000,
    )
    assert read_rows_by_offset(spark, output_dir) == list(
        expected_token_rows(rows, "word_bpe_49k.json", 70_000)
    )


def test_decompresses_only_requested_documents_and_ignores_orphan_files(
    spark, frame, output_dir
):
    rows = [(1, "the first document"), (2, "the second"), (3, "the third")]
    write_token_store(
        frame(DOCUMENT_SCHEMA, rows), output_dir, get_tokenizer_path(BPE_TOKENIZER_FILE)
    )
    # Simulate a corrupt first frame and a partial file left behind by a lost executor.
    (shard,) = Path(output_dir, "data").iterdir()
    shard.write_bytes(bytes(8) + shard.read_bytes()[8:])
    shard.with_name("000000-abandoned.u16.zst").write_bytes(b"half written")

    requested_df = frame("doc_id bigint", [(3,), (3,), (99,)])
    assert (
        values(read_token_store(spark, output_dir, requested_df))
        == list(expected_token_rows(rows))[2:]
    )
    with pytest.raises(PythonException, match="frame 0"):
        read_token_store(spark, output_dir).collect()


def test_parses_special_tokens_when_enabled(spark, frame, output_dir):
    df = frame(DOCUMENT_SCHEMA, [(1, "a<|endoftext|> b")])
    write_token_store(
        df, output_dir, get_tokenizer_path(BPE_TOKENIZER_FILE), read_special_tokens=True
    )
    assert read_rows_by_offset(spark, output_dir) == [(1, 0, 4, [64, 50256, 275, 0])]


def test_empty_table_produces_empty_store(spark, frame, output_dir):
    write_token_store(
        frame(DOCUMENT_SCHEMA, []), output_dir, get_tokenizer_path(BPE_TOKENIZER_FILE)
    )
    assert read_rows_by_offset(spark, output_dir) == []


def test_job_reports_offsets_token_counts_and_checksums(spark, tiny_dir):
    expected = expected_token_rows(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table_rows(DOCUMENTS, tiny_dir)
        )
    )
    checksum_rows = [
        (*metadata, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *metadata, ids in expected
    ]
    assert values(jobs.token_shards(spark, tiny_dir)) == checksum_rows
