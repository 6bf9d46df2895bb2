"""Turn raw documents into training token ids: filter by language, deduplicate, decontaminate, redact, encode.

Each stage takes a session, the previous stage's output, and the input directory. All stages but the last return
the ``documents`` schema. Extra columns are dropped, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, length, size, when, xxhash64

from plantlake.llm.decontamination import find_benchmark_overlap
from plantlake.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from plantlake.llm.language_id import fit_language_model, identify_language
from plantlake.llm.near_duplicates import drop_near_duplicates
from plantlake.llm.piece_encoding import encode_pieces
from plantlake.llm.secret_examples import generate_synthetic_findings
from plantlake.llm.secret_scan import fit_secret_model, scan_secrets
from plantlake.sources.warehouse import Warehouse

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and keep those that score at least ``MIN_LANGUAGE_SCORE``.

    Null texts and texts without letters are dropped. If no document has a ``lang``, the result is empty. A null
    ``lang`` is filled with the prediction. Texts are not truncated. A text tied between two languages scores at
    most 0.5, so it is kept only at exactly 0.5. Duplicate rows are all kept or all dropped.
    """
    model = fit_language_model(docs, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    known_df = identify_language(docs.select(*COLUMNS), model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return known_df.withColumn("lang", coalesce("lang", "lang_pred")).select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Texts are not truncated, and the 0.75 similarity threshold is inclusive. If several rows share a retained id,
    only one is kept. Rows with a null or empty text or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Texts are not truncated. Null and empty texts are kept. Rows are evaluated independently, so there are no
    ties and duplicate rows are all kept or all dropped.
    """
    scanned_df = find_benchmark_overlap(
        docs.select(*COLUMNS), BENCHMARK.read(spark, sf_dir)
    )
    return scanned_df.filter("n_hit = 0").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. All rows are kept, including duplicates.

    Texts are not truncated. Clean, null and empty texts are unchanged. A candidate secret is not redacted if the
    tree ensemble's vote is tied.
    """
    scanned = scan_secrets(
        docs.select(*COLUMNS),
        fit_secret_model(generate_synthetic_findings(spark)),
        path="source",
    )
    n_chars = when(size("secrets") > 0, length("redacted")).otherwise(col("n_chars"))
    return scanned.withColumns({"text": col("redacted"), "n_chars": n_chars}).select(
        *COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ids and next-best segmentations.

    Texts are not truncated. Null and empty texts have no ids. Duplicate rows are kept, and identical texts get
    identical ids even when segmentations tie.
    """
    return encode_pieces(
        docs.select(*COLUMNS), get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    ).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("piece_encoding", encode),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> int:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([DOCUMENTS.path(sf_dir), BENCHMARK.path(sf_dir)])
    return (
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
        or 0
    )


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet, which also truncates the lineage.

    Tables are written to ``output_dir``, by default a new directory under ``spark.checkpoint.dir``. Rerunning an
    interrupted pipeline with the same directories resumes from the first incomplete stage. If any input file has
    changed, all stages are recomputed.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = DOCUMENTS.read(spark, sf_dir)
    recompute = False
    fingerprint = _input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        if recompute := recompute or warehouse.progress(name) != fingerprint:
            with warehouse.change() as txn:
                txn.replace(name, stage(spark, docs, sf_dir))
                txn.record(name, fingerprint)
        docs = warehouse.read(name)
    return docs
