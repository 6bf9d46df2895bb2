"""Jobs that run the operators on the full tables of an input directory, with production settings."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, sha2, size

from plantlake.llm.bpe_encoding import encode_bpe
from plantlake.llm.decontamination import find_benchmark_overlap
from plantlake.llm.fingerprints import with_fingerprints
from plantlake.llm.html_extraction import extract_main_text
from plantlake.llm.inputs import (
    BENCHMARK,
    BPE_TOKENIZER_FILE,
    DOCUMENTS,
    EMBEDDINGS,
    PAGES,
    SENTENCEPIECE_MODEL_FILE,
    get_tokenizer_path,
)
from plantlake.llm.language_id import fit_language_model, identify_language
from plantlake.llm.near_duplicates import near_duplicate_components
from plantlake.llm.periodic_runs import find_periodic_runs
from plantlake.llm.piece_encoding import encode_pieces
from plantlake.llm.secret_examples import generate_synthetic_findings
from plantlake.llm.secret_scan import fit_secret_model, scan_secrets
from plantlake.llm.token_counts import count_tokens, load_word_pieces
from plantlake.llm.token_store import read_token_store, write_token_store
from plantlake.llm.url_examples import generate_seed_urls
from plantlake.llm.url_filter import UrlRule, fit_url_model, classify_urls
from plantlake.llm.whitening import whiten
from plantlake.sources.checkpoints import get_checkpoint_dir

CRAWL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the article text of each crawled page using wrappers inferred per host."""
    extracted = extract_main_text(PAGES.read(spark, input_dir))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_findings(
    spark: SparkSession, input_dir: str, reviewed: DataFrame | None = None
) -> DataFrame:
    """Report credential locations in each document, without their values, and a hash of the redacted text.

    The random forest is trained on ``reviewed`` findings if provided, otherwise on synthetic seed data.
    """
    model = fit_secret_model(
        generate_synthetic_findings(spark) if reviewed is None else reviewed
    )
    return scan_secrets(DOCUMENTS.read(spark, input_dir), model, path="source").select(
        "doc_id",
        "n_candidates",
        size("secrets").cast("long").alias("n_secrets"),
        "secrets",
        sha2("redacted", 256).alias("redacted_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicate_components(DOCUMENTS.read(spark, input_dir))


def piece_segmentations(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with n-best segmentations and a round-trip check."""
    documents = DOCUMENTS.read(spark, input_dir).select("doc_id", "text")
    return encode_pieces(
        documents, get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    ).drop("text")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark, with a count and hash of the matching item ids."""
    return find_benchmark_overlap(
        DOCUMENTS.read(spark, input_dir), BENCHMARK.read(spark, input_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token ids to seekable shards, then read them back and return offsets and checksums."""
    store_dir = output_dir or f"{get_checkpoint_dir(spark)}/tokens-{uuid4().hex}"
    tokenizer_path = get_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
    write_token_store(
        DOCUMENTS.read(spark, input_dir),
        store_dir,
        tokenizer_path,
        read_special_tokens=True,
    )
    stored_tokens = read_token_store(spark, store_dir, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fingerprint each document by its paragraphs, so that later crawls can be compared with this one."""
    return with_fingerprints(DOCUMENTS.read(spark, input_dir)).select(
        "doc_id", "fingerprint"
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and greedy word pieces, for budgeting a training mix by source."""
    vocabulary = load_word_pieces(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(
        DOCUMENTS.read(spark, input_dir).select("doc_id", "source", "text"), vocabulary
    ).drop("text")


def document_languages(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from model training."""
    documents = DOCUMENTS.read(spark, input_dir)
    documents = documents.withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    model = fit_language_model(
        documents.filter("NOT held_out"),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def url_verdicts(
    spark: SparkSession,
    input_dir: str,
    rules: Sequence[UrlRule] = CRAWL_RULES,
    reviewed: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each crawled page by URL, falling back to a boosted-tree model when no rule matches.

    The model is trained on ``reviewed`` URLs if provided, otherwise on synthetic seed data.
    """
    pages = PAGES.read(spark, input_dir)
    model = fit_url_model(generate_seed_urls(spark) if reviewed is None else reviewed)
    return classify_urls(pages, rules, model).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def bpe_round_trips(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode each document using a lexicon of frequent corpus words, decode it, and return hashes of both results."""
    tokenizer_path = get_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
    return encode_bpe(
        DOCUMENTS.read(spark, input_dir), tokenizer_path, packed=True, round_trip=True
    ).select(
        "doc_id",
        expr("octet_length(ids) DIV 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def collapsed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find consecutively repeated word sequences in each document and return its words with the repeats collapsed."""
    return find_periodic_runs(DOCUMENTS.read(spark, input_dir)).select(
        "doc_id", "runs", "collapsed"
    )


def whitened_embeddings(
    spark: SparkSession, input_dir: str, components: int | None = None
) -> DataFrame:
    """Whiten embeddings to uncorrelated, unit-variance components, so that no direction dominates distances."""
    return whiten(EMBEDDINGS.read(spark, input_dir), components).select(
        "vec_id", "whitened"
    )
