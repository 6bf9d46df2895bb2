"""Input table definitions for the corpus and file locations of the public tokenizers."""

import os
from pathlib import Path

from plantlake.sources.tables import RawTable

DOCUMENTS = RawTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = RawTable("pages", "page_id bigint, url string, html string")
BENCHMARK = RawTable("benchmark", "item_id bigint, text string")
EMBEDDINGS = RawTable("embeddings", "vec_id bigint, embedding array<float>")

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). It need not exist on executors."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
