"""Language identification using unigram models marginalised over all segmentations.

Each language is modelled as a probability distribution over the pieces of one fixed, public vocabulary. The
likelihood of a text is summed over all of its segmentations using the forward algorithm. The distributions are
fitted to labelled text by expectation maximisation (EM); the vocabulary itself never changes.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    get,
    lit,
    pmod,
    struct,
    xxhash64,
)

from plantlake.llm.columns import expand_struct
from plantlake.llm.lattice import Lattice, Vocabulary
from plantlake.llm.tasks import annotate, per_worker, iter_slices
from plantlake.llm.words import WordCache, reduce_segments
from plantlake.sources.checkpoints import materialize

UNDETERMINED = "und"
# Caps the size of the broadcast model: 64 MB for a vocabulary of 32,000 pieces.
MAX_LANGUAGES = 500

_LANGUAGES_PER_PASS = 8
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and piece log-probabilities for each language, sorted by language name."""

    piece_model: bytes
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def word_likelihoods(
    vocabulary: Vocabulary, log_probabilities: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return each word's log-likelihood over all segmentations, as a struct with one field per distribution."""
    lattice = Lattice(vocabulary, words)
    span_offsets, columns = lattice.by_word(lattice.span_ends), []
    for start in range(0, len(log_probabilities), _LANGUAGES_PER_PASS):
        weights = np.ascontiguousarray(
            log_probabilities[start : start + _LANGUAGES_PER_PASS].T, float
        )
        span_scores = lattice.forward(weights, np.logaddexp, by_piece=True)[
            lattice.span_ends
        ]
        columns += [reduce_segments(column, span_offsets) for column in span_scores.T]
    field_names = [str(position) for position in range(len(columns))]
    return pa.StructArray.from_arrays(
        [column.astype(np.float32) for column in columns], field_names
    )


def _count_words(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words, counts = vocabulary.words(texts)[0].value_counts().flatten()
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(words)),
                        "word": words,
                        "count": counts,
                    }
                )


def _expected_piece_counts(
    vocabulary: Vocabulary,
    log_probabilities: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> pa.RecordBatch:
    """Compute a partition's expected piece counts as a sparse language-by-piece matrix, plus a log-likelihood column."""
    totals = np.zeros((len(log_probabilities), vocabulary.size + 1))
    for batch in batches:
        lattice = Lattice(vocabulary, batch["word"])
        languages = batch["language"].to_numpy()
        counts = batch["count"].to_numpy()
        node_word = np.repeat(np.arange(len(batch)), np.diff(lattice.word_offsets))[
            lattice.place - 1
        ]
        edge_language = languages[node_word[lattice.target]]
        span_word = node_word[lattice.span_ends]
        weights = log_probabilities[edge_language, lattice.piece].astype(float)
        forward_scores = lattice.forward(weights, np.logaddexp)
        np.add.at(
            totals,
            (edge_language, lattice.piece),
            lattice.expected_use(weights, forward_scores, counts[span_word]),
        )
        np.add.at(
            totals[:, -1],
            languages[span_word],
            forward_scores[lattice.span_ends] * counts[span_word],
        )
    flat_indices = np.flatnonzero(totals)
    return pa.record_batch(
        {"cell": flat_indices, "total": totals.ravel()[flat_indices]}
    )


def _fit_em(
    model: LanguageModel, texts: DataFrame, smoothing: float, tolerance: float
) -> LanguageModel:
    spark = texts.sparkSession
    get_vocabulary = per_worker(spark, partial(Vocabulary, model.piece_model))
    word_counts = texts.mapInArrow(
        lambda batches: _count_words(get_vocabulary(), batches),
        "language int, word binary, count long",
    )
    word_counts = materialize(
        word_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )

    def run_e_step(log_probabilities: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        broadcast_log_probs = spark.sparkContext.broadcast(log_probabilities)
        partial_totals = word_counts.mapInArrow(
            lambda batches: iter(
                [
                    _expected_piece_counts(
                        get_vocabulary(), broadcast_log_probs.value, batches
                    )
                ]
            ),
            "cell long, total double",
        )
        flat_indices, sums = (
            partial_totals.groupBy("cell").sum("total").toArrow().columns
        )
        broadcast_log_probs.destroy()
        totals = np.zeros(np.add(log_probabilities.shape, (0, 1)))
        totals.ravel()[flat_indices.to_numpy()] = sums.to_numpy()
        return totals[:, :-1] + smoothing, totals[:, -1]

    best_log_likelihoods = np.full(len(model.languages), -np.inf)
    while True:
        counts, log_likelihoods = run_e_step(model.log_probabilities)
        model = replace(
            model,
            log_probabilities=np.log(counts / counts.sum(1, keepdims=True)).astype(
                np.float32
            ),
        )
        if np.all(
            log_likelihoods - best_log_likelihoods
            <= tolerance * np.abs(log_likelihoods)
        ):
            return model
        best_log_likelihoods = np.maximum(best_log_likelihoods, log_likelihoods)


def fit_language_model(
    labelled_df: DataFrame,
    model_file: str | Path,
    text: str = "text",
    lang: str = "lang",
    texts_per_language: int | None = 2000,
    smoothing: float = 0.01,
    tolerance: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities for each language label over the vocabulary of a SentencePiece model.

    Rows with no label or no letters are ignored; if none remain, the model has no languages. Priors are computed
    from all remaining rows. Piece probabilities are fitted on a deduplicated, hash-based sample of about
    ``texts_per_language`` texts per language, or on all distinct texts if it is None. ``smoothing`` is added to
    every piece count. Fitting stops when no language's log-likelihood improves by more than the relative
    ``tolerance``.

    Raises ``ValueError`` for more than ``MAX_LANGUAGES`` (500) labels, because every worker holds the full model:
    128 KB per language for 32,000 pieces, plus twice that during fitting.
    """
    piece_model = Path(model_file).read_bytes()
    rows = labelled_df.select(
        col(lang).cast("string").alias("lang"), col(text).alias("text")
    )
    rows = rows.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_stats = rows.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    lang_stats = lang_stats.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")

    n_pieces = Vocabulary(piece_model).size
    row_counts = np.array([stats.rows for stats in lang_stats])
    uniform_log_probs = np.full(
        (len(lang_stats), n_pieces), -np.log(n_pieces), np.float32
    )
    languages = tuple(stats.lang for stats in lang_stats)
    model = LanguageModel(
        piece_model, languages, np.log(row_counts / row_counts.sum()), uniform_log_probs
    )
    if not languages:
        return model

    language_index = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    if texts_per_language is not None:
        sample_fraction = get(
            lit([texts_per_language / stats.texts for stats in lang_stats]),
            language_index,
        )
        rows = rows.filter(
            pmod(xxhash64("lang", "text"), lit(1 << 52)) < sample_fraction * (1 << 52)
        )
    return _fit_em(
        model,
        rows.select(language_index.alias("language"), "text").distinct(),
        smoothing,
        tolerance,
    )


class _LanguageClassifier:
    def __init__(self, model: LanguageModel) -> None:
        self._vocabulary = vocabulary = Vocabulary(model.piece_model)
        background_log_probs = np.full(
            (1, vocabulary.size), -np.log(vocabulary.size), np.float32
        )
        self._likelihoods = WordCache(
            partial(
                word_likelihoods,
                vocabulary,
                np.concatenate([model.log_probabilities, background_log_probs]),
            )
        )
        self._log_priors = np.append(model.log_priors, model.log_priors.min())
        self._languages = pa.array(model.languages)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._vocabulary.words(texts)
        word_scores, positions = self._likelihoods.lookup(words)
        log_likelihoods = [
            reduce_segments(column.to_numpy()[positions].astype(float), offsets)
            for column in word_scores.flatten()
        ]
        log_joint = np.stack(log_likelihoods, axis=1) + self._log_priors
        posterior = np.exp(
            log_joint[:, :-1].max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        )
        predictions = self._languages.take(log_joint[:, :-1].argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        columns = [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, posterior, 0.0),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def identify_language(
    rows: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most probable language of each full text, and ``score``, its posterior probability.

    The posterior is normalised against an extra uniform background model with the prior of the rarest language,
    so text in an unknown language scores near 0. Ties are broken by language name in ascending order. Null
    texts and texts with no letters are labelled ``und`` with score 0, as are all texts when the model has no
    languages.
    """
    if not model.languages:
        return expand_struct(
            rows, struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        )
    return annotate(rows, text, partial(_LanguageClassifier, model), _PREDICTION_TYPE)
