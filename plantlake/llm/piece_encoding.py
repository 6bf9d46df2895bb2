"""SentencePiece encoding with the N-best segmentations of each full text, and decoding.

A forward Viterbi pass computes the best path score up to every node in the piece lattice. A backward A* search
uses these scores as its heuristic; because they are exact, complete paths are popped from the queue in descending
score order (Nagata 1994; Kudo, "Subword regularization", 2018).

No piece spans two words, so a text's lattice is a chain of word lattices. Each of its N-best paths differs from
the best path only within the N - 1 words with the smallest margin to their second-best path, so the search is
restricted to those words.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    reverse,
    size,
    struct,
    transform,
)

from plantlake.llm.columns import expand_struct, explode_structs
from plantlake.llm.lattice import Lattice, Vocabulary
from plantlake.llm.tasks import annotate, per_worker, iter_slices
from plantlake.llm.words import WordCache, from_raw_bytes, to_raw_bytes, reduce_segments

# Scores are summed as fixed-point integers so that ties don't depend on summation order.
SCORE_UNIT = 1e-6
_NO_ALTERNATIVE = np.iinfo(np.int64).max

_ID_LIST_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": _ID_LIST_TYPE}
)
_SEGMENTATIONS_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_TYPE = pa.struct(
    {
        "ids": _ID_LIST_TYPE,
        "n_pieces": pa.int64(),
        "segmentations": _SEGMENTATIONS_TYPE,
        "round_trip": pa.bool_(),
    }
)


def piece_scores(vocabulary: Vocabulary) -> np.ndarray:
    """Return the log-probability of each piece, in units of ``SCORE_UNIT``.

    A unigram model stores log-probabilities directly. A BPE model stores integer merge ranks instead, which are
    not additive, so its probabilities are derived from the piece order using Zipf's law.
    """
    scores = vocabulary.model_scores.copy()
    piece_ids = list(vocabulary.ids.values())
    if np.array_equal(scores, scores.round()):
        frequency = 1 / np.arange(1, len(piece_ids) + 1)
        scores[piece_ids] = np.log(frequency / frequency.sum())
    scores[vocabulary.byte_ids] = scores[piece_ids].min()
    return np.round(scores / SCORE_UNIT).astype(np.int64)


class _Viterbi:
    """Best-path and N-best search over the lattice of a batch of words, using forward Viterbi scores."""

    def __init__(
        self, vocabulary: Vocabulary, scores: np.ndarray, words: pa.Array
    ) -> None:
        self.lattice = lattice = Lattice(vocabulary, words)
        self.weights = scores[lattice.piece]
        self.forward = lattice.forward(self.weights, np.maximum)
        self.edge_offsets = np.append(lattice.first_edge, len(lattice.piece))
        self.span_offsets = lattice.by_word(lattice.span_ends)
        # Score lost by reaching the target node through this edge instead of along the best path.
        self.loss = (
            self.forward[lattice.target] - self.forward[lattice.source] - self.weights
        )

    def best_paths(self) -> pa.Array:
        """Return the ``ids`` and ``score`` of each word's best path, and the ``margin`` to its second-best path."""
        lattice = self.lattice
        zero_loss_edges = np.flatnonzero(self.loss == 0)
        best_edge = zero_loss_edges[
            np.searchsorted(zero_loss_edges, self.edge_offsets[1:]) - 1
        ]
        on_path = np.zeros(len(lattice.place), bool)
        nodes = lattice.span_ends
        while nodes.size:
            on_path[nodes] = True
            nodes = lattice.source[best_edge[nodes]]
            nodes = nodes[nodes != Lattice.ORIGIN]
        path = np.flatnonzero(on_path)
        path = path[np.argsort(lattice.place[path])]
        offsets = lattice.by_word(path)

        alternative_loss = self.loss.copy()
        alternative_loss[best_edge] = _NO_ALTERNATIVE
        node_margins = reduce_segments(alternative_loss, self.edge_offsets, np.minimum)
        columns = {
            "ids": pa.ListArray.from_arrays(
                offsets, lattice.piece[best_edge[path]].astype(np.int32)
            ),
            "score": reduce_segments(self.weights[best_edge[path]], offsets),
            "margin": reduce_segments(
                node_margins[path], offsets, np.minimum, _NO_ALTERNATIVE
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def search(
        self, word_indices: Sequence[int]
    ) -> Iterator[tuple[int, dict[int, list[int]]]]:
        """Run backward A* over a sequence of words, yielding each path's loss and per-word ids, best path first.

        A partial path's priority is its own score plus the forward score of its current node, expressed as the
        loss relative to the best path. Ties are broken in LIFO order, which favors longer final pieces.
        """
        lattice = self.lattice
        spans = [
            (word_pos, node)
            for word_pos, word in enumerate(word_indices)
            for node in lattice.span_ends[
                self.span_offsets[word] : self.span_offsets[word + 1]
            ].tolist()
        ]
        tiebreaker = count(0, -1)
        queue = [(0, next(tiebreaker), len(spans), Lattice.ORIGIN, None)]
        while queue:
            loss, _, span_idx, node, suffix = heapq.heappop(queue)
            if node == Lattice.ORIGIN and span_idx == 0:
                ids_by_word = defaultdict(list)
                while suffix:
                    word_pos, edge, suffix = suffix
                    ids_by_word[word_pos].append(lattice.piece.item(edge))
                yield loss, ids_by_word
                continue
            if node == Lattice.ORIGIN:
                span_idx -= 1
                node = spans[span_idx][1]
            for edge in range(
                self.edge_offsets.item(node), self.edge_offsets.item(node + 1)
            ):
                priority = loss + self.loss.item(edge), next(tiebreaker)
                heapq.heappush(
                    queue,
                    (
                        *priority,
                        span_idx,
                        lattice.source.item(edge),
                        (spans[span_idx][0], edge, suffix),
                    ),
                )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        # The extra empty entry is the fallback for all out-of-vocabulary ids.
        surfaces = [b""] * (vocabulary.size + 1)
        for text, piece_id in vocabulary.ids.items():
            surfaces[piece_id] = text.encode()
        for byte, piece_id in enumerate(vocabulary.byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())

    def __call__(self, ids: pa.Array) -> pa.Array:
        ids = ids.fill_null([])
        piece_ids = np.minimum(
            ids.flatten().fill_null(-1).to_numpy().view(np.uint32),
            len(self._surfaces) - 1,
        )
        data, piece_offsets = to_raw_bytes(self._surfaces.take(piece_ids))
        offsets = ids.offsets.to_numpy()
        texts = from_raw_bytes(data, piece_offsets[offsets - offsets[0]])
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )


class _Encoder:
    def __init__(self, model: bytes, n_best: int) -> None:
        self._vocabulary = vocabulary = Vocabulary(model)
        self._n_best = n_best
        self._viterbi = viterbi = partial(
            _Viterbi, vocabulary, piece_scores(vocabulary)
        )
        self._best = WordCache(lambda words: viterbi(words).best_paths())
        self._decode = _Decoder(vocabulary)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, offsets = self._vocabulary.words(texts)
        cached_paths, positions = self._best.lookup(words)
        word_ids = cached_paths.field("ids").take(positions)
        id_offsets = word_ids.offsets.to_numpy()[offsets]
        ids = pa.ListArray.from_arrays(id_offsets, word_ids.values)
        scores = reduce_segments(
            cached_paths.field("score").to_numpy()[positions], offsets
        )
        margins = cached_paths.field("margin").to_numpy()[positions]
        ambiguous_words = [
            start + self._contested(margins[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        segmentations = pa.array(
            self._segmentations(words, word_ids, scores, id_offsets, ambiguous_words),
            _SEGMENTATIONS_TYPE,
        )
        round_trip = pc.equal(self._decode(ids), texts.cast(pa.binary()))
        columns = [ids, np.diff(id_offsets).astype(np.int64), segmentations, round_trip]
        return pa.StructArray.from_arrays(columns, fields=list(_ENCODED_TYPE))

    def _contested(self, margins: np.ndarray) -> np.ndarray:
        """Return the indices of the words where an N-best path can differ from the best; ties favor earlier words."""
        closest = np.argsort(margins, kind="stable")[: self._n_best - 1]
        return np.sort(closest[margins[closest] != _NO_ALTERNATIVE])

    def _segmentations(
        self,
        words: pa.Array,
        word_ids: pa.Array,
        scores: np.ndarray,
        text_offsets: np.ndarray,
        ambiguous_words: list,
    ) -> Iterator[list[dict]]:
        """Yield each text's N-best paths through its ambiguous words, as edits to the ids of its best path."""
        encoded_words = words.take(np.concatenate(ambiguous_words)).dictionary_encode()
        viterbi = self._viterbi(encoded_words.dictionary)
        search_n_best = lru_cache(1024)(
            lambda chain: list(islice(viterbi.search(chain), self._n_best))
        )
        dictionary_indices = iter(encoded_words.indices.to_pylist())
        flat_ids = word_ids.values.to_numpy()
        id_offsets = word_ids.offsets.to_numpy()
        for score, text_offset, word_indices in zip(
            scores.tolist(), text_offsets, ambiguous_words
        ):
            starts = (id_offsets[word_indices] - text_offset).tolist()
            best_ids = [
                flat_ids[id_offsets[word] : id_offsets[word + 1]].tolist()
                for word in word_indices
            ]
            yield [
                {
                    "score": (score - loss) * SCORE_UNIT,
                    "edits": [
                        (starts[pos], len(best_ids[pos]), ids)
                        for pos, ids in path.items()
                        if ids != best_ids[pos]
                    ],
                }
                for loss, path in search_n_best(
                    tuple(islice(dictionary_indices, len(word_indices)))
                )
            ]


def encode_pieces(
    df: DataFrame, model_file: str | Path, n_best: int = 4, text: str = "text"
) -> DataFrame:
    """Add the ``n_best`` highest-scoring segmentations of each text, or all of them if it has fewer.

    ``ids`` is the best segmentation and ``n_pieces`` its length; ``round_trip`` is true if it decodes to the input.
    ``segmentations`` lists all of them, best first, each with a ``score`` (a log-probability, see ``piece_scores``)
    and its ``edits`` to the best segmentation: each edit replaces ``length`` ids at position ``start`` with ``ids``.
    Use ``expand_segmentations`` to apply the edits. Ties are ordered deterministically, based only on the text.

    Null and empty texts have one segmentation, with no ids and a score of 0. Long texts are not truncated.
    The best path may differ from the result of applying a BPE model's merges, but both decode to the same text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    return annotate(
        df,
        text,
        partial(_Encoder, Path(model_file).read_bytes(), n_best),
        _ENCODED_TYPE,
    )


def expand_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode ``encode_pieces`` output to one row per segmentation: 1-based ``rank``, ``score``, ``ids``, ``n_pieces``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_segmentation(segmentation: Column, position: Column) -> Column:
        ids = aggregate(reverse(segmentation["edits"]), col("ids"), apply_edit)
        return struct(
            (position + 1).alias("rank"),
            segmentation["score"].alias("score"),
            ids.alias("ids"),
        )

    expanded_df = explode_structs(
        encoded_df, transform("segmentations", expand_segmentation)
    )
    return expanded_df.drop("segmentations").withColumn(
        "n_pieces", size("ids").cast("long")
    )


def _load_decoder(model: bytes) -> _Decoder:
    return _Decoder(Vocabulary(model))


def decode_pieces(df: DataFrame, model_file: str | Path, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each list of piece ids.

    Null and empty lists decode to an empty string. Control, unknown, null and out-of-range ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_decoder = per_worker(
        df.sparkSession, partial(_load_decoder, Path(model_file).read_bytes())
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in map(get_decoder(), iter_slices(batch)):
                yield pa.array(
                    [text.decode(errors="replace") for text in texts.to_pylist()],
                    pa.string(),
                )

    return expand_struct(
        df, struct(decode(col(ids).try_cast("array<int>")).alias("decoded"))
    )
