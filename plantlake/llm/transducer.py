"""A word-to-token-id lexicon stored as a minimal acyclic finite-state transducer (Mihov and Maurel, 2001).

Ids are emitted on the earliest arc where all words using that arc have them in common, so words share both
prefixes and suffixes. The arcs form a single Arrow table that is read directly from a memory-mapped file.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from plantlake.llm.words import lengths_to_offsets, to_raw_bytes

# An arc label is either a byte value or the end-of-word marker ``_END``.
_END, _LABELS = 256, 257
_ARC_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int64(), "ids": pa.list_(pa.int32())}
)


@dataclass(slots=True)
class _Arc:
    label: int
    ids: tuple[int, ...]
    target: int = -1


class _TransducerBuilder:
    """Incremental builder. Only the latest word's path is mutable; other states are finalized and deduplicated."""

    def __init__(self) -> None:
        self.states: dict[tuple, int] = {}
        self._path: list[list[_Arc]] = [[]]
        self._latest: tuple[int, ...] = ()

    def close_from(self, depth: int) -> None:
        while len(self._path) > depth:
            arcs = tuple((arc.label, arc.target, arc.ids) for arc in self._path.pop())
            state_id = self.states.setdefault(arcs, len(self.states))
            if self._path:
                self._path[-1][-1].target = state_id

    def add(self, labels: tuple[int, ...], ids: tuple[int, ...]) -> None:
        label_prefix_len = len(commonprefix([self._latest, labels]))
        self.close_from(label_prefix_len + 1)
        for depth in range(label_prefix_len):
            if (arc := self._path[depth][-1]).ids:
                id_prefix_len = len(commonprefix([arc.ids, ids]))
                for next_arc in self._path[depth + 1]:
                    next_arc.ids = arc.ids[id_prefix_len:] + next_arc.ids
                arc.ids, ids = arc.ids[:id_prefix_len], ids[id_prefix_len:]
        for label in labels[label_prefix_len:]:
            self._path[-1].append(_Arc(label, ids))
            self._path.append([])
            ids = ()
        self._latest = labels


def compile_transducer(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile ``(word, ids)`` pairs into the bytes of an Arrow IPC file. Words must be distinct, in any order."""
    builder = _TransducerBuilder()
    for labels, ids in sorted(((*word, _END), tuple(ids)) for word, ids in entries):
        builder.add(labels, ids)
    builder.close_from(0)
    rows = [
        (state_id * _LABELS + label, *rest)
        for arcs, state_id in builder.states.items()
        for label, *rest in arcs
    ]
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARC_SCHEMA) as writer:
        writer.write_batch(
            pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_ARC_SCHEMA)))
        )
    return sink.getvalue().to_pybytes()


def concat_list_segments(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share its pages."""

    def __init__(self, path: str) -> None:
        arcs = pa.ipc.open_file(pa.memory_map(str(path))).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._ids = arcs["ids"]
        # States are numbered in the order they are finalized, so the start state has the highest id.
        self.state_count = int(self._keys[-1]) // _LABELS + 1 if len(arcs) else 1

    def translate(self, words: pa.Array) -> pa.ListArray:
        """Return each word's ids, or an empty list if it isn't in the lexicon. Processes all words byte by byte."""
        data, offsets = to_raw_bytes(words)
        labels = np.insert(data.astype(np.int16), offsets[1:], _END)
        active = np.arange(len(words) if len(self._keys) else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self.state_count - 1)
        accepted = np.zeros(len(words), bool)
        word_indices = [active[:0]]
        visited_arcs = [active[:0]]
        while active.size:
            lookup_keys = states * _LABELS + labels[positions]
            arcs = np.searchsorted(self._keys[:-1], lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            at_end = labels[positions] == _END
            word_indices.append(active[has_arc])
            visited_arcs.append(arcs[has_arc])
            accepted[active[has_arc & at_end]] = True
            still_active = has_arc & ~at_end
            active = active[still_active]
            positions = positions[still_active] + 1
            states = self._targets[arcs[still_active]]

        word_indices = np.concatenate(word_indices)
        visited_arcs = np.concatenate(visited_arcs)
        word_indices, visited_arcs = (
            word_indices[accepted[word_indices]],
            visited_arcs[accepted[word_indices]],
        )
        output_ids = self._ids.take(
            visited_arcs[np.argsort(word_indices, kind="stable")]
        )
        return concat_list_segments(
            output_ids,
            lengths_to_offsets(np.bincount(word_indices, minlength=len(words))),
        )
