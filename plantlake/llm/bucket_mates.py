"""Filter candidate pairs around a pivot within a single task, using only document sizes and summaries.

A *candidate group* is all documents in the MinHash buckets that share a pivot. Members of the pivot's connected
component (``group``), which may be nearly all of them, are *leaders* and are already known to be connected. Every other
member is a *probe*, and is compared with the members in other components and blocks.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from plantlake.llm.shingles import difference_lower_bound, can_meet_threshold
from plantlake.llm.words import lengths_to_offsets, to_raw_bytes

MEMBER_FIELDS = ("doc_id", "size", "block", "group", "summary")
CLOSEST_SCHEMA = (
    "doc_id bigint, size bigint, difference bigint, anchor bigint, anchor_group bigint"
)
ASSIGNMENT_SCHEMA = "doc_id bigint, size bigint, host bigint, is_visitor boolean"


class _CandidateGroupBatch:
    """A batch of pivots with their member lists flattened into contiguous arrays."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        *numeric_fields, summaries = batch[1].flatten().flatten()
        self.ids, self.sizes, self.blocks, self.groups = (
            field.to_numpy() for field in numeric_fields
        )
        self._summaries = (
            to_raw_bytes(summaries)[0].view(np.uint64).reshape(len(summaries), -1)
        )
        self._offsets = lengths_to_offsets(batch[1].value_lengths().to_numpy())
        self._circle = np.repeat(np.arange(len(batch)), np.diff(self._offsets))
        pivot_components = batch[0].to_numpy().copy()
        is_pivot = self.ids == pivot_components[self._circle]
        pivot_components[self._circle[is_pivot]] = self.groups[is_pivot]
        self.leading = self.groups == pivot_components[self._circle]

    def plausible_mates(
        self, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each probe with its candidates and their difference lower bounds. A pair of probes appears once."""
        for probe in np.flatnonzero(~self.leading):
            members = slice(*self._offsets[self._circle[probe] :][:2])
            blocks = self.blocks[members]
            sizes = self.sizes[members]
            probe_block = self.blocks[probe]
            is_host = np.where(
                self.leading[members], blocks != probe_block, blocks > probe_block
            )
            candidates = np.flatnonzero(
                is_host & (self.groups[members] != self.groups[probe])
            )
            summaries = self._summaries[members][candidates]
            differences = difference_lower_bound(
                self.sizes[probe], self._summaries[probe], sizes[candidates], summaries
            )
            if (
                may_match := can_meet_threshold(
                    differences, sizes[candidates] + self.sizes[probe], threshold
                )
            ).any():
                yield probe, members.start + candidates[may_match], differences[
                    may_match
                ]


def closest_leaders(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each candidate group and probe, yield the leader that is its most likely match, if any."""
    for candidate_groups in map(_CandidateGroupBatch, filter(len, batches)):
        rows = []
        for probe, candidates, differences in candidate_groups.plausible_mates(
            threshold
        ):
            best = np.lexsort(
                (
                    candidate_groups.ids[candidates],
                    differences,
                    ~candidate_groups.leading[candidates],
                )
            )[0]
            if candidate_groups.leading[anchor := candidates[best]]:
                probe_fields = (
                    candidate_groups.ids[probe],
                    candidate_groups.sizes[probe],
                )
                rows.append(
                    (
                        *probe_fields,
                        differences[best],
                        candidate_groups.ids[anchor],
                        candidate_groups.groups[anchor],
                    )
                )
        columns = np.array(rows, np.int64).reshape(-1, 5).T
        yield pa.record_batch(
            list(columns), ["doc_id", "size", "difference", "anchor", "anchor_group"]
        )


def plausible_seats(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each probe to its candidates' ``host`` blocks with ``is_visitor`` set, and each candidate to its own."""
    for candidate_groups in map(_CandidateGroupBatch, filter(len, batches)):
        is_candidate = np.zeros(len(candidate_groups.ids), bool)
        probes = []
        host_blocks = []
        for probe, candidates, _ in candidate_groups.plausible_mates(threshold):
            is_candidate[candidates] = True
            host_blocks += set(candidate_groups.blocks[candidates].tolist())
            probes += [probe] * (len(host_blocks) - len(probes))
        assigned = np.append(np.array(probes, np.int64), np.flatnonzero(is_candidate))
        yield pa.record_batch(
            {
                "doc_id": candidate_groups.ids[assigned],
                "size": candidate_groups.sizes[assigned],
                "host": np.append(
                    np.array(host_blocks, np.int64),
                    candidate_groups.blocks[is_candidate],
                ),
                "is_visitor": np.arange(len(assigned)) < len(probes),
            }
        )
