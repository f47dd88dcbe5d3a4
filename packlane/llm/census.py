"""Compute inverted list lengths for the pigeonhole join without materializing the lists.

Each chunk of sets pre-aggregates its counts and sends one request per distinct key, so a hot key
costs its shard only one record per chunk. The shard sums the counts and responds only for keys that
can match: those that occur more than once and are a whole segment of at least one set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from packlane.llm import ragged
from packlane.llm.shards import Shards, packed_schema, unpack
from packlane.llm.tasks import Columns

_COUNT_DTYPES = {"keys": np.uint64, "wholes": np.uint16, "deletions": np.uint16}
_MAX_COUNT = 2**16 - 1

# Per-key bit flags, stored in ``traits``.
_WHOLE, _RECURS = 1, 2

REQUEST_SCHEMA = packed_schema(*_COUNT_DTYPES, "traits", "chunks")
RESPONSE_SCHEMA = packed_schema(*_COUNT_DTYPES)


@dataclass(frozen=True)
class KeyFrequencies:
    """Per-key counts of the sets that index the key as a whole segment and as a deletion."""

    keys: np.ndarray
    wholes: np.ndarray
    deletions: np.ndarray

    @classmethod
    def of(cls, responses: pa.Table) -> KeyFrequencies:
        return cls(*unpack(responses, **_COUNT_DTYPES))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the keys found and both counts for each key (0 if missing)."""
        indices = (
            pc.index_in(keys, value_set=pa.array(self.keys)).fill_null(-1).to_numpy()
        )
        wholes, deletions = (
            np.append(c, 0)[indices] for c in (self.wholes, self.deletions)
        )
        return indices >= 0, wholes, deletions


def build_count_requests(
    shards: Shards,
    chunk_id: int,
    keys: np.ndarray,
    is_whole: np.ndarray,
    is_indexed: np.ndarray,
) -> Columns:
    """Compute a chunk's partial counts for ``keys`` and pack them by destination shard."""
    aggregate = _KeyAggregate(
        keys, is_indexed & is_whole, is_indexed & ~is_whole, np.uint8(_WHOLE) * is_whole
    )
    chunk_ids = np.full(len(aggregate.traits), chunk_id, np.uint32)
    shard_ids = shards.by_hash(aggregate.counts["keys"])
    return shards.pack(
        shard_ids, **aggregate.counts, traits=aggregate.traits, chunks=chunk_ids
    )


def answer(shards: Shards, questions: pa.Table) -> Columns:
    """Sum one shard's partial counts and pack the totals for the requesting chunks."""
    *partial_counts, chunk_ids = unpack(
        questions, **_COUNT_DTYPES, traits=np.uint8, chunks=np.uint32
    )
    aggregate = _KeyAggregate(*partial_counts)
    key_indices = ragged.row_indices(aggregate.records)
    can_match = (aggregate.traits == _WHOLE | _RECURS)[key_indices]
    counts = {
        name: values[key_indices[can_match]]
        for name, values in aggregate.counts.items()
    }
    return shards.pack(chunk_ids[aggregate.order[can_match]], **counts)


class _KeyAggregate:
    """Counts aggregated by key. ``order`` sorts the input by key; ``records`` holds group sizes."""

    def __init__(
        self,
        keys: np.ndarray,
        wholes: np.ndarray,
        deletions: np.ndarray,
        traits: np.ndarray,
    ):
        self.order = np.argsort(keys)
        offsets = ragged.run_offsets(keys[self.order])
        self.records = np.diff(offsets)
        self.counts = {"keys": keys[self.order[offsets[:-1]]]}
        for name, counts in (("wholes", wholes), ("deletions", deletions)):
            sums = np.diff(ragged.lengths_to_offsets(counts[self.order])[offsets])
            self.counts[name] = np.minimum(sums, _MAX_COUNT).astype(_COUNT_DTYPES[name])
        self.traits = np.bitwise_or.reduceat(traits[self.order], offsets[:-1])
        self.traits[self.records > 1] |= _RECURS
