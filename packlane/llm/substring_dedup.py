"""Exact substring deduplication: remove every long substring that occurs more than once in a corpus.

A whole corpus is too large to suffix-sort in one task, but only suffixes with the same anchor can
match over the full length. Texts are therefore split into fragments by anchor. Fragments with a
unique anchor are skipped, and the rest are grouped by anchor into small blocks. Each block is
suffix-sorted by bucket-pointer refinement. Hashes only determine grouping; removal is based on
exact byte comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.llm import ragged
from packlane.llm.anchors import Anchors
from packlane.llm.corpus import join_on_doc_id, get_document_texts, stored
from packlane.llm.repeats import find_repeated_positions
from packlane.llm.suffix_buckets import find_repeated_suffixes
from packlane.llm.tasks import BLOCK_BYTES, Columns, map_blocks, map_groups, map_tasks
from packlane.operators.joins import broadcast_if_small, lookup_join

# Maximum number of fragments grouped under one key. Keys with more are treated as hot keys.
MAX_PIECES_PER_KEY = 8192

# A hot key's fragments are split into runs of this many windows, ending with single windows.
_REFINEMENT_RUN_LENGTHS = (16, 1)

_PIECES_PER_CALL = 2**16
_SORTED_BYTES = 2**19
_SPAN_SCHEMA = "doc_id long, begin long, end long"


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Texts are compared as UTF-8, and matches never cross document boundaries. All occurrences are
    removed, including the first, those within one document and overlapping ones. Returns
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, ``[begin, end)``) and
    ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a character.

    Null texts are treated as empty, texts shorter than ``length`` are unchanged, and very long
    texts are searched in full. Rows with the same id are deduplicated to the greatest text, and
    rows with a null id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    docs = get_document_texts(docs)
    anchors = Anchors(length)
    repeated_anchors = stored(
        find_repeated_positions(docs, anchors.pieces, BLOCK_BYTES).drop("counts")
    )
    schema = f"{_SPAN_SCHEMA}, key long, anchor int, piece binary"
    fragments = stored(
        map_tasks(
            join_on_doc_id(docs, repeated_anchors),
            partial(_extract_fragments, anchors),
            schema,
        )
    )

    local_spans = fragments.filter("key IS NULL").select("doc_id", "begin", "end")
    spans = reduce(
        DataFrame.union,
        _find_repeated_spans(fragments.filter("key IS NOT NULL"), length),
        local_spans,
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.expr("collect_list(array(begin, end)) AS spans")
    )
    docs_with_spans = join_on_doc_id(docs, stored(spans_by_doc), "left")
    docs_with_spans = docs_with_spans.withColumn(
        "spans", F.coalesce(F.flatten("spans"), F.array())
    )
    schema = "doc_id long, n_bytes long, spans array<struct<begin: long, end: long>>, kept binary"
    return map_blocks(docs_with_spans, _remove_spans, schema)


def _merge_spans(
    rows: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return them sorted."""
    begins, ends = (
        np.sort(rows.astype(np.int64) << 32 | endpoints) for endpoints in (begins, ends)
    )
    is_span_start = np.ones(len(begins), bool)
    is_span_start[1:] = begins[1:] > ends[:-1]
    begins, ends = begins[is_span_start], ends[np.roll(is_span_start, -1)]
    return [begins >> 32, begins % 2**32, ends % 2**32]


def _extract_fragments(
    anchors: Anchors, blocks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the fragments at the positions listed in each document's ``places`` column.

    A fragment that repeats within a block is emitted only once, and its occurrences are emitted as
    spans with a null key. This stops highly repetitive text from producing a fragment every few
    bytes.
    """
    for block in blocks:
        data, offsets = ragged.from_binary(block["text"])
        content, doc_ids = data.tobytes(), block["doc_id"].to_numpy()
        positions, position_offsets = ragged.from_lists(block["places"])
        position_rows = ragged.row_indices(np.diff(position_offsets))
        for start in range(0, len(positions), _PIECES_PER_CALL):
            rows = position_rows[start : start + _PIECES_PER_CALL]
            begins, ends, anchor = anchors.read_places(
                positions[start : start + _PIECES_PER_CALL]
            )
            byte_ranges = zip(
                (offsets[rows] + begins).tolist(), (offsets[rows] + ends).tolist()
            )
            fragments = pa.array(
                [content[begin:end] for begin, end in byte_ranges]
            ).dictionary_encode()
            codes = fragments.indices.to_numpy()
            _, first_idx, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            yield {
                "doc_id": doc_ids[rows[first_idx]],
                "begin": begins[first_idx],
                "end": ends[first_idx],
                "key": anchors.keys(
                    data, (offsets[rows] + begins + anchor)[first_idx]
                ).view(np.int64),
                "anchor": anchor[first_idx],
                "piece": fragments.dictionary,
            }
            is_duplicate = counts[codes] > 1
            rows, begins, ends = _merge_spans(
                rows[is_duplicate], begins[is_duplicate], ends[is_duplicate]
            )
            null_columns = dict.fromkeys(
                ("key", "anchor", "piece"), pa.nulls(len(rows))
            )
            yield {
                "doc_id": doc_ids[rows],
                "begin": begins,
                "end": ends,
                **null_columns,
            }


def _find_repeated_spans(
    fragments: DataFrame,
    length: int,
    run_lengths: tuple[int, ...] = _REFINEMENT_RUN_LENGTHS,
) -> Iterator[DataFrame]:
    """Yield span DataFrames that together cover the repeated windows in the materialized ``fragments``.

    For hot keys, identical fragments are counted with an aggregation instead of being shuffled to
    one task, and distinct fragments are split further to get more selective keys.
    """

    def find_spans_by_key(rows: DataFrame) -> DataFrame:
        rows = rows.select("key", "doc_id", "begin", "piece")
        return map_groups(
            rows,
            "key",
            partial(_find_block_repeats, length),
            _SPAN_SCHEMA,
            _SORTED_BYTES,
        )

    hot_keys = (
        fragments.groupBy("key")
        .count()
        .filter(f"count > {MAX_PIECES_PER_KEY}")
        .select("key")
    )
    n_hot_keys = hot_keys.count()
    if not n_hot_keys:
        yield find_spans_by_key(fragments)
        return

    hot_keys = broadcast_if_small(hot_keys, n_hot_keys)
    yield find_spans_by_key(lookup_join(fragments, hot_keys, "key", "left_anti"))
    hot_fragments = lookup_join(fragments, hot_keys, "key", "left_semi")
    first_occurrence = F.min(F.struct("doc_id", "begin", "end", "anchor")).alias("one")
    distinct = stored(
        hot_fragments.groupBy("piece").agg(
            F.count("*").alias("copies"), first_occurrence
        )
    )
    duplicates = lookup_join(
        hot_fragments,
        distinct.filter("copies > 1").select("piece"),
        "piece",
        "left_semi",
    )
    yield duplicates.select("doc_id", "begin", "end")
    if run_lengths:
        subfragments = _split_fragments(
            distinct.select("piece", "one.*"), length, run_lengths[0]
        )
        yield from _find_repeated_spans(subfragments, length, run_lengths[1:])


def _split_fragments(fragments: DataFrame, length: int, run_length: int) -> DataFrame:
    """Split fragments into runs of ``run_length`` windows, counting back from the anchor.

    Identical windows have the same offset from their anchors, so they fall into the same run. The
    new key is a hash of the bytes shared by all windows in that run.
    """
    last_window = f"int(end - begin - {length})"
    run_numbers = f"sequence(int((anchor - {last_window}) DIV {run_length}), int(anchor DIV {run_length}))"
    return (
        fragments.selectExpr("*", f"explode({run_numbers}) AS number")
        .withColumn("latest", F.expr(f"anchor - number * {run_length}"))
        .withColumn("first", F.expr(f"greatest(latest - {run_length - 1}, 0)"))
        .withColumn("size", F.expr(f"least(latest, {last_window}) - first + {length}"))
        .selectExpr(
            "doc_id",
            "begin + first AS begin",
            "begin + first + size AS end",
            f"xxhash64(number, substring(piece, latest + 1, {max(length - run_length + 1, 0)})) AS key",
            "anchor - first AS anchor",
            "substring(piece, first + 1, size) AS piece",
        )
    )


def _find_block_repeats(length: int, block: pa.RecordBatch) -> Columns:
    """Return the repeated spans in a block that contains all fragments for each of its keys."""
    fragments = block["piece"].dictionary_encode()
    codes = fragments.indices.to_numpy()
    _, first_row, counts = np.unique(codes, return_index=True, return_counts=True)
    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    sizes = np.diff(ragged.from_binary(fragments.dictionary)[1])

    # Sorting can only find more repeats for keys with multiple fragments, at least one of them unique.
    key_offsets = ragged.run_offsets(block["key"].to_numpy()[first_row])
    needs_sort = (np.diff(key_offsets) > 1) & (
        ragged.row_sums(counts == 1, key_offsets) > 0
    )
    candidates = np.flatnonzero(np.repeat(needs_sort, np.diff(key_offsets)))
    data, offsets = ragged.from_binary(fragments.dictionary.take(candidates))
    is_repeated = np.zeros(len(data), bool)
    is_repeated[find_repeated_suffixes(data, offsets, length)] = True
    starts = np.flatnonzero(is_repeated)
    fragment_idx = np.searchsorted(offsets, starts, "right") - 1
    runs = ragged.run_offsets(fragment_idx, starts - np.arange(len(starts)))
    first_starts = starts[runs[:-1]]
    last_starts = starts[runs[1:] - 1]
    fragment_idx = fragment_idx[runs[:-1]]

    rows, begins, ends = _merge_spans(
        np.concatenate([duplicate_rows, first_row[candidates[fragment_idx]]]),
        np.concatenate(
            [np.zeros_like(duplicate_rows), first_starts - offsets[fragment_idx]]
        ),
        np.concatenate(
            [sizes[codes[duplicate_rows]], last_starts - offsets[fragment_idx] + length]
        ),
    )
    doc_ids, base_offsets = (
        block[name].to_numpy()[rows] for name in ("doc_id", "begin")
    )
    return {
        "doc_id": doc_ids,
        "begin": base_offsets + begins,
        "end": base_offsets + ends,
    }


def _remove_spans(block: pa.RecordBatch) -> Columns:
    data, offsets = ragged.from_binary(block["text"])
    endpoints, span_offsets = ragged.from_lists(block["spans"])
    rows, begins, ends = _merge_spans(
        ragged.row_indices(np.diff(span_offsets) // 2), endpoints[::2], endpoints[1::2]
    )
    spans = pa.StructArray.from_arrays([begins, ends], ["begin", "end"])
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))

    # The span endpoints divide the data into alternating runs of retained and removed bytes.
    endpoints = (np.column_stack([begins, ends]) + offsets[rows, None]).ravel()
    run_lengths = np.diff(endpoints, prepend=0, append=len(data))
    retained_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    return {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": ragged.to_lists(spans, span_offsets),
        "kept": ragged.to_binary(
            retained_bytes,
            offsets - ragged.lengths_to_offsets(ends - begins)[span_offsets],
        ),
    }
