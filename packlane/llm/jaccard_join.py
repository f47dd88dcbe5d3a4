"""An exact Jaccard self-join on word shingles, by partitioning the universe of shingles.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Sets are grouped into bands by size, and each band hashes shingles into its own
number of segments. Similar sets differ in at most H elements. If a set allocates H + 1 units across
its segments, the pigeonhole principle guarantees a segment where a similar set differs by fewer
elements than the allocated units. One unit probes for exact segment matches, and two units also
probe for segments one deletion apart. Each set allocates its units to the segments with the
shortest posting lists, which avoids hot keys caused by shared boilerplate.

Each pair is compared in the band of the smaller set. A first pass over whole segments prunes most
documents because they share too few, so deletion variants are indexed only for the remainder.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packlane.llm import census, linking, ragged, repeats
from packlane.llm.corpus import join_on_doc_id, get_document_texts, stored
from packlane.llm.linking import LISTED, PROBES, Jaccard
from packlane.llm.segments import Segments, allocate_units
from packlane.llm.shards import Shards
from packlane.llm.tasks import Columns, split_into_blocks, make_table_builder
from packlane.llm.words import TokenizedTexts
from packlane.operators.joins import lookup_join

_TEXT_BYTES = 2**20
_SHINGLES_PER_CHUNK = 2**20
_UNREACHABLE_COUNT = 2**31 - 1


class SimilarPairs(NamedTuple):
    """The ``members`` of each exact-duplicate class, and the ``pairs`` of similar classes."""

    members: DataFrame
    pairs: DataFrame


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct n-grams of ``shingle_words`` words, or its whole text if that is shorter. Two documents
    are linked if their Jaccard similarity is at least ``threshold``, with no false negatives.
    ``component_id`` is the smallest id in the document's connected component.

    Null, empty or blank texts have no shingles and match nothing, and long texts are not truncated.
    Documents are deduplicated by id, keeping the text that sorts last, and rows with a null id are
    dropped. Other columns are ignored, and an empty input produces no rows.
    """
    join = _JaccardJoin.of(shingle_words, threshold)
    members, index = join.prepare(docs)
    components = linking.find_linked_components(index, join.measure).toDF(
        "class_id", "component"
    )
    return lookup_join(members, components, "class_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "class_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Find all similar pairs of distinct texts, as defined in :func:`near_duplicate_components`.

    ``members`` has each document's ``doc_id``, ``n_shingles`` and ``class_id``: the smallest id
    with the same text, or its own id if it has no words. ``pairs`` has the class ids ``first`` and
    ``second``, the smaller first, and their ``similarity``. The number of pairs is quadratic in
    cluster size, so prefer the connected components when near-duplicate clusters are large.
    """
    join = _JaccardJoin.of(shingle_words, threshold)
    members, index = join.prepare(docs)
    return SimilarPairs(members, linking.find_all_links(index, join.measure))


def _shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _hash_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
    words = TokenizedTexts.of(texts)
    # Zero-pad each text so that one with fewer than `width` words still fills a window.
    starts = ragged.lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[ragged.concat_ranges(starts[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = ragged.rolling_hashes(padded, width)[
        ragged.concat_ranges(starts[:-1], counts)
    ]
    return ragged.sorted_unique_per_row(
        ragged.mix64(hashes), ragged.lengths_to_offsets(counts)
    )


@dataclass(frozen=True)
class _JaccardJoin:
    width: int
    measure: Jaccard

    @classmethod
    def of(cls, width: int, threshold: float) -> _JaccardJoin:
        return cls(
            width, Jaccard(Fraction(str(threshold)), partial(_shingle_set, width=width))
        )

    def prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's exact-duplicate class and a materialized index of candidates."""
        docs = get_document_texts(docs)
        screened = stored(self._screen(docs))
        flagged = screened.filter("is_suspect")
        (n_shingles,) = flagged.agg(F.zeroifnull(F.sum("n_shingles"))).first()
        shards = Shards.of(
            docs.sparkSession, at_least=n_shingles // _SHINGLES_PER_CHUNK
        )

        digest = F.unhex(F.sha2("text", 256))
        candidates = stored(
            join_on_doc_id(docs, flagged, "left_semi").withColumn("digest", digest)
        )
        classes = candidates.groupBy("digest").agg(F.min("doc_id").alias("id"))
        unique_docs = candidates.selectExpr("doc_id AS id", "text").join(
            classes, "id", "left_semi"
        )
        doc_classes = lookup_join(
            candidates.select("doc_id", "digest"), classes, "digest"
        )
        members = screened.join(doc_classes, "doc_id", "left").select(
            "doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("class_id")
        )
        return members, stored(self._index(unique_docs, shards))

    def _screen(self, docs: DataFrame) -> DataFrame:
        """Compute each document's ``n_shingles`` and flag those with enough shared segments."""
        shared = repeats.find_repeated_positions(
            docs, self._screening_keys, _TEXT_BYTES
        )
        meets_min = f"zip_with(places, counts, (place, n) -> n >= (place & {_UNREACHABLE_COUNT}))"
        return shared.selectExpr(
            "doc_id",
            "shiftright(places[0], 32) AS n_shingles",
            f"array_contains({meets_min}, TRUE) AS is_suspect",
        )

    def _screening_keys(self, texts: pa.StringArray) -> repeats.KeyOccurrences:
        """Build the segment keys for the screening pass.

        Each key's position packs the set size into the high 32 bits and the band's minimum number
        of shared segments into the low 32 bits. A sentinel key reports the size of every set, even
        if it shares no segments.
        """
        hashes, offsets = _hash_shingle_sets(texts, self.width)
        segments = Segments.of(hashes, offsets, self.measure)
        sizes = np.diff(offsets)
        packed_positions = sizes[segments.cut_set] << 32 | segments.must_recur
        return repeats.KeyOccurrences(
            np.append(
                segments.keys,
                np.full(len(sizes), repeats.ALWAYS_REPEATED_KEY, np.uint64),
            ),
            np.append(segments.cut_set[segments.cut], np.arange(len(sizes))),
            np.append(packed_positions[segments.cut], sizes << 32 | _UNREACHABLE_COUNT),
        )

    def _index(self, docs: DataFrame, shards: Shards) -> DataFrame:
        """Compute the buckets that each document is indexed in and the buckets that it probes.

        Documents are hash-partitioned into one chunk per shard. Each chunk requests the global
        frequencies of its keys, then uses them to allocate its documents' units.
        """
        chunks = docs.groupBy(F.pmod(F.xxhash64("id"), F.lit(shards.count)).cast("int"))
        as_requests = make_table_builder(docs.sparkSession, census.REQUEST_SCHEMA)
        as_members = make_table_builder(docs.sparkSession, linking.MEMBER_SCHEMA)

        def build_requests(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
            return as_requests(
                census.build_count_requests(
                    shards, key[0].as_py(), *self._all_keys(rows)
                )
            )

        def build_postings(rows: pa.Table, responses: pa.Table) -> pa.Table:
            freqs = census.KeyFrequencies.of(responses)
            return pa.concat_tables(
                as_members(self._members(b, freqs)) for b in _split_documents(rows)
            )

        requests = chunks.applyInArrow(build_requests, census.REQUEST_SCHEMA)
        responses = shards.apply(
            requests, partial(census.answer, shards), census.RESPONSE_SCHEMA
        )
        return chunks.cogroup(shards.gather(responses)).applyInArrow(
            build_postings, linking.MEMBER_SCHEMA
        )

    def _all_keys(self, docs: pa.Table) -> Iterator[np.ndarray]:
        """Return all segment and deletion keys, with masks for whole segments and indexed keys."""
        keys, is_whole, is_indexed = [], [], []
        for batch in _split_documents(docs):
            segments = Segments.of(
                *_hash_shingle_sets(batch["text"], self.width), self.measure
            )
            deletion_keys, parent_idx = segments.deletions()
            keys += [segments.keys, deletion_keys]
            is_whole += [
                np.ones(len(segments.keys), bool),
                np.zeros(len(deletion_keys), bool),
            ]
            is_indexed += [segments.is_listed, segments.is_listed[parent_idx]]
        return map(np.concatenate, (keys, is_whole, is_indexed))

    def _members(self, docs: pa.RecordBatch, freqs: census.KeyFrequencies) -> Columns:
        hashes, offsets = _hash_shingle_sets(docs["text"], self.width)
        segments = Segments.of(hashes, offsets, self.measure)
        deletion_keys, parent_idx = segments.deletions()
        found, n_exact, n_longer = freqs.look_up(segments.keys)
        deletion_found, n_shorter, _ = freqs.look_up(deletion_keys)

        indexed = segments.is_listed
        n_exact = n_exact - (found & indexed)
        n_neighbors = n_longer + np.bincount(parent_idx, n_shorter, len(n_exact))
        units = allocate_units(segments, n_exact, n_neighbors)

        # Each key has two buckets: itself for whole segments, its bitwise complement for deletions.
        def pack_roles(
            is_indexed: np.ndarray | bool, is_probe: np.ndarray | bool
        ) -> np.ndarray:
            return np.int8(LISTED) * is_indexed + np.int8(PROBES) * is_probe

        segment_idx = np.arange(len(units))
        postings = [
            (
                segment_idx,
                segments.keys,
                pack_roles(found & indexed, (units > 0) & (n_exact > 0)),
            ),
            (
                segment_idx,
                ~segments.keys,
                pack_roles(False, (units > 1) & (n_longer > 0)),
            ),
            (
                parent_idx,
                deletion_keys,
                pack_roles(False, (units > 1)[parent_idx] & (n_shorter > 0)),
            ),
            (
                parent_idx,
                ~deletion_keys,
                pack_roles(deletion_found & indexed[parent_idx], False),
            ),
        ]
        segment, bucket, role = (
            np.concatenate([posting[column][posting[2] > 0] for posting in postings])
            for column in range(3)
        )
        doc_idx = segments.cut_set[segments.cut[segment]]
        order = np.argsort(doc_idx, kind="stable")
        bounds = ragged.lengths_to_offsets(np.bincount(doc_idx, minlength=len(docs)))
        return {
            "id": docs["id"],
            "text": docs["text"],
            "size": np.diff(offsets),
            "sketch": linking.build_sketches(hashes, offsets),
            "buckets": ragged.to_lists(bucket[order].view(np.int64), bounds),
            "roles": ragged.to_lists(role[order], bounds),
        }


def _split_documents(docs: pa.Table) -> Iterator[pa.RecordBatch]:
    return split_into_blocks(docs.to_batches(), _TEXT_BYTES)
