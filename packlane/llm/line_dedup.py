"""Near-duplicate line removal across a corpus using MinHash LSH.

A line's signature holds the minimum hash of its character shingles under many hash functions. Lines
that match on a whole band of the signature are candidates. Candidates are verified by exact Jaccard
similarity, and union-find groups the matches into connected components. With the default 16 bands
of 5 rows, a pair becomes a candidate with probability 0.998 at similarity 0.8, and 0.9999 at 0.85.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.llm import linking, ragged, repeats
from packlane.llm.corpus import join_on_doc_id, get_document_texts, let, stored
from packlane.llm.tasks import Columns, map_blocks
from packlane.operators.joins import lookup_join

# Each hash function scans all shingles in a batch, so the batch should fit in the CPU cache.
_TEXT_BYTES = 2**17


@dataclass(frozen=True)
class MinHash:
    """MinHash signatures of ``bands * rows`` hashes over shingles of ``width`` code points.

    A line shorter than ``width`` is treated as a single shingle.
    """

    width: int = 8
    bands: int = 16
    rows: int = 5

    def shingle_set(self, line: str) -> set[str]:
        return {
            line[i : i + self.width] for i in range(max(len(line) - self.width, 0) + 1)
        }

    def shingle_hashes(self, lines: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash per shingle and each line's offset into the hashes."""
        code_points, starts, counts = self._code_points(lines)
        window_hashes = ragged.rolling_hashes(code_points.astype(np.uint64), self.width)
        return ragged.mix64(
            window_hashes[ragged.concat_ranges(starts, counts)]
        ), ragged.lengths_to_offsets(counts)

    def band_keys(self, lines: pa.StringArray) -> np.ndarray:
        """Return the LSH band hashes, with one row per line and one column per band."""
        code_points, starts, _ = self._code_points(lines)
        hashes = ragged.mix32(ragged.rolling_hashes(code_points, self.width))
        # Windows that cross a line boundary reuse the line's first hash, so minima are unaffected.
        hashes[starts[1:, None] - np.arange(1, self.width)] = hashes[starts[:-1], None]
        permuted = np.empty_like(hashes)
        multipliers = (
            ragged.mix64(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        )
        signatures = np.empty((len(multipliers), len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, signatures):
            np.multiply(hashes, multiplier, out=permuted)
            np.minimum.reduceat(permuted, starts, out=row)
        keys = ragged.mix64(np.arange(self.bands))[:, None]
        for band_row in np.split(signatures, self.rows):
            keys = ragged.mix64(keys + band_row)
        return keys.T

    def keys_of_texts(self, texts: pa.StringArray) -> repeats.KeyOccurrences:
        """Return the band keys of all non-blank lines, using line numbers as positions."""
        lines_per_text = pc.split_pattern(texts, "\n")
        lines = lines_per_text.flatten()
        line_counts = np.diff(lines_per_text.offsets.to_numpy())
        non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
        return repeats.KeyOccurrences(
            self.band_keys(lines.filter(non_blank)).ravel(),
            np.repeat(ragged.row_indices(line_counts)[non_blank], self.bands),
            np.repeat(ragged.concat_ranges(0, line_counts)[non_blank], self.bands),
        )

    def members(self, lines: pa.RecordBatch) -> Columns:
        hashes, offsets = ragged.sorted_unique_per_row(
            *self.shingle_hashes(lines["text"])
        )
        keys = self.band_keys(lines["text"]).ravel().view(np.int64)
        roles = np.full(len(keys), linking.LISTED | linking.PROBES, np.int8)
        bucket_offsets = np.arange(len(lines) + 1) * self.bands
        return {
            "id": lines["id"],
            "text": lines["text"],
            "size": np.diff(offsets),
            "sketch": linking.build_sketches(hashes, offsets),
            "buckets": ragged.to_lists(keys, bucket_offsets),
            "roles": ragged.to_lists(roles, bucket_offsets),
        }

    def _code_points(
        self, lines: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated code points, plus each line's start offset and shingle count."""
        padded = pc.utf8_rpad(lines, self.width, "\n")
        lengths = pc.utf8_length(padded).to_numpy()
        joined = ragged.from_binary(padded)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        return (
            code_points,
            ragged.lengths_to_offsets(lengths)[:-1],
            lengths - self.width + 1,
        )


def remove_similar_lines(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Deduplicate similar lines, keeping the first by ``doc_id`` and position in each component.

    Texts are split on line feeds. Two lines are similar if the Jaccard similarity of their shingles
    is at least ``threshold``. Returns ``doc_id``, the remaining ``text``, the original ``n_lines``,
    and ``removed``, which lists each removed ``line`` (zero-based) with the ``kept_doc_id`` and
    ``kept_line`` of the line retained in its place.

    Blank lines are always kept, and a null or empty text counts as one blank line. Lines within the
    same document are also compared, and long lines are not truncated. Rows are deduplicated by id,
    keeping the maximum text, and rows with a null id are dropped. Other columns are ignored, and
    empty input returns no rows.
    """
    measure = linking.Jaccard(Fraction(str(threshold)), minhash.shingle_set)
    docs = get_document_texts(docs)
    candidates = stored(_find_candidate_lines(docs, minhash))

    first_position = F.min(F.struct("doc_id", "line")).alias("first")
    unique_lines = candidates.groupBy("digest").agg(
        first_position, F.first("text").alias("text")
    )
    # The ids are arbitrary labels. Materialize them so they stay stable if a later task is retried.
    unique_lines = stored(
        unique_lines.withColumn("id", F.monotonically_increasing_id())
    )
    members = map_blocks(
        unique_lines.select("id", "text"),
        minhash.members,
        linking.MEMBER_SCHEMA,
        _TEXT_BYTES,
    )
    components = linking.find_linked_components(stored(members), measure)

    labelled = unique_lines.drop("text").join(components, "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    kept_lines = labelled.groupBy("component").agg(F.min("first").alias("kept"))
    kept_by_digest = lookup_join(
        labelled.select("digest", "component"), kept_lines, "component"
    )
    removal_expr = "struct(line, kept.doc_id AS kept_doc_id, kept.line AS kept_line)"
    removals = (
        lookup_join(candidates.drop("text"), kept_by_digest, "digest")
        .filter("doc_id != kept.doc_id OR line != kept.line")
        .groupBy("doc_id")
        .agg(F.expr(f"sort_array(collect_list({removal_expr})) AS removed"))
    )
    return _remove_lines(join_on_doc_id(docs, stored(removals), "left"))


def _find_candidate_lines(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return lines that share a band key with another line, with a ``digest`` of their text."""
    positions = repeats.find_repeated_positions(
        docs, minhash.keys_of_texts, _TEXT_BYTES
    )

    def select_candidates(lines: Column) -> Column:
        indices = F.col("places").cast("array<int>")
        return F.transform(
            indices, lambda n: F.struct(n.alias("line"), lines[n].alias("text"))
        )

    joined = join_on_doc_id(docs, stored(positions.drop("counts")))
    lines = joined.select(
        "doc_id", F.inline(let(F.split("text", "\n"), select_candidates))
    )
    return lines.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _remove_lines(docs: DataFrame) -> DataFrame:
    def join_kept_lines(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed.line"
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    lines = F.col("lines")
    text = F.when(F.isnull("removed"), F.col("text")).otherwise(
        let(lines, join_kept_lines)
    )
    return docs.withColumn("lines", F.split("text", "\n")).select(
        "doc_id",
        text.alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("removed", F.array()).alias("removed"),
    )
