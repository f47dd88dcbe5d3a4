"""Test that results are unchanged when shuffle output is lost and recomputed."""

from __future__ import annotations

import pytest

from packlane.llm import queries
from tests.comparing import assert_same_rows
from tests.losing import losing_shuffle_output


@pytest.fixture(scope="module")
def split_dir(spark, data_root, tmp_path_factory):
    """Write the small sample with several files per table and return its directory."""
    output_dir = tmp_path_factory.mktemp("split")
    for name in ("documents", "benchmark", "labels"):
        df = queries.read_table(spark, str(data_root / "sf0.001"), name)
        df.repartition(4).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.deduplicated_lines,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.token_file_index,
        queries.near_duplicates,
        queries.source_mix,
        queries.repeated_strings,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, split_dir, query):
    expected = query(spark, split_dir).toArrow()
    with losing_shuffle_output(spark):
        actual = query(spark, split_dir).toArrow()
    assert_same_rows(actual, expected)
