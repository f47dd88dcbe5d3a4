"""Test each pipeline stage against a brute-force reference run on that stage's input."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from packlane.llm import corpus, queries
from packlane.llm.corpus import stored
from packlane.llm.spot_signatures import find_matches
from tests.comparing import assert_same_rows, sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_empty_corpus,
    make_edge_case_documents,
)


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def outputs(spark, small_dir):
    """Run the stages in order and return the input documents followed by each stage's output."""
    results = [queries.read_table(spark, small_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], small_dir)))
    return [result.toArrow() for result in results]


def test_stages_output_a_subset_of_input_rows(outputs):
    for before, after in zip(outputs, outputs[1:-1]):
        assert after.column_names == before.column_names
        assert set() < set(sorted_rows(after)) < set(sorted_rows(before))


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    outputs, small_dir
):
    labels = pq.read_table(f"{small_dir}/labels.parquet").to_pandas()
    pass_rate = (
        labels.doc_id.isin(outputs[1]["doc_id"].to_pylist())
        .groupby(labels.quality)
        .mean()
    )
    assert pass_rate[0] <= 0.1 and pass_rate[1] >= 0.95


def test_deduplication_keeps_one_document_per_cluster(outputs):
    clusters = brute_force.near_duplicates(collect_by_id(outputs[1], "text"))
    assert collect_by_id(outputs[2], "text").keys() == {
        component for _, component in clusters.values()
    }


def test_decontamination_removes_exactly_the_contaminated_documents(outputs, small_dir):
    benchmark_items = sorted_rows(pq.read_table(f"{small_dir}/benchmark.parquet"))
    hits = brute_force.contamination(collect_by_id(outputs[2], "text"), benchmark_items)
    assert collect_by_id(outputs[3], "text").keys() == {
        key for key, row in hits.items() if not row[1]
    }


def test_writes_all_copies_and_full_run_matches_staged_run(
    spark, outputs, small_dir, tmp_path
):
    mixed_counts, written_counts = (
        Counter(table["doc_id"].to_pylist()) for table in outputs[-2:]
    )
    assert written_counts == mixed_counts and max(mixed_counts.values()) > 1
    assert_same_rows(
        corpus_pipeline.run(spark, small_dir, str(tmp_path / "tokens")), outputs[-1]
    )
    assert pq.read_table(tmp_path / "tokens").num_rows == mixed_counts.total()


def test_failed_run_resumes_after_last_completed_stage(
    spark, outputs, small_dir, tmp_path, monkeypatch
):
    def fail_while_writing(spark, docs, sf_dir):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    def run_failing_at(*names, stages=corpus_pipeline.STAGES):
        patched_stages = [
            (name, fail_while_writing if name in names else stage)
            for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.run(spark, small_dir, work_dir=str(tmp_path))

    with pytest.raises(PySparkException, match="stopped"):
        run_failing_at("decontamination")
    assert_same_rows(run_failing_at("quality", "near_duplicates"), outputs[-1])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, name, stage
):
    edge_case_df, empty_df = (
        df.withColumn("source", F.lit(None).cast("string"))
        for df in (make_edge_case_documents(spark), make_empty_corpus(spark))
    )
    assert stage(spark, empty_df, small_dir).isEmpty()
    result = stage(spark, edge_case_df, small_dir)
    if name == "token_files":
        assert result.count() == edge_case_df.count()
    else:
        assert result.columns == edge_case_df.columns
        assert set() < collect_by_id(result, "text").items() <= EDGE_CASE_TEXTS.items()


def test_query_plans_avoid_python_execution_and_cross_joins(
    spark, small_dir, monkeypatch, capsys
):
    def explain_and_materialize(df, materialize=corpus.materialize):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(corpus, "materialize", explain_and_materialize)
    docs = queries.read_table(spark, small_dir)
    queries.benchmark_contamination(spark, small_dir).explain()
    queries.source_mix(spark, small_dir).explain()
    find_matches(docs, docs).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
