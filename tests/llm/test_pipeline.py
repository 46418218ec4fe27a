"""Tests for the corpus pipeline, validating each stage against brute force on the previous stage's output."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from millwright.runtime import checkpoint_to_parquet
from tests.llm import brute_force
from tests.support import assert_same_rows


def run_pipeline_stages(spark, docs_df, input_dir: str) -> list[list]:
    results, columns = [], docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, input_dir))
        assert docs_df.columns == columns or name == corpus_pipeline.STAGES[-1][0]
        results.append(docs_df.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, corpus):
    results = run_pipeline_stages(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    filtered, deduped, trimmed, clean = (
        {row.doc_id: row.text for row in rows} for rows in results[:4]
    )
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    assert filtered.items() < dict(corpus).items()
    assert sum(
        (label["doc_id"] in filtered) == label["quality"] for label in labels
    ) > 0.98 * len(labels)

    assert deduped == {
        key: filtered[key]
        for key, _, group in brute_force.simhash_groups(filtered.items())
        if key == group
    }

    retained_runs = map(
        brute_force.kept_runs,
        deduped.values(),
        brute_force.repeated_spans(deduped.items(), 50),
    )
    texts = [
        "".join(run.decode(errors="ignore") for run in doc_runs)
        for doc_runs in retained_runs
    ]
    assert trimmed == {key: text for key, text in zip(deduped, texts) if text}
    assert all(row.n_chars == len(row.text) for row in results[2])

    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    assert clean.items() < trimmed.items() and len(clean) > 0.95 * len(trimmed)
    assert not any(item in text for item in items for text in clean.values())

    digests = {
        key: hashlib.sha256(text.encode()).hexdigest() for key, text in clean.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in results[4]} == digests
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(
        results[4]
    )


@pytest.mark.parametrize("size", [0, 7])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, cluttered, corpus_dir, corpus, size
):
    text = max((text for _, text in corpus), key=lambda text: len(set(text.split())))
    rows = [
        (1, text),
        (1, text),
        (2, None),
        (3, ""),
        (None, "A text without a key."),
        (4, "x" * 500_000),
        (5, text),
    ]
    docs_df = cluttered(
        "doc_id long, text string, n_chars long", [(*row, None) for row in rows[:size]]
    )
    keys = [row.doc_id for row in run_pipeline_stages(spark, docs_df, corpus_dir)[-1]]
    assert (keys.count(1), keys.count(None), keys.count(5)) == (
        (1, 1, 0) if size else (0, 0, 0)
    )


def test_drops_residual_contamination_after_span_removal(spark, frame, prose, tmp_path):
    item = prose(80)[:394]
    texts = [f"{prose(40)} {item[:98]}", f"{prose(40)} {item}", f"{prose(40)} {item}"]
    frame("item_id long, text string", [(1, item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = frame("doc_id long, text string", enumerate(texts, 1))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[2:4]:
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, str(tmp_path)))
    assert docs_df.columns == ["doc_id", "text"] and sorted(
        row.doc_id for row in docs_df.collect()
    ) == [1, 3]


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_classifier", [1, 1, None, 5]),
        ("simhash_near_dedup", [1, 2, None, 4]),
        ("suffix_array_dedup", [1, 1, 2, 3, None, 4]),
        ("benchmark_decontamination", [1, 1, 2, 3, None, 4, 5]),
        ("byte_pair_encoding", [1, 1, 2, 3, None, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, cluttered, corpus_dir, corpus, name, kept
):
    text = max((text for _, text in corpus), key=lambda text: len(set(text.split())))
    texts = {
        1: text,
        2: None,
        3: "",
        None: "A text without a key.",
        4: "x" * 500_000,
        5: text,
    }

    def make_docs(keys: list) -> DataFrame:
        return cluttered(
            "doc_id long, text string, n_chars long",
            [(key, texts[key], -1) for key in keys],
        )

    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, make_docs([1, *texts]), corpus_dir
    )
    if "token_ids" in result_df.columns:
        digests = [
            (key, hashlib.sha256((texts[key] or "").encode()).hexdigest())
            for key in kept
        ]
        assert_same_rows(result_df.select("doc_id", "decoded_sha256"), digests)
    else:
        assert_same_rows(result_df, make_docs(kept))
