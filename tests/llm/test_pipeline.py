"""Test the pipeline end to end on a small corpus that exercises every stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    items,
    collect_retained_rows,
    generate_text,
)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    question = generate_text("question", 30)
    original = generate_text("original", 2_000)
    clean_rows = [(n, generate_text(n), f"source {n % 3}") for n in range(60)]
    low_quality = generate_text(100).upper()
    near_duplicate = f"{original} indeed"
    contaminated = f"{generate_text(103)} {question}"
    injected_rows = [
        (100, low_quality),
        (101, original),
        (102, near_duplicate),
        (103, contaminated),
    ]
    docs_df, data_dir = documents(
        spark, [*clean_rows, *injected_rows, *EDGE_CASE_ROWS]
    ), str(tmp_path)
    items(spark, [(1, question)]).write.parquet(f"{data_dir}/benchmark.parquet")

    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for name, stage in filter_stages:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{data_dir}/{name}")
        id_counts.append(
            Counter(
                doc_id
                for doc_id, _ in collect_retained_rows(docs_df, input_df).elements()
            )
        )

    assert id_counts[0] - id_counts[1] == Counter([100, 900, 901, 902, 904, None])
    assert id_counts[1] - id_counts[2] == Counter([102, 905])
    assert id_counts[2] - id_counts[3] == Counter([103])
    # The three small sources are upsampled to their two-epoch cap.
    assert (
        all(id_counts[4][doc_id] == 2 for doc_id, *_ in clean_rows)
        and id_counts[4].keys() <= id_counts[3].keys()
    )
    assert (
        Counter(row.doc_id for row in encode(spark, docs_df, data_dir).collect())
        == id_counts[4]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    items(spark).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
