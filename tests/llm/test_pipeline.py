"""End-to-end tests for the corpus pipeline. Texts outside the sample tables are synthetic."""

import re
import runpy

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from dealhouse.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    read_documents,
)
from dealhouse.llm.tokens import ID_TYPE, tokenizer_path
from tests.llm.corpora import (
    documents,
    find_jaccard_components,
    create_edge_case_documents,
    load_sample_texts,
    shingle_set,
)
from tests.support import rows_of, sample_data_dir


def run_stages(spark, df, data_dir: str, output_dir) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, df, data_dir).write.parquet(f"{output_dir}/{name}")
        results.append(df := spark.read.parquet(f"{output_dir}/{name}"))
    return results


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    corpus = read_documents(spark, data_dir)
    *filtered_dfs, packed_df = run_stages(spark, corpus, data_dir, tmp_path)
    assert all(
        df.dtypes == corpus.dtypes and df.exceptAll(corpus).isEmpty()
        for df in filtered_dfs
    )
    high_quality, exact_deduped, near_deduped, mixed = (
        dict(rows_of(df, "doc_id", "text")) for df in filtered_dfs
    )

    labels = rows_of(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "quality"
    )
    assert sum(
        (doc_id in high_quality) == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)
    min_id_by_text = {
        re.sub("[ \t-\r]+", " ", high_quality[doc_id]): doc_id
        for doc_id in sorted(high_quality, reverse=True)
    }
    assert exact_deduped.keys() == set(min_id_by_text.values()) != high_quality.keys()
    components = find_jaccard_components(
        {doc_id: shingle_set(text) for doc_id, text in exact_deduped.items()}
    )
    assert near_deduped.keys() == set(components.values()) != exact_deduped.keys()
    assert (
        mixed.keys() < near_deduped.keys()
        and 0.5 < len(mixed) / len(near_deduped) < 0.75
    )
    assert {row.doc_id for row in packed_df.collect()} == mixed.keys()
    assert rows_of(corpus_pipeline.run(spark, data_dir)) == rows_of(packed_df)


def test_cli_writes_sequences_with_all_tokens_of_selected_documents(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv",
        ["corpus_pipeline.py", sample_data_dir("sf0.001"), f"{tmp_path}/sequences"],
    )
    runpy.run_path(corpus_pipeline.__file__, run_name="__main__")
    written_chunks = []
    for row in spark.read.parquet(f"{tmp_path}/sequences").collect():
        ids = np.frombuffer(row.ids, ID_TYPE)
        assert len(ids) <= SEQUENCE_TOKENS
        written_chunks += zip(
            row.doc_ids, (chunk.tolist() for chunk in np.split(ids, row.offsets[1:]))
        )

    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    texts = load_sample_texts("sf0.001")
    expected = []
    for doc_id in {doc_id for doc_id, _ in written_chunks}:
        ids = [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        expected += [
            (doc_id, ids[start : start + SEQUENCE_TOKENS])
            for start in range(0, len(ids), SEQUENCE_TOKENS)
        ]
    assert sorted(written_chunks) == sorted(expected) != []


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    data_dir = sample_data_dir("sf0.001")
    sample_df = read_documents(spark, data_dir)
    null_ids_df = sample_df.selectExpr("bigint(NULL) AS doc_id", "text")
    corpus = (
        create_edge_case_documents(spark)
        .unionByName(sample_df, True)
        .unionByName(sample_df, True)
        .unionByName(null_ids_df, True)
    )
    *filtered_dfs, packed_df = run_stages(spark, corpus, data_dir, tmp_path)
    assert all(df.dtypes == corpus.dtypes for df in filtered_dfs)
    assert (
        rows_of(packed_df.filter("piece = 0"), "doc_id")
        == rows_of(filtered_dfs[-1], "doc_id")
        != []
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    read_documents(spark, sample_data_dir("sf0.001")).limit(0).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    documents(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
