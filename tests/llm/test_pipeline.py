from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, run
from orderloom.llm import bpe
from tests.llm.corpus import (
    documents,
    create_dataframe,
    make_edge_case_rows,
    generate_text,
)

ITEM = generate_text(700, 25)
PASSAGE = generate_text(701, 60)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(40)}
# Deliberately corrupted to serve as low-quality examples.
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
    for doc_id in range(40, 52)
}
INJECTED_DOCS = {
    60: CLEAN_DOCS[0],
    61: CLEAN_DOCS[1].replace("\n", " ").capitalize(),
    62: f"{generate_text(62, 150)}1{PASSAGE}",
    63: f"{PASSAGE}2{generate_text(63, 150)}",
    64: f"{generate_text(64, 80)} {ITEM} {generate_text(65, 80)}",
    65: None,
}


def create_documents_df(spark, rows, *conflicting_columns):
    docs_df = documents(spark, rows, "lang", "source", *conflicting_columns)
    return docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(10, 49)]
    for name, df in {
        "documents": create_documents_df(
            spark, (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
        ),
        "labels": create_dataframe(spark, labels, "doc_id long, quality long"),
        "benchmark": create_dataframe(spark, [(1, ITEM)], "item_id long, text string"),
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_removes_injected_defects_and_preserves_clean_text(spark, tables):
    expected_docs = CLEAN_DOCS | {
        62: f"{generate_text(62, 150)}1",
        63: f"2{generate_text(63, 150)}",
    }
    expected_df = bpe.encode(documents(spark, expected_docs.items()), bpe.WORD_BPE)
    assert sorted(run(spark, tables).drop("n_tokens").collect()) == sorted(
        expected_df.collect()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 7),
        ("simhash_near_dedup", 18),
        ("suffix_array_dedup", 19),
        ("benchmark_decontamination", 22),
        ("bpe_encoding", 22),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, kept):
    conflicting_columns = (
        "kept",
        "quality",
        "fingerprint",
        "component",
        "key",
        "matches",
        "token_ids",
    )
    docs_df = create_documents_df(spark, make_edge_case_rows(), *conflicting_columns)
    result = dict(STAGES)[name](spark, docs_df, tables).toArrow()
    assert len(result) == kept
    if name != STAGES[-1][0]:
        assert result.column_names == docs_df.columns
    assert dict(STAGES)[name](spark, docs_df.limit(0), tables).collect() == []
