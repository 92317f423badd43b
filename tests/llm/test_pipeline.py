"""End-to-end pipeline tests on a synthetic corpus with rows for each stage to filter out."""

import numpy as np
import pytest

from corpus_pipeline import STAGES, run
from showtally.llm.corpus import read_table
from showtally.workspace import materialize_as_parquet
from tests.llm.samples import (
    add_conflicting_columns,
    create_df,
    make_edge_case_documents,
    generate_text,
)

CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(40)}
SPAM_DOCS = {
    doc_id: "!! ".join(generate_text(doc_id, 150).upper().split())
    for doc_id in range(40, 70)
}
BENCHMARK_ITEM = generate_text("benchmark", 20)
DUPLICATE_DOCS = {70: CLEAN_DOCS[3], 71: f"{CLEAN_DOCS[4]} and more"}
CONTAMINATED_DOCS = {
    80: f"{generate_text(80, 70)} {BENCHMARK_ITEM} {generate_text(81, 70)}"
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *(CLEAN_DOCS | SPAM_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        (5, CLEAN_DOCS[5]),
    ]
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(10, 65)]
    tables = {
        "documents": add_conflicting_columns(create_df(spark, rows)),
        "labels": create_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_only_clean_documents_are_tokenized(spark, corpus_dir, tokenizer):
    rows = sorted(run(spark, corpus_dir).collect())
    assert [row.doc_id for row in rows] == list(CLEAN_DOCS)
    for row in rows:
        expected_ids = tokenizer.encode(CLEAN_DOCS[row.doc_id]).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected_ids
        assert row.n_tokens == len(expected_ids) and row.lossless


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    documents = materialize_as_parquet(
        add_conflicting_columns(create_df(spark, make_edge_case_documents()))
    )
    result = materialize_as_parquet(stage(spark, documents, corpus_dir))
    if name == "tokenize":
        assert result.filter("lossless").count() == len(make_edge_case_documents())
    else:
        assert (
            result.dtypes == documents.dtypes and result.exceptAll(documents).isEmpty()
        )
        assert result.filter("doc_id = 21").count() >= 2
    empty_df = read_table(spark, corpus_dir, "documents").filter("doc_id < 0")
    assert stage(spark, empty_df, corpus_dir).collect() == []
