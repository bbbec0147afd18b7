"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import values
from tests.llm.corpora import make_random_text, with_conflicting_columns
from wattlake.scratch import materialize

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        *((name, pa.string()) for name in ("text", "lang", "source")),
    ]
).append(pa.field("n_chars", pa.int64()))

# The toxic word and the email address are synthetic test data.
TOXIC_WORD = "grobnak"
CASES = [
    (1, make_random_text(1, 5000)),
    (1, make_random_text(1, 5000)),
    (2, f"{make_random_text(1, 5000)} more"),
    (3, f"{make_random_text(3, 30)} {TOXIC_WORD}"),
    (4, f"{make_random_text(4, 30)} {make_random_text(0, 20)}"),
    (5, "Write to ann@mail.example today"),
    (6, None),
    (7, ""),
    (None, "without an id"),
]


def write_data(directory, rows):
    docs = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA), directory / "documents.parquet"
    )
    labels = {
        "doc_id": range(100, 300),
        "toxic": [int(n % 5 == 0) for n in range(100, 300)],
    }
    pq.write_table(pa.table(labels), directory / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [make_random_text(0, 20)]}),
        directory / "benchmark.parquet",
    )
    return str(directory)


@pytest.fixture
def data_dir(tmp_path):
    labelled_rows = [
        (n, f"{make_random_text(n, 20)} {TOXIC_WORD * (n % 5 == 0)}")
        for n in range(100, 300)
    ]
    return write_data(tmp_path, CASES + labelled_rows)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet").filter(
        "nvl(doc_id, 0) < 100"
    )
    docs_df = with_conflicting_columns(input_df)
    ids_by_stage = []
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        ids_by_stage.append(values(docs_df, "doc_id"))

    assert ids_by_stage == [
        [None, 1, 1, 2, 4, 5, 6, 7],
        [None, 1, 4, 5, 6],
        *[[None, 1, 5, 6]] * 2,
    ]
    redacted_rows = values(docs_df.filter("doc_id >= 5"), "text", "n_chars")
    assert redacted_rows == [(None, 0), ("Write to [EMAIL] today", 22)]
    packed_df = pack_stage(spark, docs_df, data_dir)
    assert values(packed_df.filter("piece = 0"), "doc_id") == ids_by_stage[-1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data(tmp_path, [])).collect() == []
