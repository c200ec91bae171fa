"""End-to-end pipeline tests on realistic documents with injected duplicates and junk."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from viewtrail.llm.queries import read_documents
from viewtrail.llm.staging import stage

JUNK, EXACT_COPY, NEAR_COPY = 5000, 5001, 5002


def write_corpus(output_dir, source_dir, docs: pa.Table) -> str:
    pq.write_table(docs, output_dir / "documents.parquet")
    shutil.copyfile(source_dir / "labels.parquet", output_dir / "labels.parquet")
    return str(output_dir)


@pytest.fixture
def corpus_dir(data_root, tmp_path) -> str:
    source_dir = data_root / "sf0.01"
    docs, labels = (
        pq.read_table(source_dir / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_ids = {
        row["doc_id"]
        for row in labels.to_pylist()
        if row["quality"] and not row["toxic"]
    }
    base_doc = next(
        row
        for row in docs.to_pylist()
        if row["doc_id"] in clean_ids and row["n_chars"] > 2000
    )
    injected_texts = {
        JUNK: "BUY!! NOW!! " * 50,
        EXACT_COPY: base_doc["text"].replace(" ", "  "),
        NEAR_COPY: base_doc["text"] + " the end",
        5003: None,
    }
    injected_rows = [
        base_doc | {"doc_id": doc_id, "text": text}
        for doc_id, text in injected_texts.items()
    ]
    return write_corpus(
        tmp_path,
        source_dir,
        pa.concat_tables([docs, pa.Table.from_pylist(injected_rows, docs.schema)]),
    )


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)
    input_dtypes, id_counts = docs.dtypes, {}
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, corpus_dir))
        output_docs = docs.where("piece = 0") if stage_name == "packing" else docs
        id_counts[stage_name] = Counter(
            doc_id for (doc_id,) in output_docs.select("doc_id").collect()
        )
    remaining_injected_ids = [
        {JUNK, EXACT_COPY, NEAR_COPY} & counts.keys() for counts in id_counts.values()
    ]
    assert remaining_injected_ids == [
        {EXACT_COPY, NEAR_COPY},
        {NEAR_COPY},
        set(),
        set(),
        set(),
    ]
    assert id_counts["quality"] > id_counts["exact_dedup"] > id_counts["near_dedup"]
    assert id_counts["near_dedup"].keys() > id_counts["mixing"].keys()
    assert max(id_counts["mixing"].values()) in (2, 3)
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_input(spark, data_root, tmp_path):
    source_dir = data_root / "sf0.001"
    data_dir = write_corpus(
        tmp_path, source_dir, pq.read_table(source_dir / "documents.parquet")[:0]
    )
    assert corpus_pipeline.run(spark, data_dir).count() == 0
