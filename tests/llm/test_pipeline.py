"""The corpus pipeline from documents to packed sequences, stage by stage."""

import corpus_pipeline
import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplake.llm.tokenizer import tokenizer_path


@pytest.fixture(scope="module")
def stages(spark, data_dir):
    """What each stage returns for a small corpus."""
    docs, kept = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001").cache()
        kept.append(docs)
    return kept


def test_stages_hand_on_documents(spark, data_dir, stages):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert all(stage.columns == docs.columns for stage in stages[:-1])
    ids = [{r.doc_id for r in stage.select("doc_id").collect()} for stage in stages]
    assert len(ids[0]) < docs.count() and all(after <= before for before, after in zip(ids, ids[1:])) and ids[2] == ids[1]
    assert all(stage.count() for stage in stages)


def test_sequences_hold_the_mixed_texts(stages):
    mixed, packed = stages[-2].collect(), stages[-1].collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    want = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in mixed)
    assert sum(r.length for r in packed) == want
    rows = {}
    for r in packed:
        assert len(np.frombuffer(r.ids, "<u4")) == r.length
        rows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in rows.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert ends[-1] <= 1024 and [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]


def test_pipeline_of_nothing(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
    spark.createDataFrame([(1, None, None, None, None), (2, "", "en", None, 0), (None, "a short text", None, "s", 12)], schema).write.parquet(f"{scratch}/odd/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/odd").columns[:2] == ["doc_id", "piece"]
