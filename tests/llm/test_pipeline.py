"""All stages of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import corpus_pipeline
from shopflow.llm.components import saved
from shopflow.session import read_table


def test_stages_on_odd_rows(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= 3 * rows, name
    name, stage = corpus_pipeline.STAGES[-1]
    encoded = stage(spark, docs, odd_dir)
    assert encoded.count() == docs.count() and encoded.filter("n_tokens = 0").isEmpty()
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), odd_dir).count() == 0
