"""The corpus pipeline on a small corpus with odd rows: each stage passes on rows that the next one takes."""

from __future__ import annotations

import corpus_pipeline
from clickmart.llm.texts import read_table, stored


def test_stages_keep_the_columns_and_only_drop_rows(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), name)
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
    assert docs.select("doc_id").distinct().count() == before
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.select("doc_id").distinct().count() == before
