"""The pipeline's stages on small rows."""

from __future__ import annotations

import corpus_pipeline


def test_line_stage_drops_documents_that_only_repeat_others(spark):
    first = "one two three four five six\nseven eight nine ten eleven twelve"
    docs = spark.createDataFrame([
        (1, first, len(first)),
        (2, "One two  three four five six", 28),
        (3, "seven eight nine ten eleven twelve\nshort line", 45),
        (4, "", 0),
        (5, None, None),
    ], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "unused")
    assert left.columns == docs.columns
    assert sorted(tuple(row) for row in left.collect()) == [
        (1, first, len(first)), (3, "short line", 10), (4, "", 0), (5, None, None)]
