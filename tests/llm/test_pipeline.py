"""The corpus pipeline keeps every distinct document, with or without an id."""

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline as pipeline


def test_filtering_stages_keep_distinct_documents(spark, sf0001):
    rows = [(1, "the house is here"), (2, "the house is here"), (2, "the house is here"), (3, None), (4, "123"), (None, "water runs down to the sea"), (5, "")]
    extra = ["digest", "id", "copies", "copy", "row"]
    docs = spark.createDataFrame(
        [(i, t, None, "s", 0, *extra) for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in extra),
    )
    labelled = docs.withColumn("lang", docs.digest)
    for _, stage in pipeline.STAGES[:3]:
        labelled = stage(spark, labelled, sf0001)
        assert labelled.columns == docs.columns
    assert sorted(map(str, {(r.doc_id, r.text) for r in labelled.collect()})) == ["(2, 'the house is here')", "(None, 'water runs down to the sea')"]
    mixed = pipeline.mix_sources(spark, labelled, sf0001)
    assert {tuple(r[c] for c in extra) for r in mixed.collect()} == {tuple(extra)}
    assert pipeline.pack_sequences(spark, mixed, sf0001).count() >= 1
