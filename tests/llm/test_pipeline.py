"""The corpus pipeline end to end over the small tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from orderlake.llm.subword_sampling import decoder
from orderlake.llm.queries import tokenizer_path
from orderlake.llm.tables import stored


def test_pipeline_keeps_columns_and_applies_each_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        if stage is corpus_pipeline.mix:  # the only stage that repeats documents
            assert 0 < docs.count() < before
            assert docs.select("text").distinct().count() == docs.count()
        docs = stored(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns
    result = corpus_pipeline.run(spark, sf0001)
    copies = Counter(result.select(columns).collect())
    assert copies == Counter(docs.collect()) and set(copies.values()) == {1, 2}
    assert result.select("text").distinct().count() == len(copies)
    assert result.where(decoder(tokenizer_path("piece_bpe_32k.model"))("token_ids") != result["text"]).count() == 0


def test_mixing_brings_each_source_to_its_target(spark):
    sizes = {"a": 400, "b": 100, "c": 400}  # documents of ten words each; their ids start anew in every source
    rows = [(i, f"{name}{i}" + " w" * 9, name) for name, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    # 1.5 times 900 documents: a and b are full at two copies each, and c has the rest.
    assert Counter(r.source for r in mixed) == pytest.approx({"a": 800, "b": 200, "c": 350}, abs=3)
    assert max(Counter(mixed).values()) == 2


def test_copies_of_a_document_are_cut_differently(spark):
    text = " ".join(["international understanding"] * 20)
    docs = spark.createDataFrame([(1, text)] * 2, "doc_id long, text string")
    first, second = corpus_pipeline.encode(spark, docs, "").collect()
    assert first.token_ids != second.token_ids
