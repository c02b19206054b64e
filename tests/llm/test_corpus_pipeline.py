"""The whole corpus pipeline over a small table."""

from __future__ import annotations

import corpus_pipeline

from tidyload.sources.tables import read_table


def test_stages_keep_columns_and_one_document_of_each_text(spark, odd_tables):
    docs = read_table(spark, odd_tables, "documents")
    held = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        held = stage(spark, held, odd_tables)
        assert held.dtypes == docs.dtypes
    ids = {r.doc_id for r in held.select("doc_id").collect()}
    pieces = corpus_pipeline.run(spark, odd_tables)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == ids
    assert 0.3 * docs.count() < len(ids) < docs.count()


def test_passages_of_short_words_stay_in_one_document(spark):
    """The words are made up for the test; 60 of them take less than 400 bytes."""
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [f"{' '.join(f'{name}{i}' for i in range(30))} {passage} end-{name}" for name in ("a", "b", "c")] + ["apart\nfrom them", None]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert [left[i].text for i in (0, 3, 4)] == [texts[i] for i in (0, 3, 4)]
    for i in (1, 2):
        assert left[i].text == texts[i].replace(f"{passage} ", "")
        assert left[i].n_chars == len(left[i].text)
