"""The corpus pipeline, stage by stage, on the small document table."""

from __future__ import annotations

import corpus_pipeline
from marketlens.llm.queries import DUPLICATE_DOCUMENTS_SQL, duplicate_documents


def test_stages_keep_one_document_of_each_group(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[-1] > 0.8 * left[0]
    assert docs.groupBy("text").count().where("count > 1").count() == 0
    packed = corpus_pipeline.packed_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_the_whole_pipeline_packs_what_its_stages_keep(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    assert len({r.doc_id for r in rows}) > 100
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_stages_keep_columns_named_like_their_own(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").selectExpr(
        "*", "-7.5D score", "'x' lang_pred", "0 entropy", "false accepted", "'k' text_key", "1 kept")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf001)
        assert left.columns == docs.columns and left.count() > 0.8 * docs.count()
        assert left.where("score = -7.5 and lang_pred = 'x' and not accepted").count() == left.count()
        assert stage(spark, docs.limit(0), sf001).count() == 0


def test_near_copies_of_a_repeated_id(spark):
    def text(word, last="end"):
        return " ".join([*(f"{word}{i}" for i in range(60)), last])

    rows = [(1, text("a")), (2, text("a", "copy")), (2, text("b")), (3, text("c")),
            (3, text("c", "copy")), (3, text("d")), (4, text("d", "copy")), (None, text("a"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text.split("0")[0]) for r in corpus_pipeline.near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (None, "a")]


def test_duplicates_match_sql(spark, sf001):
    import duckdb

    with duckdb.connect() as db:
        db.execute(f"create view documents as from '{sf001}/documents.parquet'")
        expected = db.execute(DUPLICATE_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, duplicate_documents(spark, sf001).collect())) == sorted(expected)
