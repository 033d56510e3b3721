"""Every pipeline stage on odd rows: nulls, repeated rows, very long texts, and clashing columns."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the stages use for their own columns.
CLASHING = ["score", "features", "toxic", "digest", "passage", "seed", "seeds", "id", "class_id", "term", "key", "n", "words", "start", "kind", "item_id", "bin", "length", "similarity", "_k"]


def words(n, seed):
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("abcdefghijklmnop", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels, benchmark items and documents, all made up for the test."""
    target = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, words(40, i) + (" vilesome grubbage" if i % 2 else ""), "en", "web", 1) for i in range(60)]
    spark.createDataFrame(texts, COLUMNS).write.parquet(f"{target}/documents.parquet")
    labels = [(i, 1, i % 2) for i in range(60)] + [(None, None, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{target}/labels.parquet")
    items = [(1, words(30, 900)), (2, None), (3, ""), (None, words(30, 901)), (1, words(30, 900))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{target}/benchmark.parquet")
    return target


def odd_documents(spark):
    rows = [(100 + i, words(50, 100 + i), "en", "web", 300) for i in range(4)]
    rows += [(None, None, None, None, None), (200, None, "en", None, 0), (201, "", None, "web", 0), (202, " \n", "en", "web", 2)]
    rows += [(None, words(20, 300), None, None, None), (203, "é" * 30_000, "fr", "web", 1), (204, words(15_000, 301), "en", "web", 1)]
    rows += [(205, words(40, 302), "en", "web", 1)] * 2
    return spark.createDataFrame(rows, COLUMNS)


def test_filters_keep_clean_odd_rows_with_their_columns(spark, folder):
    plain = odd_documents(spark)
    docs = plain.selectExpr("*", *[f"'x' as `{c}`" for c in CLASHING])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert {r["score"] for r in rows} == {"x"}, name
        ids = [r["doc_id"] for r in rows]
        assert {100, 101, 102, 103, 203, 204, 205} <= set(ids), name
        if name != "near_duplicates":
            assert len(rows) == plain.count(), name
    packing = corpus_pipeline.STAGES[-1][1]
    assert packing(spark, docs, folder).count() > 0


def test_empty_table_passes_every_stage(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
