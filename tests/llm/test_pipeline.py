"""The stages of the corpus pipeline on made-up documents with missing and repeated ids and clashing columns."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id int, row long, id string"


def _folder(spark, tmp_path, rows):
    docs = [(i, text, "en", source, len(text or ""), 1, 2, "x") for i, text, source in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int("idiot" in (text or ""))) for i, text, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def _texts(count):
    rng = np.random.default_rng(4)
    return [" ".join(f"word{n}" for n in rng.integers(0, 5000, 60)) for _ in range(count)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    clean = _texts(120)
    rows = [(i, text, f"s{i % 3}") for i, text in enumerate(clean)]
    rows += [(200 + i, f"you idiot {text}", "s1") for i, text in enumerate(_texts(220)[120:])]
    rows += [(7, clean[0], "s0"), (7, clean[1], None), (None, clean[2] + " end", "s2"), (None, None, None), (500, "", "s0")]
    return _folder(spark, tmp_path_factory.mktemp("corpus"), rows), clean


def test_filters_keep_one_of_each_clean_text(spark, folder):
    folder, clean = folder
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {*clean, clean[2] + " end", None, ""}
    single = corpus_pipeline.drop_near_copies(spark, kept, folder)
    assert single.columns == docs.columns
    texts = [r.text for r in single.collect()]
    assert len(texts) == len(clean) + 2  # no text, and an empty one
    assert {t.removesuffix(" end") for t in texts if t} == set(clean)


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder[0])
    assert packed.count() > 100 and {"doc_id", "sequence_id", "offset", "ids"} <= set(packed.columns)


def test_no_documents(spark, tmp_path):
    folder = _folder(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, folder).collect() == []
