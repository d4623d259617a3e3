"""The credentials here are made up."""

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables_dir(spark, make_docs, odd_texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 9))) for _ in range(800)]
    good = [" ".join(rng.choice(words, 150)) for _ in range(60)]
    poor = [" ".join(w.upper() + "!!" for w in rng.choice(words, 150)) for _ in range(60)]
    texts = good + poor + [good[0], good[1] + " end", good[2] + " password=abcdefghijkl", "same again " * 50] + odd_texts
    make_docs(texts).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k < 60), 0) for k in range(120) if k % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_acts_on_what_came_before(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir)
        assert docs.columns == columns
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert {*range(120)} <= set(kept["quality rules"]) and 123 not in kept["quality rules"]
    assert {*range(60)} <= set(kept["quality classifier"])
    assert {*range(60, 120)} & set(kept["quality classifier"]) == set()
    assert set(range(60)) <= set(kept["near duplicates"]) and not {120, 121, 122} & set(kept["near duplicates"])
    assert kept["secret scan"].keys() == kept["near duplicates"].keys()
    assert all(r.n_chars == len(r.text) for r in kept["secret scan"].values())


def test_the_whole_run_ends_in_full_windows(spark, tables_dir):
    pieces = corpus_pipeline.run(spark, tables_dir).collect()
    assert {p.doc_id for p in pieces} >= set(range(60))
    assert all(p.offset + p.length <= 1024 for p in pieces)


def test_no_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables_dir)
        assert docs.count() == 0
