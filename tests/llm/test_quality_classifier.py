import numpy as np

from logloom.llm.quality_classifier import isotonic, score_quality, text_statistics


def made_up_texts(n, seed=4):
    """Sentences of invented words, and every third text a word over and over."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("aeioulnrst"), rng.integers(2, 9))) for _ in range(500)]
    return [" ".join([words[k % 500]] * 60 if k % 3 == 0 else rng.choice(words, rng.integers(20, 200))) for k in range(n)]


def test_held_out_texts_are_told_apart(spark, make_docs):
    texts = made_up_texts(600)
    labels = spark.createDataFrame([(k, int(k % 3 != 0), 0) for k in range(400)], "doc_id long, quality int, toxic int")
    scores = {r.doc_id: r.score for r in score_quality(make_docs(texts), labels).collect()}
    assert len(scores) == 600 and all(0 <= s <= 1 for s in scores.values())
    held_out = range(400, 600)
    assert np.mean([(scores[k] >= 0.5) == (k % 3 != 0) for k in held_out]) > 0.97


def test_odd_rows_are_scored(spark, make_docs, odd_texts):
    texts = odd_texts + made_up_texts(60)
    rows = [(k, (0, 1, None)[k % 3], None) for k in range(40)] + [(None, 1, 0), (5, 1, 0), (999, 0, 0)]
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    scores = score_quality(make_docs(texts), labels).collect()
    assert len(scores) == len(texts) and all(0 <= r.score <= 1 for r in scores)
    same = {r.doc_id: r.score for r in scores}
    assert same[0] == same[1]  # null and empty
    assert {r.score for r in score_quality(make_docs(texts), labels.limit(0)).collect()} == {0.5}
    assert score_quality(make_docs([]), labels).count() == 0


def test_isotonic_fit_never_falls():
    scores = np.arange(6.0)
    x, y = isotonic(scores, np.array([0.0, 1, 0, 1, 1, 0]), np.ones(6))
    assert (np.diff(x) > 0).all() and (np.diff(y) >= 0).all()
    assert y.tolist() == [0, 0.5, 2 / 3]


def test_statistics_have_one_length(odd_texts):
    assert len({len(text_statistics(t or "")) for t in odd_texts}) == 1
