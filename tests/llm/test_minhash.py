import random

import numpy as np
import pytest

from logloom.llm.minhash import VALUES, allowed_differences, chunk_keys, near_duplicates
from tests.llm.test_jaccard_join import by_hand, copies


def test_components_match_all_pairs(make_docs, odd_texts):
    rng = random.Random(13)
    texts = odd_texts + copies(rng, 30, 4, 120, 5) + copies(rng, 30, 3, 25, 1) + copies(rng, 1, 150, 150, 10) + copies(rng, 3, 3, 2000, 50)
    rows = near_duplicates(make_docs(texts).repartition(4), 5, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_hand(texts, 5, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_signatures_within_the_distance_share_a_key(percent):
    rng = np.random.default_rng(1)
    for _ in range(500):
        one = rng.integers(0, 1 << 16, VALUES).astype("<u2")
        other = one.copy()
        other[rng.permutation(VALUES)[: allowed_differences(percent)]] += 1
        assert set(chunk_keys(one, percent).tolist()) & set(chunk_keys(other, percent).tolist())


def test_odd_rows(make_docs):
    text = " ".join(f"w{i}" for i in range(40))
    rows = near_duplicates(make_docs([text, text, None, text, ""], [4, 9, 7, None, 8])).collect()
    found = sorted((r.doc_id or -1, r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id)
    assert found == [(4, 36, 4, True), (7, 0, 7, True), (8, 0, 8, True), (9, 36, 4, False)]
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near_duplicates(make_docs([])).count() == 0
