import random
import re

import numpy as np
import pytest

from logloom.llm.components import connected_components
from logloom.llm import linking
from logloom.llm.jaccard_join import drop_copies, group_keys, jaccard_method, similar_documents
from logloom.llm.linking import block_pairs, shingles


def by_hand(texts, words, percent):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        size = min(words, len(found))
        sets.append({tuple(found[i : i + size]) for i in range(len(found) - size + 1)} if found else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return {k: (len(sets[k]), root[k]) for k in range(len(texts))}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def copies(rng, groups, members, length, most_edits):
    texts = []
    for g in range(groups):
        words = [f"w{rng.randrange(400)}" for _ in range(length)]
        texts += [edited(rng, words, rng.randrange(most_edits + 1)) for _ in range(members)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_components_match_all_pairs(make_docs, odd_texts, words, percent):
    rng = random.Random(words)
    texts = odd_texts + ["É a b c d e", "é a b c d e", "A B c", "a b C", "a b"]
    texts += copies(rng, 30, 4, 120, 6) + copies(rng, 30, 3, 25, 1) + copies(rng, 1, 150, 150, 12) + copies(rng, 3, 3, 2000, 60)
    rows = similar_documents(make_docs(texts).repartition(4), words, percent).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_hand(texts, words, percent)


def test_similar_sets_share_a_key():
    """At the very edge of the allowed similarity, for all sizes."""
    rng = np.random.default_rng(6)
    for size in [2, 3, 4, 5, 6, 7, 8, 13, 20, 33, 50, 99, 150, 400, 1500]:
        for percent in (80, 85):
            for _ in range(100):
                union = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
                differing = int((100 - percent) * len(union) // 100)
                split = rng.integers(0, differing + 1)
                one, other = union[split:], np.delete(union, range(split, differing))
                assert set(group_keys(one, percent).tolist()) & set(group_keys(other, percent).tolist())


def test_near_misses_are_ruled_out_unseen():
    """A family of texts that are all nearly similar enough gives no candidates, however large it is."""
    rng = np.random.default_rng(3)
    method = jaccard_method(80)
    for size, members in [(300, 100), (300, 400), (2000, 100)]:
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        # Each member replaces 15 percent, so two of them share about 72 percent of the base.
        sets = [np.sort(np.append(base[rng.permutation(size)[size * 15 // 100 :]], rng.integers(0, 2**63, size * 15 // 100, dtype=np.uint64))) for _ in range(members)]
        points = np.array([method.describe(s)[1] for s in sets], object)
        root = np.arange(members)
        assert block_pairs(points, np.full(members, size), root, 0 * root, method, all_pairs=True).shape[1] == 0


def test_large_blocks_are_parted(make_docs, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK", 20)
    rng = random.Random(5)
    texts = copies(rng, 2, 90, 100, 5)
    rows = similar_documents(make_docs(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == by_hand(texts, 5, 80)


def test_repeated_and_missing_ids(make_docs):
    text = " ".join(f"w{i}" for i in range(40))
    rows = similar_documents(make_docs([text, text, "other words", text], [4, 9, 9, None])).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in rows if r.doc_id) == [(4, 36, 4), (9, 1, 9), (9, 36, 4)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]


def test_one_row_of_each_group_stays(make_docs):
    """Ids repeat, as when a load is delivered twice."""
    words = [f"w{i}" for i in range(60)]
    text, near, nearer = " ".join(words), " ".join(words[:-1]), " ".join(words[:-2])
    other = " ".join(f"x{i}" for i in range(60))
    rows = [(4, text), (4, text), (9, near), (9, "only here"), (9, "only here"), (7, other), (7, other + " end"), (8, other), (None, text), (3, ""), (3, ""), (5, nearer)]
    docs = make_docs([t for _, t in rows], [i for i, _ in rows])
    kept = drop_copies(docs.repartition(3))
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or -1, r.text) for r in kept.collect())
    assert [r for r in found if r[0] != 7] == [(-1, text), (3, ""), (3, ""), (4, text), (9, "only here")]
    assert len(found) == 6 and found[-2][1].startswith(other)


def test_no_documents(make_docs):
    assert similar_documents(make_docs([])).count() == 0


def test_long_chains_are_one_component(spark):
    chain = list(range(1, 200))
    random.Random(1).shuffle(chain)
    edges = [(a, a + 1) for a in chain] + [(1000, 1001), (1001, 1000), (7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(2, 201)}, 1001: 1000}


def test_only_plain_letters_fold():
    assert (shingles("ABC É", 1) == shingles("abc É", 1)).all()
    assert (shingles("É", 1) != shingles("é", 1)).all()
