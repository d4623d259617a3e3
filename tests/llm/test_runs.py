import random

import numpy as np
import pytest

from logloom.llm.runs import Extensions, collapse_runs, find_runs


def by_hand(words, shortest):
    """All maximal periodic stretches, period by period."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(q, len(words) + 1):
            if end == len(words) or words[end] != words[end - q]:
                if end - start >= max(shortest, 2 * q):
                    found.setdefault((start, end), q)
                start = end - q + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def made_up(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(3)):
        part = [rng.randrange(4) for _ in range(rng.randrange(1, 30))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (part * 9)[: rng.randrange(9 * len(part))]
    return words


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_match_brute_force(shortest):
    rng = random.Random(shortest)
    for _ in range(400):
        words = made_up(rng)
        found = find_runs(np.array(words, np.int64), shortest)
        assert [tuple(r) for r in found.tolist()] == sorted(by_hand(words, shortest), key=lambda r: (r[0], r[2]))


def test_extensions_match_comparison():
    rng = np.random.default_rng(2)
    for n in (1, 2, 8, 40, 300):
        codes = np.tile(rng.integers(0, 2, max(1, n // 3)), 4)[:n]
        i, j = (a.ravel() for a in np.indices((n, n)))
        i, j = i[i != j], j[i != j]
        expected = []
        for a, b in zip(i, j):
            k = 0
            while max(a, b) + k < len(codes) and codes[a + k] == codes[b + k]:
                k += 1
            expected.append(k)
        assert Extensions(codes).common(i, j).tolist() == expected


def test_texts_collapse(make_docs, odd_texts):
    texts = odd_texts + ["start " + "one two three four " * 5 + "end", "no run at all in here", "x " * 50_000]
    rows = {r.doc_id: r for r in collapse_runs(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    assert (rows[0].runs, rows[0].collapsed) == ([], "")
    last = len(texts) - 3
    assert [tuple(r) for r in rows[last].runs] == [(1, 20, 4)]
    assert rows[last].collapsed == "start one two three four end"
    assert rows[last + 1].collapsed == texts[last + 1]
    assert (rows[last + 2].collapsed, len(rows[last + 2].runs)) == ("x", 1)
    assert collapse_runs(make_docs([])).count() == 0
