import random
import re
from collections import Counter

from logloom.llm.quality_rules import KEPT, echoed_words, judge_text, quality_rules, repeated_words


def by_hand(words, n):
    windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    often = Counter(windows)
    return [any(often[windows[j]] > 1 for j in range(max(0, i - n + 1), min(i, len(windows) - 1) + 1)) for i in range(len(words))]


def test_repeated_windows_match_a_direct_count():
    words = "a b c d e f a b c d e g a a a a a a a h b c d e f".split()
    for some in (words, words[:5], words[:3], [], ["x"] * 12):
        found = repeated_words(some, (2, 5, 7))
        for n in (2, 5, 7):
            assert found[n].tolist() == (by_hand(some, n) if len(some) >= n else [False] * len(some))


def test_echoes_count_within_reach_only():
    words = "a b c a b d d d e a b".split()
    found = echoed_words(words, {1: 1, 2: 4, 3: 9})
    assert [[i for i, again in enumerate(found[n]) if again] for n in (1, 2, 3)] == [[6, 7], [3, 4, 6, 7], []]
    assert echoed_words([], {1: 1, 2: 4})[2].tolist() == []


def test_texts_of_short_repeats_are_dropped():
    """Made-up junk: no five words in a row occur twice."""
    for size, times in [(1, 2), (1, 3), (1, 5), (2, 2), (3, 2), (4, 2)]:
        phrases = [[f"w{k}x{i}" for i in range(size)] for k in range(12)]
        words = [word for phrase in phrases for word in phrase * times]
        assert not repeated_words(words, (5,))[5].any()
        assert not judge_text(" ".join(words))[KEPT]


def test_long_clean_texts_are_kept():
    """Short n-grams recur by chance: here nearly half of the words lie in repeated pairs."""
    rng = random.Random(9)
    vocabulary = [f"word{i}" for i in range(20_000)]
    weights = [1 / (i + 3) for i in range(len(vocabulary))]
    words = rng.choices(vocabulary, weights, k=300_000)
    assert repeated_words(words, (2,))[2].mean() > 0.4
    assert judge_text(" ".join(words))[KEPT]


def test_short_texts_may_repeat_their_heading():
    assert judge_text("Notes of the week\nnine quite different words stand between the two headings\nNotes of the week")[KEPT]


def test_figures_and_verdicts(make_docs, odd_texts):
    plain = " ".join(f"word{i}" for i in range(60))
    lines = "\n".join([f"line number {i} says {i * i}" for i in range(12)] + ["the very same line again"] * 9)
    texts = [*odd_texts, plain, lines, plain + "\n" + " ".join(f"w{i}" for i in range(30))]
    rows = {r.doc_id: r for r in quality_rules(make_docs(texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        row = rows[k]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_repeat_words == (sum(by_hand(words, 5)) if len(words) >= 5 else 0)
        assert row.base_failed == (len(words) < 10 or 100 * row.n_repeat_words > 20 * len(words))
        assert not (row.base_failed and row.kept)
    n = len(odd_texts)
    assert rows[n].kept and rows[n + 2].kept and not rows[n + 1].kept
    assert rows[n + 1].n_dup_lines == 8


def test_no_documents(make_docs):
    assert quality_rules(make_docs([])).count() == 0
