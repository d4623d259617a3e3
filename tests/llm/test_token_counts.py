import random

import pytest

from logloom.llm.pieces import encode, load_tokenizer, share_tokenizer
from logloom.llm.token_counts import PrefixCounts, token_counts

PARTS = ["a", "b", " ", "  ", "\n", "\t", "'s", "'ll", "'r", "'", "1", "é", " ", "　", "\x1c", "<|endoftext|>", "the", "ing", "!", "ß", "日本", "\x85", "_", "²", "\r\n", "aaaa"]


@pytest.fixture(scope="module")
def settings(spark):
    return share_tokenizer(spark).value


def random_texts(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)]


def test_pieces_give_the_library_ids(settings, odd_texts):
    import pyarrow as pa

    texts = random_texts(5000) + [t or "" for t in odd_texts]
    found = {}
    for rows, ids, bounds in encode(pa.array(texts), settings):
        found.update({int(r): ids[bounds[k] : bounds[k + 1]].tolist() for k, r in enumerate(rows)})
    wanted = load_tokenizer(settings).encode_batch(texts, add_special_tokens=False)
    assert [found[k] for k in range(len(texts))] == [e.ids for e in wanted]


def test_every_prefix_has_its_own_count(spark, make_docs, settings, odd_texts):
    texts = random_texts(1500) + [(t or "")[:200] for t in odd_texts]
    tokenizer = load_tokenizer(settings)
    rows = {r.doc_id: r for r in token_counts(make_docs(texts), budget=5, keep_prefixes=True).collect()}
    for k, text in enumerate(texts):
        wanted = [len(e.ids) for e in tokenizer.encode_batch([text[:n] for n in range(1, len(text) + 1)], add_special_tokens=False)]
        row = rows[k]
        assert row.prefix_tokens == wanted, repr(text)
        assert row.n_tokens == (wanted[-1] if wanted else 0)
        assert row.n_bytes == len(text.encode())
        assert row.fit_chars == max([n for n, c in enumerate(wanted, 1) if c <= 5], default=0)


def test_random_letters_merge_as_in_the_library(settings):
    counts, tokenizer = PrefixCounts(settings), load_tokenizer(settings)
    rng = random.Random(8)
    for letters in ("etaoinshr", "ab", "aeéèß", "0123456789"):
        for _ in range(500):
            word = "".join(rng.choices(letters, k=rng.randint(1, 20)))
            assert counts.word(word)[-1] == len(tokenizer.encode(word, add_special_tokens=False).ids)


def test_no_documents(make_docs):
    assert token_counts(make_docs([])).count() == 0
