import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.lexicon import PART_BYTES, Lexicon, compile_lexicon, decode_documents, encode_documents, frequent_words, small_parts
from logloom.llm.pieces import load_tokenizer, share_tokenizer


def ids_of(found):
    return None if found is None else tuple(np.frombuffer(found, "<u4").tolist())


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.text("abé", min_size=1, max_size=6), st.lists(st.integers(0, 3), max_size=4).map(tuple), max_size=40))
def test_lexicon_returns_what_was_put_in(entries):
    lexicon = Lexicon(compile_lexicon(entries.items()))
    others = ["", "a", "b", "ab", "zz", "aé", "bbbbbbb"]
    words = list(entries) + others
    assert [ids_of(f) for f in lexicon.find(words)] == [entries.get(w) for w in words]


def test_endings_are_shared():
    stems, endings = ["work", "walk", "talk", "jump"], ["", "s", "ed", "ing", "ings"]
    entries = {s + e: (k, j + 10) for k, s in enumerate(stems) for j, e in enumerate(endings)}
    stored = compile_lexicon(entries.items())
    letters = {w[:k] for w in entries for k in range(len(w) + 1)}
    states = len(stored.column("finals")[0])
    assert states < len(letters) / 2  # a plain prefix tree has one state for each beginning


def test_ids_and_texts_match_the_library(spark, make_docs, odd_texts):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("aeinrst", k=rng.randint(1, 7))) for _ in range(200)]
    texts = odd_texts + [" ".join(rng.choices(vocabulary, k=80)) for _ in range(40)]
    tokenizer = load_tokenizer(share_tokenizer(spark).value)
    for lexicon_words in (0, 50, 10_000):
        rows = decode_documents(encode_documents(make_docs(texts), lexicon_words)).collect()
        assert len(rows) == len(texts)
        for row in rows:
            ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
            assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
            assert row.text == tokenizer.decode(ids, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_frequent_words_come_from_all_texts(make_docs):
    assert frequent_words(make_docs(["x y y", "y z", None, ""]), 2) == [" y", " z"]


def test_no_documents(make_docs):
    assert encode_documents(make_docs([])).count() == 0


def test_large_batches_are_decoded_in_parts():
    ids = [b"1234" * (k * 997 % 3000) for k in range(2000)]
    batch = pa.record_batch([pa.array(range(2000)), pa.array(ids, pa.binary())], ["doc_id", "ids"])
    parts = list(small_parts(batch))
    assert pa.Table.from_batches(parts).to_pydict() == batch.to_pydict()
    assert max(sum(map(len, part.column("ids").to_pylist())) for part in parts) < PART_BYTES + max(map(len, ids))
    assert list(small_parts(batch.slice(0, 0))) == []
