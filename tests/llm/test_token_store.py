import numpy as np
import pytest

from logloom.llm.pieces import load_tokenizer, share_tokenizer
from logloom.llm.token_store import open_levels, read_all, read_token, read_tokens, split_levels, write_tokens


@pytest.mark.parametrize("top", [1, 200, 5_000, 60_000, 2**32 - 1])
@pytest.mark.parametrize("n", [1, 2, 7, 1001, 70_001])
def test_any_token_is_read_alone(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint32, endpoint=True)
    levels = open_levels([{k: v.tobytes() for k, v in level._asdict().items()} for level in split_levels(ids)])
    assert (read_all(levels, n) == ids).all()
    for position in {0, n // 2, n - 1, *range(0, n, max(1, n // 50))}:
        assert read_token(levels, position) == ids[position]


def test_round_trip_in_document_order(spark, make_docs, odd_texts, scratch):
    tokenizer = load_tokenizer(share_tokenizer(spark).value)
    doc_ids = [5 * k % 101 for k in range(len(odd_texts))]
    write_tokens(make_docs(odd_texts, doc_ids).repartition(4), f"{scratch}/tokens")
    rows = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(doc_ids)
    start = 0
    for row in rows:
        text = odd_texts[doc_ids.index(row.doc_id)] or ""
        ids = np.frombuffer(bytes(row.ids), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_repeated_and_missing_ids(spark, make_docs, scratch):
    write_tokens(make_docs(["a", "a", "b", None], [3, 3, 3, None]), f"{scratch}/tokens")
    rows = sorted(read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 3, 3, 3]
    assert [r.start for r in rows] == [0, 1, 3, 5]


def test_no_documents(spark, make_docs, scratch):
    write_tokens(make_docs([]), f"{scratch}/tokens")
    assert read_tokens(spark, f"{scratch}/tokens").count() == 0
