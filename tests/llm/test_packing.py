import numpy as np

from logloom.llm.packing import WindowPacker, pack_documents
from logloom.llm.pieces import load_tokenizer, share_tokenizer


def test_every_token_lies_in_one_window(spark, make_docs, odd_texts):
    tokenizer = load_tokenizer(share_tokenizer(spark).value)
    docs = make_docs(odd_texts).repartition(3)
    rows = pack_documents(docs, window=64).collect()
    by_doc, by_window = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_window.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == set(range(len(odd_texts)))
    for doc_id, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(odd_texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for pieces in by_window.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        filled = sum(r.length for r in pieces)
        assert filled <= 64 and filled & (filled - 1) == 0


def test_cuts_become_rarer_with_more_documents():
    """Lengths that can fill windows exactly leave open windows in the order of the root of their number."""

    def cut_share(documents):
        packer = WindowPacker(100, 0)
        rng = np.random.default_rng(5)
        for doc_id in range(documents):
            packer.add(doc_id, np.zeros(rng.integers(1, 101), np.uint32))
        packer.close()
        return len(packer.finished) / documents - 1

    few, many = cut_share(5_000), cut_share(45_000)
    assert many < 0.5 * few and many < 0.03


def test_the_level_with_most_waiting_windows_is_filled_first():
    packer = WindowPacker(10, 0)
    for length in (7, 7, 7, 6):
        packer.counts[length] += 1
        packer.levels[length].append([(0, 0, np.zeros(length, np.uint32), length)])
    packer.add(1, np.zeros(3, np.uint32))
    assert packer.counts[7] == 2 and packer.counts[6] == 1


def test_documents_stay_whole_while_windows_may_stay_open():
    """Texts of 60 tokens never share a window of 100, so each one keeps a window open."""

    def pieces(max_open):
        packer = WindowPacker(100, 0, max_open)
        for doc_id in range(300):
            packer.add(doc_id, np.full(60, doc_id, np.uint32))
        early = len(packer.finished)
        packer.close()
        found = {}
        for doc_id, start, length, ids, *_ in packer.finished:
            found.setdefault(doc_id, {})[start] = ids
        assert {d: b"".join(parts[s] for s in sorted(parts)) for d, parts in found.items()} == {
            d: np.full(60, d, "<u4").tobytes() for d in range(300)
        }
        return early

    assert pieces(300) == 0 and pieces(50) > 0


def test_no_documents(make_docs):
    assert pack_documents(make_docs([])).count() == 0
