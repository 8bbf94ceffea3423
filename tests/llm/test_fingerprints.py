import hashlib

import pyarrow as pa

from tests.llm import odd
from tidewater.llm.fingerprints import edited_fingerprints, fingerprints, likeness


def words(start, n):
    return " ".join(f"{hashlib.md5(str(start + i).encode()).hexdigest()[:6]}" for i in range(n))


def test_equal_passages_share_phrases_at_any_offset():
    one, other = words(0, 400), words(1000, 400)
    a, b, c, d = fingerprints(pa.array([one, "zz" + one, other, one + " " + other]))
    assert likeness(a, b) > 0.9 and likeness(a, c) < 0.1 and 0.45 < likeness(a, d) < 0.85
    assert fingerprints(pa.array([other, None, one]))[2] == a            # neighbours in a batch don't matter


def test_every_document_is_compared_with_its_edited_copy_and_successor(spark):
    docs = odd.documents(spark, [t for t in odd.TEXTS] + [words(i * 100, 90) for i in range(40)])
    got = {r.doc_id: r for r in edited_fingerprints(docs.repartition(5)).collect()}
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    assert sorted(got) == list(range(10, 10 + len(texts)))
    prints = fingerprints(pa.array(texts))
    for i, (text, after) in enumerate(zip(texts, texts[1:] + texts[:1])):
        half, row = len(text) // 2, got[10 + i]
        edited = text[:len(text) - half] + after[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.fingerprint == prints[i]
        assert row.near_next == likeness(prints[i], prints[(i + 1) % len(texts)])
        if i >= len(odd.TEXTS):
            assert row.near_edited > 0.3


def test_rows_without_id_single_rows_and_no_rows(spark):
    rows = edited_fingerprints(odd.documents(spark)).collect()
    assert len(rows) == len(odd.TEXTS) + 1 and sum(r.doc_id is None for r in rows) == 1
    only = edited_fingerprints(odd.documents(spark, ["abcd"])).collect()
    assert [r.edited_sha256 for r in only] == [hashlib.sha256(b"abab").hexdigest()]
    assert edited_fingerprints(odd.documents(spark, [])).count() == 0
