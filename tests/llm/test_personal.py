import hashlib
import os
import re

from tests.llm import odd
from tidewater.llm.personal import mask_personal_data, personal_data_digest

# Made up for the test: none of these belongs to anyone.
SAMPLES = [
    "mail a.b+c@x-y.example.com_d@e.org, then @ and a@b", "pay 4111 1111 1111 1111 or 4111-1111-1111-1112", "IPs 10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 010.1.1.1",
    "call +1 (555) 123-4567 or +12 34", "é🙂 x@y.zz ü", "IBAN GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789 but 987-65-4321",
    "1" * 20_000 + " " + "a" * 20_000 + "@", ".".join(["a"] * 9000), "x@" + ".".join(["a"] * 9000), "1 " * 9000, "+1" * 9000,
]


def luhn(digits):
    values = [int(c) for c in reversed(digits)]
    return sum(values[0::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2]) & 1 == 0 and (
        sum(values[0::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def plain_spans(text):
    """The four basic kinds with Python's own regular expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return [f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text) if ok(m[0])]


def test_basic_kinds_match_plain_regular_expressions(spark, data_dir):
    real = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text")
    short = [s if len(s) < 15_000 or "@" not in s else s[:400] for s in SAMPLES]
    docs = odd.documents(spark, short, 100_000).select("doc_id", "text").union(real).union(
        odd.documents(spark).selectExpr("doc_id + 200000", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = personal_data_digest(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        want = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (row, want[:5])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(k + ":") for s in want) for k in ("email", "ip", "card", "phone")]
        assert set(want) <= set(row.spans.split(","))


def test_checksums_and_context_confirm_further_kinds(spark):
    spans = [r.spans for r in personal_data_digest(odd.documents(spark, SAMPLES)).orderBy("doc_id").collect()]
    assert "iban:5:32" in spans[5] and spans[5].count("iban") == 1
    assert spans[6] == "ssn:4:15"                                # nothing before the second one names it


def test_masking_leaves_everything_else_alone(spark):
    docs = odd.documents(spark, SAMPLES[:6] + odd.TEXTS)
    got = mask_personal_data(docs)
    assert got.columns == docs.columns
    texts = [r.text for r in got.orderBy("doc_id").collect()]
    assert texts[0] == "mail [EMAIL][EMAIL], then @ and a@b"
    assert texts[1] == "pay [CARD] or 4111-1111-1111-1112"
    assert texts[3] == "call [PHONE] or +12 34"
    assert texts[5] == "IBAN [IBAN] and GB82 WEST 1234 5698 7654 33"
    assert texts[6:] == odd.TEXTS
