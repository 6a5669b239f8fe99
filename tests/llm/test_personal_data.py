"""Known formats against Python's regular expressions, and patterns that reveal new identifiers."""

from __future__ import annotations

import hashlib
import re

from seriesforge.llm import personal_data

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits: str) -> bool:
    values = [int(c) for c in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def expected(text: str | None) -> list[tuple[int, int, int]]:
    text, digits = text or "", lambda m: re.sub("[^0-9]", "", m[0])
    checks = [(EMAIL, lambda m: True), (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
              (CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))), (PHONE, lambda m: 9 <= len(digits(m)) <= 15)]
    return [(k, m.start(), m.end()) for k, (pattern, ok) in enumerate(checks) for m in re.finditer(pattern, text) if ok(m)]


# Made-up identifiers in odd places; none belongs to anyone.
TEXTS = [
    None, "", "a@b.co", "x a@b.co_c@d.e, 1.2.3.4.5.6.7.8 and 999.1.1.1", "\U0001f600 é +1 (555) 555-0100. 4111 1111 1111 1111",
    "4111-1111-1111-1111 4111 1111  1111 1111", "9" * 30_000, "1 " * 20_000, "a" * 60_000 + "@", "a.b@c-d.e-f..g", "0001.002.03.4",
    "a@b.co 1.1.1.1", "+1 (((. 5", "+12345678901234567890", "mail a@b.c " * 700 + "end", "5500005555555559,5500005555555558",
    "1.2.3.4" * 300, "+49 30 1234567 4111111111111111 +49 30 1234568",
]


def test_known_formats_equal_regular_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: [tuple(s) for s in r["known"]] for r in personal_data.find(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i] == expected(text), (text or "")[:60]


def test_context_reveals_unknown_formats(spark):
    known = [(i, f"Some text. Reach me at user{i}@mail.example today, order 77{i} came.") for i in range(20)]
    new = [(100, "Please reach  me at jane42[at]mail, thanks."), (101, "Reach me at user7@mail.example or reach me at anna_77."), (None, None)]
    docs = spark.createDataFrame(known + new, "doc_id long, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in personal_data.find(docs).collect()}
    assert all(not found[i] for i in range(20))
    assert found[100] == [(0, 20, 26)] and found[101] == [(0, 46, 53)] and found[None] == []
    assert personal_data.find(docs.limit(0)).count() == 0


def test_digest_lists_spans_in_order(spark, tmp_path):
    text = "a@b.co 10.0.0.1 b@c.de"
    spark.createDataFrame([(5, text)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    row = personal_data.document_identifiers(spark, str(tmp_path)).first()
    wanted = "email:0:6,email:16:22,ip:7:15"
    assert row["spans"] == wanted and row["base_sha256"] == hashlib.sha256(wanted.encode()).hexdigest()
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (2, 1, 0, 0)
