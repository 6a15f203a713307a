"""Personal data: against plain patterns in Python, and words that give an entity away."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from salesmart.llm import jobs, pii
from tests.llm.conftest import prose

# All addresses, numbers and names here are made up for the test.
TEXTS = [
    None, "", "no data", "mail a.b+c@x-y.example.com, c@d.org.x@y.net and @z.com a@b",
    "ip 10.0.0.1 300.1.1.1 1.2.3.4.5.6.7.8 0010.2.3.255 1..2.3.4.5", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "x4111111111111111y 41111111111111111111111 5500 0000 0000 0004", "tel +1 (377) 555-0271, +49.30.1234567 + 1 +12 +123456789012345678",
    "é ü 😀 m@ñ.com me@host.example 😀 +44 20 7946 0958", "1-2-3 4 5 6 7 8 9 0 1 2 3 4 5 6", "4" * 3000, "a" * 50_000 + "@", "1.1.1.1me@x.example",
]


def brute(text):
    text, spans = text or "", []

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    )
    for rank, (kind, pattern, keep) in enumerate(rules):
        if kind == "email" and len(text) > 10_000:
            continue  # the plain pattern takes quadratic time there
        spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text) if keep(m[0])]
    return sorted(spans)


def test_entities_equal_plain_patterns(make_docs):
    rows = make_docs(TEXTS).select("doc_id", pii.entity_spans(F.col("text")).alias("spans")).collect()
    for row in rows:
        assert [tuple(s) for s in row.spans] == brute(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_word_that_only_occurs_near_an_entity_goes(make_docs):
    near = [f"{a} report {b} Marlowe wrote from box@firm.example about {c}" for a, b, c in (("this", "red", "tea"), ("that", "old", "oil"), ("one", "new", "ink"), ("each", "big", "ice"))]
    clean = [f"plain text number {i} about the tea and oil report wrote from" for i in range(60)]
    docs = make_docs([*near, "later Marlowe came back", *clean, None])
    out = {r.doc_id: r for r in pii.sanitise(docs).collect()}
    assert out[0].text.count("Marlowe") == 0 and "[EMAIL]" in out[0].text and "box@firm" not in out[0].text
    assert "Marlowe" not in out[4].text and out[0].n_chars == len(out[0].text)
    assert all(out[5 + i].text == t for i, t in enumerate(clean)) and out[65].text is None


def test_copies_prove_nothing(make_docs):
    docs = make_docs(["rare words near box@firm.example every time"] * 9 + ["other text"] * 9)
    assert {s.kind for r in pii.with_personal_spans(docs).collect() for s in r.pii_spans} == {"email"}


def marked(docs):
    """The words found to disclose something, of all documents."""
    rows = pii.with_personal_spans(docs).collect()
    return {r.text[s.start : s.stop] for r in rows for s in r.pii_spans if s.kind.endswith("word")}


def test_one_signature_in_different_documents_counts_each_time(make_docs):
    # The signature is made up for the test.
    signature = "with the kindest regards of all of us here at the office, Marlowe box@firm.example at the office with the kindest regards of all of us here"
    others = [f"{prose(i, 30)} with the kindest regards of all of us here at the office" for i in range(80)]
    assert marked(make_docs([*(f"{prose(100 + i, 30)} {signature}" for i in range(5)), *others])) == {"Marlowe"}


def test_name_in_the_heading_belongs_to_the_address_at_the_end(make_docs):
    # The letters are made up for the test.
    letters = [f"Marlowe\n{prose(i, 60)} box@firm.example" for i in range(4)]
    assert marked(make_docs([*letters, *(prose(100 + i, 60) for i in range(80))])) == {"Marlowe"}


def test_rare_entities_count_by_domain_and_kind(make_docs):
    # All addresses and names are made up for the test.
    mails = [f"{prose(i, 9)} ask Acme by p{i}@firm.example for the sea" for i in range(4)]
    hosts = [f"{prose(i, 9)} ask Gateway by 10.0.{i}.1 for the sea" for i in range(4)]
    assert marked(make_docs([*mails, *hosts, *(prose(i, 30) + " ask by for" for i in range(80))])) == {"Acme", "Gateway"}


def test_many_words_are_joined_instead_of_looked_up(make_docs, monkeypatch):
    # The letters are made up for the test.
    letters = [f"Marlowe\n{prose(i, 60)} box@firm.example" for i in range(4)]
    docs = make_docs([*letters, *(prose(100 + i, 60) for i in range(80)), None]).withColumnRenamed("word", "key").withColumnRenamed("lang", "spans")
    looked_up = sorted(pii.sanitise(docs).collect(), key=str)
    monkeypatch.setattr(pii, "WORDS_IN_PLAN", 0)
    assert sorted(pii.sanitise(docs).collect(), key=str) == looked_up and sum("Marlowe" in (r.text or "") for r in looked_up) == 0


def test_query_writes_counts_and_places(spark, make_docs, tmp_path):
    make_docs(TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    for row in jobs.personal_data(spark, str(tmp_path)).collect():
        expected = brute(TEXTS[row.doc_id])
        written = ",".join(f"{kind}:{start}:{stop}" for start, _, stop, kind in expected)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[3] == k for s in expected) for k in pii.KINDS]
        assert row.base_sha256 == hashlib.sha256(written.encode()).hexdigest()


def test_empty_table_keeps_its_columns(make_docs):
    docs = make_docs([])
    assert pii.sanitise(docs).columns == docs.columns and pii.sanitise(docs).count() == 0
