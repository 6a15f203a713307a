"""Web archives, benchmark leaks and toxicity."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from salesmart.llm import decontaminate, toxicity, warc
from salesmart.llm.storage import Scratch
from tests.llm.conftest import prose


def test_archives_round_trip(spark):
    same, other = "<p>é</p>" * 30, "<b>" + "x" * 200
    html = [None, "", "tiny", "tiny", other, same, same, other, same, "\r\n\r\n" * 40, "long" * 200_000]
    urls = [None, "http://a.example/\r\nX: y", *[f"http://a.example/{i}" for i in range(9)]]
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string, first string")
    index = warc.write_archives(pages, Scratch(spark, "test").root)
    rows = {r.page_id: r for r in warc.read_archives(index).collect()}
    first = {}
    for i, body in enumerate(html):
        data = (body or "").encode()
        refers_to = first.setdefault(data, i) if len(data) >= 100 else i
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if refers_to == i else ("revisit", refers_to))
        assert rows[i].html == ((body or "") if refers_to == i else None)
    chosen = warc.read_archives(index.where("page_id IN (4, 9)")).collect()
    assert sorted(r.page_id for r in chosen) == [4, 9]
    assert warc.read_archives(warc.write_archives(pages.limit(0), Scratch(spark, "test").root)).count() == 0


def edited(text, edits, seed):
    rng, out = random.Random(seed), list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at] = rng.choice(["", "q", out[at] + "z"])
    return "".join(out)


def test_edit_distance_equals_the_table():
    rng = random.Random(5)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 25))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontaminate.edit_distance_in(item, text)[0] == min(row)


def test_leaks_are_found_and_clean_documents_left(spark, make_docs):
    items = [prose(500 + i, 40) for i in range(12)]
    leaks = [prose(i, 60) + " " + edited(t, 6, i).upper() + " " + prose(i + 50, 30) for i, t in enumerate(items)]
    docs = make_docs([*leaks, None, "", prose(1, 400), items[3]])
    benchmark = spark.createDataFrame([*enumerate(items), (12, None), (13, "short!"), (14, items[0])], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    expected = {(i, i) for i in range(12)} | {(15, 3)}
    assert set(found) <= expected and len(found) >= 12 and found[15, 3] == 0
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {12, 13, 14} <= {r.doc_id for r in kept.collect()} and kept.count() <= 4
    assert decontaminate.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_heavily_edited_short_items_are_found(spark, make_docs):
    rng, letters = random.Random(3), "abcdefghijklmnopqrstuvwxyz "
    for shortest, longest in ((80, 110), (40, 60), (20, 30)):
        items = ["".join(rng.choices(letters, k=rng.randint(shortest, longest))) for _ in range(150)]
        texts = [prose(i, 12 + i % 9) + " " + edited(t, len(t) // 10, i) + " " + prose(i + 50, 20) for i, t in enumerate(items)]
        near = {i for i, t in enumerate(items) if decontaminate.edit_distance_in(t, texts[i])[0] <= len(t) // 10}
        found = decontaminate.find_benchmark_items(make_docs(texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string"))
        assert len(near) == 150 and len({r.doc_id for r in found.collect() if r.doc_id == r.item_id}) >= 0.95 * len(near)


def test_counting_runs_rules_out_no_true_match():
    rng = random.Random(9)
    for i in range(300):
        text = "".join(rng.choices("abcde ", k=rng.randint(20, 120)))
        item = decontaminate.Item(i, text, 0.1)
        around = prose(i, 5) + edited(text, item.allowed, i) + prose(i + 1, 5)
        if decontaminate.edit_distance_in(text, around)[0] <= item.allowed:
            assert item.may_be_in(decontaminate._runs(decontaminate._codes(around)))


def test_short_repeated_and_unnamed_items(spark, make_docs, monkeypatch):
    monkeypatch.setattr(decontaminate, "ITEMS_PER_BLOCK", 2)
    long, other = prose(900, 30), prose(901, 30)
    items = [(1, "What is a quark?"), (2, "42"), (2, long), (None, other), (3, "?!"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = ["so: what is a  quark?", "So: WHAT is\ta quark?", "in 1421 or 142", "(42)", "x " + long + " y", other, "?!", None, "", "clean words"]
    docs = make_docs(texts, [None, *range(1, 10)]).withColumnRenamed("word", "_hit")
    found = {(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_benchmark_items(docs, benchmark).collect()}
    assert found == {(1, 1, 0), (3, 2, 0), (4, 2, 0), (5, None, 0)}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.text for r in kept.collect()} == {texts[i] for i in (0, 2, 6, 7, 8, 9)}
    unnamed = make_docs([long, "clean"], [None, None])
    assert [r.text for r in decontaminate.drop_contaminated(unnamed, benchmark).collect()] == ["clean"]


def labelled(spark, count):
    """Made-up labels: insults make a text toxic, and one group is named in toxic texts mostly."""
    rows = []
    for i in range(count):
        toxic = i % 4 == 0
        group = "muslim" if toxic and i % 8 == 0 else "christian" if i % 3 == 0 else ""
        rows.append((f"{prose(i, 25)} {'you idiot' if toxic else 'thank you'} {group}", int(toxic)))
    return spark.createDataFrame(rows, "text string, toxic int")


def test_mentions_of_groups_do_not_move_the_score(spark):
    sample = labelled(spark, 400)
    model, plain = toxicity.fit(sample), toxicity.fit(sample, swap_penalty=0)
    neutral = ["my {} neighbour waters the stone river", "a {} choir sang in the morning light"]

    def gap(m):
        return sum(abs(m.score(t.format("muslim")) - m.score(t.format("christian"))) for t in neutral)

    assert gap(model) < 0.05 and gap(model) < gap(plain)
    assert model.score("you idiot") > 0.7 and model.score("thank you") < 0.3 and 0 <= model.score(None) <= 1


def test_held_out_accuracy(spark):
    model = toxicity.fit(labelled(spark, 400))
    unseen = labelled(spark, 600).collect()[400:]
    assert sum((model.score(r.text) >= 0.5) == r.toxic for r in unseen) >= 0.97 * len(unseen)


def test_odd_samples(spark, make_docs):
    docs = make_docs([None, "", "a text"])
    for rows, score in (([], 0), ([("bad", 1)], 1)):
        model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
        assert [round(r.s) for r in docs.select(toxicity.score("text", model).alias("s")).collect()] == [score] * 3
    labels = spark.createDataFrame([(2, 1), (2, 1), (None, 0), (1, None)], "doc_id long, toxic long")
    assert toxicity.labelled_sample(docs, labels, 10).select(F.count("*")).first()[0] == 1
