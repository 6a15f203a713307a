"""Duplicate text and near-duplicate documents, against brute force."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from salesmart.llm import jobs, minhash, repeated_text, simhash
from salesmart.llm.components import connected_components
from salesmart.llm.storage import Scratch, range_bucket
from tests.llm.conftest import prose


@pytest.mark.parametrize("length", [40, 400])
def test_repeated_strings_equal_brute_force(make_docs, texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    rows = {r.doc_id: r for r in repeated_text.remove_repeated(make_docs(texts), length).collect()}
    assert len(rows) == len(texts)
    for i, d in enumerate(data):
        keep = np.ones(len(d), dtype=bool)
        for at in range(len(d) - length + 1):
            if seen[d[at : at + length]] > 1:
                keep[at : at + length] = False
        spans = int((~keep & np.r_[True, keep[:-1]][: len(d)]).sum())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (len(d), int((~keep).sum()), spans)
        assert bytes(rows[i].kept) == bytes(np.frombuffer(d, np.uint8)[keep])


def plain_simhash(text, words=4):
    tokens = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(tokens[i : i + words]), 42) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(values, radius):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def test_simhash_groups_equal_brute_force(make_docs, texts):
    prints = [plain_simhash(t) for t in texts]
    rows = {r.doc_id: r for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == groups(prints, 4)


@pytest.mark.parametrize("most", [100_000, 6])
def test_every_pair_within_the_radius_is_linked(spark, most):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(30)]
    for value in list(values):  # chains, dense balls and near misses around each value
        for _ in range(12):
            value ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 5])))
            values.append(value)
    crowd = rng.getrandbits(64)  # many values that differ in the low bits only share large buckets
    values = list(dict.fromkeys([*values, *(crowd ^ rng.getrandbits(16) for _ in range(150))]))
    signed = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "value long")
    links = simhash.link_fingerprints(signed, 4, most)
    found = {r.node % 2**64: r.root % 2**64 for r in connected_components(links, Scratch(spark, "test")).collect()}
    expected = groups(values, 4)
    for i, v in enumerate(values):
        for j in range(i):
            assert (found.get(v, v) == found.get(values[j], values[j])) == (expected[i] == expected[j])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199)]
    random.Random(1).shuffle(links)
    table = spark.createDataFrame(links, "a long, b long")
    roots = {r.node: r.root for r in connected_components(table, Scratch(spark, "test")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {199: 199, 200: 199}


def test_fingerprint_likeness_follows_jaccard():
    words = [f"w{i}" for i in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[500:2500])
    x, y = (set(minhash.shingles(t).tolist()) for t in (a, b))
    one, two = (np.frombuffer(minhash.fingerprint_of(minhash.signature(minhash.shingles(t))), "<u2") for t in (a, b))
    assert abs((one == two).mean() - len(x & y) / len(x | y)) < 0.15


def test_banded_search_equals_brute_force(make_docs, texts):
    rng = random.Random(11)
    base = " ".join(f"w{rng.randrange(900)}" for _ in range(400)).split()
    near = []
    for i in range(12):  # each differs from the one before by ten words: a chain, not a star
        base = [*base[:30 * i], *(f"new{i}x{j}" for j in range(10)), *base[30 * i + 10:]]
        near.append(" ".join(base))
    texts = [*texts, *near, near[3].upper(), " ".join(base[:200]), "one two"]
    sets = [set(minhash.shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if len(one & sets[j]) >= 0.8 * len(one | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = {r.doc_id: r.component_id for r in minhash.near_duplicates(make_docs(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == root


def test_large_groups_are_compared_in_blocks(make_docs, monkeypatch):
    """Texts that share a long passage, in pairs of near copies: one group, few links."""
    monkeypatch.setattr(minhash, "BLOCK", 7)
    passage = " ".join(f"common{i}" for i in range(150))
    texts = [f"{passage} " + " ".join(f"own{i // 2}x{j}" for j in range(100 + i % 2)) for i in range(80)]
    rows = {r.doc_id: r.component_id for r in minhash.near_duplicates(make_docs(texts)).collect()}
    assert rows == {i: i - i % 2 for i in range(80)}


def test_sketches_of_similar_texts_differ_in_few_bits():
    rng, most = random.Random(3), 0
    for _ in range(300):
        words = [str(rng.random()) for _ in range(1_125)]
        one, other = (minhash._marks(" ".join(part))[2] for part in (words[:1_000], words[125:]))
        most = max(most, int(np.bitwise_count((one ^ other)[:2].view("u8")).sum()))
    assert most <= minhash.most_differing_bits(0.77)


def test_sketches_tell_texts_just_below_the_limit_apart(spark):
    """Otherwise a large group of such texts would be written out as pairs."""
    rng, rows = random.Random(4), []
    for _ in range(60):
        words = [str(rng.random()) for _ in range(360)]
        for apart in (30, 55):  # similarities of 0.83 and 0.69
            one, other = (minhash._marks(" ".join(part))[2].tolist() for part in (words[: 360 - apart], words[apart:]))
            rows.append((apart, one, other))
    found = spark.createDataFrame(rows, "apart int, one array<long>, other array<long>").where(minhash._likely("one", "other", 0.8))
    assert {r.apart: r["count"] for r in found.groupBy("apart").count().collect()} == {30: 60}


@pytest.mark.parametrize("turns", [1, 3, 50])
def test_next_texts_in_turns_give_every_row_once(make_docs, texts, turns):
    parts = [part.collect() for part in minhash.next_texts_in_turns(make_docs(texts), 7, turns)]
    assert turns == 1 or len(parts) > 1
    assert sorted((r.doc_id, r.next_text) for part in parts for r in part) == [(i, texts[i - 1] or "") for i in range(len(texts))]


def test_next_text_crosses_ranges(make_docs, texts):
    rows = {r.doc_id: r for r in minhash.with_next_text(make_docs(texts), 7).collect()}
    assert len(rows) == len(texts)
    for i in range(len(texts)):
        assert rows[i].next_text == (texts[i - 1] or "")


def test_next_text_with_equal_and_missing_ids(make_docs):
    rows = minhash.with_next_text(make_docs(["a", "b", "c", "d", None], [7, 7, None, None, 3]), 3).collect()
    assert sorted((r.doc_id or 0, r.text, r.next_text) for r in rows) == [(0, "c", "b"), (0, "d", "c"), (3, "", "d"), (7, "a", ""), (7, "b", "a")]
    unnamed = minhash.with_next_text(make_docs(["a", "b"], [None, None]), 3).collect()
    assert sorted((r.text, r.next_text) for r in unnamed) == [("a", "b"), ("b", "a")]


def test_many_ranges_are_told_apart(spark):
    table = spark.range(20_000)
    found = table.withColumn("range", range_bucket(table, "id", 3_000)).groupBy("range").agg({"id": "min"}).collect()
    assert len(found) > 2_500 and [r.range for r in sorted(found, key=lambda r: r[1])] == sorted(r.range for r in found)


def test_fingerprint_query_equals_a_plain_calculation(spark, make_docs, texts, tmp_path):
    make_docs(texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        changed = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        prints = [minhash.fingerprint_of(minhash.signature(minhash.shingles(t))) for t in (text, changed, following)]
        near = [sum(prints[0][k : k + 2] == p[k : k + 2] for k in range(0, len(p), 2)) / minhash.HASHES for p in prints[1:]]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (rows[i].fingerprint, rows[i].edited_fingerprint, [rows[i].near_edited, rows[i].near_next]) == (prints[0].hex(), prints[1].hex(), near)


def test_empty_tables(make_docs):
    empty = make_docs([])
    assert repeated_text.remove_repeated(empty).count() == simhash.near_duplicates(empty).count() == minhash.near_duplicates(empty).count() == minhash.with_next_text(empty, 4).count() == 0


def test_fingerprints_name_the_group_of_near_duplicates(spark, make_docs, tmp_path):
    texts = [prose(1, 200), prose(2, 200), prose(1, 200) + " end", None]
    make_docs(texts, [5, 6, 7, None]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.document_fingerprints(spark, str(tmp_path)).collect()
    assert len(rows) == 4 and {r.doc_id: r.component_id for r in rows} == {5: 5, 6: 6, 7: 5, None: None}


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}

    before = shuffled()
    counted = spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count()
    saved = Scratch(spark, "test").save(counted, "counted")
    stop = time.monotonic() + 20  # files are removed in the background
    while (left := shuffled() - before) and time.monotonic() < stop:
        time.sleep(0.2)
    assert not left
    assert saved.count() == 100
