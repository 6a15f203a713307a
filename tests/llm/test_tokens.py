"""Tokens: exact ids, files read back, packing and the histogram of lengths."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import packing, rans, token_lengths, token_store
from salesmart.llm import tokens as tokens_module
from salesmart.llm.storage import Scratch
from salesmart.llm.tokens import WordCache, word_cache

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
PIECES = ["the", "Sea", " ", "  ", "\n", "\t", ",", ".", "'s", "don't", "É", "é", "́", "İ", "ΣΑΣ", "\x1c", "\x85", " ", "<|endoftext|>", "7", "٣", "漢字", "😀", "_", "ß", "ǅ"]


@pytest.mark.parametrize("file", FILES)
@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.sampled_from(PIECES), max_size=12))
def test_cached_words_give_the_tokenizers_ids(file, parts, tokenizers):
    cache, text = word_cache(f"{tokenizers}/{file}"), "".join(parts)
    assert np.frombuffer(cache.encode(text), "<u4").tolist() == cache.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_bounded_cache_keeps_common_words(tokenizers, monkeypatch):
    monkeypatch.setattr(tokens_module, "CACHED_WORDS", 20)
    cache = WordCache(f"{tokenizers}/byte_bpe_50k.json")
    text = " ".join(f"sea {a}{b}" for a in "abcdefgh" for b in "mnopqrst") + " " + "x" * 500
    assert np.frombuffer(cache.encode(text), "<u4").tolist() == cache.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(cache) + len(cache.older) <= 20  # one long text fills it no further
    assert " sea" in cache and " am" not in {**cache, **cache.older}


def test_capitals_share_a_words_entry_where_the_vocabulary_has_none(tokenizers):
    new = []

    class Watched(WordCache):
        def __missing__(self, word):
            new.append(word)
            return super().__missing__(word)

    cache = Watched(f"{tokenizers}/{FILES[0]}")
    text = "Sea SEA sea Sea SEA"
    assert np.frombuffer(cache.encode(text), "<u4").tolist() == cache.tokenizer.encode(text, add_special_tokens=False).ids
    assert new == ["sea"]


def test_plain_words_are_found_as_the_general_pattern_finds_them():
    text = "The sea,  wide\n and\tquiet \x1c stone \x1cmer über. 7 - end "
    pattern = tokens_module._WORD_WITH_SPACE
    plain, general = pattern.pattern.split("|", 1)
    assert re.findall(plain, " river. stone,") == [" river.", " stone,"]
    assert pattern.findall(text) == re.findall(general, text)


def plain_ids(path, texts, end):
    tokenizer = Tokenizer.from_file(path)
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], "<u4") for t in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=400), st.integers(1, 40))
def test_coded_tokens_come_back(tokens, lanes):
    tokens = np.array(tokens)
    table = rans.Table.of(tokens)
    assert (table.decode(len(tokens), *table.encode(tokens, lanes)) == tokens).all()


def test_token_files_round_trip(spark, make_docs, texts, tokenizers, monkeypatch):
    path = f"{tokenizers}/{FILES[0]}"
    index = token_store.write_tokens(make_docs(texts), Scratch(spark, "test").root, path, end_id=2)
    rows = {r.doc_id: r for r in token_store.read_tokens(index).collect()}
    start = 0
    for i, ids in enumerate(plain_ids(path, texts, 2)):
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damaged_block_is_noticed():
    table = rans.Table.of(np.array([5, 6, 6]))
    block = bytearray(token_store.encode_block([1], [np.array([5, 6, 6], "<u4").tobytes()], table))
    block[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_store.decode_block(bytes(block), table)


def test_packing_places_every_token_once(make_docs, texts, tokenizers, monkeypatch):
    monkeypatch.setattr(packing, "ITEMS_PER_TASK", 20)
    path = f"{tokenizers}/{FILES[1]}"
    rows = packing.pack_documents(make_docs(texts), path, capacity=256, end_id=2).collect()
    expected, pieces, used = plain_ids(path, texts, 2), {}, {}
    for r in rows:
        ids = expected[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(ids.tobytes())
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in enumerate(expected):
        own = sorted(pieces[i])
        assert [p for p, _, _ in own] == list(range(-(-len(ids) // 256))) and sum(n for _, _, n in own) == len(ids)
        assert all(n == 256 for _, _, n in own[1:]) and all(a[1] + a[2] == b[1] for a, b in zip(own, own[1:]))
    for places in used.values():
        assert sum(n for _, n in places) <= 256
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(places), sorted(places)[1:])) and min(places)[0] == 0
    assert len(used) <= -(-sum(map(len, expected)) // 256) + 2


def test_histogram_answers_every_limit(make_docs, texts, tokenizers):
    path = f"{tokenizers}/{FILES[1]}"
    lengths = np.array([len(ids) for ids in plain_ids(path, texts, 2)])
    rows = token_lengths.length_histogram(make_docs(texts), path).collect()
    assert {r.n_tokens for r in rows} == set(lengths.tolist())
    for r in rows:
        assert r.documents == (lengths == r.n_tokens).sum() and r.documents_longer == (lengths > r.n_tokens).sum()
        assert r.tokens_kept == np.minimum(lengths, r.n_tokens).sum() and r.tokens_total == lengths.sum()
        assert abs(r.share_at_most - (lengths <= r.n_tokens).mean()) < 1e-9


def test_empty_tables(spark, make_docs, tokenizers):
    docs, path = make_docs([]), f"{tokenizers}/{FILES[1]}"
    index = token_store.write_tokens(docs, Scratch(spark, "test").root, path)
    assert token_store.read_tokens(index).count() == 0
    assert packing.pack_documents(docs, path).count() == token_lengths.length_histogram(docs, path).count() == 0
