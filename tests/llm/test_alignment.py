"""Token alignment against an alignment built token by token."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from salesmart.llm.token_alignment import PairedTokens, align
from salesmart.llm.tokens import BYTE_CHARACTERS


def plain_alignment(texts, byte_level, pieces):
    """What :func:`align` gives for each text, by comparing the byte ranges of all tokens."""
    to_byte = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
    found, holding = [], Counter()
    for text in texts:
        a, b, whole = [], [], (" " + (text or "")).encode()
        for token in byte_level.encode(" " + (text or ""), add_special_tokens=False).ids:
            a.append((token, bytes(to_byte.get(c, ord(c) & 255) for c in byte_level.id_to_token(token))))
        for token in pieces.encode(text or ""):
            piece = pieces.id_to_piece(token)
            b.append((token, bytes([int(piece[3:5], 16)]) if pieces.is_byte(token) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t[1] for t in side) != whole for side in (a, b)):
            a, b = [], []
        links, groups, at_b, start_b, start_a = [], [], 0, 0, 0
        own_a, own_b = [], []
        for token, written in a:
            own_a.append(token)
            stop_a = start_a + len(written)
            while True:
                links.append((token, b[at_b][0]))
                stop_b = start_b + len(b[at_b][1])
                if stop_b <= stop_a:
                    own_b.append(b[at_b][0])
                    at_b, start_b = at_b + 1, stop_b
                if stop_b >= stop_a:
                    break
            if stop_a == stop_b:
                groups.append((own_a, own_b))
                own_a, own_b = [], []
            start_a = stop_a
        holding.update(set(links))
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if a else ""))
    most = Counter()
    for (token, _), count in holding.items():
        most[token] = max(most[token], count)
    return [
        (n_a, n_b, n_groups, len(links), sum(holding[x] == most[x[0]] for x in links), sum(holding[x] for x in links), digest)
        for n_a, n_b, n_groups, links, digest in found
    ]


@pytest.mark.parametrize("block", [500, 1_000_000])
def test_every_document_is_aligned_as_token_by_token(make_docs, texts, tokenizers, monkeypatch, block):
    monkeypatch.setattr("salesmart.llm.token_alignment.CHARACTERS_PER_BLOCK", block)
    odd = [
        "a  b", " lead", "trail ", "line\nbreak \n", "\ttab", "<s> and <|endoftext|> here", "under▁score", "▁", "x\r\ny();\r", "\x00\x1c \x1f",
        "naïve ﬁne é", "日本語 テキスト", "😀 👩‍👩‍👧 ok", "no break 　wide", "0x41 <0x41>", "''' don't we'll 's", "a²b c². d2e", "x\r", "y \r\n z\r \r", "a\n\nb\n c", "e\u0301a (x)y>z.w", "a" * 300, " ",
    ]
    given = [*texts, *odd, odd[0]]
    paths = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    rows = align(make_docs(given).repartition(3), *paths).collect()
    byte_level = Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    expected = plain_alignment(given, byte_level, SentencePieceProcessor(model_file=paths[1]))
    assert len(rows) == len(given)
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    for row in rows:
        assert tuple(row[c] for c in columns) == expected[row["doc_id"]], given[row["doc_id"]]


def test_rows_without_ids_or_tokens(make_docs, tokenizers):
    paths = f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model"
    assert align(make_docs([]), *paths).count() == 0
    rows = align(make_docs([None, "", "one two"], [None, 1, None]), *paths).collect()
    assert sorted((row["doc_id"] or -1, row["n_a"], row["groups_sha256"] == "") for row in rows) == [(-1, 0, True), (-1, 2, False), (1, 0, True)]


def test_tokenizers_get_few_new_chunks_at_once(tokenizers, monkeypatch):
    tokens = PairedTokens(f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    sizes, learn = [], tokens._learn
    monkeypatch.setattr(tokens, "_learn", lambda chunks: (sizes.append(len(chunks)), learn(chunks)))
    letters = "abcdefghijklmnopqr"
    found = list(tokens.encode([" ".join(f"{a}{b}{c}" for a in letters for b in letters for c in letters)]))
    assert len(found[0][0]) >= len(letters) ** 3 == sum(sizes)
    assert max(sizes) <= 2_000
