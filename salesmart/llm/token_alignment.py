"""Which tokens of one tokenizer stand for which tokens of another, over the same bytes.

Every token points to the token of the other side that overlaps it and reaches farthest to the
right. Following these pointers leads to the token where both sides end together; replacing each
pointer by its target's pointer doubles the distance, so a few vectorised steps bring every token
of a block of documents to its end. Tokens with the same end form a group.

Pairs of overlapping tokens are counted over the corpus by documents. Tasks work on blocks of
documents and give each block's different pairs once; counts come back to a block the same way,
so neither the table of pairs nor the documents' links ever meet in one place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch
from salesmart.llm.tokens import BYTE_CHARACTERS

CHARACTERS_PER_BLOCK = 1_000_000
_TEXTS_AT_ONCE = 200
CACHED_CHUNKS, CACHED_LENGTH = 300_000, 100
"""Chunks of text a Python worker remembers, and their greatest length."""
_NEW_AT_ONCE = 2_000
"""A tokenizer's answer takes over a kilobyte for each chunk, so few are asked for together."""

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_BLOCKS = f"block long, {_DOCUMENT}, links binary, pairs array<long>, documents array<int>"

# Chunks end where no token of either side goes on: before white space that follows something
# else, and between a word and what is no word. The first kind is a whole word, mostly with the
# space before it; the second is anything else up to white space.
_CHUNK = re.compile(r"[ \n]?[^\W\d_²]++(?=[\W_]|\Z)|\s*+\S++(?:\r\s*+\S++)*+(?:\r\s*+\Z)?|\s++")
_GOES_ON = re.compile(r"\S[^\S\r]|[^\W\d_²][\W_]")


class PairedTokens(dict):
    """The ids of each chunk by both tokenizers, as little-endian unsigned 32-bit integers, or an
    empty tuple where the tokens' bytes aren't the chunk's."""

    def __init__(self, byte_level_path: str, piece_path: str):
        super().__init__()
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_file(byte_level_path)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        to_byte = {chr(character): byte for byte, character in BYTE_CHARACTERS.items()}
        vocabulary = self.byte_level.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes_a[number] = b"".join(bytes([to_byte.get(c, ord(c) & 255)]) for c in token)
        pieces = [self.pieces.id_to_piece(n).replace("▁", " ") for n in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(n) else p.encode() for n, p in enumerate(pieces)]
        self.lengths = [np.array([len(b) for b in side]) for side in (self.bytes_a, self.bytes_b)]
        special = (self.pieces.is_byte, self.pieces.is_control, self.pieces.is_unknown)
        goes_on = any(_GOES_ON.search(p) for n, p in enumerate(pieces) if not any(kind(n) for kind in special))
        self.chunk = re.compile(r"(?s).+") if goes_on else _CHUNK

    def _learn(self, chunks: list[str]) -> None:
        found = self.byte_level.encode_batch_fast(chunks, add_special_tokens=False)
        # A text gets a space of its own in front. Before a line break, which is a token by itself,
        # that space can't join the chunk, and both are cut off again.
        pieces = self.pieces.encode(["\n" + chunk for chunk in chunks], num_threads=1)
        sides = [[f.ids for f in found], [ids[2:] for ids in pieces]]
        size = np.array([len(chunk.encode()) for chunk in chunks])
        cut, right = [], np.ones(len(chunks), dtype=bool)
        for ids, lengths, known in zip(sides, self.lengths, (self.bytes_a, self.bytes_b), strict=True):
            flat = np.fromiter(chain.from_iterable(ids), dtype="<u4")
            stops = np.cumsum([len(i) for i in ids])
            reach = np.concatenate([[0], np.cumsum(lengths[flat])])[stops]
            # Chunks are compared together, and one by one only if that finds a difference.
            if not np.array_equal(reach, np.cumsum(size)) or b"".join([known[i] for i in flat.tolist()]) != "".join(chunks).encode():
                right &= [b"".join([known[i] for i in own]) == chunk.encode() for own, chunk in zip(ids, chunks, strict=True)]
            data, stops = flat.tobytes(), (4 * stops).tolist()
            cut.append([data[start:stop] for start, stop in zip([0, *stops], stops)])
        self.update(zip(chunks, zip(*cut, strict=True), strict=True))
        self.update(dict.fromkeys((chunk for chunk, whole in zip(chunks, right.tolist(), strict=True) if not whole), ()))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text, the ids of a space and the text; none if the text is null or empty, or
        if either side's tokens don't give its bytes back."""
        if len(self) > CACHED_CHUNKS:
            self.clear()
        cut = [self.chunk.findall(" " + text) if text else [] for text in texts]
        known = [list(map(self.get, chunks)) for chunks in cut]
        new = list({chunk for chunks, ids in zip(cut, known, strict=True) for chunk, of in zip(chunks, ids, strict=True) if of is None})
        for at in range(0, len(new), _NEW_AT_ONCE):
            self._learn(new[at : at + _NEW_AT_ONCE])
        for chunks, ids in zip(cut, known, strict=True):
            found = [self[chunk] if of is None else of for chunk, of in zip(chunks, ids, strict=True)]
            sides = zip(*found, strict=True) if found and all(found) else ((), ())
            yield tuple(np.frombuffer(b"".join(side), dtype="<u4").astype(np.int64) for side in sides)
        for chunk in new:
            if len(chunk) > CACHED_LENGTH:
                del self[chunk]


@lru_cache(maxsize=1)
def paired_tokens(byte_level_path: str, piece_path: str) -> PairedTokens:
    return PairedTokens(byte_level_path, piece_path)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides, the number of its group from 0. Tokens are given by where
    they end; both sides start at 0, leave no gap, and end together."""
    count = len(ends_a)
    farthest_b = np.searchsorted(ends_b, ends_a)
    farthest_a = np.searchsorted(ends_a, ends_b)
    together = ends_a[farthest_a] == ends_b if count else np.zeros(0, dtype=bool)
    target = np.concatenate([farthest_b + count, np.where(together, np.arange(len(ends_b)) + count, farthest_a)])
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    group = (np.cumsum(together) - 1)[target - count]
    return group[:count], group[count:]


def overlaps(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens that share a byte, as places on both sides, by place."""
    last = np.searchsorted(ends_b, ends_a)
    first = np.concatenate([[0], last + (ends_b[last] == ends_a)])[:-1]  # a token starts where the one before ends
    count = last - first + 1 if len(ends_a) else np.zeros(0, dtype=np.int64)
    a = np.repeat(np.arange(len(ends_a)), count)
    return a, first[a] + np.arange(len(a)) - (np.cumsum(count) - count)[a]


def _numbers(most: int) -> np.ndarray:
    """Every id in decimal, behind each of the marks ``,``, ``|`` and ``;``; zeros fill the rest."""
    width = len(str(most)) + 1
    return np.array([[f"{mark}{n}" for n in range(most)] for mark in ",|;"], dtype=f"S{width}").view(np.uint8).reshape(3, most, width)


def _written(ids: tuple[np.ndarray, np.ndarray], groups: tuple[np.ndarray, np.ndarray], size: np.ndarray, numbers: np.ndarray) -> list[str]:
    """The digest of each document's groups, written out in order. ``size`` is the number of tokens
    of each document."""
    in_a, in_b = (np.bincount(g, minlength=g[-1] + 1 if len(g) else 0) for g in groups)
    place_a = np.arange(len(ids[0])) + (np.cumsum(in_b) - in_b)[groups[0]]
    place_b = np.arange(len(ids[1])) + np.cumsum(in_a)[groups[1]]
    written = np.zeros((len(place_a) + len(place_b), numbers.shape[2]), dtype=np.uint8)
    for side, (place, after) in enumerate(((place_a, 2), (place_b, 1))):
        written[place] = numbers[np.where(np.diff(groups[side], prepend=-1) > 0, after, 0), ids[side]]
    return [
        hashlib.sha256(written[stop - n : stop].tobytes().replace(b"\0", b"")[1:]).hexdigest() if n else ""
        for n, stop in zip(size.tolist(), np.cumsum(size).tolist(), strict=True)
    ]


def align_block(number: int, doc_ids: list, texts: list[str | None], tokens: PairedTokens, numbers: np.ndarray) -> pd.DataFrame:
    """Aligns documents together: a row for each, and a last one with the pairs that their links
    refer to."""
    sides = list(zip(*tokens.encode(texts), strict=True))
    size, (a, b) = [np.array([len(ids) for ids in side]) for side in sides], [np.concatenate(side) for side in sides]
    ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(tokens.lengths, (a, b), strict=True)]
    document = np.repeat(np.arange(len(texts)), size[0])
    groups = group_ends(*ends)
    at_a, at_b = overlaps(*ends)
    of_link = document[at_a]
    pairs, link = np.unique(a[at_a] << 32 | b[at_b], return_inverse=True)
    in_document = np.unique(of_link * max(1, len(pairs)) + link)
    holding = np.bincount(in_document % max(1, len(pairs)), minlength=len(pairs)).astype(np.int32)
    n_links = np.bincount(of_link, minlength=len(texts))
    rows = pd.DataFrame({
        "block": number, "doc_id": doc_ids, "n_a": size[0], "n_b": size[1],
        "n_groups": np.bincount(document[np.flatnonzero(np.diff(groups[0], prepend=-1))], minlength=len(texts)), "n_links": n_links,
        "groups_sha256": _written((a, b), groups, size[0] + size[1], numbers),
        "links": [part.astype("<u4").tobytes() for part in np.split(link, np.cumsum(n_links)[:-1])],
        "pairs": None, "documents": None,
    })
    last = pd.DataFrame({"block": [number], "groups_sha256": None, "links": None, "pairs": [pairs], "documents": [holding]})
    return pd.concat([rows, last]).astype(dict.fromkeys(("doc_id", "n_a", "n_b", "n_groups", "n_links"), "Int64"))


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in _BLOCKS.split(", "))])


def _align(byte_level_path: str, piece_path: str):
    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = paired_tokens(byte_level_path, piece_path)
        numbers = _numbers(max(map(len, tokens.lengths)))
        number, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pandas(align_block(number, doc_ids, texts, tokens, numbers), _arrow_schema(), preserve_index=False)

        for part in parts:
            # Few texts at a time become Python strings: a batch of long ones takes much memory.
            for at in range(0, len(part), _TEXTS_AT_ONCE):
                for row in part.slice(at, _TEXTS_AT_ONCE).to_pylist():
                    doc_ids.append(row["doc_id"])
                    texts.append(row["text"])
                    size += len(row["text"] or "")
                    if size >= CHARACTERS_PER_BLOCK:
                        yield block()
                        number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield block()

    return run


def _look_up(docs: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Adds up what is known of each document's links."""
    counts = counts.sort_values("place")
    known, best = counts["together"].to_numpy(), counts["best"].to_numpy()
    links = [np.frombuffer(part, dtype="<u4") for part in docs["links"]]
    docs = docs.drop(columns=["block", "links"])
    return docs.assign(n_best=[int(best[x].sum()) if len(x) else 0 for x in links], count_sum=[int(known[x].sum()) if len(x) else 0 for x in links])


def align(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary (a) and a vocabulary of pieces (b) correspond in
    each document: ``doc_id``, the numbers of tokens, ``n_groups`` of tokens that end together,
    ``n_links`` between overlapping tokens, ``n_best`` of them whose pair is in as many documents as
    any with the same token of a, ``count_sum``, the documents with the pair added up over the
    links, and ``groups_sha256``, the digest of all groups.

    Texts that are null, empty or not given back by their tokens have no tokens, and an empty
    digest. Strings that look like special tokens are ordinary text. Repeated rows are documents of
    their own.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    blocks = scratch.save(docs.select("doc_id", "text").mapInArrow(_align(byte_level_path, piece_path), _BLOCKS), "blocks")
    pairs = blocks.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "at"))
    pairs = pairs.select("block", "place", F.col("at.pairs").alias("pair"), F.col("at.documents").cast("long").alias("documents"))
    together = pairs.groupBy("pair").agg(F.sum("documents").alias("together")).withColumn("a", F.shiftright("pair", 32))
    together = scratch.save(together, "together")
    most = together.groupBy("a").agg(F.max("together").alias("most"))
    known = together.join(most, "a").select("pair", "together", (F.col("together") == F.col("most")).alias("best"))
    counts = pairs.join(known, "pair").select(F.col("block").alias("of_block"), "place", "together", "best")
    rows = blocks.where("pairs IS NULL").drop("pairs", "documents")
    return rows.groupBy("block").cogroup(counts.groupBy("of_block")).applyInPandas(_look_up, f"{_DOCUMENT}, n_best long, count_sum long")
