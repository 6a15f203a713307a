"""Finding benchmark items in documents, also slightly edited ones.

Edit distance has no hash of its own, so texts are first embedded: the CGK walk copies the
current character to the next output place and then steps on or stays, as a random bit for
that place and character says. Two texts that differ by a few edits walk apart and soon meet
again, so their outputs differ in few places, and samples of output places can be hashed.
Every match is then verified by its exact edit distance, unless a count of shared runs of four
characters already rules it out: an edit spoils at most four of them.

A document's windows start every ``stride`` characters, while an item enters the index from
each of its own characters on. Some window of a document that holds the item therefore starts
exactly where an indexed window does, whatever stands before the item. Even the shortest item
of a size fills several windows, and its edits seldom spoil all of them. Longer items fill more
and are found the more surely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch

ITEMS_PER_BLOCK = 2_000
"""Distinct benchmark texts searched for in one pass; more take more passes."""

SAMPLED_PLACES = 12
WALKS = 4
"""Independent walks that the samplings are spread over: a pair that one walk sets apart for
good can still meet in another."""

_WINDOWS_AT_ONCE = 1 << 15
_DOCUMENTS_AT_ONCE = 500


@dataclass(frozen=True)
class WindowSize:
    """Windows for items of at least ``shortest`` characters."""

    shortest: int
    length: int
    stride: int

    @property
    def filled(self) -> int:
        """Document windows that lie within an item of the shortest length, wherever it starts."""
        return (self.shortest - self.length + 1) // self.stride


SIZES = (WindowSize(80, 32, 16), WindowSize(40, 20, 7), WindowSize(20, 12, 3))
"""Each item belongs to the first size it is long enough for. Shorter items would match by chance
if they could be edited, so only exact copies between word boundaries count."""


def _codes(text: str) -> np.ndarray:
    """A byte for each character, lower-cased, all white space alike. Different characters may
    share a byte: that can only add candidates, which are verified on the text itself."""
    wide = np.frombuffer(_plain(text).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return (wide ^ (wide >> 8)).astype(np.uint8)


def _plain(text: str) -> str:
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return lowered.replace("\n", " ").replace("\t", " ").replace("\r", " ")


def repetitions(recall: float, edit_rate: float, windows: int = 1) -> int:
    """Samplings needed so that one of ``windows`` windows with one edit in ``1 / edit_rate``
    characters is met with probability ``recall``; an edit sets about two output places apart."""
    same = max(0.05, 1 - 2 * edit_rate) ** SAMPLED_PLACES
    return 1 if same == 1 else int(np.ceil(np.log(1 - recall) / np.log(1 - same) / windows))


@lru_cache(maxsize=16)
def _walk(length: int, samplings: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random bits per output place and character, and a factor for each output place and
    sampling: zero where the sampling skips the place."""
    rng = np.random.default_rng([seed, length])
    places = length * 3 // 2
    factors = np.zeros((places, samplings), dtype=np.uint64)
    for s in range(samplings):
        chosen = rng.choice(places, SAMPLED_PLACES, replace=False)
        factors[chosen, s] = rng.integers(1, 2**63, SAMPLED_PLACES, dtype=np.uint64) * 2 + 1
    return rng.integers(0, 2, (places, 256), dtype=np.uint8), factors, rng.integers(1, 2**63, 256, dtype=np.uint64)


def window_hashes(codes: np.ndarray, starts: np.ndarray, length: int, samplings: int) -> np.ndarray:
    """A hash per sampling (rows) and window (columns) of the windows' CGK embeddings, the
    samplings dealt out to :data:`WALKS` walks."""
    padded = np.append(codes, np.uint8(0))
    sums = np.zeros((samplings, len(starts)), dtype=np.uint64)
    for seed in range(min(WALKS, samplings)):
        _add_walk(sums[seed::WALKS], padded, starts, length, seed)
    return sums


def _add_walk(sums: np.ndarray, padded: np.ndarray, starts: np.ndarray, length: int, seed: int) -> None:
    """Adds up the hashes of one walk's samplings. A walk that leaves its window copies a padding
    character from there on."""
    bits, factors, value = _walk(length, len(sums), seed)
    for low in range(0, len(starts), _WINDOWS_AT_ONCE):
        part = slice(low, low + _WINDOWS_AT_ONCE)
        at = starts[part].astype(np.int64)
        end = at + length
        for place in range(len(bits)):
            current = padded[at]
            used = np.flatnonzero(factors[place])
            if len(used):
                mixed = value[current]
                for s in used:
                    sums[s, part] += mixed * factors[place, s]
            at += bits[place][current]
            if place >= length:
                np.minimum(at, end, out=at)


def edit_distance_in(item: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into some part of ``text``, and where it ends.

    Myers' bit-vector method: one column of the distance table is held in two integers.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for j, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | down
        equal |= ((equal & up) + up) ^ up
        rise, fall = down | ~(equal | up) & full, up & equal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(vertical | rise) & full, rise & vertical
        if score < best:
            best, end = score, j
    return best, end


@dataclass
class Index:
    """Sorted window hashes of a block of items for one window size."""

    size: WindowSize
    keys: list[np.ndarray]
    items: list[np.ndarray]
    offsets: list[np.ndarray]
    present: list[np.ndarray]
    shift: np.uint64 = np.uint64(48)

    @classmethod
    def build(cls, texts: dict[int, str], size: WindowSize, samplings: int) -> Index:
        rows = [[] for _ in range(3)]
        for item, text in texts.items():
            starts = np.arange(len(text) - size.length + 1)
            rows[0].append(window_hashes(_codes(text), starts, size.length, samplings))
            rows[1].append(np.full(len(starts), item))
            rows[2].append(starts)
        hashes, items, offsets = (np.concatenate(r, axis=-1) for r in rows)
        order = np.argsort(hashes, axis=1)
        found = cls(size, [h[o] for h, o in zip(hashes, order, strict=True)], [items[o] for o in order], [offsets[o] for o in order], [])
        found.shift = np.uint64(64 - max(16, (8 * len(items)).bit_length()))
        for keys in found.keys:
            bitmap = np.zeros(1 << int(64 - found.shift), dtype=bool)
            bitmap[keys >> found.shift] = True
            found.present.append(bitmap)
        return found

    def candidates(self, codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Each window met, by its number, with an item and the place where the item then starts."""
        hashes = window_hashes(codes, starts, self.size.length, len(self.keys))
        for s, keys in enumerate(self.keys):
            met = np.flatnonzero(self.present[s][hashes[s] >> self.shift])
            low = np.searchsorted(keys, hashes[s][met], "left")
            high = np.searchsorted(keys, hashes[s][met], "right")
            for window, first, last in zip(met[low < high].tolist(), low[low < high], high[low < high], strict=True):
                for k in range(first, last):
                    yield window, int(self.items[s][k]), int(starts[window] - self.offsets[s][k])


def _runs(codes: np.ndarray) -> np.ndarray:
    """A hash of each run of four characters, by its first one."""
    wide = np.concatenate([codes, np.zeros(3, dtype=np.uint8)]).astype(np.uint32)
    return (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) * np.uint32(0x9E3779B1)


class Item:
    """A benchmark text with the runs of four characters it holds."""

    def __init__(self, item_id: int | None, text: str, edit_rate: float):
        self.item_id, self.text = item_id, text
        self.allowed = int(len(text) * edit_rate)
        self.shift = np.uint32(32 - (16 * len(text)).bit_length())
        self.runs = np.zeros(1 << int(32 - self.shift), dtype=bool)
        self.runs[_runs(_codes(text))[: len(text) - 3] >> self.shift] = True

    def may_be_in(self, runs: np.ndarray) -> bool:
        """Whether a text with these runs can hold the item with the edits allowed. Every run of the
        item that no edit touches is one of them."""
        return np.count_nonzero(self.runs[runs >> self.shift]) >= len(self.text) - 3 - 4 * self.allowed


class Items:
    """A block of benchmark texts, ready to be searched for. Equal texts are one item, with the
    smallest id."""

    def __init__(self, rows: list[tuple[int | None, str]], edit_rate: float, recall: float):
        plain: dict[str, int | None] = {}
        for item_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
            plain.setdefault(_plain(text), item_id)
        self.short = [(item_id, text) for text, item_id in plain.items() if len(text) < SIZES[-1].shortest]
        self.items = [Item(item_id, text, edit_rate) for text, item_id in plain.items() if len(text) >= SIZES[-1].shortest]
        self.indexes, left = [], dict(enumerate(item.text for item in self.items))
        for size in SIZES:
            own = {i: t for i, t in left.items() if len(t) >= size.shortest}
            left = {i: t for i, t in left.items() if i not in own}
            if own:
                self.indexes.append(Index.build(own, size, repetitions(recall, edit_rate, size.filled)))

    def _candidates(self, codes: list[np.ndarray], begins: np.ndarray, together: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Texts (by position), items, and the first and last place of a stretch in which the item
        may start; all texts are hashed together, each from its own first character on."""
        found = set()
        for index in self.indexes:
            length, stride, step = index.size.length, index.size.stride, index.size.length // 4
            own = [np.arange(b, b + len(c) - length + 1, stride) for b, c in zip(begins, codes, strict=False)]
            document = np.repeat(np.arange(len(own)), [len(o) for o in own])
            for window, item, place in index.candidates(together, np.concatenate(own)):
                row = int(document[window])
                found.add((row, item, (place - int(begins[row])) // step * step))
        stretch = None
        for row, item, place in sorted(found):
            if stretch and stretch[:2] == (row, item) and place - stretch[3] <= self.items[item].allowed + SIZES[0].length // 4:
                stretch = (*stretch[:3], place)
                continue
            if stretch:
                yield stretch
            stretch = (row, item, place, place)
        if stretch:
            yield stretch

    def _exact(self, texts: list[str | None]) -> Iterator[tuple[int, int | None, int, int]]:
        """Copies of short items that begin and end where words do."""
        from ahocorasick import Automaton

        automaton = Automaton()
        for item_id, text in self.short:
            if any(c.isalnum() for c in text):
                automaton.add_word(text, (item_id, text))
        if not len(automaton):
            return
        automaton.make_automaton()
        for row, text in enumerate(texts):
            plain, seen = _plain(text or ""), set()
            for last, (item_id, item) in automaton.iter(plain):
                before, after = plain[: last + 1 - len(item)][-1:], plain[last + 1 : last + 2]
                within = (before + item[0]).isalnum() and before or (item[-1] + after).isalnum() and after
                if not within and item not in seen:
                    seen.add(item)
                    yield row, item_id, 0, last + 1

    def find(self, texts: list[str | None]) -> Iterator[tuple[int, int | None, int, int]]:
        """For each item in each text: the text's position, the item's id, the fewest edits found
        and where the item ends."""
        if self.short:
            yield from self._exact(texts)
        codes = [_codes(text or "") for text in texts]
        begins = np.cumsum([0, *map(len, codes)])
        together = np.concatenate(codes)
        runs, best, plain = _runs(together), {}, (-1, "")
        for row, number, first, last in self._candidates(codes, begins, together):
            item = self.items[number]
            least = best.get((row, number), (item.allowed + 1, 0))
            begin = max(0, first - item.allowed)
            stop = last + SIZES[0].length // 4 + len(item.text) + 2 * item.allowed
            if least[0] == 0 or not item.may_be_in(runs[begins[row] + begin : min(begins[row] + stop, begins[row + 1])]):
                continue
            if plain[0] != row:
                plain = (row, _plain(texts[row]))
            edits, end = edit_distance_in(item.text, plain[1][begin:stop])
            if edits < least[0]:
                best[row, number] = (edits, begin + end)
        for (row, number), (edits, end) in best.items():
            yield row, self.items[number].item_id, edits, end


def _blocks(docs: DataFrame, benchmark: DataFrame, edit_rate: float, recall: float) -> Iterator[tuple[Broadcast, bool]]:
    """The benchmark in blocks of bounded size, each sent to the tasks when it is its turn, and
    whether it is the last."""
    distinct = benchmark.where(F.length("text") > 0).groupBy("text").agg(F.min("item_id").alias("item_id"))
    blocks = -(-distinct.count() // ITEMS_PER_BLOCK)
    for block in range(blocks):
        rows = distinct.where(F.pmod(F.xxhash64(F.lower("text")), F.lit(blocks)) == block).collect()
        items = Items([(row["item_id"], row["text"]) for row in rows], edit_rate, recall)
        yield docs.sparkSession.sparkContext.broadcast(items), block == blocks - 1


def _texts_at_once(texts: pd.Series) -> Iterator[tuple[int, list[str | None]]]:
    for low in range(0, len(texts), _DOCUMENTS_AT_ONCE):
        yield low, texts.iloc[low : low + _DOCUMENTS_AT_ONCE].tolist()


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, recall: float = 0.95) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``edits`` (the
    fewest found, at most ``edit_rate`` of the item's length) and ``ends_at``, the place after
    the item's last character.

    Letter case and the kind of white space don't count. Items with equal texts are reported as
    the smallest ``item_id`` of them; different texts with one ``item_id``, or with none, are items
    of their own. Items under 20 characters count where they stand unchanged between word
    boundaries; those without a letter or digit match nothing, and neither do null texts. Repeated
    documents give repeated rows. Without items or documents the result is empty. The items go to
    the tasks in blocks of about :data:`ITEMS_PER_BLOCK` distinct texts, with one pass over the
    documents each.
    """
    schema = "doc_id long, item_id long, edits int, ends_at long"
    found, scratch = docs.sparkSession.createDataFrame([], schema), Scratch(docs.sparkSession, "benchmark")
    for number, (shared, last) in enumerate(_blocks(docs, benchmark, edit_rate, recall)):

        def search(parts: Iterable[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for frame in parts:
                ids = frame["doc_id"].tolist()
                for low, texts in _texts_at_once(frame["text"]):
                    rows = [(ids[low + row], *rest) for row, *rest in shared.value.find(texts)]
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "ends_at"]).astype({"doc_id": "Int64", "item_id": "Int64"})

        here = docs.select("doc_id", "text").mapInPandas(search, schema)
        if not last:
            here = scratch.save(here, f"found-{number}")
            shared.destroy()
        found = found.unionByName(here)
    return found


def _is_clean(shared: Broadcast):
    """A column function: whether a text holds none of the items."""

    @F.pandas_udf("boolean")
    def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            free = np.ones(len(part), dtype=bool)
            for low, texts in _texts_at_once(part):
                free[[low + row for row, *_ in shared.value.find(texts)]] = False
            yield pd.Series(free)

    return clean


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.1, recall: float = 0.95) -> DataFrame:
    """The documents, all columns kept, in which :func:`find_benchmark_items` finds nothing. Each row
    is judged by its text alone, whatever its ``doc_id`` is."""
    scratch = Scratch(docs.sparkSession, "clean")
    for number, (shared, last) in enumerate(_blocks(docs, benchmark, edit_rate, recall)):
        docs = docs.where(_is_clean(shared)("text"))
        if not last:
            docs = scratch.save(docs, f"after-{number}")
            shared.destroy()
    return docs
