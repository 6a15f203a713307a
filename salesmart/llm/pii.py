"""Finding and sanitising personal data, and the words that give it away.

Emails, IP addresses, payment cards and phone numbers are found by their form. What remains
around them can still tell whose they are, so the corpus is asked: a word that occurs in documents
with one entity, at any place, and hardly in others carries most of the information about it. Most
entities are too rare to tell, so mail addresses also count together by domain, and all entities
by kind. With p over documents,

    disclosure = log(p(word, entity) / (p(word) p(entity))) / -log p(entity)

is 1 for a word that never occurs without the entity, and near 0 for an unrelated one. Words
above one threshold are generalised to the entity's kind, those above a higher one removed.

All of it is DataFrame functions; texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import Scratch, unused

KINDS = ("email", "ip", "card", "phone")

WORDS_IN_PLAN = 50_000
"""Disclosing words that are looked up while texts are read, at most; more are joined to them."""
_HOT_SHARE = 1_000

# A match begins at the start of a run of its characters or where the last match ended, and
# runs are taken whole. That finds what the plain pattern finds, in time linear in the text.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"\p{L}+"

_SPANS = "array<struct<start:int,rank:int,stop:int,kind:string>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    digits = _digits(match)
    count = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when((count - i) % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), count), F.lit(0), add) % 10 == 0


def _spans(text: Column, pattern: str, rank: int, kind: str | Column, keep: Callable[[Column], Column]) -> Column:
    """Spans (code points) of the matches that ``keep`` accepts. The text between matches gives
    their places."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    kind = F.lit(kind) if isinstance(kind, str) else kind

    def step(state: Column, at: Column) -> Column:
        start = state["at"] + F.length(at["gap"])
        stop = start + F.length(at["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"), kind.alias("kind"))
        found = F.when(keep(at["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(stop.alias("at"), found.alias("spans"))

    pairs = F.arrays_zip(gaps.alias("gap"), matches.alias("match"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(pairs, begin, step)["spans"]


def entity_spans(text: Column) -> Column:
    """Spans of emails, IP addresses, cards and phone numbers in a text, by start and kind.
    Each kind is matched leftmost and without overlap; a match that fails its check is
    dropped. A null text has none."""
    text = F.coalesce(text, F.lit(""))

    def where(needed: Column, spans: Column) -> Column:
        return F.when(needed, spans).otherwise(F.array().cast(_SPANS))

    emails = _spans(text, _EMAIL, 0, "email", lambda m: F.lit(True))
    numbers = F.concat(
        _spans(text, _IP, 1, "ip", lambda m: m.rlike(rf"^(?:{_BYTE}\.){{3}}{_BYTE}$")),
        _spans(text, _CARD, 2, "card", _passes_luhn),
        _spans(text, _PHONE, 3, "phone", lambda m: F.length(_digits(m)).between(10, 15)),
    )
    # Most texts have neither a digit nor an at sign, and are done after one look.
    return F.sort_array(F.concat(where(text.contains("@"), emails), where(text.rlike("[0-9]"), numbers)))


def _groups(text: Column, span: Column) -> Column:
    """What an entity counts for: itself, its mail domain if it has one, and its kind."""
    entity = F.lower(F.substring(text, span["start"] + 1, span["stop"] - span["start"]))
    names = F.array(entity, F.when(span["kind"] == "email", F.regexp_extract(entity, "@.*", 0)), F.lit(""))
    return F.transform(F.array_compact(names), lambda name: F.struct(span["kind"].alias("kind"), name.alias("name")))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def disclosing_words(docs: DataFrame, scratch: Scratch, generalise_from: float, least_documents: int) -> DataFrame:
    """Words that disclose an entity: ``word``, the entity's ``kind`` and the ``disclosure``.

    A pair counts from ``least_documents`` different texts on; copies of one document by themselves
    prove nothing. Nor does a pair that chance alone would bring about: with few documents, or a
    group of entities that many documents mention, some rare words always fall together with it.
    """
    text, spans = F.coalesce("text", F.lit("")), F.col("spans")
    located = docs.select(text.alias("text"), entity_spans(text).alias("spans")).where(F.size("spans") > 0)
    mentions = scratch.save(
        located.select(
            F.struct(F.xxhash64("text"), F.length("text")).alias("key"),
            F.array_distinct(F.flatten(F.transform(spans, lambda s: _groups(F.col("text"), s)))).alias("groups"),
            _words(_rewritten(F.col("text"), spans, lambda s: F.lit(" "))).alias("words"),
        ).groupBy("key").agg(F.first("groups").alias("groups"), F.first("words").alias("words"), F.count("*").alias("documents")),
        "mentions",
    )
    # No pair has more documents than its group, so rare groups go before they meet the words.
    named = mentions.select("key", "documents", F.explode("groups").alias("group"))
    groups = named.groupBy("group").agg(F.sum("documents").alias("group_documents"), F.count("*").alias("different"))
    groups = scratch.save(groups.where(F.col("different") >= least_documents), "groups")
    # A group can be in every document. Those that hold a thousandth of all mentions are at most a
    # thousand, so they are sent to the mentions; the others are rare enough to be joined.
    hot = F.col("different") * _HOT_SHARE >= (groups.agg(F.sum("different")).first()[0] or 0)
    marked = named.join(F.broadcast(groups.where(hot).select("group", "group_documents")), "group", "left")
    rare = marked.where("group_documents IS NULL").drop("group_documents").join(groups.where(~hot).select("group", "group_documents"), "group")
    frequent = marked.where("group_documents IS NOT NULL").unionByName(rare)
    by_key = frequent.groupBy("key").agg(F.collect_list(F.struct("group", "group_documents")).alias("found"))
    met = mentions.select("key", "documents", "words").join(by_key, "key").select("documents", "words", F.explode("found").alias("found"))
    pairs = (
        met.select("documents", "found.*", F.explode("words").alias("word")).groupBy("group", "group_documents", "word")
        .agg(F.sum("documents").alias("together"), F.count("*").alias("different")).where(F.col("different") >= least_documents)
    )
    whole = docs.agg(F.count("*").alias("all_documents"))
    share = F.col("all_documents") / F.col("group_documents")

    # The corpus is counted word by word before the join, which then meets each word once. Joining
    # its words first would give a row for every document of every candidate.
    frequency = docs.select(F.explode(_words(text)).alias("word")).groupBy("word").agg(F.count("*").alias("word_documents"))
    disclosure = F.log(share * F.col("together") / F.greatest("word_documents", "together")) / F.log(share)
    # Chernoff's bound on the probability that a word unrelated to the group meets it this often.
    # Under one in the square of all documents, hardly any word does so by chance.
    apart = F.greatest(F.col("word_documents") - F.col("together"), F.lit(0))
    tried = F.col("different") + apart
    evidence = F.col("different") * F.log(share * F.col("different") / tried) + F.when(apart > 0, apart * F.log(apart / tried / (1 - 1 / share))).otherwise(0)
    return (
        pairs.join(frequency, "word").crossJoin(F.broadcast(whole)).where(share > 1).withColumn("disclosure", disclosure)
        .where((F.col("disclosure") >= generalise_from) & (evidence >= 2 * F.log("all_documents")))
        .groupBy("word").agg(F.max_by("group.kind", F.struct("disclosure", "group.kind")).alias("kind"), F.max("disclosure").alias("disclosure"))
    )


def with_personal_spans(
    docs: DataFrame, generalise_from: float = 0.8, remove_from: float = 0.95, least_documents: int = 3, column: str = "pii_spans"
) -> DataFrame:
    """The documents, all columns kept, with ``column``: the entities and disclosing words of
    each whole text by start, as structs of ``start``, ``rank``, ``stop`` (code points, end
    exclusive) and ``kind``. Words have the kind ``email-word`` and so on if they are to be
    generalised, ``word`` if they are to be removed.

    Null texts have no spans. Repeated rows are treated alike.
    """
    scratch, text = Scratch(docs.sparkSession, "pii"), F.col("text")
    kind = F.when(F.col("disclosure") >= remove_from, F.lit("word")).otherwise(F.concat("kind", F.lit("-word")))
    found = disclosing_words(docs, scratch, generalise_from, least_documents).select("word", kind.alias("kind"))
    disclosing = scratch.save(found, "disclosing")
    by_kind: dict[str, list[str]] = {}
    for row in disclosing.limit(WORDS_IN_PLAN + 1).collect():
        by_kind.setdefault(row["kind"], []).append(row["word"])
    if not by_kind:
        return docs.withColumn(column, entity_spans(text))
    if sum(map(len, by_kind.values())) <= WORDS_IN_PLAN:

        def kind_of(word: Column) -> Column:
            return F.coalesce(*[F.when(word.isin(words), F.lit(name)) for name, words in sorted(by_kind.items())])

        some = F.exists(_words(text), lambda word: kind_of(word).isNotNull())
        return docs.withColumn(column, _all_spans(text, F.when(some, _word_spans(text, kind_of))))
    # Equal texts hold equal words, so what was found is kept by text.
    key, words = unused("key", docs), unused("words", docs)
    by_text = scratch.save(
        docs.select(_text_key(text).alias(key), F.explode(_words(text)).alias("word")).join(disclosing, "word").distinct()
        .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("word", "kind"))).alias(words)),
        "by-text",
    )
    marked = docs.withColumn(key, _text_key(text)).join(by_text, key, "left")
    spans = F.when(F.col(words).isNotNull(), _word_spans(text, lambda word: F.col(words)[word]))
    return marked.withColumn(column, _all_spans(text, spans)).drop(key, words)


def _text_key(text: Column) -> Column:
    return F.struct(F.xxhash64(text), F.length(text))


def _all_spans(text: Column, of_words: Column) -> Column:
    return F.sort_array(F.concat(entity_spans(text), F.coalesce(of_words, F.array().cast(_SPANS))))


def _word_spans(text: Column, kind_of: Callable[[Column], Column]) -> Column:
    """Spans of the words for which ``kind_of`` knows a kind."""
    spans = _spans(text, _WORD, len(KINDS), "", lambda match: kind_of(F.lower(match)).isNotNull())
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["stop"].alias("stop"),
        kind_of(F.lower(F.substring(text, s["start"] + 1, s["stop"] - s["start"]))).alias("kind"),
    ))


def _rewritten(text: Column, spans: Column, label: Callable[[Column], Column]) -> Column:
    """The text with each span replaced by its label. Overlapping spans count as one, the first."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        written = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, label(span))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), written.alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    return F.aggregate(spans, begin, step, lambda s: F.concat(s["text"], F.substring(text, s["at"] + 1, F.length(text))))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets, or removed if that is ``word``.
    Overlapping spans count as one, named after the first."""

    def label(span: Column) -> Column:
        return F.when(span["kind"] == "word", "").otherwise(F.concat(F.lit("["), F.upper(F.split(span["kind"], "-")[0]), F.lit("]")))

    return F.when(F.size(spans) > 0, _rewritten(text, spans, label)).otherwise(text)


def sanitise(docs: DataFrame, **thresholds) -> DataFrame:
    """The documents with personal data and disclosing words replaced in ``text``. Texts without
    any stay as they are; ``n_chars``, if there, follows the new text."""
    spans = unused("spans", docs)
    found = with_personal_spans(docs, **thresholds, column=spans)
    cleaned = found.withColumn("text", sanitised(F.col("text"), F.col(spans))).drop(spans)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
