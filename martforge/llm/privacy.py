"""Sanitising texts: contact and payment data, and terms that give them away.

How strongly a term reveals a protected entity is estimated from the corpus: if knowing the term
leaves almost no uncertainty about which entity stands beside it, the term is generalised too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored

KINDS = ("email", "ip", "card", "phone", "term")
#: Possessive forms of the patterns: what they match is the same, without going back over long runs.
#: A match starts where the last one ended or where a run of its first characters starts.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must have for a pattern to be worth running.
_HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Characters before and after an entity in which terms count as standing beside it. They cross line
#: breaks and cover a contact block, in which name, address, e-mail and phone have lines of their own.
NEAR = 240
#: A word in any spelling; capitalised ones can name or place somebody.
SPELLING = r"(?<![\p{L}\p{N}])\p{L}{3,}(?![\p{L}\p{N}])"
#: Texts, and different surroundings, in which a term must meet an entity; and the most bits of uncertainty it may leave.
LEAST_MEETINGS = 3
MOST_BITS = 0.5


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def _is_valid() -> Column:
    match, digits = F.col("match"), _digits(F.col("match"))
    n = F.length(digits)
    return (
        F.when(F.col("kind") == "ip", match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(F.col("kind") == "card", F.when(n.between(12, 19), _passes_luhn(digits)).otherwise(False))
        .when(F.col("kind") == "phone", n.between(9, 15))
        .otherwise(True)
    )


def _located(found: DataFrame) -> DataFrame:
    """``(id, key, kind, match, start, end, before, after)`` of all matches.

    ``found`` has for every text and kind the matches and the stretches of text between them; their
    lengths add up to each match's place.
    """
    def part(match: Column, i: Column) -> Column:
        gap, after = F.get("gaps", i), F.get("gaps", i + 1)
        return F.struct(i.alias("i"), match.alias("match"), F.length(gap).alias("gap"), F.right(gap, F.lit(NEAR)).alias("before"), F.left(after, F.lit(NEAR)).alias("after"))

    parts = found.where(F.size("matches") > 0).select("id", "key", "kind", F.explode(F.transform("matches", part)).alias("p"))
    parts = parts.select("id", "key", "kind", "p.*").dropDuplicates(["id", "key", "kind", "i"])
    end = F.sum(F.col("gap") + F.length("match")).over(Window.partitionBy("id", "key", "kind").orderBy("i"))
    return parts.withColumn("end", end).withColumn("start", F.col("end") - F.length("match")).drop("gap", "i")


def _entities(docs: DataFrame) -> DataFrame:
    """Valid matches of the four patterns in ``docs (id, key, text)``."""
    kinds = []
    for kind, pattern in PATTERNS.items():
        hint = F.contains("text", F.lit(_HINTS[kind])) if _HINTS[kind] else F.lit(True)
        hint = hint & F.col("text").rlike("[0-9][0-9 -]{11}") if kind == "card" else hint
        matches = F.when(hint, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
        kinds.append(F.struct(F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"), matches.alias("matches")))
    held = docs.select("id", "key", "text", F.explode(F.array(*kinds)).alias("k")).select("id", "key", "text", "k.*")
    gaps = F.when(F.size("matches") > 0, F.split("text", F.col("pattern"), -1))
    return _located(held.withColumn("gaps", gaps).drop("text", "pattern")).where(_is_valid())


def _tells(together: str, texts: str) -> Column:
    """Whether knowing a word leaves almost no uncertainty about the entity it meets in ``together`` of its texts."""
    return -F.log2(F.least(F.col(together) / F.col(texts), F.lit(1.0))) <= MOST_BITS


def revealing_terms(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """``(id, key, terms)``: the terms of each text that disclose an entity of the corpus.

    The pointwise mutual information of term and entity is compared with the entity's own
    information; the difference is what stays unknown, ``-log2 p(entity | term)``. Texts count once,
    whatever their copies. A term is looked for in all its spellings: an ordinary word that is
    capitalised beside an entity stands in small letters elsewhere, which leaves the entity unknown.
    """
    near = F.concat_ws(" ", "before", "after")
    name = F.when(F.col("kind") == "email", F.lower("match")).otherwise(_digits(F.col("match")))
    beside = entities.select("key", F.concat_ws(":", "kind", name).alias("entity"), near.alias("near"))
    beside = beside.withColumn("term", F.explode(F.array_distinct(F.regexp_extract_all("near", F.lit(SPELLING), F.lit(0)))))
    # One row for each text, entity and word first, so that a frequent word is counted by many tasks.
    beside = beside.select("entity", F.lower("term").alias("word"), "key", F.xxhash64("near").alias("near"), F.col("term").rlike(r"^\p{Lu}").alias("named"))
    beside = stored(beside.distinct())
    together = beside.where("named").groupBy("entity", "word").agg(F.count_distinct("key").alias("together"), F.count_distinct("near").alias("surroundings"))
    often = F.least("together", "surroundings") >= LEAST_MEETINGS
    together = together.where(often).groupBy("word").agg(F.max("together").alias("together"))
    # Most words are ruled out by the other entities they stand beside, before any whole text is searched.
    near_any = beside.select("word", "key").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    together = stored(together.join(near_any, "word").where(_tells("together", "texts")).select("word", "together"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(SPELLING), F.lit(0)))
    held = docs.select("id", "key", F.explode(words).alias("word")).join(together, "word")
    held = stored(held.select("id", "key", "word", "together"))
    texts = held.select("word", "key", "together").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("texts"), F.max("together").alias("together"))
    telling = texts.where(_tells("together", "texts")).select("word")
    return held.join(telling, "word").groupBy("id", "key").agg(F.sort_array(F.collect_set("word")).alias("terms"))


def _spans(docs: DataFrame) -> DataFrame:
    """All spans ``(id, key, kind, start, end)``; ``docs`` has ``id, key, text``."""
    entities = stored(_entities(docs))
    telling = stored(revealing_terms(docs, entities))
    # A capital and the rest in any case: names as they are written, also in a line of capitals.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?=\p{Lu})(?iu:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    held = docs.join(telling, ["id", "key"]).withColumn("pattern", pattern).select(
        "id", "key", F.lit("term").alias("kind"),
        F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("matches"), F.split("text", F.col("pattern"), -1).alias("gaps"),
    )
    columns = ["id", "key", "kind", "start", "end"]
    return entities.select(columns).union(_located(held).select(columns))


def _grouped(spans: DataFrame) -> DataFrame:
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return spans.groupBy("id", "key").agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the number of entities of each kind and all spans.

    Spans are ``kind:start:end`` in code points, the end exclusive, in order of start and then of
    ``KINDS``; those of kind ``term`` are words that disclose an entity. ``base_sha256`` digests the
    other spans. A null text is empty. Repeated rows get the same result each.
    """
    found = _grouped(_spans(_keyed(docs, id_column, text_column)))
    keyed = docs.select(F.col(id_column).alias("own"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("key"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    all_spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    out = keyed.join(found, ["id", "key"], "left").withColumn("spans", all_spans)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.sha2(named(F.filter("spans", lambda s: s.kind != "term")).cast("binary"), 256)
    return out.select(F.col("own").alias(id_column), *map(count, KINDS), base.alias("base_sha256"), named("spans").alias("spans"))


def sanitize_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; of overlapping spans the first counts.

    ``n_chars``, if there is one, follows the text. Other columns and texts without spans stay.
    """
    found = _grouped(_spans(_keyed(docs, id_column, text_column)))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(text_column).alias("text"),
        F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("id"), F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("key"),
    ).join(found, ["id", "key"], "left")

    def piece(s: Column, i: Column) -> Column:
        past = F.coalesce(F.array_max(F.slice(F.col("spans.end"), F.lit(1), i)), F.lit(0))
        between = F.substring("text", (past + 1).cast("int"), F.greatest(s.start - past, F.lit(0)).cast("int"))
        return F.concat(between, F.when(s.start >= past, F.concat(F.lit("["), s.kind, F.lit("]"))).otherwise(""))

    rest = F.substring("text", (F.array_max("spans.end") + 1).cast("int"), F.length("text"))
    clean = F.concat(F.array_join(F.transform("spans", piece), ""), rest)
    rows = rows.select("row", F.when(F.size("spans") > 0, clean).alias("clean"))
    new = {text_column: F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.select(*(F.coalesce(new[c], F.col("row")[c]).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))
