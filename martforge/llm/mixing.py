"""Mixing sources to target weights: fixed-length blocks, drawn per source and joined by index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the blanks after it; blanks before the first word belong to that word.
SPACED_WORD = r"(?:^[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
BLOCK = 128
#: Blocks of one output shard.
SHARD = 65_536
MOST_REPEATS = 3
#: Documents whose places in their source are counted off together.
RUN = 20_000
#: Multipliers of the index permutations; at least one of them shares no factor with a source's length.
PRIMES = (1_000_000_007, 998_244_353, 1_000_000_009, 1_000_000_021, 1_000_000_033)


def _targets(sources: DataFrame) -> DataFrame:
    """Adds ``target``: all words shared out by weight, none above ``MOST_REPEATS`` times its source.

    With sources in the order in which they reach that limit, the ones before the first that stays
    below it get the limit, and the others share what is left.
    """
    limit = MOST_REPEATS * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), "rank")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    level = left / F.sum("weight").over(later)
    found = sources.withColumn("level", level).withColumn("free", limit / F.col("weight") > F.col("level"))
    # Of sources that would reach the limit together, the first counts: later ones leave out what it gets.
    first = F.min_by("level", F.when(F.col("free"), F.struct(limit / F.col("weight"), "rank")))
    level = first.over(Window.partitionBy())
    return found.withColumn("target", F.least(limit.cast("double"), F.coalesce(level * F.col("weight"), limit))).drop("level", "free")


def _chance(*parts: Column) -> Column:
    """A number from 0 to below 1 that depends only on ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / float(1 << 40)


@dataclass
class Mix:
    """``documents``: one row for each input row; ``blocks``: which of its words are taken how often."""

    documents: DataFrame
    blocks: DataFrame


def _plan(sized: DataFrame, seed: int) -> Mix:
    """The mix of ``sized (at, key, source, size)``.

    ``at`` tells rows apart. ``key`` depends only on what a row holds and puts a source's rows in order,
    so the mix is the same wherever the rows are stored.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("rank", F.row_number().over(order) - 1)
    sources = _targets(sources.withColumn("weight", F.col("rank") % 3 + 1))
    blocks = F.ceil(F.col("source_size") / BLOCK)
    draws = F.when(F.col("source_size") > 0, F.col("target") * blocks / F.col("source_size")).otherwise(0.0)
    upper = F.sum("draws").over(Window.orderBy("rank"))
    sources = stored(sources.withColumns({"blocks": blocks, "draws": draws}).withColumn("upper", upper))

    total = F.round(F.max("upper").over(Window.partitionBy())).cast("long")
    shards = sources.withColumn("total", total).where("blocks > 0 and total > 0").withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / SHARD)))
    )
    held = F.least(F.lit(SHARD), F.col("total") - F.col("shard") * SHARD)

    def drawn_below(bound: Column) -> Column:
        """Draws of the shard under ``bound``; each draw is random within its own equal share of 0 to 1."""
        place = F.least(bound / F.col("total"), F.lit(1.0)) * held
        return F.floor(place) + (_chance(F.lit(seed), "shard", F.floor(place)) < place - F.floor(place)).cast("long")

    shards = shards.withColumn("n", drawn_below(F.col("upper")) - drawn_below(F.col("upper") - F.col("draws")))
    before = F.sum("n").over(Window.partitionBy("rank").orderBy("shard")) - F.col("n")
    # Few rows turn into very many here, so they are dealt out first, and the result isn't broadcast.
    tasks = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = shards.withColumn("before", before).where("n > 0").repartition(tasks, "rank", "shard").select(
        "rank", "blocks", F.explode(F.sequence("before", F.col("before") + F.col("n") - 1)).alias("slot")
    )
    slots = slots.where(F.col("slot") < MOST_REPEATS * F.col("blocks"))
    lap = F.floor(F.col("slot") / F.col("blocks"))
    usable = F.filter(F.array(*map(F.lit, PRIMES)), lambda p: F.col("blocks") % p != 0)
    step = F.element_at(usable, (F.pmod(F.xxhash64(F.lit(seed), "rank", lap), F.size(usable)) + 1).cast("int"))
    shift = F.pmod(F.xxhash64(F.lit(seed), lap, "rank"), F.col("blocks"))
    index = (F.col("slot") % F.col("blocks")).cast("decimal(18,0)") * step.cast("decimal(18,0)") + shift
    taken = slots.select("rank", (index % F.col("blocks")).cast("long").alias("block")).groupBy("rank", "block").agg(F.count(F.lit(1)).alias("times"))

    runs = 1 + sized.count() // RUN
    placed = sized.join(sources.select("source", "rank", "source_size", "target"), sized["source"].eqNullSafe(sources["source"])).drop("source")
    placed = placed.withColumn("run", F.pmod(F.col("key"), F.lit(runs)))
    starts = placed.groupBy("rank", "run").agg(F.sum("size").alias("words"))
    starts = starts.withColumn("start", F.sum("words").over(Window.partitionBy("rank").orderBy("run")) - F.col("words")).drop("words")
    within = F.sum("size").over(Window.partitionBy("rank", "run").orderBy("key", "at").rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("within", F.coalesce(within, F.lit(0))).join(starts, ["rank", "run"])
    placed = placed.withColumn("start", F.col("start") + F.col("within")).drop("within", "run", "key")

    end = F.col("start") + F.col("size")
    pieces = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK), F.floor((end - 1) / BLOCK))))
    first = F.greatest(F.col("block") * BLOCK, F.col("start")) - F.col("start")
    last = F.least((F.col("block") + 1) * BLOCK, end) - F.col("start")
    pieces = pieces.join(taken.hint("merge"), ["rank", "block"]).select("at", first.alias("first"), (last - first).alias("words"), "times")
    return Mix(placed.select("at", "size", "source_size", "target"), pieces)


def _size(text_column: str) -> Column:
    """Number of words."""
    return F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")


def mix_report(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", seed: int = 17
) -> DataFrame:
    """What a mix of all sources takes of each document, in words.

    Sources, by code point and null last, weigh 1, 2, 3, 1, ... and share as many words as there are;
    none gets more than three times what it has. Returns ``id_column, size, source_size, target, taken``
    for every row; ``taken`` counts repeats and is 0 for a text that is null or holds no word. The same
    rows and seed give the same mix.
    """
    sized = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("key"), F.col(source_column).alias("source"), _size(text_column).alias("size")
    )
    sized = stored(sized.withColumn("at", F.monotonically_increasing_id()))
    mix = _plan(sized.select("at", "key", "source", "size"), seed)
    taken = mix.blocks.groupBy("at").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    out = sized.select("at", "id").join(mix.documents, "at").join(taken, "at", "left")
    return out.select(F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mix_documents(docs: DataFrame, text_column: str = "text", source_column: str = "source", seed: int = 17) -> DataFrame:
    """The mix itself, with the columns of ``docs``.

    A document comes up to three times: the first row has its words in all blocks that are taken, the
    second those taken at least twice, and so on. Its id and text together name such a row. A document
    of which nothing is taken disappears, and so does one whose text is null or holds no word.
    ``n_chars``, if there is one, follows the text.
    """
    key = F.xxhash64(*(c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind))
    kept = docs.select(
        F.struct(*docs.columns).alias("row"), key.alias("key"), F.col(source_column).alias("source"), _size(text_column).alias("size"),
        F.monotonically_increasing_id().alias("at"),
    )
    kept = stored(kept)
    blocks = _plan(kept.select("at", "key", "source", "size"), seed).blocks
    parts = blocks.groupBy("at").agg(F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("parts"))
    rows = kept.select("at", "row").join(parts, "at")
    rows = rows.withColumn("lap", F.explode(F.sequence(F.lit(1).cast("long"), F.array_max(F.col("parts.times")))))
    rows = rows.withColumn("words", F.regexp_extract_all(F.col("row")[text_column], F.lit(SPACED_WORD), F.lit(0)))
    chosen = F.filter("parts", lambda p: p.times >= F.col("lap"))
    text = F.array_join(F.flatten(F.transform(chosen, lambda p: F.slice("words", (p["first"] + 1).cast("int"), p.words.cast("int")))), "")
    rows = rows.select("row", text.alias("text"))
    new = {text_column: F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
