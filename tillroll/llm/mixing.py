"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words: its share of the total by weight, at most
``max_repeats`` times its own words, the excess going to the other sources by weight.
A document's expected number of copies is its source's target over its source's words,
times an optional preference. The whole part of that number is taken for certain. The
rest is an inclusion probability p: with a random number u, documents are ranked by
their odds ratio (u / (1 - u)) / (p / (1 - p)), and taken in that order as long as they
fit the target, which gives a sample of fixed size with unequal probabilities. A document
that is too long for what is left is passed over; one without which the target could no
longer be reached is taken ahead of its turn.

The sample is described by one row per source: a short list of cuts in that order, so a
document's copies follow from the document and its source's row alone. Texts are never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.text import word_count, words

_SCALE = 1 << 52
_BIN = 1 << 40


def _uniform(seed: int) -> Column:
    """A number in (0, 1) that depends only on the seed and the document."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return (bits + 0.5) / F.lit(float(_SCALE))


def variety(text: Column) -> Column:
    """A preference for texts that repeat few of their words, from 1 to 1.4.

    The highest is less than one and a half times the lowest, so that even a source taken
    almost ``max_repeats`` = 3 times reaches its target.
    """
    found = words(text)
    return 1 + 0.4 * F.size(F.array_distinct(found)) / F.greatest(F.size(found), F.lit(1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """Target words of each source from rows (source, source_size).

    Sources by code point, null last, take ``weights`` in turn, repeating. They share the
    sum of all sizes; none gets more than ``max_repeats`` times its own size.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("limit") / F.col("weight")
    filling = Window.orderBy(limit, F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onwards)
    # Sources fill up in order of limit over weight; the first whose limit is not reached sets the level.
    return (
        sizes.withColumn("weight", F.array(*map(F.lit, map(float, weights)))[turn])
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(limit >= F.col("level"), F.col("level"))).over(every))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def _with_odds(docs: DataFrame, max_repeats: float) -> DataFrame:
    """Adds the whole copies and the place in the Pareto order to rows joined with their source's row."""
    rate = F.when(F.col("preferred_size") > 0, F.col("target") / F.col("preferred_size")).otherwise(F.lit(0.0))
    copies = F.least(rate * F.col("_preference"), F.lit(float(max_repeats)))
    whole = F.floor(copies)
    odds = F.col("_u") / (1 - F.col("_u")) * (1 - F.col("_share")) / F.col("_share")
    place = F.when(F.col("_share") > 0, odds / (1 + odds)).otherwise(F.lit(1.0))
    return (
        docs.withColumn("_whole", whole)
        .withColumn("_share", copies - whole)
        .withColumn("_place", F.when(F.col("_whole") < max_repeats, F.floor(place * _SCALE).cast("long")))
    )


def _sized(docs: DataFrame, preference: Column | None, seed: int) -> DataFrame:
    """The documents as ``_row``, so that their own columns cannot clash, with what places them in the mix."""
    wanted = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(0.0))
    return docs.select(
        F.struct("*").alias("_row"),
        "source",
        word_count(F.col("text")).alias("size"),
        _uniform(seed).alias("_u"),
        wanted.alias("_preference"),
    )


def _join_sources(docs: DataFrame, sources: DataFrame) -> DataFrame:
    named = sources.withColumnRenamed("source", "_source")
    return docs.join(named, docs["source"].eqNullSafe(named["_source"])).drop("_source")


def _is_taken(cut: Column) -> Column:
    """Whether a cut takes a document: it stands before the cut's end, or is too long to be left out."""
    size = F.col("size")
    within = (F.col("_place") > cut["after"]) & (size <= cut["most"])
    return within & ((F.col("_place") <= cut["upto"]) | (size > cut["least"]))


def _update(sources: DataFrame, found: DataFrame) -> DataFrame:
    """``sources`` with the columns of ``found``, which are null for sources that it lacks; written, so plans stay short."""
    named = found.withColumnRenamed("source", "_source")
    return stored(sources.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))


def _rooms(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source with undecided documents: the longest that may be left out, and the words open to those up to it."""
    left = _join_sources(placed, sources.select("source", "open", "after", "most")).where("_place > after AND size <= most")
    by_size = left.groupBy("source", "open", "most", "size").agg(F.sum("size").alias("words"))
    spare = F.sum("words").over(Window.partitionBy("source")) - F.col("open")
    # Without a document longer than the spare words, the others cannot reach the target.
    needed = F.coalesce(F.sum(F.when(F.col("size") > F.col("spare"), F.col("words"))), F.lit(0))
    fits = F.col("needed") <= F.col("open")
    return (
        by_size.withColumn("spare", spare)
        .groupBy("source", "open", "most", "spare")
        .agg(needed.alias("needed"))
        .withColumn("least", F.when(fits, F.col("spare")).otherwise(F.col("most")))
        .withColumn("room", F.col("open") - F.when(fits, F.col("needed")).otherwise(F.lit(0)))
        .select("source", "least", "room")
    )


def _waiting(placed: DataFrame, sources: DataFrame, *columns: str) -> DataFrame:
    """The undecided documents that may be left out, with these columns of their source."""
    wanted = sources.select("source", "after", "most", "least", *columns)
    return _join_sources(placed, wanted).where("_place > after AND size <= most AND size <= least")


def _full_slices(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source whose room is used up: the slice of the order in which that happens, and the words before it."""
    slices = (
        _waiting(placed, sources, "room")
        .groupBy("source", "room", F.floor(F.col("_place") / _BIN).alias("slice"))
        .agg(F.sum("size").alias("words"))
    )
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    return (
        slices.withColumn("reached", F.sum("words").over(running))
        .where("reached > room")
        .groupBy("source")
        .agg(F.min(F.struct("slice", (F.col("reached") - F.col("words")).alias("before"))).alias("at"))
        .select("source", "at.*")
    )


def _ends(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source with such a slice: the place of the first document that does not fit, and the words before it."""
    along = Window.partitionBy("source").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _waiting(placed, sources, "room", "slice", "before")
        .where(F.floor(F.col("_place") / _BIN) == F.col("slice"))
        .groupBy("source", "room", "before", "_place")
        .agg(F.sum("size").alias("words"))
        .withColumn("reached", F.col("before") + F.sum("words").over(along))
        .where("reached > room")
        .groupBy("source")
        .agg(F.min(F.struct("_place", (F.col("reached") - F.col("words")).alias("filled"))).alias("end"))
    )


def _with_next_cut(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with one more cut each, up to the first document that does not fit the open words.

    Only documents after the last such one, and not longer than ``most``, are undecided.
    ``again`` tells whether further ones may fit.
    """
    for found in (_rooms, _full_slices, _ends):
        sources = _update(sources, found(placed, sources))
    # Without an end all undecided documents fit.
    cut = F.struct("after", F.coalesce(F.col("end._place") - 1, F.lit(_SCALE)).alias("upto"), "least", "most")
    open_words = F.when(F.col("end").isNotNull(), F.col("room") - F.col("end.filled")).otherwise(F.col("room"))
    return (
        sources.withColumn("cuts", F.when(F.col("room").isNull(), F.col("cuts")).otherwise(F.array_append("cuts", cut)))
        .withColumn("open", F.when(F.col("room").isNull(), F.col("open")).otherwise(open_words))
        .withColumn("after", F.coalesce("end._place", F.lit(_SCALE)))
        .withColumn("most", F.least("open", "least", "most"))
        .withColumn("again", F.col("end").isNotNull() & (F.col("most") >= 1))
        .drop("least", "room", "slice", "before", "end")
    )


def _with_closest(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """``sources`` with a last cut for the one document that, though too long, brings the sample nearer its target."""
    closest = (
        _join_sources(placed, sources.select("source", "open", "cuts"))
        .where((F.col("size") < 2 * F.col("open")) & ~F.exists("cuts", _is_taken))
        .groupBy("source", "open", "_place")
        .agg(F.sum("size").alias("words"), F.max("size").cast("double").alias("size"))
        .where("words > 0 AND words < 2 * open")
        .groupBy("source")
        .agg(F.min(F.struct(F.abs(F.col("open") - F.col("words")).alias("off"), "_place", "size")).alias("next"))
        .withColumnRenamed("source", "_source")
    )
    place, size = F.col("next._place"), F.col("next.size")
    cut = F.struct((place - 1).alias("after"), place.alias("upto"), size.alias("least"), size.alias("most"))
    return (
        sources.join(closest, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("cuts", F.when(F.col("next").isNull(), F.col("cuts")).otherwise(F.array_append("cuts", cut)))
        .drop("_source", "next")
    )


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeats: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per source: source, source_size, target, and the sample's cuts in the Pareto order.

    Documents are taken in that order until no other fits the target; then one more, if that
    leaves a smaller gap. ``preference`` is a positive factor on a document's expected copies.
    Two documents with the same id and text share one fate.
    """
    rows = stored(_sized(docs, preference, seed).drop("_row"))
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("_preference")).alias("preferred_size")
    )
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    sources = stored(_join_sources(sizes, targets.drop("source_size")))

    ranked = stored(_with_odds(_join_sources(rows, sources), max_repeats).select("source", "size", "target", "_whole", "_place"))
    certain = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("_whole") * F.col("size"))).alias("open"))
    placed = ranked.where("_place IS NOT NULL").select("source", "size", "_place")
    sources = (
        stored(_join_sources(sources, certain))
        .withColumn("after", F.lit(-1).cast("long"))
        .withColumn("most", F.lit(float("inf")))
        .withColumn("cuts", F.array().cast("array<struct<after: bigint, upto: bigint, least: double, most: double>>"))
    )
    again = True
    while again:
        sources = _with_next_cut(placed, sources.drop("again"))
        again = not sources.where("again").isEmpty()
    return stored(_with_closest(placed, sources)).drop("open", "after", "most", "again")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeats: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with size, source_size, target and copies.

    copies is how often the mix takes the document, from 0 to ``max_repeats``. A null text
    has size 0; null sources form one source; an empty table gives an empty result. Own
    columns of ``docs`` named like an added one are replaced.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added)
    plan = plan_mix(docs, weights, max_repeats, preference, seed)
    placed = _with_odds(_join_sources(_sized(docs, preference, seed), plan), max_repeats)
    more = F.exists("cuts", _is_taken)
    return placed.withColumn("copies", F.col("_whole") + F.coalesce(more.cast("int"), F.lit(0))).select(
        "_row.*", *added
    )
