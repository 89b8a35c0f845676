"""Find licence notices in documents by diagonal voting.

Templates are word sequences. All rolling word pairs of a document are joined by hash with
the template positions that hold the same pair. A notice puts many such hits on one
diagonal, the difference of document and template position; words added or left out move
the rest to a neighbouring diagonal, so close diagonals are merged. A span counts when
the words behind its hits are really the template's and cover enough of it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import ascii_lower, words

#: What parts words: ASCII characters other than digits and lower-case letters.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A template: its words, the label it gives, and the share of its word pairs that must be found."""

    words: str
    label: str
    share: float = 1.0
    #: How far apart diagonals may lie that are still one span.
    slack: int = 0


#: Short phrases that must stand word for word.
PHRASES = (
    Notice("cc by", "cc-by"),
    Notice("general public license", "gpl"),
    Notice("all rights reserved", "reserved"),
)

#: Usual wordings of public licences, which may vary a little.
NOTICES = (
    Notice("licensed under the apache license version 2 0", "apache-2.0", 0.7, 2),
    Notice("released under the mit license", "mit", 0.7, 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit", 0.7, 3),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", 0.8, 1),
    Notice("licensed under cc by sa 4 0", "cc-by-sa", 0.8, 1),
    Notice("licensed under a creative commons attribution 4 0 international license", "cc-by", 0.8, 2),
    Notice("licensed under the gnu general public license version 3", "gpl-3.0", 0.8, 2),
    Notice("redistribution and use in source and binary forms with or without modification are permitted", "bsd", 0.7, 3),
    Notice("this source code form is subject to the terms of the mozilla public license", "mpl", 0.7, 3),
)


def _positions(spark: SparkSession, notices: Sequence[Notice]) -> DataFrame:
    """One row per word pair of each template, and one that matches the empty pair of every document."""
    rows = [("", None, -1, 0, "", 0, 0.0, 0)]
    for number, notice in enumerate(notices):
        words = notice.words.split()
        size = len(words) - 1
        rows += [(*pair, number, k, notice.label, size, notice.share, notice.slack) for k, pair in enumerate(zip(words, words[1:]))]
    if len(rows) > 100_000:
        raise ValueError("templates are sent to every task; these have too many words")
    schema = "first string, second string, template int, place int, label string, pairs int, share double, slack int"
    return F.broadcast(spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("first", "second")))


def spans(docs: DataFrame, notices: Sequence[Notice]) -> DataFrame:
    """Verified spans per document: row, doc_id, n_words and an array of (template, label, start, share).

    ``row`` tells repeated rows apart. ``start`` is the word at which the template begins.
    """
    # The blank word at the end makes a pair of its own, by which documents without a hit keep a row.
    ended = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.array_append(words(ascii_lower(F.col("text")), GAPS), F.lit("")).alias("words"),
    )
    hits = (
        ended.select(
            "row",
            "doc_id",
            (F.size("words") - 1).cast("long").alias("n_words"),
            F.arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next")).alias("pair"),
        )
        # A step of its own: together with the above, every exploded row would carry the whole array.
        .select("row", "doc_id", "n_words", F.posexplode_outer("pair").alias("pos", "pair"))
        .select("row", "doc_id", "n_words", "pos", F.col("pair.words").alias("word"), F.col("pair.next").alias("next"))
        .withColumn("hash", F.xxhash64("word", "next"))
        .join(_positions(docs.sparkSession, notices), "hash")
    )
    template = ["row", "doc_id", "n_words", "template", "label", "pairs", "share", "slack"]
    # The document's own row has template -1 and is one diagonal, whatever its position.
    diagonal = F.when(F.col("template") < 0, 0).otherwise(F.col("pos") - F.col("place"))
    found = F.collect_set(F.when((F.col("word") == F.col("first")) & (F.col("next") == F.col("second")), F.col("place")))
    diagonals = hits.groupBy(*template, diagonal.alias("diagonal")).agg(found.alias("places"))
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("slack")
    merged = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy(*template, "span")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
    )
    verified = F.when(
        (F.col("template") >= 0) & (F.try_divide("found", "pairs") >= F.col("share")),
        F.struct("template", "label", F.col("start").cast("long").alias("start"), F.try_divide("found", "pairs").alias("share")),
    )
    return merged.groupBy("row", "doc_id", "n_words").agg(F.collect_list(verified).alias("spans"))


def scan(docs: DataFrame, phrases: Sequence[Notice] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """One row per document with what was found in its whole text.

    n_phrases, first_word and last_word count and place the phrases; phrase_labels and labels
    are sorted and comma-joined, the latter with those of the notices; score is the best
    covered share. A null text counts as empty; documents without a hit have empty labels and
    score 0.
    """
    base = F.filter("spans", lambda s: s["template"] < len(phrases))
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return (
        spans(docs, [*phrases, *notices])
        .withColumn("base", base)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_phrases"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            names(F.col("base")).alias("phrase_labels"),
            names(F.col("spans")).alias("labels"),
            F.coalesce(F.array_max("spans.share"), F.lit(0.0)).alias("score"),
        )
    )
