"""Fingerprints of documents from closed syncmers.

The letters of the alphabet are hashed words. Of every run of ``RUN`` words, the inner word
with the smallest hash is sought; the run is an anchor if that word is its first or last.
Whether a run is an anchor depends on the run alone, so text shared by two documents gives
the same anchors in both, wherever it stands. A fingerprint keeps the anchors with the
smallest hashes over the whole text, with their places, and two fingerprints are compared
by the anchors that they share at matching offsets. Text that was put in or taken out moves
what follows, so there may be several such offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.text import words

#: Words in a run.
RUN = 3
#: Longer words are taken as text that is written without blanks.
_UNBROKEN = 20
#: Anchors in a fingerprint.
ANCHORS = 64
#: An anchor is a hash above, and the word at which it stands in the lowest bits.
_PLACE_BITS = 24
#: Offsets may differ by so many words and still match.
_DRIFT = 64


def letters(text: Column) -> Column:
    """Hashes of the words of ``text``; a long unbroken word gives the four characters at each of its places."""
    unbroken = lambda word: F.char_length(word) > _UNBROKEN
    pieces = lambda word: F.regexp_replace(word, r"(?s)(.)(?=(.{3}))", "$1$2 ")
    cut = F.array_join(F.transform(words(text), lambda w: F.when(unbroken(w), pieces(w)).otherwise(w)), " ")
    # Most texts have no such word and need not be put together again.
    found = F.when(F.regexp_like(text, F.lit(rf"[^\x20\x09-\x0D]{{{_UNBROKEN + 1}}}")), words(cut)).otherwise(words(text))
    return F.transform(found, lambda word: F.xxhash64(word))


def anchors(hashes: Column) -> Column:
    """The closed syncmers of an array column of hashes, as longs of hash and place.

    ``hashes`` must name a column, because every place looks it up. Fewer words than a run
    are one anchor as a whole; no words have none.
    """

    length = F.size(hashes)

    def anchor(value: Column, place: Column) -> Column:
        high = F.shiftleft(value, _PLACE_BITS).bitwiseAND((1 << 63) - 1)
        return high.bitwiseOR(place.cast("long").bitwiseAND((1 << _PLACE_BITS) - 1))

    def run(first: Column, i: Column) -> Column:
        rest = [F.get(hashes, i + k) for k in range(1, RUN)]
        closed = F.least(first, rest[-1]) <= (F.least(*rest[:-1]) if RUN > 3 else rest[0])
        return F.when((i <= length - RUN) & closed, anchor(F.xxhash64(first, *rest), i))

    return F.when(length >= RUN, F.array_compact(F.transform(hashes, run))).otherwise(
        F.when(length > 0, F.array(anchor(F.xxhash64(hashes), F.lit(0)))).otherwise(F.array().cast("array<bigint>"))
    )


def _value(anchor: Column) -> Column:
    return F.shiftright(anchor, _PLACE_BITS)


def smallest(found: Column) -> Column:
    """The fingerprint: the ``ANCHORS`` smallest of a named, sorted column of anchors, each hash once."""
    first = lambda a, i: (i == 0) | (_value(a) != _value(F.get(found, i - 1)))
    return F.slice(F.filter(found, first), 1, ANCHORS)


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` as an array column ``name``; null counts as empty."""
    return (
        docs.withColumn("_letters", letters(F.coalesce(text, F.lit(""))))
        .withColumn("_anchors", F.sort_array(anchors(F.col("_letters"))))
        .withColumn(name, smallest(F.col("_anchors")))
        .drop("_letters", "_anchors")
    )


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: hexadecimal anchors joined by points; empty for a text without words."""
    return F.array_join(F.transform(fingerprint, lambda a: F.lower(F.hex(a))), ".")


def with_likeness(pairs: DataFrame, one: str, other: str, name: str) -> DataFrame:
    """Adds the likeness, 0 to 1, of two fingerprint columns: the share of their anchors that match in place.

    An anchor matches if it moved about as far as another shared one, or as the usual one. Both
    are compared up to the smaller of their largest hashes, where each is complete. Two empty
    fingerprints are alike.
    """
    end = lambda f: F.when(F.size(f) == ANCHORS, F.element_at(f, -1)).otherwise(F.lit((1 << 63) - 1))
    limit = _value(F.least(end(one), end(other)))
    upto = lambda f: F.filter(f, lambda a: _value(a) <= F.col("_limit"))
    both = F.col("_both")
    shared = F.filter(F.sequence(F.lit(1), F.size(both)), lambda i: _value(F.get(both, i)) == _value(F.get(both, i - 1)))
    offsets = F.sort_array(F.transform(shared, lambda i: F.get(both, i) - F.get(both, i - 1)))
    usual = F.get("_offsets", F.floor(F.size("_offsets") / 2).cast("int"))
    near = lambda o, other: F.coalesce(F.abs(o - other) <= _DRIFT, F.lit(False))
    beside = lambda o, i: near(o, F.get("_offsets", i - 1)) | near(o, F.get("_offsets", i + 1))
    matching = F.size(F.filter("_offsets", lambda o, i: near(o, F.col("_usual")) | beside(o, i)))
    return (
        pairs.withColumn("_limit", limit)
        .withColumn("_both", F.sort_array(F.concat(upto(one), upto(other))))
        .withColumn("_offsets", F.when(F.size("_both") > 0, offsets).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_usual", usual)
        .withColumn(name, F.when(F.size("_both") > 0, 2 * matching / F.size("_both")).otherwise(F.lit(1.0)))
        .drop("_limit", "_both", "_offsets", "_usual")
    )
