"""Draw the documents that look most like a target, by importance resampling over hashed n-grams.

A document's weight is how much likelier its n-grams are in the target than in all documents.
Random noise of Gumbel's distribution is added, and the highest sums are drawn; that equals drawing
without replacement by the weights.

Texts are counted in batches: a batch's texts are joined with a separator, one pass of a regular
expression finds all words, and the places of the texts in the joined one tell where an n-gram
would reach into the next text. What is left goes into one count per document and bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.places import placed
from tillroll.llm.tables import stored

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Parts words, and so texts.
_SEPARATOR = b"\0"
#: Bytes of text that are joined at a time.
_CHUNK = 1 << 20


def _batches(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, one or a bounded number of bytes at a time."""
    batch, size = [], 0
    for text in texts:
        if batch and size + len(text) > _CHUNK:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def _grams(texts: list[bytes], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash) of all runs of 1 to ``longest`` words of the texts, and each text's number of words."""
    joined = _SEPARATOR.join(texts).lower()
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    found = [(word.start(), word.group()) for word in _WORD.finditer(joined)]
    places = np.fromiter((place for place, _ in found), np.int64, len(found))
    words = [word for _, word in found]
    owner = np.searchsorted(begins, places, "right") - 1
    owners, hashes = [owner], [np.fromiter(map(crc32, words), np.int64, len(words))]
    for size in range(2, longest + 1):
        whole = np.flatnonzero(owner[size - 1 :] == owner[: len(owner) - size + 1])
        owners.append(owner[whole])
        hashes.append(np.fromiter((crc32(b" ".join(words[k : k + size])) for k in whole), np.int64, len(whole)))
    return np.concatenate(owners), np.concatenate(hashes), np.bincount(owner, minlength=len(texts))


def hashed_counts(rows: DataFrame, columns: list[str], longest: int, buckets: int) -> DataFrame:
    """The named columns, with n_words, n_features and the text's non-empty ``buckets`` and their ``counts``.

    Features are all runs of 1 to ``longest`` words, repeats counted; a feature's bucket is the
    crc32 of its bytes modulo ``buckets``. A null text has none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = 0
            for texts in _batches(batch.column("text").cast(pa.binary()).to_pylist()):
                owner, hashes, n_words = _grams(texts, longest)
                # One number per text and bucket.
                cells, counts = np.unique(owner * buckets + hashes % buckets, return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(texts) + 1) * buckets), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c).slice(begin, len(texts)) for c in columns),
                        pa.array(n_words, pa.int64()),
                        pa.array(np.bincount(owner, minlength=len(texts)), pa.int64()),
                        pa.ListArray.from_arrays(offsets, pa.array(cells % buckets, pa.int32())),
                        pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32())),
                    ],
                    names=[*columns, "n_words", "n_features", "buckets", "counts"],
                )
                begin += len(texts)

    own = rows.select(*columns, F.coalesce("text", F.lit("")).alias("text"))
    schema = ", ".join(f"{c} {own.schema[c].dataType.simpleString()}" for c in columns)
    found = "n_words long, n_features long, buckets array<int>, counts array<int>"
    return own.mapInArrow(count, f"{schema}, {found}" if columns else found)


def _totals(counted: DataFrame, buckets: int) -> np.ndarray:
    """Features of all texts per bucket; one row per bucket reaches the driver."""
    cells = counted.select(F.explode(F.arrays_zip("buckets", "counts")).alias("cell"))
    totals = np.zeros(buckets, np.int64)
    for row in cells.groupBy("cell.buckets").agg(F.sum("cell.counts").alias("n")).collect():
        totals[row["buckets"]] = row["n"]
    return totals


def gains(everywhere: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of how much likelier it is in the target, rounded down."""
    size = len(everywhere)
    s, t = everywhere.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """1000 times a draw from Gumbel's distribution, rounded down, that follows from the seed and the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(4294967296.0))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, longest: int = 2, buckets: int = 10_000, seed: int = 0
) -> DataFrame:
    """One row per document: doc_id, n_words, n_features, weight, score and rank.

    ``percent`` of the documents that have at least ``least_words`` words are drawn, rounded down;
    they are ranked from 1 by falling score, equal ones by doc_id, and the others' rank is null.
    The weight is the mean gain of a document's features, rounded down; 0 without any. Texts are
    read whole; a null one has no words. Repeated rows count and may be drawn once each. Either
    table may be empty, and other columns may have any name.
    """
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counted = stored(hashed_counts(own, ["doc_id"], longest, buckets))
    gain = gains(_totals(counted, buckets), _totals(hashed_counts(target, [], longest, buckets), buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = batch.column("buckets"), batch.column("counts")
            each = gain[found.flatten().to_numpy()] * counts.flatten().to_numpy()
            sums = np.concatenate([[0], np.cumsum(each)])
            ends = np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())]).astype(np.int64)
            n = batch.column("n_features").to_numpy()
            weight = np.where(n > 0, np.diff(sums[ends]) // np.maximum(n, 1), 0)
            columns = [batch.column("doc_id"), batch.column("n_words"), batch.column("n_features"), pa.array(weight, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    weighed = counted.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)))
    ranked = placed(scored.where(F.col("n_words") >= least_words), [F.col("score").desc(), F.col("doc_id").asc_nulls_first()])
    rank = F.when(F.col("place") < F.expr(f"total * {percent} div 100"), F.col("place") + 1)
    others = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", rank).drop("place", "total").unionByName(others)
