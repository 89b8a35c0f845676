"""Find benchmark passages in training documents, and remove them or the documents that hold them.

All runs of ``width`` consecutive benchmark words are hashed into a set that every task gets. The
set is a string of bits of bounded length, so it stays small however many items there are. Tasks
scan the whole texts of their documents and keep the windows that fall on a bit. A join with the
benchmark's windows then verifies these hits word by word: a few chance ones go, none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.llm.shingles import mixed, powers
from tillroll.llm.tables import stored

#: Bits per benchmark window, and the most bits that the set may take (32 MB).
_SPARE, _MOST_BITS = 1024, 1 << 28
#: Bits in one row of the set while it is built.
_ROW = 1 << 15
#: Bytes of text that are hashed at a time.
_CHUNK = 1 << 20
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95

#: What each byte counts as: A-Z as a-z, and 0 where it parts words.
_VALUE = np.zeros(256, np.uint64)
_VALUE[128:] = np.arange(128, 256)
for _first, _last in (b"09", b"az"):
    _VALUE[_first : _last + 1] = np.arange(_first, _last + 1)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]

#: Words start and stop; the characters before the first and up to the last of them; the words joined by blanks.
_HITS = "array<struct<start: int, stop: int, begin: int, end: int, words: binary>>"


@dataclass
class _Texts:
    """A few texts in a row: their bytes, where each begins, and where their words start and stop."""

    raw: np.ndarray
    ends: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, raw: np.ndarray, ends: np.ndarray) -> _Texts:
        values = _VALUE[raw]
        edge = np.ones(len(raw) + 1, bool)
        edge[1:-1] = (values[1:] > 0) != (values[:-1] > 0)
        edge[ends] = True
        edges = np.flatnonzero(edge)
        starts, stops = edges[:-1], edges[1:]
        word = values[starts] > 0
        return cls(raw, ends, values, starts[word], stops[word])

    def sums(self) -> np.ndarray:
        """Running sums of the words' hashes, each multiplied by a power for its place."""
        size = len(self.values) + 1
        over = np.concatenate([[np.uint64(0)], np.cumsum(self.values * powers(_BASE, size)[:-1], dtype=np.uint64)])
        own = (over[self.stops] - over[self.starts]) * powers(pow(_BASE, -1, 1 << 64), size)[self.starts]
        own = mixed(own + (self.stops - self.starts).astype(np.uint64))
        return np.concatenate([[np.uint64(0)], np.cumsum(own * powers(_STEP, len(own) + 1)[:-1], dtype=np.uint64)])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Hash of every run of ``width`` words, also of those that reach into the next text."""
        count = max(0, len(self.starts) - width + 1)
        runs = (sums[width : width + count] - sums[:count]) * powers(pow(_STEP, -1, 1 << 64), count + 1)[:-1]
        return mixed(runs + np.uint64(width))

    def words(self, first: int, width: int) -> bytes:
        """So many words from ``first`` on, lower-cased and joined by blanks."""
        run = self.values[self.starts[first] : self.stops[first + width - 1]].astype(np.uint8).tobytes()
        return b" ".join(run.replace(b"\0", b" ").split())


def _slices(texts: pa.Array) -> Iterator[_Texts]:
    """All texts, one or a bounded number of bytes at a time."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = min(len(texts), max(begin + 1, int(np.searchsorted(ends, ends[begin] + _CHUNK, "right")) - 1))
        own = ends[begin : end + 1]
        yield _Texts.of(raw[own[0] : own[-1]], own - own[0])
        begin = end


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """(words, hash, n_words, items) for each distinct window of the items; ``items`` are their item_ids as strings.

    An item with fewer words is one window as a whole; one without words, or null, has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, rows = batch.column("item").to_pylist(), []
            for k, text in enumerate(batch.column("text")):
                (item,) = _slices(pa.array([text.as_py()], pa.string()))
                own = min(width, len(item.starts))
                hashes = item.windows(item.sums(), own).view(np.int64) if own else []
                rows += [(items[k], item.words(at, own), int(h), own) for at, h in enumerate(hashes)]
            columns = [*zip(*rows)] or [[]] * 4
            types = pa.string(), pa.binary(), pa.int64(), pa.int32()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["item", "words", "hash", "n_words"])

    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(cut, "item string, words binary, hash long, n_words int")
    return found.groupBy("words", "hash", "n_words").agg(F.collect_set("item").alias("items"))


def _hash_set(windows: DataFrame) -> np.ndarray:
    """Bits, in bytes, at the hashes' remainders. Its length is a power of two within fixed bounds."""
    size = _ROW
    wanted = min(_MOST_BITS, _SPARE * windows.count())
    while size < wanted:
        size *= 2
    slots = windows.select(F.col("hash").bitwiseAND(F.lit(size - 1)).alias("slot"))
    rows = slots.groupBy(F.expr(f"slot div {_ROW}").alias("row")).agg(F.bitmap_construct_agg(F.expr(f"slot % {_ROW}")).alias("bits"))
    bits = np.zeros((size // _ROW, _ROW // 8), np.uint8)
    for row in rows.toLocalIterator():
        bits[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _hits(texts: _Texts, bits: np.ndarray, widths: Sequence[int]) -> tuple[np.ndarray, list[tuple]]:
    """(text, hit) for all windows that lie in one text and fall on a bit of the set."""
    sums, bounds = texts.sums(), np.searchsorted(texts.starts, texts.ends)
    owners, hits = [np.zeros(0, np.int64)], []
    letters = None
    for width in widths:
        slots = texts.windows(sums, width) & np.uint64(len(bits) * 8 - 1)
        at = np.flatnonzero(bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1)
        owner = np.searchsorted(bounds, at, "right") - 1
        inside = at + width <= bounds[owner + 1]
        at, owner = at[inside], owner[inside]
        if len(at) and letters is None:
            # Characters before each byte: all but the bytes that continue one.
            letters = np.concatenate([[0], np.cumsum(texts.raw & 0xC0 != 0x80)])
        for first, own in zip(at, owner):
            origin = letters[texts.ends[own]]
            begin, end = letters[texts.starts[first]] - origin, letters[texts.stops[first + width - 1]] - origin
            start = first - bounds[own]
            hits.append((start, start + width, begin, end, texts.words(first, width)))
        owners.append(owner)
    return np.concatenate(owners), hits


def passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """One row per document: ``document`` (a struct of the carried columns), n_words, n_hit, items and passages.

    ``benchmark`` has item_id and text. Words are runs of ASCII letters, digits and characters
    beyond ASCII, with A-Z lower-cased. A document's word is hit when it lies in a run of ``width``
    words that an item has, too, or in the whole of an item with fewer words. ``items`` are the
    distinct item_ids behind the hits, as strings; an item without id still hits. ``passages`` are
    the hit stretches in order, as (begin, end) in characters.

    A null or empty text has no words. Repeated rows give a row each; empty tables are allowed on
    both sides; other columns may have any name.
    """
    windows = stored(benchmark_windows(benchmark, width))
    bits = _hash_set(windows)
    widths = sorted(r["n_words"] for r in windows.select("n_words").distinct().collect())  # at most ``width`` of them
    schema = docs.select(F.struct(*carry).alias("document")).schema
    schema = StructType([*schema, *StructType.fromDDL(f"n_words long, hits {_HITS}")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("begin", pa.int32()), ("end", pa.int32()), ("words", pa.binary())])
        for batch in batches:
            begin = 0
            for texts in _slices(batch.column("text")):
                owners, hits = _hits(texts, bits, widths)
                order = np.argsort(owners, kind="stable")
                size = len(texts.ends) - 1
                offsets = np.searchsorted(owners[order], np.arange(size + 1)).astype(np.int32)
                columns = [*zip(*(hits[k] for k in order))] or [[]] * 5
                hits = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind)], fields=list(kind))
                n_words = np.diff(np.searchsorted(texts.starts, texts.ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("document").slice(begin, size), pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), hits)],
                    names=["document", "n_words", "hits"],
                )
                begin += size

    texts = docs.select(F.struct(*carry).alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    scanned = stored(texts.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()))

    along = Window.partitionBy("row").orderBy("start", "stop")
    reach = F.max("stop").over(along.rowsBetween(Window.unboundedPreceding, -1))
    hits = scanned.select("row", F.explode("hits").alias("hit")).select("row", "hit.*").join(windows.select("words", "items"), "words")
    hits = hits.withColumn("reach", F.coalesce(reach, F.lit(-1)))
    stretches = (
        hits.withColumn("fresh", F.greatest(F.lit(0), F.col("stop") - F.greatest("start", "reach")))
        .withColumn("stretch", F.sum((F.col("start") > F.col("reach")).cast("int")).over(along))
        .groupBy("row", "stretch")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("fresh").alias("fresh"), F.collect_set("items").alias("items"))
    )
    found = stretches.groupBy("row").agg(
        F.sum("fresh").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.flatten(F.collect_list("items"))))).alias("items"),
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("passages"),
    )
    none = found.schema
    return (
        scanned.select("row", "document", "n_words")
        .join(found, "row", "left")
        .select(
            "document",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            *[F.coalesce(c, F.array().cast(none[c].dataType)).alias(c) for c in ("items", "passages")],
        )
    )


def without_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, whole_documents: bool = False) -> DataFrame:
    """``docs`` with the benchmark's passages cut out of their texts, or without the documents that hold any."""
    found = passages(docs, benchmark, width, carry=docs.columns)
    if whole_documents:
        return found.where("n_hit = 0").select("document.*")
    # What lies between the end of one passage and the beginning of the next.
    begins = F.concat(F.array(F.lit(0)), F.col("passages.end"))
    ends = F.concat(F.col("passages.begin"), F.array(F.char_length("document.text")))
    kept = F.zip_with(begins, ends, lambda a, b: F.substr(F.col("document.text"), a + 1, b - a))
    text = F.when(F.col("n_hit") == 0, F.col("document.text")).otherwise(F.array_join(kept, ""))
    return found.select(F.col("document").withField("text", text).alias("document")).select("document.*")
