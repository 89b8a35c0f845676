"""Link documents whose sets of word shingles have a high Jaccard similarity.

The overlaps of all pairs are the product of the sparse document by shingle matrix with its
own transpose. It is computed in blocks, and only where a link is possible:

* Documents with the same set are one row of the matrix.
* A link needs a shared shingle among each document's first ones in a common order, about a
  quarter of the set. The order puts frequent shingles last, so passages that many documents
  share rarely count among the first.
* Shingles are dealt out to blocks; each adds up how many first shingles a pair shares. Pairs
  whose sum cannot reach the needed overlap any more, given both sizes, are discarded.
* A pair whose earliest shared shingle is a frequent one has no more in common than what follows
  in both sets. Where that is too little, the frequent shingle does not form the pair at all.
* Every set has a bit string that holds, for each remainder of the hashes, whether their number
  is odd. Two sets differ in at least as many shingles as their strings differ in bits, so pairs
  that differ in too many are discarded as well. A string has at least as many bits as its set
  has shingles, so that it tells large sets apart, too.
* For the others the full sets are compared.

Only the classes of linked documents are wanted. Large groups are therefore first linked to
a few of their members, and blocks leave out pairs that are in one class already. All other
possible pairs are tried, so no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.shingles import shingles
from tillroll.llm.tables import Scratch, stored

#: From so many documents on, a shingle's documents are linked to a few of them first.
_LARGE = 64
#: So many members of a large group are tried as the one to link to, since some may lie at its edge.
_HUBS = 4
#: At most so many frequent shingles are put last; others keep their place, which costs time only.
_FREQUENT = 500_000
#: Rows and columns of the matrix that are multiplied at a time.
_TILE = 1024
#: Least length of the bit strings; larger sets take a power of two above their size.
_BITS = 512
#: Entries of the matrix in one block.
_BLOCK = 500_000
#: The first shingles are dealt out in so many turns, of which each needs room on disk for its share only.
_TURNS = 4
#: Up to so many texts are picked out for comparison by their hashes, which are sent to every task.
_MOST_SENT = 2_000_000


def _first(size, percent: int):
    """How many of a set's shingles must be looked at so that no link is missed."""
    return size - (size * percent + 99) // 100 + 1


def _needed(size_a, size_b, percent: int):
    """The least overlap that links two sets of these sizes."""
    return (percent * (size_a + size_b) + percent + 99) // (100 + percent)


def _frequent(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent shingles, counted where a task meets them repeatedly, and their ranks."""

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.zeros(0, np.uint64), *shingles(batch.column("text"), width)]
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "documents"]
            )

    counted = texts.select("text").mapInArrow(repeated, "shingle long, documents long")
    most = counted.groupBy("shingle").agg(F.sum("documents").alias("n")).where(F.col("n") >= _LARGE)
    found = most.orderBy(F.desc("n"), "shingle").limit(_FREQUENT).select("shingle").toArrow()
    found = found.column(0).to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], len(found) - order


def _prints(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document its set's size and hash (the set's name), and, once per task and set, its first shingles.

    Shingles come in the order of their hashes, then the frequent ones, the most frequent last.
    ``common`` is how many of the first ones are frequent.
    """
    frequent, rank = _frequent(texts, width)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            sizes, names, common, bits, firsts = [], [], [], [], []
            for own in shingles(batch.column("text"), width):
                name = int(np.bitwise_xor.reduce(own * (own | np.uint64(1))) >> np.uint64(1)) if len(own) else None
                sizes.append(len(own))
                names.append(name)
                common.append(0)
                bits.append(None)
                if name is None or name in seen:
                    firsts.append(None)
                    continue
                seen.add(name)
                length = max(_BITS, 1 << (len(own) - 1).bit_length())
                remainders = (own % np.uint64(length)).astype(np.int64)
                bits[-1] = np.packbits(np.bincount(remainders, minlength=length) % 2 == 1).tobytes()
                if len(frequent):
                    place = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    ranks = np.where(frequent[place] == own, rank[place], 0)
                    own = own[np.argsort(ranks, kind="stable")]
                    common[-1] = max(0, _first(len(own), percent) - int((ranks == 0).sum()))
                firsts.append(own[: _first(len(own), percent)].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.int64()),
                    pa.array(common, pa.int32()),
                    pa.array(bits, pa.binary()),
                    pa.array(firsts, pa.list_(pa.int64())),
                ],
                names=["doc_id", "key", "n_shingles", "name", "common", "bits", "firsts"],
            )

    return texts.mapInArrow(
        read, "doc_id long, key long, n_shingles long, name long, common int, bits binary, firsts array<long>"
    )


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows of a task; a task holds one block of the matrix."""
    batches = [b for b in batches if len(b)]
    return pa.Table.from_batches(batches) if batches else None


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a block's entries (shingle, name, size, common, later), each once, those whose shingle has several documents."""
    table = _whole(batches)
    if table is None:
        return
    shingle, name = (table.column(c).to_numpy() for c in ("shingle", "name"))
    order = np.lexsort((name, shingle))
    shingle, name = shingle[order], name[order]
    new = np.ones(len(order), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (name[1:] != name[:-1])
    shingle, order = shingle[new], order[new]
    several = np.zeros(len(shingle), bool)
    same = shingle[1:] == shingle[:-1]
    several[1:] |= same
    several[:-1] |= same
    yield from table.take(pa.array(order[several])).to_batches(max_chunksize=100_000)


class _Differences:
    """Counts the bits in which the strings of two sets differ; a longer string is first folded to the shorter's length."""

    def __init__(self, strings: list[bytes]):
        self.widths = np.fromiter((len(x) // 8 for x in strings), np.int64, len(strings))
        self.rows = np.zeros(len(strings), np.int64)
        self.tables = {}
        for width in np.unique(self.widths):
            own = np.flatnonzero(self.widths == width)
            self.rows[own] = np.arange(len(own))
            self.tables[width] = np.frombuffer(b"".join(strings[k] for k in own), np.uint64).reshape(len(own), width)

    def _folded(self, sets: np.ndarray, width: int) -> np.ndarray:
        folded = np.empty((len(sets), width), np.uint64)
        for own in np.unique(self.widths[sets]):
            at = self.widths[sets] == own
            bits = self.tables[own][self.rows[sets[at]]]
            while bits.shape[1] > width:
                half = bits.shape[1] // 2
                bits = bits[:, :half] ^ bits[:, half:]
            folded[at] = bits
        return folded

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        shorter = np.minimum(self.widths[a], self.widths[b])
        for width in np.unique(shorter):
            pairs = np.flatnonzero(shorter == width)
            for some in np.array_split(pairs, 1 + len(pairs) * width // 500_000):
                found[some] = np.bitwise_count(self._folded(a[some], width) ^ self._folded(b[some], width)).sum(axis=1, dtype=np.int64)
        return found


def _products(percent: int):
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs (a, b) of a block in different classes, with how many of its shingles both have.

        ``needed`` is the overlap that the pair must still find in this and other blocks. Rows
        without a shingle hold the bit strings of the block's sets.
        """
        table = _whole(batches)
        if table is None:
            return
        strings = table.filter(pc.is_valid(table.column("bits")))
        strings = dict(zip(strings.column("name").to_pylist(), strings.column("bits").to_pylist()))
        table = table.drop_columns("bits").filter(pc.is_valid(table.column("shingle")))
        columns = (table.column(c).to_numpy().astype(np.int64) for c in ("shingle", "name", "size", "common", "later", "root"))
        shingle, name, size, common, later, root = columns
        order = np.lexsort((name, size, shingle))
        shingle, name, size, common, later, root = (x[order] for x in (shingle, name, size, common, later, root))
        frequent = size - later > _first(size, percent) - common
        bounds = np.flatnonzero(np.diff(shingle, prepend=shingle[0] - 1, append=shingle[-1] + 1))
        found: list[tuple[np.ndarray, np.ndarray]] = []
        held = 0

        def summed() -> pa.RecordBatch:
            a, b = (np.concatenate(x) for x in zip(*found))
            by_pair = np.lexsort((b, a))
            a, b = a[by_pair], b[by_pair]
            starts = np.flatnonzero(np.diff(a, prepend=-1) | np.diff(b, prepend=-1))
            counts = np.diff(np.append(starts, len(a)))
            a, b = a[starts], b[starts]
            # Behind the first shingles lie at most so many, and frequent ones may have been left out.
            size_a, size_b, left_out = size_of[a], size_of[b], np.minimum(common_of[a], common_of[b])
            behind = np.maximum(size_a - _first(size_a, percent), size_b - _first(size_b, percent))
            needed = _needed(size_a, size_b, percent)
            near = differences.between(a, b) <= size_a + size_b - 2 * needed
            columns = name_of[a], name_of[b], needed - behind - left_out, counts
            return pa.RecordBatch.from_arrays([pa.array(x[near]) for x in columns], names=["a", "b", "needed", "overlap"])

        name_of, first, number = np.unique(name, return_index=True, return_inverse=True)
        size_of, common_of = size[first], common[first]
        differences = _Differences([strings[n] for n in name_of.tolist()])
        for begin, end in zip(bounds, bounds[1:]):
            if (root[begin:end] == root[begin]).all():
                continue
            for row in range(begin, end - 1, _TILE):
                i = np.arange(row, min(row + _TILE, end))[:, None]
                # Sizes ascend, so the partners that are not too large lie together.
                reach = begin + int(np.searchsorted(size[begin:end], size[i[-1, 0]] * 100 // percent, "right"))
                for column in range(row, reach, _TILE):
                    j = np.arange(column, min(column + _TILE, reach))
                    fit = (i < j) & (root[i] != root[j]) & (100 * size[i] >= percent * size[j])
                    if frequent[begin]:
                        fit &= np.minimum(later[i], later[j]) + 1 >= _needed(size[i], size[j], percent)
                    rows, columns = np.nonzero(fit)
                    found.append((number[row + rows], number[column + columns]))
                    held += len(rows)
                    if held > 500_000:
                        yield summed()
                        found, held = [], 0
        if held:
            yield summed()

    return multiply


def _verified(pairs: DataFrame, names: DataFrame, texts: DataFrame, width: int, percent: int, scratch: Scratch) -> DataFrame:
    """Of pairs (a, b), those whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(shingles(batch.column("text_a"), width), shingles(batch.column("text_b"), width)):
                both = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct().join(names.select("name", "key"), "name")
    wanted = scratch.stored(wanted)
    own = texts.select("key", "text")
    if wanted.count() <= _MOST_SENT:
        own = own.join(F.broadcast(wanted.select("key")), "key", "left_semi")
    found = scratch.stored(own.join(wanted, "key").groupBy("name").agg(F.first("text").alias("text")))
    side = lambda c: found.select(F.col("name").alias(c), F.col("text").alias(f"text_{c}"))
    linked = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")
    linked = scratch.stored(linked)
    scratch.drop(wanted, found)
    return linked


def _entries(prints: DataFrame, scratch: Scratch) -> DataFrame:
    """The matrix: (shingle, name, size, common, later) of all first shingles that several sets share."""
    entries = prints.where("firsts IS NOT NULL").select(
        F.posexplode("firsts").alias("place", "shingle"), "name", F.col("n_shingles").cast("int").alias("size"), "common"
    )
    entries = entries.select("shingle", "name", "size", "common", (F.col("size") - F.col("place") - 1).alias("later"))
    turn = F.pmod(F.shiftright("shingle", 32), F.lit(_TURNS))
    shared = [
        entries.where(turn == k).repartition("shingle").mapInArrow(_shared, "shingle long, name long, size int, common int, later int")
        for k in range(_TURNS)
    ]
    return reduce(DataFrame.unionByName, [scratch.stored(s) for s in shared])


def similar_classes(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest doc_id of its class) and ``key``.

    Two documents are linked when their shared shingles are at least ``percent`` of all their
    shingles; a class holds all documents connected by links. Texts without words, or null, are
    linked with nothing. Repeated rows are of one class. ``key`` is the text's 64-bit hash.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"),
    )
    with Scratch() as scratch:
        prints = scratch.stored(_prints(texts, width, percent))
        names = prints.where("name IS NOT NULL").groupBy("name")
        names = scratch.stored(names.agg(F.min("key").alias("key"), F.max("bits").alias("bits")))
        entries = _entries(prints, scratch)
        own = scratch.stored(prints.select("doc_id", "key", "n_shingles", "name"))
        scratch.drop(prints)

        chosen = [F.min_by("name", F.xxhash64("name", F.lit(k))) for k in range(_HUBS)]
        hubs = entries.groupBy("shingle").agg(F.array(*chosen).alias("hubs"), F.count("*").alias("n"))
        hubs = hubs.where(F.col("n") > _LARGE).select("shingle", F.explode(F.array_distinct("hubs")).alias("b"))
        starred = entries.join(hubs, "shingle").where("name <> b").select(F.col("name").alias("a"), "b").distinct()
        linked = _verified(scratch.stored(starred), names, texts, width, percent, scratch)
        classes = components(linked, scratch).withColumnRenamed("node", "name")

        n_blocks = 1 + entries.count() // _BLOCK
        blocks = entries.join(classes, "name", "left").withColumn("root", F.coalesce("root", "name"))
        blocks = blocks.withColumn("block", F.pmod("shingle", F.lit(n_blocks)))
        strings = blocks.select("block", "name").distinct().join(names.select("name", "bits"), "name")
        blocks = blocks.unionByName(strings, allowMissingColumns=True).repartition(n_blocks, "block")
        products = blocks.mapInArrow(_products(percent), "a long, b long, needed long, overlap long")
        possible = products.groupBy("a", "b", "needed").agg(F.sum("overlap").alias("overlap")).where("overlap >= needed")
        linked = linked.unionByName(_verified(scratch.stored(possible), names, texts, width, percent, scratch))
        classes = components(linked, scratch).withColumnRenamed("node", "name")

        own = stored(own.join(classes, "name", "left").withColumn("root", F.coalesce("root", "name")))
    least = own.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return own.join(stored(least), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "key"
    )


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without all but one of each class; the smallest doc_id of a class stays.

    Rows with the same id and text are copies, of which one stays. A text without words has no
    near duplicates and stays.
    """
    found = similar_classes(docs, width, percent)
    dropped = (
        found.where("n_shingles > 0 AND NOT (doc_id <=> component_id)").select("doc_id", F.col("key").alias("_key")).distinct()
    )
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").cast("long").alias("_id"), key.alias("_key"))
    named = stored(dropped).withColumnRenamed("doc_id", "_other").withColumnRenamed("_key", "_other_key")
    same = (rows["_key"] == named["_other_key"]) & rows["_id"].eqNullSafe(named["_other"])
    return rows.join(named, same, "left_anti").select("_row.*")
