"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents become token pieces of at most ``capacity`` ids. Full pieces are sequences of
their own; the others are packed by a grouping genetic algorithm. Pieces are dealt out to
shards of bounded size, and several islands evolve packings of each shard. A crossover
puts whole well-filled bins of one parent into the other, removes the bins that now hold
a piece twice, and best-fits the pieces which that displaced. Between epochs the best
packing of each island migrates to the next one. An island rests once its packing has
reached a lower bound.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored
from tillroll.llm.tokens import encoder, vocabulary_path

#: Bytes of text that are encoded at a time.
_SLICE = 2 << 20
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKINGS = "shard long, island int, pieces array<long>, lengths array<int>, bins array<int>, n_bins int"


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, one or a bounded number of bytes of text at a time."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(batch):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + _SLICE, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def token_pieces(docs: DataFrame, capacity: int, end_id: int, vocabulary: str) -> DataFrame:
    """One row per piece of each document's ids: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids and ``end_id``; a null text counts as empty. Longer
    documents are cut so that all pieces but the first are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        # A slice at a time: encoding takes several times the memory of its texts.
        for batch in chain.from_iterable(map(_slices, batches)):
            ids, bounds = encode(batch.column("text"))
            rows: list[tuple[int, int, int, int]] = []
            for k in range(len(batch)):
                own = np.append(ids[bounds[k] : bounds[k + 1]], end_id).astype("<u4")
                first = len(own) % capacity or capacity
                edges = [0, *range(first, len(own) + 1, capacity)]
                rows += [(k, i, a, b - a, zlib.crc32(own[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            row, piece, start, length, crc = map(np.array, zip(*rows)) if rows else [np.zeros(0, int)] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    *(pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (crc, pa.int64()))),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, _PIECES)


def _filled(members: list[int], lengths: list[int]) -> int:
    return sum(map(lengths.__getitem__, members))


def best_fit(lengths: list[int], order: list[int], capacity: int, bins: list[list[int]] | None = None) -> list[list[int]]:
    """Puts the pieces, in this order, each into the fullest bin that still holds it; may start from given bins."""
    bins = [list(b) for b in bins or []]
    room = sorted((capacity - _filled(b, lengths), k) for k, b in enumerate(bins))
    for i in order:
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            left, k = room.pop(at)
        else:
            left, k = capacity, len(bins)
            bins.append([])
        bins[k].append(i)
        insort(room, (left - lengths[i], k))
    return bins


def crossover(
    receiver: list[list[int]], donor: list[list[int]], lengths: list[int], capacity: int, rng: random.Random
) -> list[list[int]]:
    """A child: half of the donor's well-filled bins, the receiver's bins free of their pieces, the rest best-fitted."""
    full = sorted(donor, key=lambda b: -_filled(b, lengths))[: max(1, len(donor) * 3 // 4)]
    given = rng.sample(full, max(1, len(full) // 2))
    taken = {i for b in given for i in b}
    kept, displaced = [], []
    for b in receiver:
        if taken.isdisjoint(b):
            kept.append(b)
        else:
            displaced += [i for i in b if i not in taken]
    # The emptiest bin is opened too, so that its pieces can fill gaps elsewhere.
    if kept:
        displaced += kept.pop(min(range(len(kept)), key=lambda k: _filled(kept[k], lengths)))
    displaced.sort(key=lambda i: (-lengths[i], i))
    return best_fit(lengths, displaced, capacity, given + kept)


def _fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first; among equals, the more uneven filling, which leaves usable gaps."""
    return len(bins), -sum(_filled(b, lengths) ** 2 for b in bins)


def lower_bound(lengths: list[int], capacity: int) -> int:
    """No packing has fewer bins: they must hold the total, and pieces over half a bin never meet."""
    return max(-(-sum(lengths) // capacity), sum(2 * n > capacity for n in lengths))


def evolve(
    lengths: list[int], capacity: int, seed: int, known: list[list[list[int]]], population: int, children: int
) -> list[list[int]]:
    """The best packing an island finds in one epoch, starting from the known packings."""
    least = lower_bound(lengths, capacity)
    rng = random.Random(seed)
    falling = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    pool = [*known] or [best_fit(lengths, falling, capacity)]
    if min(map(len, pool)) > least:
        while len(pool) < population:
            # Nearly falling orders give good packings that differ.
            noisy = sorted(falling, key=lambda i: -lengths[i] * rng.uniform(0.9, 1.0))
            pool.append(best_fit(lengths, noisy, capacity))
    # Each packing is rated once, which costs as much as making it.
    rated = sorted(((_fitness(b, lengths), b) for b in pool), key=itemgetter(0))
    for _ in range(children):
        if len(rated[0][1]) <= least:
            break
        a, b = rng.sample(range(len(rated)), 2)
        child = crossover(rated[min(a, b)][1], rated[max(a, b)][1], lengths, capacity, rng)
        rated[-1] = (_fitness(child, lengths), child)
        rated.sort(key=itemgetter(0))
    return rated[0][1]


def _bins(numbers: np.ndarray) -> list[list[int]]:
    order = np.argsort(numbers, kind="stable")
    return [list(map(int, b)) for b in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]


def pack(
    pieces: DataFrame,
    capacity: int = 1024,
    shard_size: int = 4096,
    islands: int = 3,
    epochs: int = 2,
    population: int = 5,
    children: int = 12,
) -> DataFrame:
    """Adds sequence_id and offset to stored rows with a unique ``key`` and a ``length`` of 1 to ``capacity``.

    A shard holds about ``shard_size`` pieces whatever the total; each may leave one
    sequence less than full. An empty table gives an empty result.
    """

    def epoch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                lengths = list(map(int, row.lengths))
                known = [_bins(np.asarray(b)) for b in (row.bins, row.visitor) if b is not None and len(b)]
                best = evolve(lengths, capacity, hash((row.shard, row.island, len(known))), known, population, children)
                numbers = np.zeros(len(lengths), np.int32)
                for k, members in enumerate(best):
                    numbers[members] = k
                found.append((row.shard, row.island, row.pieces, row.lengths, numbers, len(best)))
            yield pd.DataFrame(found, columns=["shard", "island", "pieces", "lengths", "bins", "n_bins"])

    full = F.col("length") == capacity
    shards = max(1, round(pieces.where(~full).count() / shard_size))
    packings = (
        pieces.where(~full)
        .groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("key", F.col("length").cast("int").alias("length")))).alias("all"))
        .select(
            "shard",
            F.explode(F.sequence(F.lit(1), F.lit(islands))).alias("island"),
            F.col("all.key").alias("pieces"),
            F.col("all.length").alias("lengths"),
            F.lit(None).cast("array<int>").alias("bins"),
            F.lit(None).cast("array<int>").alias("visitor"),
        )
    )
    ring = Window.partitionBy("shard").orderBy("island")
    for turn in range(epochs):
        if turn:
            first = F.first("bins").over(ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
            packings = packings.withColumn("visitor", F.coalesce(F.lead("bins").over(ring), first))
        packings = packings.repartition(F.col("shard"), F.col("island")).mapInPandas(epoch, _PACKINGS)
        packings = stored(packings)
    best = packings.groupBy("shard").agg(F.min_by(F.struct("pieces", "lengths", "bins"), F.struct("n_bins", "island")).alias("b"))
    in_bin = Window.partitionBy("sequence_id").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        best.select("shard", F.explode(F.arrays_zip("b.pieces", "b.lengths", "b.bins")).alias("p"))
        .select(
            F.col("p.pieces").alias("key"),
            F.col("p.lengths").cast("long").alias("_length"),
            (F.col("shard") * F.lit(1 << 32) + F.col("p.bins")).alias("sequence_id"),
        )
        .withColumn("offset", F.coalesce(F.sum("_length").over(in_bin), F.lit(0)).cast("long"))
        .drop("_length")
    )
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.col("key"), "offset": F.lit(0).cast("long")})
    return pieces.where(~full).join(placed, "key").unionByName(alone)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all documents (doc_id, text) with their place: sequence_id and offset.

    ``vocabulary`` is a path that every machine has. Repeated rows are packed once each.
    """
    pieces = token_pieces(docs, capacity, end_id, vocabulary or vocabulary_path())
    return pack(stored(pieces.withColumn("key", F.monotonically_increasing_id())), capacity).drop("key")
