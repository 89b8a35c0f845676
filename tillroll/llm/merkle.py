"""A Merkle manifest of a dataset: one root digest, and for every document a proof that leads to it.

Documents are leaves, in the order of their ids, of one tree per source; the roots of these trees
are the leaves of the tree above. A node is the digest of up to ``FAN`` neighbours below it.

The trees are cut into superblocks of a few levels. Going up, every superblock is reduced to its top
node, and these are the leaves of the next table, until one node is left. Going down, the leaves of
each superblock are cogrouped with the nodes that its proofs need from outside; one task then
repeats the local reduction, joins the local and the outer half of every proof and folds the
documents' digests up to the root. No task holds more than one superblock, however large a source is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.llm.places import placed
from tillroll.llm.tables import stored

#: Neighbours that share a parent.
FAN = 16

#: A proof: for each level the digests left and right of the own one, each in a row.
_PROOF = "array<struct<before: string, after: string>>"
_OUTER = f"tree long, block long, subroot string, root string, proof {_PROOF}"

#: The columns of a document that its leaf covers.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(joined: str) -> str:
    return sha256(joined.encode()).hexdigest()


def leaf(columns: Sequence[Column]) -> Column:
    """Digest of a row: every value with its length in bytes, so that no two rows are written alike; null is ``-``."""
    written = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in written]), 256)


def _levels(total: int) -> int:
    """Levels above so many nodes."""
    levels = 0
    while total > 1:
        total, levels = -(-total // FAN), levels + 1
    return levels


def _reduced(block: pd.DataFrame, height: int) -> list[list[str]]:
    """The digests of a superblock, sorted by place, level by level from its leaves to its top."""
    levels = [list(block["digest"])]
    for _ in range(min(height, _levels(int(block["total"].iloc[0])))):
        below = levels[-1]
        levels.append([_digest("".join(below[k : k + FAN])) for k in range(0, len(below), FAN)])
    return levels


def _superblocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"place div {FAN**height}"))


def _local_proof(levels: list[list[str]], at: int) -> list[tuple[str, str]]:
    """What stands left and right of leaf ``at`` and of the nodes above it, within the superblock."""
    proof = []
    for nodes in levels[:-1]:
        first = at - at % FAN
        proof.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + FAN])))
        at //= FAN
    return proof


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of every superblock, as the nodes of the next table."""

    def reduce(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        first = block.iloc[0]
        size = FAN**height
        row = (first["tree"], first["place"] // size, -(-first["total"] // size), _reduced(block, height)[-1][0])
        return pd.DataFrame([row], columns=["tree", "place", "total", "digest"])

    blocks = _superblocks(nodes.select("tree", "place", "total", "digest"), height)
    return stored(blocks.applyInPandas(reduce, "tree long, place long, total long, digest string"))


def _tables(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The given nodes, then the tops of their superblocks, and so on until every tree has one node."""
    tables = [nodes]
    while not tables[-1].where("total > 1").isEmpty():
        tables.append(_tops(tables[-1], height))
    return tables


def _outer_nodes(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """The proofs of all nodes, from those of their superblocks: what the superblocks below them need."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        levels = _reduced(block, height)
        rest = [(x["before"], x["after"]) for x in above["proof"]]
        return pd.DataFrame(
            {
                "tree": block["tree"],
                "block": block["place"],
                "subroot": above["subroot"],
                "root": above["root"],
                "proof": [_local_proof(levels, at) + rest for at in range(len(block))],
            }
        )

    blocks = _superblocks(nodes.select("tree", "place", "total", "digest"), height)
    return stored(blocks.cogroup(outer.groupBy("tree", "block")).applyInPandas(join, _OUTER))


def _proved(leaves: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """Proofs of all documents, and the roots to which the digests found in them lead."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        levels = _reduced(block, height)
        rest = [(x["before"], x["after"]) for x in above["proof"]]
        proofs, folded = [], []
        for at, found in enumerate(block["found"]):
            proof = _local_proof(levels, at) + rest
            for before, after in proof:
                found = _digest(before + found + after)
            proofs.append(_digest("".join(before + after for before, after in proof)))
            folded.append(found)
        return pd.DataFrame(
            {
                "doc_id": block["doc_id"],
                "leaf": block["digest"],
                "subroot": above["subroot"],
                "root": above["root"],
                "proof_sha256": proofs,
                "folded_root": folded,
            }
        )

    blocks = _superblocks(leaves, height).cogroup(outer.groupBy("tree", "block"))
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return blocks.applyInPandas(join, schema)


def verified(
    docs: DataFrame, found: Mapping[str, str] | None = None, columns: Sequence[str] = COLUMNS, height: int = 3
) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof_sha256, folded_root, verified.

    ``found`` names, for some of the columns, another column with the value that a later reading
    found. The digest of what was found is folded with the document's proof; it gives the root only
    if nothing changed. A task reduces ``height`` levels at a time, 4096 documents by default.

    Sources are ordered by their bytes, null first, and are trees of their own; a source with one
    document has that leaf as its root. Rows with the same source and id stand side by side, in the
    order of their digests. An empty table gives an empty result; columns that are not named are ignored.
    """
    named = found or {}
    later = leaf([F.col(named.get(c, c)) for c in columns])
    same = F.lit(True)
    for column, other in named.items():
        same &= F.col(column).eqNullSafe(F.col(other))
    digest = leaf([F.col(c) for c in columns])
    own = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", digest.alias("digest"), F.when(~same, later).alias("found")
    ).withColumn("found", F.coalesce("found", "digest"))
    leaves = placed(own, [F.col("doc_id").asc_nulls_first(), F.col("digest")], within="source")
    trees = placed(own.select("source").distinct(), [F.col("source").asc_nulls_first()])
    trees = stored(trees.select(F.col("source").alias("name"), F.col("place").alias("tree"), F.col("total").alias("trees")))
    leaves = stored(leaves.join(trees.select("name", "tree"), F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"))

    tables = _tables(leaves, height)
    first = F.lit(0).cast("long")
    roots = tables[-1].join(trees.select("tree", "trees"), "tree")
    roots = stored(roots.select(first.alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("total"), "digest"))
    above = _tables(roots, height)

    # From the root down: first to the roots of the sources, then through their trees to the documents.
    nothing = F.expr(f"CAST(array() AS {_PROOF})")
    outer = above[-1].select(
        "tree", first.alias("block"), F.lit("").alias("subroot"), F.col("digest").alias("root"), nothing.alias("proof")
    )
    for nodes in reversed(above[:-1]):
        outer = _outer_nodes(nodes, outer, height)
    subroots = roots.select(F.col("place").alias("block"), F.col("digest").alias("subroot"))
    outer = outer.drop("subroot").join(subroots, "block")
    outer = outer.select(F.col("block").alias("tree"), first.alias("block"), "subroot", "root", "proof")
    for nodes in reversed(tables[1:-1]):
        outer = _outer_nodes(nodes, outer, height)
    return _proved(leaves, outer, height).withColumn("verified", F.col("folded_root") == F.col("root"))
