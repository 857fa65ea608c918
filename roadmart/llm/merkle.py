"""A manifest of a data set: one digest for all rows, and a proof for each.

Rows are the leaves of a tree for each group (such as a source); the groups' roots
are the leaves of one more tree.  In a tree, every 16 neighbouring nodes become
their common digest until one node is left.

The trees are computed by time-forward processing.  Nodes are labelled so that
children come before their parent, and each node sends its digest to its parent
through a priority queue ordered by label.  A second sweep, in the opposite order,
sends each node what lies between it and the root, from which the leaves'
proofs follow.  Spark's sorted shuffle is the part of the queue that lives on disk:
it brings the nodes together in blocks of 4096 neighbours, and the queue in
memory only ever holds the messages of one block.  A tree of any size, one
group with all rows included, takes one such step for every three levels.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadmart.session import stored

FAN_OUT = 16
#: Levels that one block climbs, and the nodes it begins with.
BLOCK_LEVELS = 3
BLOCK = FAN_OUT ** BLOCK_LEVELS

#: Neighbours to the left and right of a node's ancestors, its own first, as joined digests.
SIBLINGS = T.ArrayType(T.StructType().add("left", "string").add("right", "string"))
#: Rows sent on at a time; a proof takes a few thousand bytes.
_ROWS = 512


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else length in bytes, ``:`` and the value as text."""
    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def proof_digest(siblings: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: str | Column, siblings: str | Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def _digest(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def sweep_up(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Climb ``levels`` levels from neighbouring nodes to the one above them all.

    Returns its digest, and the children's digests of every inner node by label
    (level, place).
    """
    runs: dict[tuple[int, int], list[str]] = {}
    queue = [(1, i // FAN_OUT, i, digest) for i, digest in enumerate(digests)]  # in order, so a heap already
    while queue[0][0] <= levels:
        level, place = label = queue[0][:2]
        run = runs[label] = []
        while queue and queue[0][:2] == label:
            run.append(heapq.heappop(queue)[3])
        heapq.heappush(queue, (level + 1, place // FAN_OUT, place, _digest(run)))
    return queue[0][3], runs


def sweep_down(runs: dict[tuple[int, int], list[str]], levels: int, above: tuple) -> list[tuple]:
    """The proof of each node that ``sweep_up`` began with; ``above`` is that of the node it reached."""
    queue, reached = [(-levels, 0, above)], []
    while queue:
        level, place, path = heapq.heappop(queue)
        if not level:
            reached.append(path)
            continue
        run = runs[-level, place]
        for i in range(len(run)):
            beside = ("".join(run[:i]), "".join(run[i + 1:]))
            heapq.heappush(queue, (level + 1, place * FAN_OUT + i, (beside, *path)))
    return reached


def _blocks(batches: Iterator[pa.RecordBatch], opens: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.Table]:
    """Cut sorted rows into blocks, which begin where ``opens`` holds for a row's place."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(opens(batch["place"].to_numpy())).tolist()
        edges = [0, *starts, len(batch)]
        for i, (first, end) in enumerate(zip(edges, edges[1:])):
            if i and held:
                yield pa.Table.from_batches(held)
                held = []
            if end > first:
                held.append(batch.slice(first, end - first))
    if held:
        yield pa.Table.from_batches(held)


def _up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: list[tuple] = []
    for block in _blocks(batches, lambda place: place % BLOCK == 0):
        levels = block["levels"][0].as_py()
        top, _ = sweep_up(block["digest"].to_pylist(), min(levels, BLOCK_LEVELS))
        out.append((block["tree"][0].as_py(), block["place"][0].as_py() // BLOCK, max(levels - BLOCK_LEVELS, 0), top))
        if len(out) == 4096:
            yield _nodes(out)
            out = []
    if out:
        yield _nodes(out)


def _nodes(rows: list[tuple]) -> pa.RecordBatch:
    tree, place, levels, digest = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(tree, pa.string()), pa.array(place, pa.int64()), pa.array(levels, pa.int32()), pa.array(digest)],
        ["tree", "place", "levels", "digest"])


def _down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand proofs down; each block begins with the row that holds the proof of the node above it."""
    for block in _blocks(batches, lambda place: place < 0):
        above = tuple((s["left"], s["right"]) for s in block["siblings"][0].as_py())
        group_root, nodes = block["group_root"][0].as_py(), block.slice(1)
        levels = min(nodes["levels"][0].as_py(), BLOCK_LEVELS)
        _, runs = sweep_up(nodes["digest"].to_pylist(), levels)
        # Without a level to climb the block is a single node, and what is above it is its own.
        paths = sweep_down(runs, levels, above)
        for first in range(0, len(paths), _ROWS):
            part = paths[first:first + _ROWS]
            steps = [step for path in part for step in path]
            beside = pa.StructArray.from_arrays(
                [pa.array([s[i] for s in steps], pa.string()) for i in range(2)], ["left", "right"])
            ends = np.cumsum([0, *map(len, part)]).astype(np.int32)
            rows = nodes.slice(first, _ROWS).select(["tree", "place", "digest", "kept"]).combine_chunks()
            rows = rows.append_column("group_root", pa.array([group_root] * len(part), pa.string()))
            yield from rows.append_column("siblings", pa.ListArray.from_arrays(ends, beside)).to_batches()


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0 by ``rank``, and add the ``levels`` above them.

    ``leaves`` are dealt into ranges, which Spark keeps alike in size however
    many leaves a tree has; a leaf's place is its place in the range plus the
    sizes of the earlier ranges.
    """
    ranged = stored(leaves.repartitionByRange("tree", "rank", "digest").withColumn("range", F.spark_partition_id()))
    every = Window.partitionBy("tree")
    sizes = ranged.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.sum("n").over(every).alias("size"),
        (F.sum("n").over(every.orderBy("range")) - F.col("n")).alias("before"))
    inside = F.row_number().over(Window.partitionBy("tree", "range").orderBy("rank", "digest"))
    levels = F.when(F.col("size") == 1, 0).otherwise(F.length(F.hex(F.col("size") - 1)))  # digits to base 16
    return stored(ranged.withColumn("inside", inside).join(sizes, ["tree", "range"]).select(
        "tree", (F.col("before") + F.col("inside") - 1).alias("place"), levels.cast("int").alias("levels"), "digest",
        "kept"))


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The trees' nodes at every third level: leaves first, roots last."""
    steps = [leaves]
    highest = leaves.agg(F.max("levels")).first()[0] or 0
    for _ in range(0, highest, BLOCK_LEVELS):
        block = F.floor(F.col("place") / BLOCK)
        steps.append(stored(steps[-1].select("tree", "place", "levels", "digest").repartition("tree", block)
                            .sortWithinPartitions("tree", "place")
                            .mapInArrow(_up, "tree string, place long, levels int, digest string")))
    return steps


def _descend(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """Proofs of the leaves of ``steps``; ``above`` has the roots' ``group_root`` and ``siblings`` by ``tree``."""
    if len(steps) == 1:  # every leaf is a root
        return steps[0].join(above, "tree")
    reached = above.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(steps[:-1]):
        if "kept" not in nodes.columns:
            nodes = nodes.withColumn("kept", F.lit(None).cast("string"))
        schema = T.StructType().add("tree", "string").add("place", "long").add("digest", "string").add(
            "kept", nodes.schema["kept"].dataType).add("group_root", "string").add("siblings", SIBLINGS)
        opening = reached.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"),
                                 "group_root", "siblings")
        rows = nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).unionByName(opening, allowMissingColumns=True)
        reached = (rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
                   .mapInArrow(_down, schema))
    return reached


def manifest(docs: DataFrame, digest: Column, group: str = "source", order: str = "doc_id",
             keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Digests and proofs of all rows of ``docs``.

    ``digest`` is a row's own digest (see ``row_digest``), ``group`` the column whose
    values have a tree each and ``order`` the one by which its rows are ordered.
    Returns one row per input row, with the columns in ``keep``, ``leaf``, ``group_root``,
    ``root`` and ``siblings``, the proof: ``folded(leaf, siblings)`` is the root.

    Null groups and null orders are values like others and come first; rows equal in
    ``order`` follow their digests.  An empty table has no rows and no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # keeps the order, null first
    leaves = docs.select(tree.alias("tree"), F.col(order).alias("rank"), digest.alias("digest"),
                         F.struct(*[F.col(c) for c in keep]).alias("kept"))
    groups = _climb(_placed(leaves))
    tops = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.col("tree").alias("kept"))
    whole = _climb(_placed(tops))
    root = whole[-1].select("digest").first()
    no_siblings = F.array().cast(SIBLINGS)
    above = whole[-1].select("tree", F.lit(None).cast("string").alias("group_root"), no_siblings.alias("siblings"))
    above = stored(_descend(whole, above).select(
        F.col("kept").alias("tree"), F.col("digest").alias("group_root"), "siblings"))
    return _descend(groups, above).select("kept.*", F.col("digest").alias("leaf"), "group_root",
                        F.lit(root[0] if root else None).cast("string").alias("root"), "siblings")
