"""Many-to-many joins whose pairs are kept in blocks.

A place with a thousand requests and a million crashes has a billion pairs, but
only a million and a thousand rows that they are made of.  A block holds some rows of
either side of one key as two arrays, and stands for every one of the left with every one
of the right.  A row is repeated once per group on the other side, which is little beside
its pairs, and readers get each pair with its own number by unfolding the
blocks, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadmart.operators.keys import running_start
from roadmart.session import stored

#: Rows of either side that a block holds on average.
BLOCK_ROWS = 500

#: A block's columns are the number before its first pair, the number of its right rows, and the rows of both sides,
#: each with its place in the array.
WIDTH, LEFT, RIGHT, AT = "_width", "_left", "_right", "_at"


def pair_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str,
                pair_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The inner join on ``keys`` in blocks, with the pairs numbered 1 .. n in ``pair_id``.

    Both sides of a crowded key are dealt by their ids into groups of about
    ``block_rows``, and every two groups form a block, so no task gets more
    than some blocks, however crowded the key.  Numbers follow from the blocks'
    sizes and the ids' order in a block: the pairs themselves are never made.
    """
    def groups(count: str) -> Column:
        return F.ceil(F.col(count) / F.lit(block_rows)).cast("int")

    # Stored, so that Spark can split a crowded key when these are joined back.
    shared = stored(left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ln"))
                    .join(right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rn")), [*keys])
                    .select(*keys, groups("_ln").alias("_rows"), groups("_rn").alias("_cols")))

    def grouped(rows: DataFrame, own_id: str, number: str, count: str, side: str) -> DataFrame:
        columns = [own_id, *[c for c in rows.columns if c not in (own_id, *keys)]]
        members = F.sort_array(F.collect_list(F.struct(*columns)))
        placed = F.transform(members, lambda m, at: F.struct(at.cast("long").alias(AT), *[m[c].alias(c) for c in columns]))
        dealt = rows.join(shared, [*keys]).withColumn(number, F.pmod(F.xxhash64(own_id), F.col(count)))
        return stored(dealt.groupBy(*keys, number).agg(placed.alias(side)))

    lefts, rights = grouped(left, left_id, "_row", "_rows", LEFT), grouped(right, right_id, "_col", "_cols", RIGHT)
    sizes = lefts.select(*keys, "_row", F.size(LEFT).cast("long").alias("_height")).join(
        rights.select(*keys, "_col", F.size(RIGHT).cast("long").alias(WIDTH)), [*keys])
    starts = running_start(sizes, [*keys, "_row", "_col"], F.col("_height") * F.col(WIDTH), pair_id)
    blocks = starts.join(lefts, [*keys, "_row"]).join(rights, [*keys, "_col"])

    # A row that is alone on its side makes no more pairs than the other side has rows: each is a block of its own.
    def block(start: Column, width: Column, left_rows: Column, right_rows: Column) -> Column:
        return F.struct(start.alias(pair_id), width.alias(WIDTH), left_rows.alias(LEFT), right_rows.alias(RIGHT))

    def alone(m: Column) -> Column:
        return F.array(m.withField(AT, F.lit(0).cast("long")))

    start, one = F.col(pair_id), F.lit(1).cast("long")
    parts = (F.when(F.col("_height") == 1, F.transform(RIGHT, lambda m: block(start + m[AT], one, F.col(LEFT), alone(m))))
             .when(F.col(WIDTH) == 1, F.transform(LEFT, lambda m: block(start + m[AT], one, alone(m), F.col(RIGHT))))
             .otherwise(F.array(block(start, F.col(WIDTH), F.col(LEFT), F.col(RIGHT)))))
    return blocks.select(*keys, F.inline(parts)).select(pair_id, WIDTH, LEFT, RIGHT, *keys)


def columns_of(blocks: DataFrame, side: str) -> list[str]:
    """The columns that one side of the pairs brings."""
    return [c for c in blocks.schema[side].dataType.elementType.names if c != AT]


def without_rows(blocks: DataFrame, column: str, gone: DataFrame, written: str) -> DataFrame:
    """The blocks without the rows of either side whose ``column`` is among ``_gone`` in ``gone``.

    That holds for blocks whose ``written`` is below the ``_gone_in`` of the value.
    Other pairs keep their numbers, and only rows of the sides are compared.
    """
    side = LEFT if column in columns_of(blocks, LEFT) else RIGHT
    block = written, blocks.columns[0]
    found = (blocks.select(*block, F.explode(F.col(side)[column]).alias("_gone")).join(gone, "_gone")
             .where(F.col(written) < F.col("_gone_in")).groupBy(*block).agg(F.collect_set("_gone").alias("_out")))
    kept = F.filter(side, lambda m: ~F.array_contains("_out", m[column]))
    return (blocks.join(found, [*block], "left").withColumn(side, F.when(F.col("_out").isNull(), F.col(side)).otherwise(kept))
            .select(*blocks.columns))


def unfold_pairs(blocks: DataFrame) -> DataFrame:
    """One row per pair: its number, the columns of both sides and whatever else the blocks hold."""
    pair_id, *others = [c for c in blocks.columns if c not in (WIDTH, LEFT, RIGHT)]
    rows = blocks.select("*", F.explode(LEFT).alias("_l")).select("*", F.explode(RIGHT).alias("_r"))
    number = F.col(pair_id) + F.col("_l")[AT] * F.col(WIDTH) + F.col("_r")[AT] + F.lit(1)
    return rows.select(number.alias(pair_id), *[F.col("_l")[c].alias(c) for c in columns_of(blocks, LEFT)],
                       *[F.col("_r")[c].alias(c) for c in columns_of(blocks, RIGHT)], *others)


def side_rows(blocks: DataFrame, side: str, pairs: str) -> DataFrame:
    """The rows of one side, with the number of ``pairs`` that each has in its block."""
    other = RIGHT if side == LEFT else LEFT
    return (blocks.select(F.explode(side).alias("_m"), F.size(other).cast("long").alias(pairs))
            .select(pairs, *[F.col("_m")[c].alias(c) for c in columns_of(blocks, side)]))


#: Numbers are compared within ranges of this length; most blocks lie in one or two.
RANGE = 1 << 21


def blocks_sharing_numbers(blocks: DataFrame) -> DataFrame:
    """The blocks whose range of pair numbers meets that of another, or that have none: others can't hold a number twice."""
    pair_id = blocks.columns[0]
    end = F.col(pair_id) + (F.array_max(F.col(LEFT)[AT]) + 1) * F.col(WIDTH)
    ranges = blocks.select(F.col(pair_id).alias("_first"), end.alias("_end")).where("_end is not null")
    dealt = ranges.withColumn("_range", F.explode(F.sequence(F.floor(F.col("_first") / RANGE), F.floor(F.col("_end") / RANGE))))
    order = Window.partitionBy("_range").orderBy("_first", "_end")
    before = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    meets = (before > F.col("_first")) | (F.lead("_first").over(order) < F.col("_end"))
    shared = dealt.select("_first", meets.alias("_meets")).where("_meets").select("_first").distinct()
    return blocks.join(shared, F.col(pair_id) == F.col("_first"), "left_semi").unionByName(blocks.where(F.col(pair_id).isNull()))


def numbered_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str,
                   pair_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inner many-to-many join on ``keys`` with the pairs numbered 1 .. n in ``pair_id``."""
    return unfold_pairs(pair_blocks(left, right, keys, left_id, right_id, pair_id, block_rows))
