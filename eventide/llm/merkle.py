"""A Merkle tree over a table: one root for all rows, and for each row a short proof that it is in there.

Rows are grouped (by language, say) and ordered.  Aligned blocks of a group each keep a whole level of the
tree as one string of hex digests.  SQL cuts it into fixed-width pieces to hash the parents, which make the next
level, and the digests that flank a node give its part of the proof.  The roots of the blocks are the nodes of a
smaller table that is treated alike, until one node is left in every group; then the groups' roots are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.links import land

RUN = 2  # consecutive nodes that share a parent
HEIGHT = 10  # levels in a block
BLOCK = RUN**HEIGHT
DIGEST = 64  # hex digits
PATH = "array<struct<before: binary, after: binary>>"


def digest_row(*values: Column) -> Column:
    """Digest of a row's values; lengths keep neighbouring values apart, and nulls differ from empty texts."""
    texts = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def digests(level: Column, first: Column, count: Column) -> Column:
    """``count`` digests of a level from number ``first`` on, fewer at its end."""
    return F.substring(level, first * DIGEST + 1, count * DIGEST)


def _parents(level: Column) -> Column:
    last = F.ceil(F.length(level) / (DIGEST * RUN)).cast("int") - 1
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(digests(level, i * RUN, F.lit(RUN)), 256))
    return F.array_join(hashed, "").cast("binary")


def _levels(lowest: Column, nodes: Column) -> Column:
    """All levels of a block.  In a group of several blocks each is built to its full height, else up to its root."""

    def grow(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        more = (nodes > BLOCK) | (F.length(top) > DIGEST)
        return F.when(more, F.concat(levels, F.array(_parents(top)))).otherwise(levels)

    return F.aggregate(F.sequence(F.lit(1), F.lit(HEIGHT)), F.array(lowest), grow)


def _path(levels: Column, place: Column) -> Column:
    """The digests before and after a node and its ancestors, each within its run, from the lowest level up."""

    def flanks(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(RUN), height)).cast("int")
        inside = node % RUN
        before, after = digests(level, node - inside, inside), digests(level, node + 1, RUN - 1 - inside)
        return F.struct(before.alias("before"), after.alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), flanks)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s.before, node.cast("binary"), s.after), 256))


def path_digest(path: Column) -> Column:
    """Digest of all digests on a path."""
    joined = F.transform(path, lambda s: F.concat(s.before, s.after).cast("string"))
    return F.sha2(F.array_join(joined, ""), 256)


def number_rows(df: DataFrame, group: str, *order: str) -> DataFrame:
    """``df`` with ``place``, from 0 on in the order of each group, and ``nodes``, the group's size.

    Rows are spread by ranges of group and order, so a large group takes many tasks.
    """
    spread = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # Ids rise by one within a task and jump between tasks.
    spread = land(spread.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_at", 33)
    runs = spread.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    earlier = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_group",
        "_task",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("nodes"),
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task"))
    return spread.join(runs, same).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_group", "_task", "_shift")


def _blocks(nodes: DataFrame, *kept: str) -> DataFrame:
    """Blocks of ``nodes(tree, place, nodes, digest, *kept)`` with their ``levels`` and, in order, the ``kept`` columns."""
    block = F.floor(F.col("place") / BLOCK).alias("block")
    rows = F.sort_array(F.collect_list(F.struct("place", "digest", *kept)))
    found = nodes.groupBy("tree", block).agg(rows.alias("rows"), F.first("nodes").alias("nodes"))
    lowest = F.array_join(F.col("rows.digest"), "").cast("binary")
    kept_rows = F.transform("rows", lambda r: F.struct(*(r[k].alias(k) for k in ("place", *kept))))
    return land(found.select("tree", "block", "nodes", _levels(lowest, F.col("nodes")).alias("levels"), kept_rows.alias("rows")), "blocks")


def _roots(blocks: DataFrame) -> DataFrame:
    return blocks.select(
        "tree",
        F.col("block").alias("place"),
        F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
        F.element_at("levels", -1).cast("string").alias("digest"),
    )


def _grow(nodes: DataFrame, *kept: str) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of ``nodes``, of their roots and so on, and the last roots: one for each tree."""
    tiers = [_blocks(nodes, *kept)]
    while tiers[-1].where(F.col("nodes") > BLOCK).limit(1).count():
        tiers.append(_blocks(_roots(tiers[-1])))
    return tiers, _roots(tiers[-1]).select("tree", "digest")


def _descend(tiers: list[DataFrame], above: DataFrame, *kept: str) -> DataFrame:
    """Every lowest node with its path to the top.  ``above(tree, path, ...)`` is what each tree's root has."""
    found = above.withColumn("place", F.lit(0).cast("long"))
    facts = [c for c in above.columns if c not in ("tree", "path")]
    for blocks in reversed(tiers):
        upper = found.withColumnsRenamed({"place": "block", "path": "upper"})
        rows = blocks.join(upper, ["tree", "block"]).select("tree", "levels", "upper", *facts, F.explode("rows").alias("row"))
        inside = (F.col("row.place") % BLOCK).cast("int")
        found = rows.select(
            "tree",
            "row.*",
            digests(F.element_at("levels", 1), inside, F.lit(1)).cast("string").alias("digest"),
            F.concat(_path(F.col("levels"), inside), "upper").alias("path"),
            *facts,
        )
        if blocks is not tiers[0]:
            found = found.drop("digest")
    return found


def manifest(rows: DataFrame, group: str, order: str, digest: str, *kept: str) -> DataFrame:
    """``(order, leaf, subroot, root, path, *kept)`` for every row: its digest, the roots of its group and of the table,
    and the digests that lead from the one to the other.

    Groups are ordered with null first and bytewise; rows of a group by ``order``, null first, and then by digest.
    Equal rows are separate leaves.  A lone leaf is its group's root.  An empty table gives an empty manifest.
    """
    leaves = land(rows.select(F.col(group).alias("tree_name"), F.col(order).alias("key"), F.col(digest).alias("digest"), *kept), "leaves")
    leaves = number_rows(leaves, "tree_name", "key", "digest")
    names = leaves.where("place = 0").select("tree_name", F.lit(0).alias("tree"))
    names = land(number_rows(names, "tree", "tree_name"), "groups")
    numbers = names.select(F.col("tree_name").alias("_name"), F.col("place").alias("tree"))
    leaves = leaves.join(numbers, F.col("tree_name").eqNullSafe(F.col("_name")))
    tiers, subroots = _grow(leaves, "key", *kept)

    groups = names.join(subroots.withColumnRenamed("tree", "place"), "place").select("tree", "place", "nodes", "digest")
    group_tiers, root = _grow(groups)
    above = root.select("tree", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    tops = _descend(group_tiers, above).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), "path", "root")
    found = _descend(tiers, tops, "key", *kept)
    return found.select(F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path", *kept)
