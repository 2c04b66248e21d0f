"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every group of rows (a source, say) is a tree of its own: ``FAN`` neighbours at a time become one digest, level by
level, until one is left, the group's subroot. The subroots form a last tree with the table's root on top. Its
nodes are stored as rows that name their parent. To verify a row, a recursive query climbs from its leaf to the root,
collects the digests beside the path and folds the row's present digest into them: if nothing changed, the root comes out.

Leaves that share a parent share the rest of their way, so they climb in one row, each with its own folded digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.texts import stored
from tarmac.operators.keys import dense_keys

FAN = 16
_GROUPS = -1  # the tree of subroots
# Above this depth a tree has at most 1 + FAN + FAN**2 + FAN**3 inner nodes of FAN digests each: 5 MB, whatever the table's size.
_TOP = 4

_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT parent, place, leaves, beside, subroot FROM {start}
  UNION ALL
  SELECT n.parent, n.place,
         transform(c.leaves, x -> named_struct('key', x.key, 'digest', x.digest, 'folded',
           sha2(concat(left(n.children, 64 * c.place), x.folded, substr(n.children, 64 * c.place + 65)), 256))),
         concat(c.beside, left(n.children, 64 * c.place), substr(n.children, 64 * c.place + 65)),
         coalesce(c.subroot, if(n.node.tree < 0, substr(n.children, 64 * c.place + 1, 64), NULL))
  FROM climb c JOIN {nodes} n ON n.node = c.parent)
SELECT * FROM climb WHERE parent IS NULL OR parent.depth < {depth} LIMIT ALL
"""


def record_digest(*values: str | Column) -> Column:
    """Lower-case hex SHA-256 of a row: each value's length in UTF-8 bytes, a colon and the value; null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _link(nodes: DataFrame, level: int, groups: int) -> DataFrame:
    """Add each node's ``parent`` and its ``place`` there; subroots have theirs in the last tree, the root has none.

    ``nodes`` are one level of their trees: tree, at (position), size (nodes of that tree's level) and digest.
    """
    above = sum(groups > FAN**k for k in range(15))

    def parent(tree: Column, at: Column, level: int, depth: Column) -> Column:
        return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), F.floor(at / FAN).alias("at"), depth.cast("int").alias("depth"))

    tree, at, size = F.col("tree"), F.col("at"), F.col("size")
    levels = reduce(Column.__add__, [(size > FAN**k).cast("int") for k in range(15)])
    inside = parent(tree, at, level + 1, levels - 1 + F.when(tree == _GROUPS, 0).otherwise(above))
    apex = F.when((tree != _GROUPS) & F.lit(groups > 1), parent(F.lit(_GROUPS), tree, 1, F.lit(above - 1)))
    return nodes.withColumns({"parent": F.when(size > 1, inside).otherwise(apex), "place": (F.when(size > 1, at).otherwise(tree) % FAN).cast("int")})


def _grow(nodes: DataFrame, level: int, groups: int) -> DataFrame:
    """The next level of all trees that have one."""
    inner = nodes.filter("size > 1").groupBy(F.col("parent").alias("node")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("c"), F.ceil(F.first("size") / FAN).alias("size"))
    rows = inner.select("node", "node.tree", "node.at", "size", F.array_join("c.digest", "").alias("children"))
    return _link(rows.withColumn("digest", F.sha2("children", 256)), level + 1, groups)


def merkle_proofs(leaves: DataFrame, key: str = "doc_id", group: str = "source", digest: str = "digest", found: str = "found") -> DataFrame:
    """Build the manifest over ``digest`` and verify every row's ``found`` digest against it.

    Returns one row per leaf: the key, leaf (its digest), subroot, root, proof (the digests beside its path, joined,
    from the leaf's level up), folded_root (what ``found`` leads to) and verified (it is the root). Groups stand in byte order, leaves in
    the order of their keys, then digests; nulls first. Rows that repeat are leaves of their own. An empty table has no root and no rows.
    """
    rows = leaves.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(digest).alias("digest"), F.col(found).alias("found"))
    numbered = dense_keys(rows, "n", ["group", "key", "digest", "found"], start=0)
    counts = stored(numbered.groupBy("group").agg(F.min("n").alias("first"), F.count("*").alias("members")), "groups")
    groups, largest = counts.agg(F.count("*"), F.coalesce(F.max("members"), F.lit(0))).first()
    trees = dense_keys(counts, "tree", ["first"], start=0)

    # runs of neighbouring leaves are the trees' first level
    own = numbered.join(trees.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    runs = own.groupBy("tree", "members", F.floor((F.col("n") - F.col("first")) / FAN).alias("at")).agg(F.array_sort(F.collect_list(F.struct("n", "key", "digest", "found"))).alias("run"))
    runs = runs.withColumn("digests", F.array_join("run.digest", ""))

    def beside(at: Column) -> list[Column]:
        return [F.left("digests", 64 * at), F.substr("digests", 64 * at + 65)]

    def fold(x: Column, i: Column) -> Column:
        before, after = beside(i)
        folded = F.when(F.col("members") == 1, x.found).otherwise(F.sha2(F.concat(before, x.found, after), 256))
        return F.struct(x.key.alias("key"), x.digest.alias("digest"), folded.alias("folded"))

    runs = runs.select("tree", "at", F.ceil(F.col("members") / FAN).alias("size"), F.when(F.col("members") == 1, F.col("digests")).otherwise(F.sha2("digests", 256)).alias("digest"),
                       F.transform("run", fold).alias("leaves"), F.lit("").alias("beside"), F.lit(None).cast("string").alias("subroot"))
    climbers = stored(_link(runs, 1, groups), "runs")

    levels, subroots, level, nodes, size = [], [], 1, climbers, -(-largest // FAN)
    while size > 1:
        subroots.append(nodes.filter("size = 1"))
        nodes = stored(_grow(nodes, level, groups), "nodes")
        levels.append(nodes)
        level, size = level + 1, -(-size // FAN)
    subroots.append(nodes)
    if groups > 1:
        tops = reduce(DataFrame.union, [s.select(F.lit(_GROUPS).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(groups).cast("long").alias("size"), "digest") for s in subroots])
        nodes, level, size = _link(tops, 0, groups), 0, groups
        while size > 1:
            nodes = stored(_grow(nodes, level, groups), "nodes")
            levels.append(nodes)
            level, size = level + 1, -(-size // FAN)
    root = nodes.select("digest").first()

    if levels:
        linked = reduce(DataFrame.union, [x.select("node", "parent", "place", "children") for x in levels])
        if len(levels) > _TOP:
            lower = linked.filter(F.col("node.depth") >= _TOP)
            climbers = stored(leaves.sparkSession.sql(_CLIMB, start=climbers, nodes=lower, depth=_TOP), "climbed")
        climbers = leaves.sparkSession.sql(_CLIMB, start=climbers, nodes=F.broadcast(linked.filter(F.col("node.depth") < _TOP)), depth=0)
    top = F.lit(root[0] if root else None)
    climbed = climbers.select("beside", "subroot", F.array_join("leaves.digest", "").alias("digests"), F.posexplode("leaves").alias("i", "x"))
    return climbed.select(
        F.col("x.key").alias(key), F.col("x.digest").alias("leaf"), F.coalesce("subroot", top).alias("subroot"), top.alias("root"),
        F.concat(*beside(F.col("i")), "beside").alias("proof"), F.col("x.folded").alias("folded_root"), (F.col("x.folded") == top).alias("verified"))
