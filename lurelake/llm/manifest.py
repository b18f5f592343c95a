"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

The digests of a group's rows are the leaves of its tree, in order of their ids; runs of neighbouring nodes are hashed
into their parent until one node, the group's root, is left, and the groups' roots form one more tree in the same way.
All nodes are stored as rows that name their parent.  A recursive query then climbs from the rows as they are now to
the root, collecting siblings, so a changed row is found without hashing any other text again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lurelake.session import materialize

#: All digests of an array of nodes, joined as bytes.
JOINED = "aggregate({}, cast('' as binary), (a, m) -> concat(a, m.digest))"
#: The SHA-256 of joined digests, which count as lower-case hexadecimal text.
HASHED = "unhex(sha2(lower(hex({})), 256))"
#: From each run of rows to the root.  Rows of one run share every sibling above them, so they climb together.
CLIMB = f"""
with recursive climb(run, node, above, folded) as (
  select node, node, cast('' as binary), folded from {{start}}
  union all
  select c.run, n.parent, concat(c.above, n.left, n.right), transform(c.folded, x -> {HASHED.format("concat(n.left, x, n.right)")})
  from climb c join {{links}} n on n.node = c.node
)
select run, above, folded from climb where node = {{top}}
"""


def leaf_digest(*columns: str | Column) -> Column:
    """SHA-256 of values, each written as its length in UTF-8 bytes, a colon and itself, or as ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def place(tree: str, level: int, at: str) -> Column:
    """A node's name: its tree (0 joins the groups), its level above the rows, and its position there."""
    return F.expr(f"concat_ws('/', {tree}, {level}, {at})")


def ranked(rows: DataFrame) -> DataFrame:
    """``rows(doc_id, group, leaf, found)`` with each one's ``tree``, its position ``at`` there and the tree's ``size``.

    Rows are sorted over all tasks at once, and only each task's counts are added up, so a group of any size works.
    """
    dealt = rows.withColumn("tie", F.monotonically_increasing_id())
    order = ["group", "doc_id", "leaf", "tie"]
    spread = dealt.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
    placed = materialize(spread.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), "manifest-rows")
    parts = placed.groupBy("group", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    parts = parts.selectExpr("*", "sum(n) over (partition by group order by task) - n as before", "sum(n) over (partition by group) as size")
    trees = placed.select("group").distinct().selectExpr("group", "cast(row_number() over (order by group nulls first) as int) as tree")
    starts = parts.join(trees, parts["group"].eqNullSafe(trees["group"])).select("tree", "task", "size", parts["group"].alias("_group"), (F.col("before") - F.col("first")).alias("shift"))
    found = placed.join(starts, (placed["task"] == starts["task"]) & placed["group"].eqNullSafe(starts["_group"]))
    return found.select("tree", (F.col("row") + F.col("shift")).alias("at"), "size", "doc_id", "leaf", "found")


def linked(nodes: DataFrame, level: int, fanout: int) -> DataFrame:
    """``nodes(tree, at, size, digest, node)`` with the parent's name and the digests of siblings to the left and right."""
    members = F.sort_array(F.collect_list(F.struct("at", "digest", "node"))).alias("members")
    runs = nodes.groupBy("tree", F.expr(f"at div {fanout}").alias("up")).agg(F.first("size").alias("size"), members)
    each = runs.select("*", place("tree", level + 1, "up").alias("parent"), F.explode("members").alias("m"))
    side = lambda sign: F.expr(JOINED.format(f"filter(members, x -> x.at {sign} m.at)"))
    return each.select("tree", "m.*", "size", "parent", side("<").alias("left"), side(">").alias("right"))


def build(nodes: DataFrame, level: int, fanout: int) -> tuple[DataFrame, list[DataFrame]]:
    """The roots above ``nodes``, and the stored levels on the way, whose rows name their parent."""
    levels, roots = [], nodes.where("size = 1")
    while not (several := nodes.where("size > 1")).isEmpty():
        levels.append(materialize(linked(several, level, fanout), "manifest-nodes"))
        level += 1
        first = levels[-1].where("left = cast('' as binary)")
        nodes = first.select("tree", F.expr(f"at div {fanout}").alias("at"), F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"), F.expr(HASHED.format("concat(digest, right)")).alias("digest"), F.col("parent").alias("node"))
        roots = roots.unionByName(nodes.where("size = 1"))
    return roots, levels


def verify(rows: DataFrame, fanout: int = 8) -> DataFrame:
    """Build the manifest of ``rows(doc_id, group, leaf, found)`` and check every row against it.

    ``leaf`` is a row's digest when the manifest is made and ``found`` its digest now, both binary.  Returns for each row
    ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``, digests as lower-case hexadecimal text: the group's
    and the whole root, the digest of all siblings on the way up, and the root that ``found`` leads to, which is the whole
    root if the row is unchanged.

    Leaves of a group ascend by ``doc_id``, then by digest; null ids and the null group come first, and equal rows are leaves
    of their own.  A group of one row has that leaf as its root.  Without rows the result is empty.
    """
    spark = rows.sparkSession
    leaves = ranked(rows.select("doc_id", "group", "leaf", "found"))
    members = F.sort_array(F.collect_list(F.struct("at", F.col("leaf").alias("digest"), "found", "doc_id"))).alias("members")
    runs = leaves.groupBy("tree", F.expr(f"at div {fanout}").alias("up")).agg(F.first("size").alias("size"), members)
    others = [JOINED.format(f"filter(members, x -> x.at {sign} m.at)") for sign in "<>"]
    folded = f"transform(members, m -> if(size = 1, m.found, {HASHED.format(f'concat({others[0]}, m.found, {others[1]})')}))"
    digest = f"if(size = 1, members[0].digest, {HASHED.format(JOINED.format('members'))})"
    runs = materialize(runs.select("*", place("tree", 1, "up").alias("node"), F.expr(digest).alias("digest"), F.expr(folded).alias("folded")), "manifest-runs")

    nodes = runs.select("tree", F.col("up").alias("at"), F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"), "digest", "node")
    subroots, levels = build(nodes, 1, fanout)
    subroots = materialize(subroots, "manifest-roots")
    above = subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).cast("long").alias("at"), F.lit(subroots.count()).cast("long").alias("size"), "digest", "node")
    top, more = build(above, 0, fanout)
    root = top.first() or {"node": "", "digest": b""}
    links = [level.select("node", "parent", "left", "right") for level in levels + more]
    links = reduce(DataFrame.unionByName, links) if links else spark.createDataFrame([], "node string, parent string, left binary, right binary")

    limit = spark.conf.get("spark.sql.cteRecursionRowLimit")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    try:
        climbed = materialize(spark.sql(CLIMB, start=runs.select("node", "folded"), links=links, top=root["node"]), "manifest-proofs")
    finally:
        spark.conf.set("spark.sql.cteRecursionRowLimit", limit)

    text = lambda digest: F.lower(F.hex(digest))
    each = runs.join(climbed.withColumnRenamed("folded", "ends"), F.col("run") == F.col("node")).join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
    each = each.select("subroot", "above", "members", "ends", F.posexplode("members").alias("k", "m"))
    siblings = F.expr(f"concat({others[0]}, {others[1]}, above)")
    folded_root = F.expr("ends[k]")
    return each.select(
        "m.doc_id",
        text("m.digest").alias("leaf"),
        text("subroot").alias("subroot"),
        text(F.lit(bytes(root["digest"]))).alias("root"),
        F.sha2(text(siblings), 256).alias("proof_sha256"),
        text(folded_root).alias("folded_root"),
        (folded_root == F.lit(bytes(root["digest"]))).alias("verified"),
    )
