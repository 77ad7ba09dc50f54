"""A Merkle manifest of a dataset: one digest that stands for every row, and a proof for each of them.

Rows of a source are the leaves of a tree in which up to 16 neighbours share a parent; the sources' top
nodes are the leaves of one more tree, whose top is the root.  A node's proof lists, level by level, the
digests beside it on the way to the root.  Proofs are built by pointer jumping: every node holds the steps
to some ancestor, and each self-join appends the steps that the ancestor holds, which doubles the distance.
Only inner nodes take part, a fifteenth of the rows; each row then takes its parent's proof.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsift.llm.tables import store

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left:binary,right:binary>>"


def leaf_digest(*values: F.Column | str) -> F.Column:
    """SHA-256 of a row's values, each written as its UTF-8 byte count, a colon and the value, or - if null."""
    def written(value):
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values or FIELDS)), 256)


def _hex(digests: F.Column) -> F.Column:
    """Digests as text, the form in which they are hashed; they are kept as bytes, at half the size."""
    return F.lower(F.hex(digests))


def fold(leaf: F.Column, steps: F.Column) -> F.Column:
    """The root that a leaf and the steps of a proof lead to."""
    return F.aggregate(steps, leaf, lambda at, s: F.sha2(F.concat(_hex(s.left), at, _hex(s.right)), 256))


def proof_digest(steps: F.Column) -> F.Column:
    """SHA-256 of all digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(_hex(s.left), _hex(s.right))), ""), 256)


def _numbered(rows: DataFrame, group: list[str], order: list[str], job: str) -> DataFrame:
    """The rows with ``at``, their place from 0 in their group, and ``n``, the group's rows.

    Rows are sorted over all partitions, so a large group is dealt to many.  Places follow from the rows
    that a group has in each partition, a table of partitions and groups.
    """
    placed = store(rows.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                   .withColumn("_row", F.monotonically_increasing_id()), job)
    part = F.shiftright("_row", 33).alias("_part")
    of = Window.partitionBy(*group)
    starts = store(placed.groupBy(*group, part).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
                   .withColumn("n", F.sum("_rows").over(of))
                   .withColumn("_start", F.sum("_rows").over(of.orderBy("_part")) - F.col("_rows")), f"{job}-starts")
    starts = starts.withColumnsRenamed({g: f"_{g}" for g in group})
    same = F.shiftright("_row", 33) == F.col("_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    return (placed.join(starts, same).withColumn("at", F.col("_row") - F.col("_first") + F.col("_start"))
            .drop("_row", "_first", "_rows", "_start", "_part", *[f"_{g}" for g in group]))


def _grow(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Parents of each level, the top node of every tree, and the level reached.

    ``nodes`` has tree, at, n (nodes of its tree on this level), digest and node (its name).  Parents have
    the names, digests and places of their up to 16 children.
    """
    parents, tops = [], nodes.filter("n = 1")
    most = nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        level, most = level + 1, -(-most // FAN_OUT)
        up = F.floor(F.col("at") / FAN_OUT)
        grown = (nodes.filter("n > 1").groupBy("tree", "n", up.alias("up"))
                 .agg(F.sort_array(F.collect_list(F.struct("at", "digest", "node"))).alias("children"))
                 .select("tree", F.col("up").alias("at"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
                         F.col("children.digest").alias("digests"), F.col("children.node").alias("children")))
        grown = store(grown.withColumn("digest", F.unhex(F.sha2(F.array_join(F.transform("digests", _hex), ""), 256)))
                      .withColumn("node", _node("tree", F.lit(level), "at")), f"manifest-level-{level}")
        parents.append(grown)
        nodes = grown.drop("digests", "children")
        tops = tops.unionByName(nodes.filter("n = 1"))
    return parents, tops, level


def _node(tree, level, at) -> F.Column:
    named = lambda c: F.col(c) if isinstance(c, str) else c
    return F.struct(named(tree).cast("long").alias("tree"), level.cast("int").alias("level"),
                    named(at).cast("long").alias("at"))


def _step(at: F.Column, digests: str) -> F.Column:
    """The digests left and right of place ``at`` among those of a parent's children."""
    joined = lambda some: F.unhex(F.array_join(F.transform(some, F.hex), ""))
    return F.struct(joined(F.slice(digests, F.lit(1), at)).alias("left"),
                    joined(F.slice(digests, at + 2, F.lit(FAN_OUT))).alias("right"))


def _paths(parents: DataFrame, levels: int) -> DataFrame:
    """node and the steps from it to the root, for every child of ``parents``."""
    links = (parents.select(F.col("node").alias("above"), "digests", F.posexplode("children").alias("at", "node"))
             .select("node", "above", F.array(_step(F.col("at"), "digests")).alias("steps")))
    paths, reach = store(links, "manifest-links"), 1
    while reach < levels:
        # levels rise towards the root, so only nodes from this level on can be so far above another
        above = paths.filter(F.col("node.level") >= reach).select(
            F.col("node").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"))
        moved = (paths.filter(F.col("above.level") < levels).join(above, "above")
                 .select("node", F.col("next").alias("above"), F.concat("steps", "more").alias("steps")))
        paths = store(moved.unionByName(paths.filter(F.col("above.level") == levels)), "manifest-paths")
        reach *= 2
    return paths.select("node", "steps")


def prove(leaves: DataFrame) -> DataFrame:
    """The rows of ``leaves`` with the top digest of their source, the root, and their proof's ``steps``.

    ``leaves`` has source, doc_id and leaf; other columns stay.  A step holds the digests to the left and right
    as bytes.  Leaves of a source ascend by doc_id, then by
    digest, so the order of the rows doesn't matter.  Null sources form a source, the first one.  A source's
    only leaf is its top, and a lone row is the root, with no steps.  An empty table gives an empty result.
    """
    # stored first, because sorting reads the rows twice and the digests need the whole texts
    rows = store(leaves.select("source", "doc_id", "leaf", F.struct("*").alias("row")), "manifest-digests")
    rows = _numbered(rows, ["source"], ["doc_id", "leaf"], "manifest-leaves")
    sources = _numbered(rows.select("source").distinct(), [], ["source"], "manifest-sources").select(
        F.col("source").alias("of"), F.col("at").alias("tree"), F.col("n").alias("n_trees"))
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        "tree", "n_trees", "at", "n", F.unhex("leaf").alias("digest"), _node("tree", F.lit(0), "at").alias("node"), "row")
    rows = store(rows, "manifest-rows")

    parents, tops, level = _grow(rows.drop("row", "n_trees"), 0)
    tops = store(tops, "manifest-tops")
    trees = tops.join(sources.select("tree", "n_trees"), "tree").select(
        F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("at"), F.col("n_trees").alias("n"), "digest", "node")
    more, root, level = _grow(trees, level)
    found = root.first()
    rows = (rows.join(tops.select("tree", _hex(F.col("digest")).alias("subroot")), "tree")
            .withColumn("root", F.lit(found["digest"].hex() if found else None).cast("string")))
    parents += more
    if not parents:
        return rows.select("row.*", "subroot", "root", F.array().cast(_STEPS).alias("steps"))
    inner = parents[0]
    for p in parents[1:]:
        inner = inner.unionByName(p)
    # A row's proof starts beside its parent's other children; a source's only row has its source's proof.
    beside = inner.filter("node.level = 1 and tree >= 0").select(F.col("node").alias("start"), "digests")
    above = _paths(inner, level).filter("node.level <= 1").select(F.col("node").alias("start"), "steps")
    start = F.when(F.col("n") > 1, _node("tree", F.lit(1), F.floor(F.col("at") / FAN_OUT))).otherwise(F.col("node"))
    own = F.when(F.col("digests").isNotNull(), F.array(_step((F.col("at") % FAN_OUT).cast("int"), "digests")))
    return (rows.withColumn("start", start).join(beside, "start", "left").join(above, "start", "left")
            .select("row.*", "subroot", "root",
                    F.concat(F.coalesce(own, F.array().cast(_STEPS)),
                             F.coalesce("steps", F.array().cast(_STEPS))).alias("steps")))
