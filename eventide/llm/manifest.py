"""A Merkle tree over a table: one root hash that vouches for every row, and a proof for each.

Slot pivot: nodes are numbered, and conditional aggregates spread the nodes below one parent into
slot columns. Neighbouring columns are concatenated and hashed, several levels in one pass, so a
table of a billion rows takes eight passes. A node's siblings are the columns of its run without its
own slot. Proofs are handed down from the root by joins on the parent's number. All of it is
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import numbered, saved

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node, and levels hashed in one pass.
FANOUT, LEVELS = 2, 4
SLOTS = FANOUT ** LEVELS


def digest(*values: Column) -> Column:
    """Hash a row: each value is ``-`` if null, else its UTF-8 length, a colon and the value."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def pivot(nodes: DataFrame) -> DataFrame:
    """One row for each run of ``SLOTS`` nodes (tree, at, n, hash): their common ancestor.

    ``n`` counts the nodes of the tree. The arrays ``level_0``, ``level_1`` ... hold the run's nodes
    at each height. A tree that is down to one node passes through unhashed.
    """
    slots = [F.max(F.when(F.col("at") % SLOTS == k, F.col("hash"))).alias(f"slot_0_{k}") for k in range(SLOTS)]
    wide = nodes.groupBy("tree", F.floor(F.col("at") / SLOTS).alias("at")).agg(
        F.max("n").alias("n_below"), *slots)
    for height in range(LEVELS):
        runs = [[F.col(f"slot_{height}_{k + i}") for i in range(FANOUT)]
                for k in range(0, SLOTS // FANOUT ** height, FANOUT)]
        wide = wide.withColumns({f"slot_{height + 1}_{k}": F.when(
            F.col("n_below") <= FANOUT ** height, run[0]).when(
            run[0].isNotNull(), F.sha2(F.concat_ws("", *run), 256)) for k, run in enumerate(runs)})
    levels = [F.array(*[f"slot_{height}_{k}" for k in range(SLOTS // FANOUT ** height)]).alias(f"level_{height}")
              for height in range(LEVELS)]
    return wide.select("tree", "at", "n_below", F.ceil(F.col("n_below") / SLOTS).alias("n"), *levels,
                       F.col(f"slot_{LEVELS}_0").alias("hash"))


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Hash every tree of ``nodes`` up to its root; returns the passes, lowest first, and the roots."""
    passes, most = [], nodes.agg(F.max("n")).first()[0] or 0
    while most > 1:
        nodes, most = saved(pivot(nodes), "manifest"), -(-most // SLOTS)
        passes.append(nodes)
    return passes, nodes


def siblings(run: Column, slot: Column) -> Column:
    """What stands left and right of a slot's path in a row of :func:`pivot`, level by level."""
    steps = []
    for height in range(LEVELS):
        place = F.floor(slot / FANOUT ** height).cast("int")
        own, level = place % FANOUT, run[f"level_{height}"]
        steps.append(F.when(run["n_below"] > FANOUT ** height, F.struct(
            F.array_join(F.slice(level, place - own + 1, own), "").alias("left"),
            F.array_join(F.slice(level, place + 2, FANOUT - 1 - own), "").alias("right"))))
    return F.array_compact(F.array(*steps))


def with_paths(nodes: DataFrame, passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Give every node the siblings on its way up.

    ``above`` holds a path from each tree's root on (tree, path) and more columns to hand down.
    """
    known = nodes if not passes else passes[-1]
    known = known.join(above, "tree")
    given = [c for c in above.columns if c not in ("tree", "path")]
    for children in [*passes[-2::-1], nodes] if passes else []:
        run = F.struct("n_below", *[f"level_{height}" for height in range(LEVELS)])
        parents = known.select("tree", F.col("at").alias("_parent"), run.alias("_run"),
                               F.col("path").alias("_path"), *given)
        known = (children.withColumn("_parent", F.floor(F.col("at") / SLOTS)).join(parents, ["tree", "_parent"])
                 .withColumn("path", F.concat(siblings(F.col("_run"), F.col("at") % SLOTS), "_path"))
                 .drop("_parent", "_run", "_path"))
    return known


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def verify(rows: DataFrame, read_back: str | None = None) -> DataFrame:
    """Build the manifest of ``rows`` (doc_id, source, lang, n_chars, text) and check every row against it.

    Rows of one language form a tree in order of doc_id; the roots of the languages, null first,
    form the tree above them. ``read_back`` names a struct column with the same fields as a later
    reading found them; where it is null, the row itself is checked.

    Returns doc_id, leaf, subroot, root, proof_sha256 (hash of the siblings on the way up),
    folded_root (what the checked values lead to) and verified. Null values differ from empty ones,
    and a null doc_id comes first. Rows that share a doc_id stand in order of their hashes, and equal
    rows have leaves of their own. An empty table gives no rows.
    """
    found = F.lit(None).cast("string") if read_back is None else F.when(
        F.col(read_back).isNotNull(), digest(*[F.col(read_back)[f] for f in FIELDS]))
    # a mark before the name keeps the order by bytes and makes room for null
    leaves = saved(rows.select("doc_id", F.coalesce(F.concat(F.lit("."), "lang"), F.lit("")).alias("tree"),
                               digest(*[F.col(f) for f in FIELDS]).alias("hash"), found.alias("found")), "manifest")
    leaves = numbered(leaves, "tree", ["doc_id", "hash"])
    passes, subroots = grow(leaves)
    tops = numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("below"), "hash"), "tree", ["below"])
    top_passes, top = grow(tops)
    root = F.lit((top.first() or {"hash": None})["hash"])

    start = top.select("tree", F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    above = with_paths(tops, top_passes, start).select(
        F.col("below").alias("tree"), "path", F.col("hash").alias("subroot"))
    proven = with_paths(leaves, passes, above).withColumn(
        "folded_root", folded(F.coalesce("found", "hash"), F.col("path")))
    beside = F.transform("path", lambda step: F.concat(step["left"], step["right"]))
    return proven.select("doc_id", F.col("hash").alias("leaf"), "subroot", root.alias("root"),
                         F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
