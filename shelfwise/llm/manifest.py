"""A Merkle manifest of a dataset, and proofs that its rows are unchanged.

Every row is a leaf: a digest of all its columns. Leaves of one group (such as a
source) are hashed in runs of ``FANOUT`` consecutive ones, level by level, to one
digest per group, and those of all groups likewise to one root. Publishing the
root fixes every row.

The levels are stored as rows that name their parent. To check rows, a recursive
query climbs from each leaf: at every level it puts the digest at hand between
its stored siblings, hashes the run and goes on at the parent. Only a row whose
content is unchanged arrives at the published root.

The siblings on the way are a row's proof. Leaves of one run share all of it but
their own digest, so only the first leaf of each run gathers it while climbing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import read, stored
from shelfwise.operators.ordering import global_row_number

FANOUT = 16
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LEVEL_BITS = 50  # a node's id: its level, then the number of its first leaf
_TOP = 64  # levels from here on join the groups


def row_digest(columns: dict[str, Column] | list[str]) -> Column:
    """SHA-256 over the columns in turn: ``-`` for null, else byte length, ``:`` and the value as text."""
    values = columns.values() if isinstance(columns, dict) else map(F.col, columns)
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def hexed(digests: Column) -> Column:
    """Digests as lower-case hexadecimal text."""
    return F.lower(F.hex(digests))


def joint_digest(digests: Column) -> Column:
    """SHA-256 of concatenated digests, each taken as hexadecimal text."""
    return F.unhex(F.sha2(hexed(digests).cast("binary"), 256))


@dataclass
class Manifest:
    """Leaves and inner nodes of the tree, as stored tables.

    ``leaves``: the input columns, ``row`` (place in the whole order), ``parent``,
    ``place`` (within the parent's run), ``first`` (the run's first row) and
    ``tree`` (its group). ``nodes``: ``id``, ``children`` (digests of the run),
    ``parent``, ``place``. ``groups``: ``tree`` and ``subroot``. ``root`` is None
    for an empty table.
    """

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: bytes | None


def _node_id(level: int, first: Column) -> Column:
    return first + F.lit(level << _LEVEL_BITS)


def _linked(members: DataFrame, level: int) -> DataFrame:
    """Add ``parent`` and ``place`` to nodes of a level; a group's last node has none yet."""
    span = FANOUT ** (level % _TOP + 1)
    parent = _node_id(level + 1, F.col("tree") + F.floor(F.col("index") / FANOUT) * span)
    more = F.col("size") > 1
    return members.withColumns({"parent": F.when(more, parent), "place": F.when(more, F.col("index") % FANOUT)})


def _grown(members: DataFrame, level: int) -> list[DataFrame]:
    """All higher levels over linked nodes (``tree``, ``index``, ``size``, ``digest``), each stored."""
    levels, at = [], members
    largest = members.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        runs = at.where("parent is not null").groupBy("tree", "size", F.col("parent").alias("id"))
        members_in_order = F.sort_array(F.collect_list(F.struct("place", "index", "digest")))
        run = runs.agg(members_in_order.alias("run")).select(
            "tree",
            F.floor(F.col("run")[0]["index"] / FANOUT).alias("index"),
            F.ceil(F.col("size") / FANOUT).alias("size"),
            "id",
            F.aggregate("run", F.lit(b""), lambda joined, child: F.concat(joined, child["digest"])).alias("children"),
        )
        level, largest = level + 1, -(-largest // FANOUT)
        at = stored(_linked(run.withColumn("digest", joint_digest(F.col("children"))), level), "manifest-level")
        levels.append(at)
    return levels


def build_manifest(leaves: DataFrame) -> Manifest:
    """Build the tree over rows with ``group``, ``key`` and ``digest`` columns.

    Groups are ordered by name (null first, bytewise) and rows by key; equal keys
    are ordered by digest. Nothing is gathered beyond the runs of ``FANOUT``.
    """
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), "digest"]
    rows = global_row_number(leaves, order, "row").withColumn("row", F.col("row") - 1)
    sizes = rows.groupBy("group").agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("size"))
    sizes = stored(global_row_number(sizes, ["tree"], "rank"), "manifest-groups")
    sided = rows.join(sizes, rows["group"].eqNullSafe(sizes["group"])).drop("group")
    base = stored(_linked(sided.withColumn("index", F.col("row") - F.col("tree")), 0), "manifest-leaves")

    below = _grown(base, 0)
    ends = [level.where("size = 1").select("tree", "digest") for level in [base, *below]]
    subroots = ends[0]
    for end in ends[1:]:
        subroots = subroots.unionByName(end)
    groups = stored(subroots.withColumnRenamed("digest", "subroot"), "manifest-subroots")
    ranks = sizes.select("tree", (F.col("rank") - 1).alias("index"))
    joined = groups.join(ranks, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("group_tree"), "index",
        F.lit(sizes.count()).cast("long").alias("size"), F.col("subroot").alias("digest"),
    )
    top = stored(_linked(joined, _TOP), "manifest-top")
    above = _grown(top, _TOP)
    last = (above[-1] if above else top).first()

    links = top.select(F.col("group_tree").alias("tree"), F.col("parent").alias("up"), F.col("place").alias("up_place"))

    def upward(nodes: DataFrame) -> DataFrame:
        """Let the last node of each group go on in the tree of groups."""
        ended = F.col("size") == 1
        return nodes.join(links, "tree").withColumns(
            {
                "parent": F.when(ended, F.col("up")).otherwise(F.col("parent")),
                "place": F.when(ended, F.col("up_place")).otherwise(F.col("place")),
            }
        )

    columns = ["id", "children", "parent", "place"]
    nodes = leaves.sparkSession.createDataFrame([], "id long, children binary, parent long, place long")
    for level in below:
        nodes = nodes.unionByName(upward(level).select(columns))
    for level in above:
        nodes = nodes.unionByName(level.select(columns))
    first = F.when(F.col("size") == 1, F.col("row")).otherwise(F.col("row") - F.col("index") % FANOUT)
    linked = upward(base).withColumn("first", first).drop("up", "up_place", "size", "index", "rank")
    return Manifest(
        stored(linked, "manifest-linked"), stored(nodes, "manifest-nodes"), groups, bytes(last["digest"]) if last else None
    )


CLIMB = """
WITH RECURSIVE climb(row, first, step, parent, place, digest, path) AS (
  SELECT row, first, 0, parent, place, digest, CASE WHEN row = first THEN X'' END FROM {leaves}
  UNION ALL
  SELECT
    row, first, step + 1, node_parent, node_place,
    unhex(sha2(lower(hex(concat(left_side, digest, right_side))), 256)),
    concat(path, CASE WHEN step = 0 THEN children ELSE concat(left_side, right_side) END)
  FROM (
    SELECT
      c.row, c.first, c.step, c.digest, c.path, n.children, n.parent AS node_parent, n.place AS node_place,
      substring(n.children, 1, cast(32 * c.place AS int)) AS left_side,
      substring(n.children, cast(32 * c.place + 33 AS int)) AS right_side
    FROM climb c JOIN {nodes} n ON c.parent = n.id
  )
)
SELECT row, digest AS folded, path FROM climb WHERE parent IS NULL
"""


def climb(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Fold each leaf's ``digest`` with its stored siblings up to the root.

    Returns ``row``, ``folded`` and, for the first row of each run, ``path``: the
    digests of that run and then all siblings above it.
    """
    spark = leaves.sparkSession
    limit = "spark.sql.cteRecursionRowLimit"  # counts rows of all levels; a manifest may have any number
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        columns = ["row", "first", "parent", "place", "digest"]
        return stored(spark.sql(CLIMB, leaves=leaves.select(columns), nodes=manifest.nodes), "manifest-climb")
    finally:
        spark.conf.set(limit, before)


def verify_rows(manifest: Manifest, candidate: str) -> DataFrame:
    """Prove every leaf and fold the digest in column ``candidate`` in its place.

    Adds to the leaves ``subroot``, ``proof`` (SHA-256 of all siblings up to the
    root; of nothing for a single row), ``folded`` and ``verified``.
    """
    leaves = manifest.leaves
    folds = climb(manifest, leaves.withColumn("digest", F.col(candidate)))
    paths = folds.where("path is not null").select(F.col("row").alias("first"), "path")
    own = 32 * F.coalesce(F.col("place"), F.lit(0))
    siblings = F.expr("concat(substring(path, 1, cast(own as int)), substring(path, cast(own + 33 as int)))")
    return (
        leaves.join(folds.select("row", "folded"), "row")
        .join(paths, "first")
        .join(manifest.groups, "tree")
        .withColumn("own", own)
        .withColumn("proof", joint_digest(siblings))
        .withColumn("verified", F.col("folded") == F.lit(manifest.root))
        .drop("own", "path")
    )


def tampered_documents(docs: DataFrame) -> DataFrame:
    """Check a manifest against a copy in which some texts were lower-cased.

    The altered rows are those whose id has a CRC-32 divisible by 5. Returns one
    row per document: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``,
    ``folded_root`` and ``verified``. Any column may be null, ids may repeat
    and extra columns are ignored; an altered text without capitals is unchanged
    and still verifies. An empty table gives no rows.
    """
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    columns = {name: F.col(name) for name in COLUMNS} | {"text": F.translate("text", UPPER, LOWER)}
    hashed = docs.select(
        F.col("source").alias("group"), F.col("doc_id").alias("key"), row_digest(COLUMNS).alias("digest"),
        F.when(altered, row_digest(columns)).alias("tampered"),
    )
    leaves = stored(hashed.withColumn("found", F.coalesce("tampered", "digest")).drop("tampered"), "manifest-rows")
    manifest = build_manifest(leaves)
    return verify_rows(manifest, "found").select(
        F.col("key").alias("doc_id"),
        hexed(F.col("digest")).alias("leaf"),
        hexed(F.col("subroot")).alias("subroot"),
        hexed(F.lit(manifest.root)).alias("root"),
        hexed(F.col("proof")).alias("proof_sha256"),
        hexed(F.col("folded")).alias("folded_root"),
        "verified",
    )


def manifest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest proofs of the whole ``documents`` table."""
    return tampered_documents(read(spark, folder, "documents"))
