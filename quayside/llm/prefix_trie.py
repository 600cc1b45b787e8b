"""The trie of conversation prefixes, built by recursion on half the depth.

Sequences are cut at half depth, into an upper trie and forests of lower tries
that hang on the prefixes before the cut. Both halves are cut again in the same
way until :data:`SHORTEST_BLOCK` turns are left, which are named turn by turn.
Going back, the name of each cut prefix is passed down to the turns of its
lower half, and the totals of a lower half are grafted onto the turns of its
upper half. All halves of a level are joined in one job, so a conversation of
any length takes a number of jobs logarithmic in its length.

Each node belongs to its smallest member. A member owns the last nodes of its
path, so the subtree of a node holds exactly what its members own from that
depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.common import materialize

# Turns that are named one after the other.
SHORTEST_BLOCK = 64
WORDS = r"[^\x20\x09-\x0D]+"
# A prefix is named by its depth and two 64-bit hashes of its turns.
NAME = ["depth", "name_a", "name_b"]
# Member ids that are written into one text.
TEXT_IDS = 100_000


def numbered(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Add ``position``, the place of each row (from 0) among those of its key.

    Rows are sorted over all tasks, so those of one key may lie in several of
    them, and each task counts on from the tasks before it.
    """
    parts = materialize(rows.repartitionByRange(key, *order).select("*", F.spark_partition_id().alias("part")), "sorted")
    sizes = parts.groupBy(key, "part").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Only keys that go on in a further task have such a row, so there is at most one for each task.
    before = sizes.select(
        F.col(key).alias("of"), F.col("part").alias("in_part"), F.sum("size").over(earlier).alias("before")
    ).where("before > 0")
    place = F.row_number().over(Window.partitionBy("part", key).orderBy(*order)) - 1
    same = F.col(key).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))
    return parts.select("*", place.alias("place")).join(before, same, "left").select(
        *rows.columns, (F.col("place") + F.coalesce("before", F.lit(0))).alias("position")
    )


def _accumulate(
    turns: DataFrame, longest: int, columns: list[str], down: bool,
    total: Callable[[str], Column], add: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine columns over each sequence: from its start to each turn (``down``), or from each turn to its end."""
    block = lambda height: F.floor((F.col("depth") - 1) / height)
    order = F.col("depth").asc() if down else F.col("depth").desc()
    within = Window.partitionBy("sequence", block(SHORTEST_BLOCK)).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({c: total(c).over(within) for c in columns})
    height = 2 * SHORTEST_BLOCK
    while height < 2 * longest:
        turns = materialize(turns, "halves")
        place, half = F.pmod(F.col("depth") - 1, F.lit(height)), height // 2
        # The last turn of an upper half names the cut; the first turn of a lower half holds its totals.
        giver, takes = (half - 1, place >= half) if down else (half, place < half)
        given = turns.where(place == giver).select("sequence", block(height).alias("block"), *(F.col(c).alias(f"given_{c}") for c in columns))
        turns = turns.withColumn("block", block(height)).join(given, ["sequence", "block"], "left").withColumns(
            {c: F.when(takes & F.col(f"given_{c}").isNotNull(), add(F.col(c), F.col(f"given_{c}"))).otherwise(F.col(c)) for c in columns}
        ).select(*turns.columns)
        height *= 2
    return turns


def prefix_trie(
    turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role",
    text_column: str = "text", conversations: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversation prefixes, and where each conversation ends in it.

    Turns are ordered by ``order_column``, null first; ties go by role and then
    by a hash of the text, so repeated rows are turns of their own. A null role
    or text is empty. ``conversations`` may name ids that have no turns; they
    end at the root. Ids are numbers; rows without one are left out. Other
    columns are not read.

    The first result has one row per node: the id column (its smallest member),
    ``depth``, ``parent_<id column>`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree) and
    ``saved_tokens`` (words that need not be read again if each prefix of the
    subtree is kept). The second has one row per conversation, ``member``, with
    the id column and depth of the node that it ends at. Without any
    conversation both are empty.
    """
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role_column, text_column))
    content = turns.select(
        turns[id_column].alias("sequence"), turns[order_column].alias("turn"), role.alias("role"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), text, role).alias("b"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"),
    ).where("sequence is not null")
    ids = content.select("sequence")
    if conversations is not None:
        ids = ids.union(conversations.select(id_column).where(F.col(id_column).isNotNull()))
    placed = numbered(content, "sequence", "turn", "role", "a", "b").select(
        "sequence", (F.col("position") + 1).alias("depth"), "words", "a", "b"
    )
    placed = materialize(
        placed.select(
            "sequence", "depth", "words", F.xxhash64("depth", "a", "b").alias("own_a"), F.xxhash64("b", "a", "depth").alias("own_b")
        ),
        "turns",
    )
    longest = placed.agg(F.max("depth")).first()[0] or 0
    named = materialize(
        _accumulate(
            placed.select("*", F.col("own_a").alias("name_a"), F.col("own_b").alias("name_b")), longest,
            ["name_a", "name_b"], True, F.bit_xor, lambda x, y: x.bitwiseXOR(y),
        ),
        "named",
    )
    nodes = _nodes(named, ids.distinct())
    parents = nodes.select("owner", *NAME)
    totals = _totals(named, nodes, longest)
    up = nodes.select(F.col("owner").alias("parent"), *(F.col(c).alias(f"parent_{c}") for c in NAME))
    trie = nodes.join(up, [f"parent_{c}" for c in NAME], "left").join(totals, NAME).select(
        F.col("owner").alias(id_column), "depth", F.col("parent").alias(f"parent_{id_column}"), "n_convs", "n_children",
        "n_leaves", "saved_tokens",
    )
    last = named.groupBy("sequence").agg(F.max(F.struct(*NAME)).alias("last"))
    ends = ids.distinct().join(last, "sequence", "left").select(
        F.col("sequence").alias("member"), *(F.coalesce(F.col("last")[c], F.lit(0)).alias(c) for c in NAME)
    )
    return trie, ends.join(parents, NAME).select(F.col("owner").alias(id_column), "depth", "member")


def _nodes(named: DataFrame, ids: DataFrame) -> DataFrame:
    """All nodes with their owner, members, children, words of the last turn and the name of their parent."""
    members = [F.min("sequence").alias("owner"), F.count("*").alias("n_convs")]
    first = [F.first(c).alias(c) for c in ("words", "own_a", "own_b")]
    zero = F.lit(0).cast("long")
    root = ids.agg(*members).where("n_convs > 0").select(
        *(zero.alias(c) for c in NAME), "owner", "n_convs", *(zero.alias(c) for c in ("words", "own_a", "own_b"))
    )
    nodes = named.groupBy(*NAME).agg(*members, *first).unionByName(root)
    of_parent = [F.col("depth") - 1, F.col("name_a").bitwiseXOR(F.col("own_a")), F.col("name_b").bitwiseXOR(F.col("own_b"))]
    nodes = materialize(nodes.select("*", *(p.alias(f"parent_{c}") for p, c in zip(of_parent, NAME))), "nodes")
    children = nodes.where("depth > 0").groupBy(*(F.col(f"parent_{c}").alias(c) for c in NAME)).agg(F.count("*").alias("n_children"))
    return materialize(nodes.join(children, NAME, "left").fillna(0, ["n_children"]), "trie")


def _totals(named: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Leaves and saved tokens of every node's subtree."""
    owned = nodes.select(
        F.col("owner").alias("sequence"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    columns = ["n_leaves", "saved_tokens"]
    shares = named.select("sequence", *NAME).join(owned, ["sequence", "depth"], "left").fillna(0, columns)
    shares = _accumulate(shares, longest, columns, False, F.sum, lambda x, y: x + y)
    totals = materialize(shares.groupBy(*NAME).agg(*(F.sum(c).alias(c) for c in columns)), "totals")
    # The root has no turn. It is a leaf itself if no conversation has any.
    root = nodes.where("depth = 0").select(*NAME).join(
        totals.where("depth = 1").agg(*(F.sum(c).alias(c) for c in columns)).select(
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens")
        )
    )
    return totals.unionByName(root)


def member_digests(ends: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """SHA-256 of the members that end at each node: their ids in ascending order, joined by commas.

    Ids are joined to texts where they lie after a sort over all tasks, so a
    node at which very many end costs one task only the hashing.
    """
    key = [id_column, "depth"]

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            pieces = []
            for node, group in groupby(rows, lambda row: row[:2]):
                ids = [row[2] for row in group]
                pieces += [(*node, ids[i], ",".join(map(str, ids[i : i + TEXT_IDS]))) for i in range(0, len(ids), TEXT_IDS)]
            if pieces:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*pieces))), [*key, "first", "ids"])

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for node, group in groupby(rows, lambda row: row[:2]):
            digest, comma = hashlib.sha256(), b""
            for *_, ids in group:
                digest.update(comma + ids.encode())
                comma = b","
            yield pa.RecordBatch.from_pylist([dict(zip([*key, "ends_sha256"], (*node, digest.hexdigest())))])

    types = f"{id_column} long, depth long"
    members = ends.select(*(F.col(c).cast("long") for c in (*key, "member")))
    pieces = members.repartitionByRange(*key, "member").sortWithinPartitions(*key, "member")
    return (
        pieces.mapInArrow(join_ids, f"{types}, first long, ids string")
        .repartition(*key).sortWithinPartitions(*key, "first").mapInArrow(hash_ids, f"{types}, ends_sha256 string")
    )
