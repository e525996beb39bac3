"""The tree of all beginnings that conversations share.

Turns become numbers in columns by position, and one ROLLUP over these columns sums up every
beginning at once. Conversations longer than the columns go on in a further set of columns,
keyed by the node that they had reached. A conversation that is alone on its branch needs no
more sums: the rest of it is a chain.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelift.session import cut_lineage

#: Turns that one ROLLUP covers.
COLUMNS = 8

#: The key of the node without turns.
ROOT = ""


#: The turn columns of a table of conversations.
TURNS = [f"t{i}" for i in range(COLUMNS)]

NO_ENDS = sha256(b"").hexdigest()


def _key(node: Column, turns: list[Column]) -> Column:
    """The key of the node that is reached from ``node`` by all turns up to the first null."""
    return F.when(turns[0].isNull(), node).otherwise(F.md5(F.concat_ws(" ", node, *[t["id"].cast("string") for t in turns])))


def _roll_up(rows: DataFrame, sums: str) -> DataFrame:
    """``sums`` for every beginning: ``level`` turns from ``node`` on, the others null."""
    turns = ", ".join(TURNS)
    query = f"SELECT node, {turns}, {COLUMNS} - bit_count(grouping_id()) AS level, {sums} FROM {{rows}} GROUP BY node, ROLLUP({turns})"
    # A conversation that ends before a level has null as its last turn there, and is no node.
    reached = F.when(F.col("level") == 0, True)
    for i, turn in enumerate(TURNS):
        reached = reached.when(F.col("level") == i + 1, F.col(turn).isNotNull())
    return rows.sparkSession.sql(query, rows=rows).where(reached)


def hash_lists(rows: DataFrame) -> DataFrame:
    """``key, ends_sha256``: a digest of each key's ``conv_id`` in ascending order, joined by commas.

    Sorted ranges are joined to texts where they lie; a key with very many ids is then hashed
    text by text, never held at once.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch["key"])
            ends = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
            ids = pa.ListArray.from_arrays(ends, batch["conv_id"].cast(pa.string()))
            yield pa.RecordBatch.from_arrays([runs.values, batch["conv_id"].take(ends[:-1]), pc.binary_join(ids, ",")], ["key", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            keys, out = [], []
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"]):
                if key == last:
                    state.update(b",")
                else:
                    if state:
                        keys.append(last), out.append(state.hexdigest())
                    last, state = key, sha256()
                state.update(ids.as_buffer())
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "ends_sha256": pa.array(out, pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"key": [last], "ends_sha256": [state.hexdigest()]})

    parts = rows.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(join, "key string, first long, ids string")
    return parts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key string, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations, from the empty one on.

    ``conv_id`` (the smallest member) and ``depth`` name a node, ``parent_conv_id`` its parent.
    ``n_convs`` counts the conversations that begin so, ``n_children`` and ``n_leaves`` the next
    nodes and the childless ones at or below it. ``saved_tokens`` has the words that need not be
    read again at or below it if every shared beginning is read once. ``ends_sha256`` is a digest
    of the conversations that end here.

    ``turns`` has ``conv_id, turn, role, text``; turns are ordered by number, null first, and equal
    numbers by role and text, so repeated rows are turns of their own. A null role or text is
    empty. ``conversations`` names ids that may have no turns; they only count at the root. Rows
    with a null ``conv_id`` are left out, as are other columns. Without any conversation there is
    no row. Turns are compared by 64-bit hashes among those that follow one beginning.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    own = Window.partitionBy("conv_id")
    turn = F.struct(F.xxhash64("role", "text").alias("id"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    turns = turns.select("conv_id", (F.row_number().over(own.orderBy(F.asc_nulls_first("turn"), "role", "text")) - 1).alias("at"), turn.alias("t"), F.count(F.lit(1)).over(own).alias("total"))
    columns = [F.max(F.when(F.col("at") % COLUMNS == i, F.col("t"))).alias(name) for i, name in enumerate(TURNS)]
    blocks = cut_lineage(turns.groupBy("conv_id", "total", F.floor(F.col("at") / COLUMNS).alias("block")).agg(*columns))

    ids = blocks.where("block = 0").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select("conv_id")).distinct()
    here = ids.join(blocks.where("block = 0").drop("block"), "conv_id", "left").withColumns({"node": F.lit(ROOT), "total": F.coalesce("total", F.lit(0))})
    rounds, ends, chains = [], None, None
    path, last = [F.col(name) for name in TURNS], F.coalesce(*TURNS[::-1])
    before = [F.when(after.isNotNull(), t) for t, after in zip(path, path[1:])]
    while True:
        start = len(rounds) * COLUMNS
        nodes = _roll_up(here, "count(*) AS n_convs, min(conv_id) AS conv_id, max(total) AS total").where(f"level > 0 or {start} = 0")
        nodes = nodes.select("*", (F.col("level") + start).alias("depth"), _key(F.col("node"), path).alias("key"), F.when(F.col("level") > 0, _key(F.col("node"), before)).alias("parent"), F.coalesce(last["words"], F.lit(0)).alias("words"))
        rounds.append(nodes := cut_lineage(nodes))
        done = here.where(F.col("total") <= start + COLUMNS).select(_key(F.col("node"), path).alias("key"), "conv_id")
        ends = done if ends is None else ends.union(done)
        more = here.where(F.col("total") > start + COLUMNS).select("conv_id", _key(F.col("node"), path).alias("node"))
        shared = nodes.where(f"level = {COLUMNS} and n_convs > 1").select(F.col("key").alias("node"), F.lit(True).alias("shared"))
        more = cut_lineage(more.join(shared, "node", "left"))
        alone = more.where("shared is null").select("conv_id", F.lit(start + COLUMNS).alias("start"))
        chains = alone if chains is None else chains.union(alone)
        here = more.where("shared").drop("shared").join(blocks.where(F.col("block") == len(rounds)).drop("block"), "conv_id")
        if here.isEmpty():
            break

    every = rounds[0]
    for nodes in rounds[1:]:
        every = every.union(nodes)
    every = every.select("key", "parent", "conv_id", "depth", "n_convs", "total")
    children = cut_lineage(every.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_alone")))

    # From the last columns back, each beginning that is shared sums up what is at or below it.
    sums, below = None, None
    for nodes in reversed(rounds):
        own = nodes.where("n_convs > 1").join(children, "key", "left")
        own = own.select("key", "node", *TURNS, F.when(F.col("n_children").isNull(), 1).otherwise(F.col("n_alone")).alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
        if below is not None:
            own = own.join(below, "key", "left").withColumns({"leaves": F.col("leaves") + F.coalesce("more_leaves", F.lit(0)), "saved": F.col("saved") + F.coalesce("more_saved", F.lit(0))})
        found = cut_lineage(_roll_up(own, "sum(leaves) AS n_leaves, sum(saved) AS saved_tokens"))
        below = found.where("level = 0").select(F.col("node").alias("key"), F.col("n_leaves").alias("more_leaves"), F.col("saved_tokens").alias("more_saved"))
        first = nodes is rounds[0]
        found = found.where("level > 0" if not first else "true").select(_key(F.col("node"), path).alias("key"), "n_leaves", "saved_tokens")
        sums = found if sums is None else sums.union(found)

    # As a table of its own, the side of the parents lets Spark split a parent with very many children over tasks.
    parents = cut_lineage(children.join(every, "key").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    alone = F.col("n_convs") == 1
    tree = every.join(sums, "key", "left").join(children, "key", "left").join(hash_lists(ends), "key", "left").join(parents, "parent", "left")
    tree = tree.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.when(alone, (F.col("depth") < F.col("total")).cast("long")).otherwise(F.coalesce("n_children", F.lit(0))).alias("n_children"),
        F.when(alone, 1).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"), F.when(alone, 0).otherwise(F.col("saved_tokens")).cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))

    rest = chains.join(blocks, "conv_id").where(F.col("block") * COLUMNS >= F.col("start"))
    rest = rest.select("conv_id", "total", F.explode(F.sequence(F.col("block") * COLUMNS + 1, F.least(F.col("total"), (F.col("block") + 1) * COLUMNS))).alias("depth"))
    ended, one = F.col("depth") == F.col("total"), F.lit(1).cast("long")
    rest = rest.select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), (~ended).cast("long").alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                       F.when(ended, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(F.lit(NO_ENDS)).alias("ends_sha256"))
    return tree.union(rest)
