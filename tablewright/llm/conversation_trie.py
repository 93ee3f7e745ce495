"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

The trie is made by peeling. All conversations of the greatest depth are grouped into nodes; then their last
turn is stripped, and what survives meets the conversations that end one turn earlier and is grouped again,
down to the root. Every node is discovered and summed up in this one pass.

Conversations are sorted by their turns, so a task can peel its own stretch, a chunk at a time. Only nodes on
the path of a chunk's first or last conversation may go on in the next chunk. These two paths are left over
and peeled once more. Each conversation stands for its turns by 16 bytes a turn; texts don't move after that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import reread, run_dir, ship_by_value

#: A turn is told apart by so many bytes of its digest.
DIGEST = 16
#: A task peels about so many turns at once.
CHUNK_TURNS = 1 << 20
#: A chunk holds so many paths at least: it leaves two of them over, so that every step has fewer.
CHUNK_PATHS = 8
#: So many left-over paths are peeled in one go, down to the root.
LAST_PATHS = 2000
#: Ids of conversations that end alike are gathered in blocks of 2 ** 12.
ID_BITS = 12

SUMS = ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "ends")
NO_ID = np.iinfo(np.int64).max

PATH_COLUMNS = (
    "path binary, sizes array<bigint>, depths array<bigint>, n_convs array<bigint>, conv_id array<bigint>, "
    "n_children array<bigint>, n_leaves array<bigint>, saved_tokens array<bigint>, ends array<string>"
)
NODE_COLUMNS = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, own_key binary, parent_key binary"
)
NO_ENDS = hashlib.sha256().hexdigest()


class _Lowest:
    """The least value of any stretch of an array, by two look-ups."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while (half := 1 << (len(self._levels) - 1)) * 2 <= len(values):
            self._levels.append(np.minimum(self._levels[-1][:-half], self._levels[-1][half:]))

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Of values[first:end]; the greatest integer where the stretch is empty."""
        low = np.full(len(first), NO_ID)
        length = end - first
        level = np.frexp(np.maximum(length, 1).astype(float))[1] - 1
        for k in np.unique(level[length > 0]):
            at = np.flatnonzero((level == k) & (length > 0))
            low[at] = np.minimum(self._levels[k][first[at]], self._levels[k][end[at] - (1 << k)])
        return low


def _shared_turns(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // DIGEST
    return int((np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)).argmax()) // DIGEST


def peel(items: list[dict], whole: bool) -> tuple[dict[str, list], list[dict]]:
    """Nodes of the trie over ``items``, and what is left of the first and last path unless ``whole``.

    An item is a path (the digests of its turns) with the ``sizes`` of their texts, and sums for some of the
    ``depths`` on it. Items are sorted by path, and no path comes twice unless its sums are parts of a whole.
    """
    paths = [item["path"] for item in items]
    depth_of = np.array([len(p) // DIGEST for p in paths])
    size_at = np.concatenate([[0], np.cumsum(depth_of)])
    sizes = np.array([s for item in items for s in item["sizes"]], np.int64)
    shared = _Lowest(np.array([0, *map(_shared_turns, paths, paths[1:])]))
    item_of = np.repeat(np.arange(len(items)), [len(item["depths"]) for item in items])
    depths = np.array([d for item in items for d in item["depths"]], np.int64)
    ends = [e for item in items for e in item["ends"]]
    sums = {name: np.array([v for item in items for v in item[name]], np.int64) for name in SUMS[:-1]}
    sums["ends"] = np.where([e is None for e in ends], -1, np.arange(len(ends)))
    by_depth = np.argsort(depths, kind="stable")
    starts = np.searchsorted(depths[by_depth], np.arange(depth_of.max() + 2))

    alive = {name: np.zeros(0, np.int64) for name in ("item", "node", *SUMS)}
    levels, n_nodes, links = [], 0, []
    left = {"first": [], "last": []}
    for depth in range(depth_of.max(), -1, -1):
        new = by_depth[starts[depth] : starts[depth + 1]]
        met = {"item": item_of[new], "node": np.full(len(new), -1)} | {name: sums[name][new] for name in SUMS}
        met = {name: np.concatenate([alive[name], met[name]]) for name in alive}
        order = np.argsort(met["item"], kind="stable")
        met = {name: values[order] for name, values in met.items()}
        apart = shared.between(met["item"][:-1] + 1, met["item"][1:] + 1) < depth
        begins = np.flatnonzero(np.concatenate([[True], apart]))
        group = np.cumsum(np.concatenate([[0], apart]))
        item = met["item"][begins]
        total = {name: np.add.reduceat(met[name], begins) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
        total |= {"conv_id": np.minimum.reduceat(met["conv_id"], begins), "ends": np.maximum.reduceat(met["ends"], begins)}

        done = np.ones(len(begins), bool)
        for side, end, place in (("last", -1, len(begins) - 1), ("first", 0, 0)):
            if not whole and depth_of[end] >= depth and done[place]:
                done[place] = False
                left[side].append({name: int(total[name][place]) for name in SUMS} | {"depths": depth})
        node = np.where(done, n_nodes + np.cumsum(done) - 1, -1)
        child = met["node"] >= 0
        links.append((met["node"][child], node[group[child]], item[group[child]], np.full(child.sum(), depth)))
        own_size = sizes[size_at[item] + depth - 1] if depth else np.zeros(len(item), np.int64)
        total["n_leaves"] = np.where(total["n_children"] == 0, 1, total["n_leaves"])
        total["saved_tokens"] = total["saved_tokens"] + (total["n_convs"] - 1) * own_size
        levels.append({name: values[done] for name, values in total.items()} | {"depth": np.full(done.sum(), depth), "item": item[done]})
        n_nodes += int(done.sum())
        # The last turn is stripped. Paths that are left over stay in place, but count for nothing here.
        alive = {name: np.where(done, total[name], 0) for name in SUMS}
        alive |= {"item": item, "node": node, "n_children": done.astype(np.int64), "ends": np.full(len(item), -1)}
        alive["conv_id"] = np.where(done, total["conv_id"], NO_ID)

    nodes = _node_columns(levels, links, paths, ends)
    rests = []
    for side, place in (("first", 0), ("last", -1)):
        if left[side]:
            rest = {name: [entry[name] for entry in left[side]] for name in ("depths", *SUMS)}
            rest["ends"] = [ends[e] if e >= 0 else None for e in rest["ends"]]
            rests.append(rest | {"path": paths[place], "sizes": items[place]["sizes"]})
    return nodes, rests


def _node_columns(levels: list[dict], links: list[tuple], paths: list[bytes], ends: list) -> dict[str, list]:
    """The nodes of all levels, with the id of their parent or, if that is not done yet, its key."""
    nodes = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    child, parent, item, depth = (np.concatenate(part) for part in zip(*links, strict=True))
    parent_ids = np.full(len(nodes["depth"]), None)
    known = parent >= 0
    parent_ids[child[known]] = nodes["conv_id"][parent[known]]
    keys = {at: _key(paths[at[0]], at[1]) for at in {*zip(item[~known].tolist(), depth[~known].tolist(), strict=True)}}
    parent_keys = np.full(len(parent_ids), None)
    for row, at in zip(child[~known].tolist(), zip(item[~known].tolist(), depth[~known].tolist(), strict=True), strict=True):
        parent_keys[row] = keys[at]
    return {name: nodes[name].tolist() for name in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "item")} | {
        "parent_conv_id": parent_ids.tolist(),
        "parent_key": parent_keys.tolist(),
        "ends_sha256": [ends[e] if e >= 0 else NO_ENDS for e in nodes["ends"]],
    }


def _key(path: bytes, depth: int) -> bytes:
    return hashlib.md5(path[: depth * DIGEST]).digest()


def _endings(rows: Iterator[dict]) -> Iterator[dict]:
    """One item for each distinct conversation, from sorted rows with blocks of the ids that have it."""
    for path, blocks in groupby(rows, lambda row: row["path"]):
        ids, count, least = hashlib.sha256(), 0, NO_ID
        for block in blocks:
            ids.update((("," if count else "") + block["ids"]).encode())
            count, least, sizes = count + block["n"], min(least, block["least"]), block["sizes"]
        sums = {"n_convs": [count], "conv_id": [least], "n_children": [0], "n_leaves": [0], "saved_tokens": [0], "ends": [ids.hexdigest()]}
        yield {"path": path, "sizes": sizes, "depths": [len(path) // DIGEST]} | sums


def _chunks(items: Iterator[dict], turns: int | None) -> Iterator[list[dict]]:
    chunk, held = [], 0
    for item in items:
        chunk.append(item)
        held += 1 + len(item["sizes"])
        if turns and held >= turns and len(chunk) >= CHUNK_PATHS:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


def _peeled(rows: DataFrame, again: bool, whole: bool, chunk_turns: int) -> DataFrame:
    """Rows of NODE_COLUMNS, or with a left-over path in ``rest``."""
    spark_schema = f"{NODE_COLUMNS}, rest struct<{PATH_COLUMNS}>"
    names = [c.split(" ")[0] for c in NODE_COLUMNS.split(", ")]
    rest_type = pa.struct(
        [("path", pa.binary()), ("sizes", pa.list_(pa.int64())), *((n, pa.list_(pa.int64())) for n in ("depths", *SUMS[:-1])), ("ends", pa.list_(pa.string()))]
    )
    text, key = {"ends_sha256": pa.string()}, {"own_key": pa.binary(), "parent_key": pa.binary()}
    schema = pa.schema([(n, (text | key).get(n, pa.int64())) for n in names] + [("rest", rest_type)])

    def peel_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (row for batch in batches for row in batch.to_pylist())
        for chunk in _chunks(items if again else _endings(items), None if whole else chunk_turns):
            nodes, rests = peel(chunk, whole)
            at = zip(nodes.pop("item"), nodes["depth"], strict=True)
            nodes["own_key"] = [_key(chunk[item]["path"], depth) if again else None for item, depth in at]
            nodes["rest"] = [None] * len(nodes["depth"])
            done = pa.RecordBatch.from_pydict(nodes, schema)
            yield from (done.slice(k, 10_000) for k in range(0, done.num_rows, 10_000))
            yield pa.RecordBatch.from_pylist([{"rest": rest} for rest in rests], schema)

    ship_by_value(peel_task)
    return rows.mapInArrow(peel_task, spark_schema)


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, the digests of its turns one after the other, and the sizes of their texts."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    told = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), turn.alias("told"))
    if conversations is not None:
        told = told.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(None)))
    whole = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("turns"))
    return whole.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conv_id`` is the least conversation that begins so, ``depth`` the turns of the beginning,
    ``parent_conv_id`` the ``conv_id`` of the beginning without its last turn (null at the root), ``n_convs``
    the conversations and ``n_children`` the distinct next turns. ``n_leaves`` counts the nodes below that nothing
    follows, and ``saved_tokens`` the bytes of text that are saved there if each turn is kept once.
    ``ends_sha256`` is a checksum of the ids of conversations that end here.

    Turns are ordered by ``turn``, null first; those that tie, by a digest of role and text. A null role or text
    is empty. Repeated rows are turns of their own. Rows without a ``conv_id`` are left out. ``conversations``
    may list the ids of further ones, which have no turns. Without any, there is no row. Other columns are ignored.
    """
    spark, path = turns.sparkSession, run_dir(turns.sparkSession, "conversation-trie")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = (
        _conversations(turns, conversations)
        .groupBy("path", F.shiftright("conv_id", ID_BITS).alias("block"))
        .agg(F.first("sizes").alias("sizes"), F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids"))
    )
    in_order = blocks.repartitionByRange("path").sortWithinPartitions("path", "block")
    done = reread(spark, _peeled(in_order, False, False, chunk_turns), f"{path}/step=0")
    step = 0
    while left := (rests := done.where("rest IS NOT NULL").select("rest.*")).count():
        whole, step = left <= LAST_PATHS, step + 1
        dealt = rests.repartitionByRange(1 if whole else -(-left // LAST_PATHS), "path").sortWithinPartitions("path")
        done = reread(spark, _peeled(dealt, True, whole, chunk_turns), f"{path}/step={step}")
    nodes = spark.read.parquet(path).where("rest IS NULL").drop("rest", "step")
    parents = nodes.where("own_key IS NOT NULL").select(F.col("own_key").alias("parent_key"), F.col("conv_id").alias("found"))
    below = nodes.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("found"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return nodes.where("parent_key IS NULL").select(columns).union(below.select(columns))
