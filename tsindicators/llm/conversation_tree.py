"""The tree of all beginnings that conversations have in common.

A node stands for a sequence of first turns, and its members are the
conversations that start with it. Each shard of conversations has an index from a
position and a turn to a bitset of conversations. Depth-first, the bitset of a
node is intersected with those of the turns that its members go on with, which
gives its children. The nodes of all shards are then joined by their turns: once
to add up members, and once to add up what lies below each node.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tsindicators.session import shared_dir

# Conversations and turns that a shard holds at most, but for a longer single conversation.
SHARD_CONVERSATIONS, SHARD_TURNS = 8192, 200_000

NODE = "shard long, node int, parent int, depth int, path binary, n_bytes long, conv_id long, n_convs long"


def described_turns(turns: DataFrame) -> DataFrame:
    """Conversations as lists: a key for each turn's role and text, and the UTF-8 length of its text.

    Turns follow in the order of ``turn``, null first; those of one ``turn`` follow by
    role and text. Null roles and texts count as empty. Rows without ``conv_id``
    are left out, and so are columns other than these four.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    key = F.unhex(F.md5(F.concat_ws(":", F.length("role").cast("string"), "role", "text")))
    rows = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"))
        .withColumn("at", F.row_number().over(order))
        .select("conv_id", F.struct("at", key.alias("key"), F.octet_length("text").cast("long").alias("n_bytes")).alias("turn"))
    )
    listed = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.n_bytes").alias("sizes"))


def shard_nodes(ids: list[int], keys: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """The nodes of some conversations, each after its parent.

    A node has its number, its parent's number, its depth, a digest of its turns, the length of
    its last text, its first member, the number of members, and the ids of those that end there.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    longer: dict[int, int] = defaultdict(int)
    for k, turns in enumerate(keys):
        for at, key in enumerate(turns):
            postings[at, key] |= 1 << k
            longer[at] |= 1 << k
    found, waiting = 0, [(-1, 0, b"", 0, (1 << len(ids)) - 1)]
    while waiting:
        parent, depth, path, size, members = waiting.pop()
        going = members & longer[depth]
        ended, ends = members ^ going, []
        while ended:
            low = ended & -ended
            ends.append(str(ids[low.bit_length() - 1]))
            ended ^= low
        first = (members & -members).bit_length() - 1
        yield found, parent, depth, path, size, ids[first], members.bit_count(), ",".join(ends)
        while going:
            k = (going & -going).bit_length() - 1
            key = keys[k][depth]
            child = going & postings[depth, key]
            waiting.append((found, depth + 1, xxh3_128_digest(path + key), sizes[k][depth], child))
            going ^= child
        found += 1


def in_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of the shards that conversations, sorted by id, are divided into."""
    columns = ["node", "parent", "depth", "path", "n_bytes", "conv_id", "n_convs", "ends"]
    held: tuple[list, list, list] = ([], [], [])
    turns = 0
    for conv_id, keys, sizes in chain.from_iterable(zip(b["conv_id"].tolist(), b["keys"], b["sizes"], strict=True) for b in batches):
        if held[0] and (len(held[0]) >= SHARD_CONVERSATIONS or turns + len(keys) > SHARD_TURNS):
            yield pd.DataFrame(shard_nodes(*held), columns=columns).assign(shard=held[0][0])
            held, turns = ([], [], []), 0
        for values, value in zip(held, (conv_id, list(keys), sizes.tolist()), strict=True):
            values.append(value)
        turns += len(keys)
    if held[0]:
        yield pd.DataFrame(shard_nodes(*held), columns=columns).assign(shard=held[0][0])


def tables(rows: Iterator[tuple], columns: list[str], size: int = 20_000) -> Iterator[pd.DataFrame]:
    """Rows as tables of at most ``size`` rows."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=columns)
            held = []
    yield pd.DataFrame(held, columns=columns)


def sorted_rows(batches: Iterator[pd.DataFrame], key: str, *columns: str) -> Iterator[tuple]:
    """Each key of sorted rows with an iterator over the rows' values; keys may span batches."""
    rows = chain.from_iterable(zip(b[key], *(b[c] for c in columns), strict=True) for b in batches)
    return groupby(rows, key=itemgetter(0))


def over_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the shards know about each node, replaced by what is true over all of them.

    ``owned`` marks the row of the shard that holds the node's smallest conversation, and
    ``childless`` nodes that no member goes on from.
    """
    columns = ["shard", "node", "parent", "depth", "path", "n_bytes", "conv_id", "n_convs"]

    def merged() -> Iterator[tuple]:
        for path, group in sorted_rows(batches, "path", *columns, "ends"):
            digest, places, convs, ended = hashlib.sha256(), [], 0, 0
            for _, shard, node, parent, depth, _, n_bytes, conv_id, n_convs, ends in group:
                places.append((shard, node, parent))
                if ends:
                    digest.update(("," + ends if ended else ends).encode())
                    ended += 1 + ends.count(",")
                convs += n_convs
                first = conv_id if len(places) == 1 else first
            for k, place in enumerate(places):
                yield *place, depth, path, n_bytes, first, convs, k == 0, ended == convs, digest.hexdigest() if k == 0 else None

    yield from tables(merged(), [*columns, "owned", "childless", "ends_sha256"])


def below(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each shard's part of the sums over the nodes below each node.

    Each node is counted by the shard that owns it, which also has all nodes above it, so the parts add up.
    """
    columns = ["node", "parent", "depth", "path", "n_bytes", "conv_id", "n_convs", "owned", "childless", "ends_sha256"]

    def summed() -> Iterator[tuple]:
        for _, group in sorted_rows(batches, "shard", *columns):
            rows = [row[1:] for row in group]
            children, leaves, saved = ([0] * len(rows) for _ in range(3))
            for node, parent, depth, path, n_bytes, conv_id, n_convs, owned, childless, ends in reversed(rows):
                if owned:
                    leaves[node] += bool(childless)
                    saved[node] += (n_convs - 1) * n_bytes
                if parent >= 0:
                    children[parent] += bool(owned)
                    leaves[parent] += leaves[node]
                    saved[parent] += saved[node]
                known = (conv_id, depth, rows[parent][5] if parent >= 0 else None, n_convs, ends) if owned else (None,) * 5
                yield path, children[node], leaves[node], saved[node], *known

    names = ["path", "n_children", "n_leaves", "saved_tokens", "conv_id", "depth", "parent_conv_id", "n_convs", "ends_sha256"]
    whole = dict.fromkeys(("conv_id", "depth", "parent_conv_id", "n_convs"), "Int64")
    for table in tables(summed(), names):
        yield table.astype(whole)


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct sequence of first turns, with its members and what lies below it.

    ``conversations`` has one row for each ``conv_id``, with ``keys`` and ``sizes`` of its turns as
    ``described_turns`` gives them; both may be empty. ``conv_id`` is the smallest member of the
    node, and ``parent_conv_id`` that of its parent, null for the root, which has no turn.
    ``n_children`` counts the nodes one turn longer, and ``n_leaves`` the childless nodes of
    the subtree, the node itself included. ``saved_tokens`` adds up, over the subtree, how many
    bytes of last turns need not be stored again. ``ends_sha256`` is a digest of the sorted
    ids of the members without further turns. Without conversations there is no node.
    """
    shared_dir(conversations.sparkSession)
    rows = conversations.select("conv_id", "keys", "sizes").checkpoint()
    local = rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id").mapInPandas(in_shards, f"{NODE}, ends string")
    nodes = local.repartition("path").sortWithinPartitions("path", "shard").mapInPandas(
        over_shards, f"{NODE}, owned boolean, childless boolean, ends_sha256 string"
    )
    parts = nodes.repartition("shard").sortWithinPartitions("shard", "node").mapInPandas(
        below,
        "path binary, n_children long, n_leaves long, saved_tokens long, conv_id long, depth long, parent_conv_id long, "
        "n_convs long, ends_sha256 string",
    )
    sums = ("n_children", "n_leaves", "saved_tokens")
    known = ("conv_id", "depth", "parent_conv_id", "n_convs", "ends_sha256")
    whole = parts.groupBy("path").agg(*(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in known))
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", *sums, "ends_sha256")
