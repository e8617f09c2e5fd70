"""Build a prefix trie of conversation turns to estimate the savings from prefix caching or packing.

Texts are hashed as they are read and are never shuffled. Conversations are sorted by their digest
sequences and range-partitioned into shards, so a prefix shared by a third of the conversations is spread
over a third of the shards. Each shard dictionary-encodes its turns, inserts its sequences median first into
a ternary search tree (Bentley and Sedgewick, SODA 1997), and aggregates each node's subtree in one
iterative traversal.

Only nodes on a shard's first and last sequence can also appear in another shard. Each shard receives the
adjacent sequences from its neighbours and counts these boundary nodes so that the partial results can be summed.

Very long conversations are split into *bands* of turns. Each band is a separate sequence that starts
with a prefix hash (the ``stem`` column): a digest of all preceding turns. The totals under each prefix hash
are computed first, then propagated to the node at which the preceding band ends.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    lit,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pulseward.llm.arrays import pack_ragged, unpack_ragged
from pulseward.llm.frames import checkpoint, clean_text_column
from pulseward.operators.timeline import Timeline, running_sum
from pulseward.relational import aggregate, derive, project, union_by_name

NODE_KEY = ("conv_id", "depth")

_DIGEST_BYTES = 16
_PROPAGATED_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_TOTAL_COLUMNS = ("n_convs", *_PROPAGATED_COLUMNS)
_SEQUENCE_KEY = ["conv_id", "band"]
# One shard's partial result for a node. Boundary nodes have a ``prefix`` that is identical across shards.
_PARTIAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("shard", *NODE_KEY, "parent_conv_id", *_TOTAL_COLUMNS), pa.int64())
    | {
        "prefix": pa.binary(),
        "parent_prefix": pa.binary(),
        "members": pa.list_(pa.int64()),
    }
)
_BEFORE, _INSIDE, _AFTER = range(3)
# The root is never a child or sibling, so its index doubles as the null pointer.
_ROOT_NODE = 0


class Trie(NamedTuple):
    """The trie's ``nodes``, and ``endings``, which lists the conversations that end at each node.

    A node is identified by :data:`NODE_KEY`: its minimum member id and its depth. Its endings are
    bounded-size ``members`` lists, with ids ascending within each list and across ``part``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    shard_turns: int = 100_000,
    band_turns: int = 4096,
) -> Trie:
    """Build a trie with one node per distinct prefix of turns, starting with the empty prefix at depth 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations`` can supply additional ids that
    have no turns. A node's members are the conversations that start with its prefix. Each node has ``parent_conv_id``,
    ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``: the savings from processing
    each node's last turn once instead of once per member. ``tokens`` computes a turn's size from
    its role and text, and defaults to the text's length in UTF-8 bytes.

    Every row counts as a turn, including duplicates. Null turn numbers sort first, and ties are broken by
    digest. A null role or text is treated as empty. Rows with a null id and extra columns are ignored, and empty
    input produces no root. Turns are compared by 128 bits of SHA-256. A task holds about ``shard_turns``
    turns, with at most ``band_turns`` per sequence, regardless of conversation or text length.
    """
    turn_size = octet_length(clean_text_column()) if tokens is None else tokens
    sequences = checkpoint(
        _build_band_sequences(turns, conversations, turn_size, band_turns), "sequences"
    )
    zero_hash = f"X'{'00' * _DIGEST_BYTES}'"
    null_totals = "CAST(NULL AS array<bigint>)"
    full_bands = sequences.where(f"size(sizes) = {band_turns}")
    if full_bands.isEmpty():
        sequences = derive(
            sequences, path=f"concat({zero_hash}, path)", carried=null_totals
        )
    else:
        with_prefix_hash = sequences.join(
            _compute_prefix_hashes(full_bands), _SEQUENCE_KEY, "left"
        )
        sequences = derive(
            with_prefix_hash, path=f"concat(coalesce(stem, {zero_hash}), path)"
        ).drop("stem")
        descendant_nodes = _build_forest(
            derive(sequences.where("band > 0"), carried=null_totals),
            shard_turns,
            band_turns,
        ).nodes
        sequences = sequences.join(
            _aggregate_descendant_totals(full_bands, descendant_nodes, band_turns),
            _SEQUENCE_KEY,
            "left",
        )
    nodes, endings = _build_forest(sequences, shard_turns, band_turns)
    return Trie(nodes.where("depth = 0 OR parent_conv_id IS NOT NULL"), endings)


class TernarySearchTree:
    """A ternary search tree over integer sequences, stored as parallel lists indexed by node.

    ``equal`` points to one child of a node; that child's ``lower`` and ``higher`` pointers lead to its siblings.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        """Insert sorted sequences, median first. ``paths`` stores each sequence's nodes, starting at the root."""
        self.symbol = [-1]
        self.lower = [_ROOT_NODE]
        self.equal = [_ROOT_NODE]
        self.higher = [_ROOT_NODE]
        self.paths: list[list[int]] = [[]] * len(sequences)
        stack = [(0, len(sequences))]
        while stack:
            low, high = stack.pop()
            if low < high:
                middle = (low + high) // 2
                self.paths[middle] = self._insert(sequences[middle])
                stack += [(low, middle), (middle + 1, high)]

    def bottom_up(self) -> list[tuple[int, int]]:
        """Return ``(node, trie parent)`` for every non-root node, with children before their parents."""
        visited = []
        stack = [(self.equal[_ROOT_NODE], _ROOT_NODE)]
        while stack:
            node, parent = stack.pop()
            if node != _ROOT_NODE:
                visited.append((node, parent))
                stack += [
                    (self.lower[node], parent),
                    (self.higher[node], parent),
                    (self.equal[node], node),
                ]
        return visited[::-1]

    def _insert(self, sequence: Sequence[int]) -> list[int]:
        path = [_ROOT_NODE]
        for symbol in sequence:
            pointers, node = self.equal, path[-1]
            while (child := pointers[node]) != _ROOT_NODE and self.symbol[
                child
            ] != symbol:
                pointers = self.lower if symbol < self.symbol[child] else self.higher
                node = child
            if child == _ROOT_NODE:
                child = pointers[node] = len(self.symbol)
                self.symbol.append(symbol)
                for pointers in (self.lower, self.equal, self.higher):
                    pointers.append(_ROOT_NODE)
            path.append(child)
        return path


def _build_band_sequences(
    turns: DataFrame,
    conversations: DataFrame | None,
    turn_size: Column,
    band_turns: int,
) -> DataFrame:
    """Return each band's concatenated turn digests and turn ``sizes``. A conversation's last band is never full."""
    conv_id = col("conv_id").cast("long")
    role = clean_text_column("role")
    digest = left(
        sha2(concat(octet_length(role), lit(":"), role, clean_text_column()), 256),
        lit(2 * _DIGEST_BYTES),
    )
    turn_struct = struct(
        digest.alias("digest"), coalesce(turn_size, lit(0)).cast("long").alias("size")
    )
    digests = checkpoint(
        turns.select(conv_id, "turn", turn_struct.alias("said")), "digests"
    )
    conv_ids = union_by_name(
        digests.select("conv_id"), conversations and conversations.select(conv_id)
    ).distinct()
    rows = union_by_name(
        derive(digests, is_end="false"), derive(conv_ids, is_end="true")
    ).where("conv_id IS NOT NULL")
    numbered = (
        Timeline.of(rows, ["conv_id"], ["is_end", "turn", "said"])
        .scan(place=running_sum("1"))
        .result()
    )
    sorted_turns = (
        "sort_array(collect_list(struct(place, said)) FILTER (WHERE NOT is_end)).said"
    )
    bands = aggregate(
        numbered,
        ["conv_id", f"(place - 1) div {band_turns} AS band"],
        said=sorted_turns,
    )
    return project(
        bands,
        *_SEQUENCE_KEY,
        path="unhex(array_join(said.digest, ''))",
        sizes="said.size",
    )


def _compute_prefix_hashes(full_bands: DataFrame) -> DataFrame:
    """For the band after each full band, XOR the digests of all preceding bands, each hashed with its band number."""
    digests = project(
        full_bands,
        *_SEQUENCE_KEY,
        digest="sha2(concat(binary(string(band)), path), 256)",
    )
    hash_halves = (
        f"lpad(hex(bit_xor(bigint(conv(substring(digest, {start}, 16), 16, -10))) "
        "OVER (PARTITION BY conv_id ORDER BY band)), 16, '0')"
        for start in (1, 17)
    )
    return derive(
        project(
            digests, *_SEQUENCE_KEY, stem=f"unhex(concat({', '.join(hash_halves)}))"
        ),
        band="band + 1",
    )


def _aggregate_descendant_totals(
    full_bands: DataFrame, descendant_nodes: DataFrame, band_turns: int
) -> DataFrame:
    """Compute the ``carried`` totals for each full band's last node. A root's totals propagate via its minimum member id."""
    band_roots = project(
        descendant_nodes.where("parent_conv_id IS NULL"),
        "conv_id",
        *_PROPAGATED_COLUMNS,
        band=f"depth div {band_turns} - 1",
    )
    next_band_totals = (
        full_bands.select(*_SEQUENCE_KEY)
        .join(band_roots, _SEQUENCE_KEY, "left")
        .fillna(0)
    )
    running_sums = (
        f"sum({name}) OVER (PARTITION BY conv_id ORDER BY band DESC)"
        for name in _PROPAGATED_COLUMNS[1:]
    )
    return project(
        next_band_totals,
        *_SEQUENCE_KEY,
        carried=f"array(n_children, {', '.join(running_sums)})",
    )


def _build_forest(sequences: DataFrame, shard_turns: int, band_turns: int) -> Trie:
    """Build one trie per prefix hash. Each prefix hash becomes a root node with no parent."""
    total_turns = sequences.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    num_shards = max(
        math.ceil(total_turns / shard_turns),
        sequences.sparkSession.sparkContext.defaultParallelism,
    )
    # Range bounds are resampled on every recomputation, so checkpoint the shards. Each bound is a row
    # in its own shard, so there is never an empty shard between two non-empty ones.
    sharded = sequences.repartitionByRange(num_shards, "path", "conv_id")
    sharded = checkpoint(
        derive(sharded, shard="bigint(spark_partition_id())", side=str(_INSIDE)),
        "shards",
    )
    shard_bounds = aggregate(sharded, ["shard"], first="min(path)", last="max(path)")
    neighbour_expr = f"stack(2, shard + 1, {_BEFORE}, last, shard - 1, {_AFTER}, first) AS (shard, side, path)"
    grouped = (
        union_by_name(sharded, project(shard_bounds, neighbour_expr))
        .repartition(num_shards, "shard")
        .groupBy("shard")
    )
    partial_nodes = grouped.applyInArrow(
        lambda rows: _build_partial_nodes(rows, band_turns),
        from_arrow_schema(_PARTIAL_NODE_SCHEMA),
    )
    return _merge_partial_nodes(checkpoint(partial_nodes, "nodes"))


def _encode_paths(paths: pa.ChunkedArray) -> list[tuple[int, ...]]:
    """Dictionary-encode the paths as integer sequences that preserve the sort order of their digests."""
    data, offsets = unpack_ragged(paths)
    encoded = pc.dictionary_encode(
        pack_ragged(data, np.arange(0, len(data) + 1, _DIGEST_BYTES))
    )
    ranks = pc.rank(encoded.dictionary).take(encoded.indices).to_pylist()
    path_offsets = (offsets // _DIGEST_BYTES).tolist()
    return [
        tuple(ranks[start:end]) for start, end in zip(path_offsets, path_offsets[1:])
    ]


def _find_shared_prefixes(
    nodes: list[int], path: bytes, neighbour_path: bytes | None
) -> dict[int, bytes]:
    """Map each node that the path shares with the neighbouring sequence to a digest of its prefix."""
    if neighbour_path is None:
        return {}
    prefix_hash = hashlib.sha256()
    shared_prefixes = {}
    for node, start in zip(nodes[1:], range(0, len(path), _DIGEST_BYTES)):
        turn_digest = path[start : start + _DIGEST_BYTES]
        if turn_digest != neighbour_path[start : start + _DIGEST_BYTES]:
            break
        prefix_hash.update(turn_digest)
        shared_prefixes[node] = prefix_hash.digest()
    return shared_prefixes


def _build_partial_nodes(rows: pa.Table, band_turns: int) -> pa.Table:
    """Build a shard's nodes. Those shared with the previous shard don't count as children, nor with the next as leaves."""
    neighbour_rows = rows.filter(pc.field("side") != _INSIDE)
    neighbour_paths = dict(
        zip(neighbour_rows["side"].to_pylist(), neighbour_rows["path"].to_pylist())
    )
    rows = rows.filter(pc.field("side") == _INSIDE).sort_by(
        [("path", "ascending"), ("conv_id", "ascending")]
    )
    if not len(rows):
        return _PARTIAL_NODE_SCHEMA.empty_table()
    encoded_rows = zip(
        _encode_paths(rows["path"]),
        rows.select([*_SEQUENCE_KEY, "sizes", "carried"]).to_pylist(),
    )
    rows_by_sequence = {
        sequence: [row for _, row in group]
        for sequence, group in groupby(encoded_rows, itemgetter(0))
    }
    tree = TernarySearchTree(list(rows_by_sequence))
    shared_with_prev = _find_shared_prefixes(
        tree.paths[0], rows["path"][0].as_py(), neighbour_paths.get(_BEFORE)
    )
    shared_with_next = _find_shared_prefixes(
        tree.paths[-1], rows["path"][-1].as_py(), neighbour_paths.get(_AFTER)
    )

    nodes = range(len(tree.symbol))
    depth, size, n_convs, n_children, n_leaves, saved_tokens = (
        [0] * len(nodes) for _ in range(6)
    )
    min_conv_id = [math.inf] * len(nodes)
    parents = [None] * len(nodes)
    members = [None] * len(nodes)
    for (_, *path), group in zip(tree.paths, rows_by_sequence.values()):
        first_row, end_node = group[0], path[-1]
        for level, (node, turn_size) in enumerate(
            zip(path, [0, *first_row["sizes"]]), first_row["band"] * band_turns
        ):
            depth[node], size[node] = level, turn_size
        n_convs[end_node], min_conv_id[end_node] = len(group), first_row["conv_id"]
        if len(first_row["sizes"]) < band_turns:
            members[end_node] = [row["conv_id"] for row in group]
            n_leaves[end_node] = int(
                tree.equal[end_node] == _ROOT_NODE and end_node not in shared_with_next
            )
        elif first_row["carried"]:
            n_children[end_node], n_leaves[end_node], saved_tokens[end_node] = map(
                sum, zip(*(row["carried"] for row in group))
            )
    for node, parent in tree.bottom_up():
        saved_tokens[node] += (n_convs[node] - (node not in shared_with_prev)) * size[
            node
        ]
        parents[node], min_conv_id[parent] = parent, min(
            min_conv_id[parent], min_conv_id[node]
        )
        n_children[parent] += node not in shared_with_prev
        for totals in (n_convs, n_leaves, saved_tokens):
            totals[parent] += totals[node]

    # The search tree's root is only a sentinel above the prefix hash nodes, so it is dropped from the output.
    prefixes = shared_with_prev | shared_with_next
    columns = [
        pa.repeat(rows["shard"][0], len(nodes)),
        min_conv_id,
        depth,
        [min_conv_id[parent] if parent else None for parent in parents],
        n_convs,
        n_children,
        n_leaves,
        saved_tokens,
        list(map(prefixes.get, nodes)),
        list(map(prefixes.get, parents)),
        members,
    ]
    return pa.table(columns, _PARTIAL_NODE_SCHEMA)[1:]


def _merge_partial_nodes(partial_nodes: DataFrame) -> Trie:
    """Sum the partial results of boundary nodes, and update references to use their global minimum member id."""
    boundary_nodes = partial_nodes.where("prefix IS NOT NULL")
    min_aggs = {name: f"min({name})" for name in ("shard", *NODE_KEY)}
    merged = aggregate(
        boundary_nodes,
        ["prefix", "parent_prefix"],
        **min_aggs,
        **{name: f"sum({name})" for name in _TOTAL_COLUMNS},
    )
    # Including the shard in the join key avoids skew from the children of a node that spans many shards.
    global_ids = boundary_nodes.select("shard", "prefix").join(
        project(merged, "prefix", smallest="conv_id"), "prefix"
    )

    def remap_ids(df: DataFrame, prefix_col: str, id_col: str) -> DataFrame:
        matched = df.join(
            global_ids.withColumnRenamed("prefix", prefix_col), ["shard", prefix_col]
        )
        return union_by_name(
            df.where(f"{prefix_col} IS NULL"), derive(matched, **{id_col: "smallest"})
        )

    nodes = remap_ids(
        union_by_name(partial_nodes.where("prefix IS NULL"), merged),
        "parent_prefix",
        "parent_conv_id",
    )
    endings = remap_ids(partial_nodes.where("members IS NOT NULL"), "prefix", "conv_id")
    return Trie(
        project(nodes, *NODE_KEY, "parent_conv_id", *_TOTAL_COLUMNS),
        project(endings, *NODE_KEY, "shard AS part", "members"),
    )
