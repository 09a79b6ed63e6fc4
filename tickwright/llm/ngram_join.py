"""Similarity join of whole texts on the Jaccard similarity of their word n-grams.

A text's set holds its distinct runs of ``length`` words. Two texts link when
their sets share at least ``percent`` per cent of their union. Such a pair
must share an n-gram within the first few of both sets (their prefixes) in any
one order of all n-grams. The order used here puts rare n-grams first, so most
texts have no shared n-gram in their prefix and leave the join at once.

1. Texts with equal sets are one node. All later steps see nodes only.
2. N-grams are counted over all nodes; copies of a text count once for each
   task that reads some. Sets of up to ``SHORT`` n-grams are
   counted whole. Longer ones by the quarter of the n-grams whose hash ends in
   two zero bits, which come first in the order and hold more than a prefix;
   the uncounted rest follows by hash. Nodes near the limit take part in both.
3. Nodes that share a prefix n-gram become candidates if their sizes (length
   filter), places in the order (positional filter) and parity bits of their
   sets (a suffix filter: bits that differ count towards the difference) allow
   the similarity. An n-gram in more than ``CROWD`` prefixes makes no pairs:
   its nodes are tied to the lowest of them.
4. Candidates that hang together are cut into blocks of bounded size. Each
   block, and each pair of blocks, loads its texts once and compares each pair
   of unlinked nodes once, by exact counts.
5. Components of the links give each document its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm import words as w
from tickwright.llm.components import components
from tickwright.llm.stored import stored, stored_list
from tickwright.session import ship_package

#: Sets up to this size have all their n-grams counted.
SHORT = 128
#: Prefixes sharing an n-gram, up to which pairs of them are looked at one by one.
CROWD = 64
#: N-grams and nodes in a block of texts compared together.
BLOCK_GRAMS, BLOCK_NODES = 400_000, 4_000
#: 64-bit words of parity bits.
PARITY = 8

_PARITY = [f"b{i}" for i in range(PARITY)]
_ENTRY = ("doc_id bigint, node bigint, n bigint, kind int, measured array<bigint>, n_measured int, spare array<bigint>, "
          + ", ".join(f"{b} bigint" for b in _PARITY))


def least_shared(sizes, percent: int):
    """The fewest common n-grams of two sets, of so many n-grams together, that link."""
    return -(-percent * sizes // (100 + percent))


def prefix_length(n, percent: int):
    """How many first n-grams of a set must hold one of any set that it links with."""
    return n - (-(-percent * n // 100)) + 1


def _parity(grams: np.ndarray) -> np.ndarray:
    """For each of the last bits of the hashes, whether an odd number of n-grams has it."""
    at = (grams >> np.uint64(8)) % np.uint64(64 * PARITY)
    odd = (np.bincount(at.astype(np.int64), minlength=64 * PARITY) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _entries(length: int, percent: int):
    """A mapping function: texts to sets, with the n-grams to count and the next ones in the order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("kind", pa.int32()),
                            ("measured", pa.list_(pa.int64())), ("n_measured", pa.int32()), ("spare", pa.list_(pa.int64()))]
                           + [(b, pa.int64()) for b in _PARITY])
        seen = set()
        for batch in w.blocks(batches):
            data, bounds = w.text_bytes(batch.column(1))
            hashes, first = w.hashed_words(data, bounds, w.SPACED)
            out = {name: [] for name in schema.names}
            for i, doc in enumerate(batch.column(0).to_pylist()):
                grams = w.shingles(hashes[first[i]:first[i + 1]], length)
                n, node = len(grams), _fingerprint(grams).astype(np.int64)
                bits, again = _parity(grams), doc is None or node in seen
                if not again:
                    seen.add(node)
                kinds = [k for k, fits in ((0, n <= SHORT), (1, 100 * n >= percent * (SHORT + 1))) if fits]
                for kind in kinds:
                    counted = grams if kind == 0 else grams[(grams & np.uint64(3)) == 0]
                    missing = max(0, int(prefix_length(n, percent)) - len(counted)) if kind else 0
                    spare = grams[(grams & np.uint64(3)) != 0][:missing] if missing else grams[:0]
                    salt = np.uint64(kind * 0x5851F42D4C957F2D)
                    row = (doc, node, n, kind, None if again else (counted ^ salt).view(np.int64), len(counted),
                           (spare ^ salt).view(np.int64), *bits)
                    for name, value in zip(schema.names, row, strict=True):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    return rows


def _fingerprint(grams: np.ndarray) -> np.uint64:
    """A hash of a whole set; 0 for an empty one."""
    if not len(grams):
        return np.uint64(0)
    places = np.arange(1, len(grams) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.bitwise_xor.reduce(w.mixed(grams + places))


def linked_sets(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int, int]]:
    """For every linked set: (set, its group's first set, the sets it links with), by exact counts.

    Sets go by size. Each is held against the earlier ones that its size
    allows. Where ``side`` has two values,
    only pairs across them count.
    """
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    names, grams = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    side = side[order]
    two = len(set(side.tolist())) > 1
    group, mark = np.arange(len(order)), np.zeros(len(names), dtype=np.int32)
    links = np.zeros(len(order), dtype=np.int64)
    for i in range(1, len(order)):
        low = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        if low >= i or sizes[i] == 0:
            continue
        own = grams[cuts[i]:cuts[i + 1]]
        mark[own] = 1
        shared = np.add.reduceat(mark[grams[cuts[low]:cuts[i]]], cuts[low:i] - cuts[low])
        mark[own] = 0
        hit = 100 * shared >= percent * (sizes[low:i] + sizes[i] - shared)
        if two:
            hit &= side[low:i] != side[i]
        links[low:i] += hit
        links[i] += hit.sum()
        for other in set(group[low:i][hit].tolist()):
            if other != group[i]:
                a, b = sorted((int(group[i]), other))
                group[group == b] = a
    return [(int(order[i]), int(order[group[i]]), int(links[i])) for i in np.flatnonzero(links)]


def _links(length: int, percent: int):
    """A group function: the texts of a block, or of a pair of blocks, to their linked nodes.

    Each comes with a node of its class and the number of its links. A pair of
    blocks gives only links across them.
    """

    def rows(table: pa.Table) -> pa.Table:
        sets, nodes, blocks, seen = [], [], [], set()
        across = table.column("block")[0] != table.column("other")[0]
        for batch in w.blocks(iter(table.select(["text", "node", "block"]).to_batches())):
            hashes, first = w.hashed_words(*w.text_bytes(batch.column(0)), w.SPACED)
            for i, (node, block) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                grams = w.shingles(hashes[first[i]:first[i + 1]], length)
                if node not in seen and _fingerprint(grams).astype(np.int64) == node:  # not another text with the same doc_id
                    seen.add(node)
                    sets.append(grams)
                    nodes.append(node)
                    blocks.append(block)
        found = linked_sets(sets, np.array(blocks), percent) if len(set(blocks)) == 1 + across else []
        return pa.table({"u": pa.array([nodes[a] for a, _, _ in found], pa.int64()), "v": pa.array([nodes[b] for _, b, _ in found], pa.int64()),
                         "links": pa.array([n for _, _, n in found], pa.int64())})

    return rows


def _differing() -> Column:
    """At least so many n-grams are in one of the two sets only."""
    return sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in _PARITY), F.lit(0))


def _prefixes(entries: DataFrame, percent: int) -> DataFrame:
    """The n-grams in each node's prefix that other nodes have too, with their places in it."""
    heads = entries.select("node", "kind", "n", "n_measured", "spare", *_PARITY).dropDuplicates(["node", "kind"])
    grams = entries.select("node", "kind", F.explode("measured").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("nodes")).where("nodes > 1")
    shared = (grams.join(counts, "gram").groupBy("node", "kind")
              .agg(F.sort_array(F.collect_set(F.struct("nodes", "gram"))).alias("shared")))
    size = (F.col("n") - F.ceil(F.lit(percent) * F.col("n") / 100) + 1).cast("int")
    alone = F.col("n_measured") - F.coalesce(F.size("shared"), F.lit(0))
    left = F.greatest(size - alone, F.lit(0))
    listed = F.concat(F.coalesce(F.transform("shared", lambda s: s["gram"]), F.array().cast("array<bigint>")), "spare")
    return (heads.join(shared, ["node", "kind"], "left").where(left > 0)
            .select("node", "n", alone.alias("alone"), F.posexplode(F.slice(listed, F.lit(1), left)).alias("at", "gram"), *_PARITY)
            .withColumn("at", F.col("alone") + F.col("at")).drop("alone"))


def _candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that may link, and ties of nodes to the lowest one in a crowd."""
    lists = prefixes.groupBy("gram").agg(F.count("*").alias("nodes"), F.min("node").alias("lowest")).where("nodes > 1")
    known = prefixes.join(lists, "gram")
    few, many = known.where(f"nodes <= {CROWD}"), known.where(f"nodes > {CROWD}")
    sizes = F.col("x.n") + F.col("y.n")
    least = F.ceil(F.lit(percent) * sizes / (100 + percent))
    pairs = few.alias("x").join(
        few.alias("y"),
        (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") > F.col("y.node"))
        & (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
        & (1 + F.least("x.at", "y.at") + F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at")) - 1 >= least)
        & (_differing() <= sizes - 2 * least))
    return (pairs.select(F.col("x.node").alias("u"), F.col("y.node").alias("v"))
            .unionByName(many.select(F.col("node").alias("u"), F.col("lowest").alias("v"))).distinct())


def similar_documents(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """The class of every document under links of similar word n-gram sets.

    ``documents`` needs doc_id (bigint) and text. Returns one row per row of
    it: doc_id, n_shingles (the size of its set), component_id, the lowest
    doc_id that its links reach, itself included, and n_links, how many other
    sets its own links with (texts of equal sets count once). Words end at white space and
    ignore the case of A-Z. A text of fewer words than ``length`` has them all
    as its one n-gram. A text without words, or null, links with nothing. A
    row without doc_id links with nothing and has no component_id. Rows that
    repeat keep their own rows; rows that share a doc_id share a class as far
    as their texts do. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    entries = stored(texts.mapInArrow(_entries(length, percent), _ENTRY), "shingles")
    filled = entries.where("n > 0 and doc_id is not null")
    ties = components(_candidates(stored(_prefixes(filled, percent), "prefixes"), percent))

    heads = filled.groupBy("node").agg(F.max("n").alias("n"), F.min("doc_id").alias("doc_id"))
    held = ties.join(heads, "node")
    blocks = held.groupBy("root").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_GRAMS), F.ceil(F.count("*") / BLOCK_NODES)).cast("int").alias("blocks"))
    held = (held.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .select("root", "node", "doc_id", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    links = stored(held.join(texts, "doc_id")
                   .groupBy("root", F.least("block", "other"), F.greatest("block", "other"))
                   .applyInArrow(_links(length, percent), "u bigint, v bigint, links bigint"), "links")

    classes = heads.join(components(links.select("u", "v")), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    counts = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("n_links"))
    classes = classes.join(lowest, "root").join(counts, "node", "left").select("node", "component_id", "n_links")
    rows = entries.where(f"kind = 0 or n > {SHORT}").select("doc_id", "node", F.col("n").alias("n_shingles"))
    return (rows.join(classes, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links")))


def without_similar(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of each class, that with the lowest doc_id, with its own columns; rows without doc_id all stay."""
    classes = similar_documents(documents, length, percent).where("doc_id is not null")
    others = classes.groupBy("doc_id").agg(F.min("component_id").alias("lowest"), F.max("component_id").alias("highest")).where("highest < doc_id")
    return documents.join(stored_list(others.select("doc_id"), "near-copies"), "doc_id", "left_anti").select(documents.columns)
