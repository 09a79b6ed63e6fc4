"""Near duplicates by SimHash fingerprints a few bits apart, found by meeting in the middle.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all runs of ``length`` words. Two texts link when their fingerprints
differ in at most three bits. Equal fingerprints are one node.

The bits are cut into three blocks. Of at most three differing bits, at most
two lie outside one of the blocks. So each fingerprint leaves out each block
in turn and emits the rest with every single bit flipped, and as it is: two
linked fingerprints emit a common variant, half-way between them. One shuffle
brings equal variants together. Most have one fingerprint and end there; only
fingerprints that share one go on and are compared.

A variant of more than ``CROWD`` fingerprints makes no pairs. Its fingerprints
emit variants of all 64 bits, each half-way to any linked one: with one bit
flipped where the number of bits is even, as they are or with two flipped
where it is odd. At most 2,081 fingerprints can share such a variant, and all
link with any that is at most one flip away from it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm import words as w
from tickwright.llm.components import components
from tickwright.llm.stored import stored
from tickwright.session import ship_package

#: Bits that linked fingerprints may differ in. The blocks are made for this number.
RADIUS = 3
#: First bit of each block, and the end.
BLOCKS = (0, 21, 42, 64)
#: Fingerprints sharing a variant, up to which pairs of them are compared one by one.
CROWD = 32
#: Seed of the hashes.
SEED = 42
#: Hashes whose bits are counted at once.
PART = 1 << 17


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All words in lower case with one space after each, and where each starts and ends."""
    upto = np.cumsum(ends - starts + 1)
    out = np.full(int(upto[-1]) if len(upto) else 0, 32, dtype=np.uint8)
    inside = np.ones(len(out), dtype=bool)
    inside[upto - 1] = False
    own = data[w.SPACED[data]]
    out[inside] = np.where((own >= 65) & (own <= 90), own + 32, own)
    return out.tobytes(), upto - (ends - starts) - 1, upto - 1


def fingerprints(data: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of each text, given all texts' bytes and offsets; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    starts, ends, first = w.word_places(data, bounds, w.SPACED)
    text, starts, ends = _joined_words(data, starts, ends)
    at, owner = np.arange(len(starts)), np.repeat(np.arange(len(first) - 1), np.diff(first))
    runs = (at + length <= first[owner + 1]) | (at == first[owner])
    at, owner = at[runs], owner[runs]
    last = np.minimum(at + length, first[owner + 1]) - 1
    sums, sizes = np.zeros((len(first) - 1, 64), dtype=np.int64), np.bincount(owner, minlength=len(first) - 1)
    for k in range(0, len(at), PART):
        places = zip(starts[at[k:k + PART]].tolist(), ends[last[k:k + PART]].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(text[a:b], SEED) for a, b in places], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        of = owner[k:k + PART]
        cuts = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
        sums[of[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    return np.packbits(2 * sums > sizes[:, None], axis=1).view(">i8").ravel().astype(np.int64)


def _fingerprint_rows(length: int):
    """A mapping function: (doc_id, text) to (doc_id, node), the node being the fingerprint as a signed number."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in w.blocks(batches, 1 << 20):
            found = fingerprints(*w.text_bytes(batch.column(1)), length)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "node"])

    return rows


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _flipped(node: Column, masks: list[int]) -> Column:
    """The variants of a fingerprint with the bits of each mask flipped."""
    return F.transform(F.lit([_signed(m) for m in masks]).cast("array<bigint>"), lambda m: node.bitwiseXOR(m))


def _middle_variants(node: Column) -> Column:
    """Without each block in turn: the other bits as they are, and with one flipped. The number of the block fills its place."""
    kinds = []
    for k, (low, high) in enumerate(zip(BLOCKS, BLOCKS[1:])):
        block = (1 << high) - (1 << low)
        others = [0] + [1 << i for i in range(64) if not low <= i < high]
        rest = node.bitwiseAND(F.lit(_signed(~block & (1 << 64) - 1)))
        kinds.append(_flipped(rest, [m | k << low for m in others]))
    return F.concat(*kinds)


def _crowd_links(crowd: DataFrame) -> DataFrame:
    """Links (u, v) that connect all linked fingerprints of a table of distinct ones (node)."""
    one = [1 << i for i in range(64)]
    two = [1 << i | 1 << j for i in range(64) for j in range(i)]
    odd = F.bit_count("node") % 2 == 1
    near = crowd.select("node", F.explode(F.when(odd, F.array("node")).otherwise(_flipped(F.col("node"), one))).alias("variant"), F.lit(True).alias("near"))
    far = crowd.where(odd).select("node", F.explode(_flipped(F.col("node"), two)).alias("variant"), F.lit(False).alias("near"))
    met = near.unionByName(far).groupBy("variant").agg(F.min(F.when(F.col("near"), F.col("node"))).alias("u"), F.collect_list("node").alias("all"))
    return met.where("u is not null and size(all) > 1").select("u", F.explode("all").alias("v")).where("u <> v")


def fingerprint_links(nodes: DataFrame) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints (node) at most ``RADIUS`` bits apart."""
    # A few bytes of fingerprints become many variants, so they are dealt out first.
    nodes = nodes.repartition(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node")
    variants = nodes.select("node", F.explode(_middle_variants(F.col("node"))).alias("variant"))
    shared = stored(variants.withColumn("nodes", F.count("*").over(Window.partitionBy("variant"))).where("nodes > 1"), "variants")
    few = shared.where(f"nodes <= {CROWD}")
    pairs = (few.alias("x").join(few.alias("y"), (F.col("x.variant") == F.col("y.variant")) & (F.col("x.node") < F.col("y.node")))
             .select(F.col("x.node").alias("u"), F.col("y.node").alias("v")))
    close = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= RADIUS
    crowd = shared.where(f"nodes > {CROWD}").select("node").distinct()
    return pairs.where(close).unionByName(_crowd_links(crowd)).distinct()


def similar_fingerprints(documents: DataFrame, length: int = 5) -> DataFrame:
    """The fingerprint of every document and its class under links of close fingerprints.

    ``documents`` needs doc_id (bigint) and text. Returns one row per row of
    it: doc_id, fingerprint (16 hex digits) and component_id, the lowest
    doc_id that its links reach, itself included. Words end at white space and
    ignore the case of A-Z; repeated runs of words count each time. A text of
    fewer words than ``length`` has them all as its one run. A text without
    words, or null, has the fingerprint zero, which links like any other. A
    row without doc_id has no component_id and gives none to others. Rows that
    repeat keep their own rows. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    rows = stored(texts.mapInArrow(_fingerprint_rows(length), "doc_id bigint, node bigint"), "fingerprints")
    heads = stored(rows.where("doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "fingerprint-heads")
    classes = heads.join(components(fingerprint_links(heads.select("node"))), "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = classes.join(lowest, "root").select("node", "component_id")
    return rows.join(classes, "node", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
