"""Running aggregates in arrival order that stay balanced when keys are hot.

A running maximum per symbol over arrival order is naturally a window
partitioned by symbol, but then every trade of a hot symbol is sorted in one
task. Here arrival order is cut into blocks of about as many frames each (at a
bounded number of quantiles, and in equal steps between them, so that a plan is
as small for millions of blocks as for a few hundred):

* per (key, block) an ordinary aggregate gives the block's value, and a window
  over those few summary rows gives the value of all earlier blocks;
* that value joins the block's rows as one more row in front of them, and a
  window partitioned by (key, block) gives the running value.

No task ever holds more than one block of one key, and rows are shuffled and
sorted once. The rows are read twice, so what is costly to compute should be
stored before. With a single block the plan reduces to the plain window.

Where keys are many and nearly all of them rare, as in the dedup, the summary
would be as large as the rows. So :func:`running_of_many_keys` cuts only frequent keys into
blocks, and takes the others whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"
SLOT = "_slot"
# False for the row in front of a block's own rows.
OWN = "_own"

# Frames per arrival block: large enough that most keys live in one block,
# small enough that a hot key's block fits comfortably in one task.
DEFAULT_FRAMES_PER_BLOCK = 250_000
# Quantiles looked up for the cuts; more blocks than these are evenly spaced between two.
MAX_QUANTILES = 512
# Tasks for each block: with the trades of a block in two, a task sorts some 500,000.
TASKS_PER_BLOCK = 2
# Rows of a key, or of some keys together, that one task can sort besides its others.
MANY_ROWS = 250_000
# Groups of keys that are counted, for each block, and how many of them are looked up at most.
GROUPS_PER_BLOCK = 64
MAX_GROUPS = 1000


@dataclass(frozen=True)
class ArrivalBlocks:
    """Cuts arrival order into blocks of about as many frames each.

    ``cuts`` are msg_ids; the frames from one to the next are cut into
    ``each`` blocks of equal id ranges. Ids below the first cut and from the
    last one on are a block each.
    """

    cuts: tuple[int, ...] = ()
    each: int = 1

    @property
    def count(self) -> int:
        return (len(self.cuts) - 1) * self.each + 2 if self.cuts else 1

    def block(self, msg_id: Column | str = "msg_id") -> Column:
        """The number of a msg_id's block, which never falls as ids rise.

        Binary search finds the last cut at or below the id, its share of the
        way to the next cut the step from there.
        """
        col = F.col(msg_id) if isinstance(msg_id, str) else msg_id
        if not self.cuts:
            return F.lit(0)
        cuts = F.lit(list(self.cuts))
        steps = F.lit([2 ** i for i in reversed(range(len(self.cuts).bit_length()))])
        at = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
            F.get(cuts, at + step - 1) <= col, at + step).otherwise(at))
        if self.each == 1:
            return at
        low, high = F.get(cuts, at - 1), F.get(cuts, at)
        share = (col - low).cast("double") / (high - low).cast("double")
        step = F.least(F.coalesce(F.floor(share * self.each), F.lit(0)), F.lit(self.each - 1))
        return F.when(at == 0, F.lit(0)).otherwise((at - 1) * self.each + 1 + step)


def arrival_blocks(frames: DataFrame, frames_per_block: int = DEFAULT_FRAMES_PER_BLOCK,
                   msg_id: str = "msg_id") -> ArrivalBlocks:
    """Cut a frame table at approximate quantiles of its msg_ids.

    Reads a single column; about ``MAX_QUANTILES`` numbers come back at most.
    """
    blocks = -(-frames.select(msg_id).count() // max(1, frames_per_block))
    if blocks <= 1:
        return ArrivalBlocks()
    parts = min(blocks, MAX_QUANTILES)
    ends = 0 if parts < blocks else 1
    shares = [i / parts for i in range(ends, parts + 1 - ends)]
    cuts = frames.agg(F.percentile_approx(msg_id, shares, max(10_000, 20 * parts))).first()[0]
    return ArrivalBlocks(tuple(sorted(set(cuts or []))), -(-blocks // parts))


@dataclass(frozen=True)
class Running:
    """One running aggregate: output name, 'max' | 'min', input column."""

    name: str
    func: str
    column: str


_AGG = {"max": F.max, "min": F.min}


def _earlier_blocks(rows: DataFrame, keys: list[str], aggregates: list[Running]) -> DataFrame:
    """For each key and block, the aggregates of the key's earlier blocks; none where they hold nothing."""
    values = [f"_v_{a.name}" for a in aggregates]
    summary = rows.groupBy(*keys, BLOCK).agg(*[
        _AGG[a.func](a.column).alias(v) for a, v in zip(aggregates, values, strict=True)])
    before = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(*keys, BLOCK, *[
        _AGG[a.func](v).over(before).alias(v) for a, v in zip(aggregates, values, strict=True)]).dropna("all", subset=values)


def _key_hash(df: DataFrame, keys: list[str]) -> list[Column]:
    """Key columns to hash, with -0.0 and 0.0 made one."""
    return [F.col(k) + 0.0 if df.schema[k].dataType.typeName() in ("double", "float") else F.col(k) for k in keys]


def _tasks(df: DataFrame, blocks: ArrivalBlocks) -> int:
    return max(TASKS_PER_BLOCK * blocks.count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_of_many_keys(df: DataFrame, keys: list[str], order: list[str], blocks: ArrivalBlocks,
                         aggregates: list[Running], source: DataFrame | None = None, **options) -> DataFrame:
    """As :func:`running_by_arrival`, for keys of which few are frequent.

    Keys are counted in groups by their hash (one pass over the key columns of
    ``source`` or ``df``). The largest groups of more than ``MANY_ROWS`` rows are cut into
    blocks of arrival; every other key is taken in one piece, and holds less than a thousandth
    of all rows where it is frequent.
    """
    if blocks.count <= 1:
        return running_by_arrival(df, keys, order, blocks, aggregates, source=source, **options)
    group = F.pmod(F.xxhash64(F.lit("group"), *_key_hash(df, keys)), F.lit(GROUPS_PER_BLOCK * blocks.count))
    counts = (df if source is None else source).groupBy(group.alias("g")).count()
    frequent = [r["g"] for r in counts.where(F.col("count") > MANY_ROWS).orderBy(F.desc("count")).limit(MAX_GROUPS).collect()]
    rare = df.where(~group.isin(frequent)) if frequent else df
    dealt = rare.withColumn(SLOT, F.xxhash64(*_key_hash(df, keys))).repartition(_tasks(df, blocks), SLOT)
    found = running_by_arrival(dealt, [SLOT, *keys], order, ArrivalBlocks(), aggregates, **options).drop(SLOT)
    if not frequent:
        return found
    cut = running_by_arrival(df.where(group.isin(frequent)), keys, order, blocks, aggregates,
                             source=None if source is None else source.where(group.isin(frequent)), **options)
    return found.unionByName(cut)


def running_by_arrival(df: DataFrame, keys: list[str], order: list[str],
                       blocks: ArrivalBlocks, aggregates: list[Running],
                       include_current: bool, msg_id: str = "msg_id",
                       distinct_on: list[str] | None = None,
                       ties_included: bool = False, source: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per key over rows in ascending ``order``.

    ``include_current`` chooses rows up to and including the current one,
    otherwise strictly earlier rows; ``order`` must then be unique within a
    key, but for landed copies. With ``ties_included`` the single ``order`` column may repeat and
    every row with an order value up to the current one counts, as when all
    trades of one frame see each other.
    ``distinct_on`` names columns that identify a row and begin with ``order``;
    rows repeating them (landed copies) are kept once. Key columns may be
    null: a null key groups with null. ``source`` holds the same rows where
    ``df`` has costly columns that the aggregates don't need.
    """
    data = df.withColumn(BLOCK, blocks.block(msg_id))
    parts, first, value = keys or [BLOCK], [], {a.name: F.col(a.column) for a in aggregates}
    if blocks.count > 1:
        rows = data if source is None else source.withColumn(BLOCK, blocks.block(msg_id))
        data = data.withColumn(OWN, F.lit(True)).unionByName(
            _earlier_blocks(rows, keys, aggregates).withColumn(OWN, F.lit(False)), allowMissingColumns=True)
        data = data.withColumn(SLOT, F.xxhash64(*_key_hash(df, keys), F.col(BLOCK))).repartition(_tasks(df, blocks), SLOT)
        parts, first = [SLOT, *keys, BLOCK], [OWN]
        value = {name: F.when(F.col(OWN), own).otherwise(F.col(f"_v_{name}")) for name, own in value.items()}
    if distinct_on:
        # Copies stand next to each other in the order of the window below.
        this = F.struct(*distinct_on)
        data = (data.withColumn("_last", F.lag(this).over(Window.partitionBy(*parts).orderBy(*first, *distinct_on)))
                .where(F.col("_last").isNull() | (F.col("_last") != this)))
    upto = Window.partitionBy(*parts).orderBy(*first, *order)
    if ties_included:
        upto = upto.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    found = data.select(*df.columns, *first, *[_AGG[a.func](value[a.name]).over(upto).alias(a.name) for a in aggregates])
    return found.where(OWN).drop(OWN) if first else found
