"""The prefix tree of conversations: which opening turns they share, and what sharing saves.

Turns are reduced to 128-bit ids that also hold their depth. Every conversation is cut into
segments of 16 turns, so that one of any length never meets in a task. Segments are dealt to
shards in sorted order; a shard lays them out as padded matrices of turn ids, sorts the rows
and finds at which column each row leaves the one above it. From there on a node starts in
every later column, and ``reduceat`` sums any measure over the rows of each node.

All measures are sums over rows, so the parts of a node that spans shards simply add up.
Only the first row of a shard can't see that it continues the shard before. The same
function over the pair of rows at each border, less the rows alone, gives what is missing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.operators.ordering import with_position
from reviewlens.session import checkpoint_root

#: Turns in one segment, and so columns of a matrix.
WIDTH = 16
#: Turns that one shard holds on average.
SHARD_TURNS = 200_000
#: Ids that are joined to one string before a list of members is hashed.
ID_BLOCK = 4096
PAD = np.iinfo(np.int64).min
KEY = ["depth", "high", "low"]
SUMS = ["n_convs", "n_children", "n_leaves", "saved_chars"]
NODE = "depth long, high long, low long, parent_high long, parent_low long, conv_id long, " + ", ".join(f"{c} long" for c in SUMS)
LATER = "conv_id long, segment long, later_leaves long, later_chars long"
#: In the order that shards are sorted by.
SEGMENT = ("segment long, high long, low long, highs array<long>, lows array<long>, goes_on boolean, conv_id long, "
           "chars array<long>, later_leaves long, later_chars long")


def turn_ids(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` from 1, a 128-bit id (``high``, ``low``) and ``chars`` of every turn, null texts as empty.

    Turns follow by ``turn``, null first; those of equal ``turn`` by role and text.
    Positions come from ranges of all turns, so one long conversation is spread over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.md5(F.concat_ws("\n", F.length(role).cast("string"), role, text)).alias("digest"),
        F.substring(role, 1, 64).alias("role_start"), F.substring(text, 1, 64).alias("text_start"),
        F.length(text).cast("long").alias("chars"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role_start"), F.col("text_start"), F.col("digest")]
    placed = with_position(narrow, order)
    first = placed.groupBy("conv_id").agg(F.min("position").alias("first"))
    depth = F.col("position") - F.col("first") + 1
    return placed.join(first, "conv_id").select(
        "conv_id", depth.alias("depth"), F.xxhash64(F.lit(1), depth, "digest").alias("high"),
        F.xxhash64(F.lit(2), depth, "digest").alias("low"), "chars")


def segments(turns: DataFrame, conversations: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows of up to ``width`` turn ids; ``high`` and ``low`` stand for all turns before them."""
    at = F.floor((F.col("depth") - 1) / width).alias("segment")
    cut = turns.groupBy("conv_id", at).agg(
        F.array_sort(F.collect_list(F.struct("depth", "high", "low", "chars"))).alias("t"),
        F.bit_xor("high").alias("own_high"), F.bit_xor("low").alias("own_low"))
    order = Window.partitionBy("conv_id").orderBy("segment")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cut = cut.select(
        "conv_id", "segment", F.coalesce(F.bit_xor("own_high").over(before), F.lit(0)).alias("high"),
        F.coalesce(F.bit_xor("own_low").over(before), F.lit(0)).alias("low"), "t",
        F.lead("segment").over(order).isNotNull().alias("goes_on"))
    silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(
        cut.where("segment = 0").select("conv_id"), "conv_id", "left_anti")
    cut = cut.unionByName(silent.withColumns({
        "segment": F.lit(0), "high": F.lit(0), "low": F.lit(0), "goes_on": F.lit(False),
        "t": F.array().cast(cut.schema["t"].dataType)}))
    return cut.select(
        "segment", "high", "low", F.col("t.high").alias("highs"), F.col("t.low").alias("lows"), "goes_on", "conv_id",
        F.col("t.chars").alias("chars"), F.lit(0).alias("later_leaves"), F.lit(0).alias("later_chars")).to(
            T.StructType.fromDDL(SEGMENT))


def _padded(column, lengths: np.ndarray, fill: int) -> np.ndarray:
    out = np.full((len(lengths), lengths.max(initial=0)), fill, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return out


class Matrices:
    """Segments as padded matrices, sorted so that the rows of every node are neighbours."""

    def __init__(self, rows: pa.Table):
        lengths = pc.list_value_length(rows["highs"]).to_numpy().astype(np.int64)
        highs, lows = (_padded(rows[c], lengths, PAD) for c in ("highs", "lows"))
        chars = _padded(rows["chars"], lengths, 0)
        plain = {c: rows[c].to_numpy().astype(np.int64) for c in
                 ("segment", "high", "low", "goes_on", "conv_id", "later_leaves", "later_chars")}
        ids = [column for pair in zip(highs.T, lows.T) for column in pair]
        order = np.lexsort([plain["segment"], plain["high"], plain["low"], *ids, plain["goes_on"], plain["conv_id"]][::-1])
        highs, lows, chars, self.lengths = highs[order], lows[order], chars[order], lengths[order]
        self.plain = {name: values[order] for name, values in plain.items()}
        n, width = highs.shape
        before = np.column_stack([self.plain[c] for c in ("segment", "high", "low")])
        change = np.ones((n, width + 1), bool)
        change[1:, 0] = (before[1:] != before[:-1]).any(axis=1)
        change[1:, 1:] = (highs[1:] != highs[:-1]) | (lows[1:] != lows[:-1])
        real = np.arange(width) < self.lengths[:, None]
        #: Column d tells where a node of depth d starts; those of a row's padding are no nodes.
        self.starts = np.logical_or.accumulate(change, axis=1)
        self.ids = [np.bitwise_xor.accumulate(np.column_stack([before[:, i], np.where(real, m, 0)]), axis=1)
                    for i, m in ((1, highs), (2, lows))]
        #: A conversation ends in a leaf unless the next row is its copy or goes on from there.
        last = np.append(self.starts[np.arange(1, n), self.lengths[:-1]], True)
        self.leaf = (last & (self.plain["goes_on"] == 0)).astype(np.int64)
        #: Text of this and all later columns that an earlier row has as well.
        repeated = np.where(real & ~self.starts[:, 1:], chars, 0)[:, ::-1].cumsum(axis=1)[:, ::-1]
        self.saved = np.column_stack([repeated[:, :1], repeated]) if width else np.zeros((n, 1), np.int64)

    def nodes(self, onward: bool = False) -> pa.Table:
        """Every node of these segments, with its measures over these rows, or over what their conversations have ``onward``."""
        plain, parts = self.plain, []
        for depth in range(self.starts.shape[1]):
            rows = np.flatnonzero(self.lengths >= depth)
            first = np.flatnonzero(self.starts[rows, depth])
            at = rows[first]
            opened = self.lengths[rows] > depth
            if depth + 1 < self.starts.shape[1]:
                opened &= self.starts[rows, depth + 1]
            none = np.zeros(len(rows), np.int64)
            measures = [none, none, plain["later_leaves"][rows], plain["later_chars"][rows]] if onward else [
                none + 1, none + opened, self.leaf[rows], self.saved[rows, depth]]
            sums = dict(zip(SUMS, (np.add.reduceat(m, first) for m in measures)))
            if depth == 0:  # the end of an earlier segment, where all but the children has been counted
                for name in ("n_convs", "n_leaves", "saved_chars"):
                    sums[name][plain["segment"][at] > 0] = 0
            above = [pa.array(ids[at, depth - 1] if depth else [None] * len(at), pa.int64()) for ids in self.ids]
            parts.append(pa.table([plain["segment"][at] * WIDTH + depth, *(ids[at, depth] for ids in self.ids), *above,
                                   np.minimum.reduceat(plain["conv_id"][rows], first), *sums.values()], names=names(NODE)))
        return pa.concat_tables(parts)

    def later(self) -> pa.Table:
        """What segments after the first add to the nodes that their conversations passed before."""
        rows = self.plain["segment"] > 0
        return pa.table([self.plain["conv_id"][rows], self.plain["segment"][rows], self.leaf[rows], self.saved[rows, 0]],
                        names=names(LATER))


def names(ddl: str) -> list[str]:
    return [part.split()[0] for part in ddl.split(", ")]


def _of_shards(measure):
    """Applies a measure to all rows of a shard at once."""
    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            yield from measure(Matrices(pa.Table.from_batches(batches).combine_chunks())).to_batches()
    return run


def _of_borders(measure, summed: list[str]):
    """What a measure over both rows at a border has more than over each alone."""
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                ends = [pa.Table.from_struct_array(batch.column(c).slice(i, 1)) for c in (0, 1)]
                yield from measure(Matrices(pa.concat_tables(ends).combine_chunks())).to_batches()
                for end in ends:
                    alone = measure(Matrices(end.combine_chunks()))
                    for c in summed:
                        alone = alone.set_column(alone.schema.get_field_index(c), c, pc.negate(alone[c]))
                    yield from alone.to_batches()
    return run


def _borders(shards: DataFrame) -> DataFrame:
    """The last segment of every shard beside the first one of the next; one row a shard."""
    whole = F.struct(*names(SEGMENT))
    ends = shards.groupBy(F.spark_partition_id().alias("shard")).agg(F.min(whole).alias("first"), F.max(whole).alias("last"))
    return ends.select(F.lag("last").over(Window.orderBy("shard")).alias("before"), "first").where("before is not null")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node that every conversation ends in.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. A node is a
    distinct sequence of opening turns, the root being the empty one. Nodes have ``depth``, an id
    (``high``, ``low``), ``conv_id`` (the smallest that passes), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children below it or itself) and ``saved_chars``: code
    points below it, its own last turn included, that needn't be read again when shared turns are kept.

    Null roles and texts are empty ones, repeated turns count again, and turns of equal ``turn`` follow by
    role and text. Rows without ``conv_id`` are left out. ``conversations`` may name conversations that have
    no turn; they end at the root. Without any conversation there is no node.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    placed = turn_ids(turns)
    cut = segments(placed, turns if conversations is None else conversations)
    number = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns.count() // SHARD_TURNS + 1)
    shards = cut.repartitionByRange(number, *names(SEGMENT)[:7]).checkpoint()
    borders = _borders(shards).repartition(number).checkpoint()

    long = shards.where("segment > 0")
    later = long.mapInArrow(_of_shards(Matrices.later), LATER).unionByName(
        borders.where("first.segment > 0").mapInArrow(_of_borders(Matrices.later, ["later_leaves", "later_chars"]), LATER))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    later = later.groupBy("conv_id", "segment").agg(*[F.sum(c).alias(c) for c in ("later_leaves", "later_chars")]).select(
        "conv_id", (F.col("segment") - 1).alias("segment"), *[F.sum(c).over(onward).alias(c) for c in ("later_leaves", "later_chars")])
    passed = shards.drop("later_leaves", "later_chars").where("goes_on").join(later, ["conv_id", "segment"]).select(*names(SEGMENT))

    parts = shards.mapInArrow(_of_shards(Matrices.nodes), NODE).unionByName(
        borders.mapInArrow(_of_borders(Matrices.nodes, SUMS), NODE)).unionByName(
        passed.mapInArrow(_of_shards(lambda m: m.nodes(onward=True)), NODE))
    nodes = parts.groupBy(*KEY).agg(F.max("parent_high").alias("parent_high"), F.max("parent_low").alias("parent_low"),
                                    F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"),
                           F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(parents, ["depth", "parent_high", "parent_low"], "left").select(
        *KEY, "conv_id", "parent_conv_id", *SUMS)

    def end(start: str, ids: str) -> F.Column:
        return F.aggregate(ids, F.col(start), lambda total, x: total.bitwiseXOR(x))

    ends = shards.where("not goes_on").select(
        "conv_id", (F.col("segment") * WIDTH + F.size("highs")).alias("depth"), end("high", "highs").alias("high"),
        end("low", "lows").alias("low"))
    return nodes, ends


def member_digests(ends: DataFrame) -> DataFrame:
    """For every node that conversations end in, the SHA-256 of their ids: ascending, decimal, joined by commas.

    Ids are first joined in blocks, then a task reads the blocks of a node one after the other,
    so a node where very many conversations end needs no more memory than others.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = ends.groupBy(*KEY, block).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches):
        key, digest = None, None
        for batch in batches:
            out = []
            for *new, ids in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if new == key:
                    digest.update(b"," + ids.encode())
                else:
                    out += [(*key, digest.hexdigest())] if key else []
                    key, digest = new, hashlib.sha256(ids.encode())
            yield _digests(out)
        yield _digests([(*key, digest.hexdigest())] if key else [])

    return blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block").select(*KEY, "ids").mapInArrow(
        run, "depth long, high long, low long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])],
                           names=[*KEY, "ends_sha256"])
