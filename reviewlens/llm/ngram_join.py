"""Near-duplicate texts: Jaccard similarity join on word n-grams over prefix trees.

A text is the set of its word n-grams in one order for the whole corpus, rare
ones first. Two sets that are alike enough must share an n-gram among their first
few (the share that may differ, plus one). That finds the candidates:

1. Batches of texts report those first n-grams and hear which ones another set has.
2. Only these are sent on, with a parity bitmap of the whole set. It proves most
   unlike sets to be too far apart, without sending them.
3. The sets that are left meet at the n-gram they share. They are stored in a
   prefix tree there. A search walks it with the overlap counted so far, which all
   sets below a node have in common, and leaves a branch once the tokens left in it
   can't make up for the misses.

Equal sets count as one throughout. A search takes the sets that it links out of
the tree, so a large group of near copies costs a few walks instead of all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import grams
from reviewlens.llm.components import components
from reviewlens.llm.sums import added_in_steps
from reviewlens.llm.words import mix, word_codes

#: Slots in which n-grams are counted for the order. The table has this size for any corpus.
COUNT_SLOTS = 1 << 22
COUNT_PARTS = 64
BATCH_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20
PARITY_WORDS = 8
EARLIER = 8
#: Sets at one n-gram up to which pairs are ruled out by bitmap; in larger groups all sets go to the tree.
PAIRED = 1024
BATCH_ROWS = 512


def sort_parts(values: np.ndarray, bounds: np.ndarray) -> None:
    """Sort each part of ``values`` in place; many short sorts cost less than one by two keys."""
    bounds = bounds.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()


def ngram_codes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """A code per distinct word n-gram of each text, with the text's place; a shorter text is one n-gram."""
    codes, counts = word_codes(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    if not len(codes):
        return codes, text
    starts = np.cumsum(counts) - counts
    length = np.minimum(counts, words)[text]
    from_start = np.arange(len(codes)) - starts[text]
    chosen = from_start + length <= counts[text]
    at, number = np.flatnonzero(chosen), length[chosen]
    out = number.astype(np.uint64)
    for i in range(words):
        inside = i < number
        out[inside] = mix(out[inside] * np.uint64(0x9E3779B97F4A7C15) + codes[at[inside] + i])
    text = text[at]
    sort_parts(out, np.searchsorted(text, np.arange(len(counts) + 1)))
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (text[1:] != text[:-1])
    return out[new], text[new]


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - COUNT_SLOTS.bit_length() + 1)).astype(np.int64)


def commonness(docs: DataFrame, words: int, text: str = "text") -> np.ndarray:
    """How common the n-grams of each slot are in all of ``docs``, on a log scale from 0 to 255."""
    def run(batches):
        total = np.zeros(COUNT_SLOTS, np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                np.add.at(total, _slot(ngram_codes(batch.column(0).slice(at, BATCH_ROWS), words)[0]), 1)
        parts = np.minimum(total, 65535).astype("<u2").reshape(COUNT_PARTS, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNT_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts])], names=["part", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(COUNT_SLOTS // COUNT_PARTS)
        for x in table.column("sums"):
            total += np.frombuffer(x.as_py())
        scaled = np.minimum(8 * np.log2(1 + total), 255).astype(np.uint8)
        return pa.table({"part": table.column("part")[:1], "sums": [scaled.tobytes()]})

    out = np.zeros((COUNT_PARTS, COUNT_SLOTS // COUNT_PARTS), np.uint8)
    for r in (added_in_steps(docs.select(F.col(text)).mapInArrow(run, "part int, sums binary"), "<u2")
              .groupBy("part").applyInArrow(add, "part int, sums binary").collect()):
        out[r["part"]] = np.frombuffer(r["sums"], np.uint8)
    return out.ravel()


class Sets:
    """The distinct n-gram sets of a batch of texts, in the order of the corpus.

    ``name`` is a set's own code, ``size`` and ``start`` give its part of
    ``codes``. There an n-gram's code follows its commonness, so sorted codes are in order. ``of_text`` is each text's set, -1 for texts without words.
    """

    def __init__(self, texts: pa.Array, words: int, order: np.ndarray | None = None):
        codes, text = ngram_codes(texts, words)
        size = np.bincount(text, minlength=len(texts))
        full = np.flatnonzero(size)
        start = np.cumsum(size) - size
        name = np.zeros(len(texts), np.uint64)
        if len(full):
            name[full] = mix(np.add.reduceat(mix(codes ^ np.uint64(0xA5A5A5A5)), start[full])
                             + size[full].astype(np.uint64)) & np.uint64((1 << 63) - 1)
        self.name_of_text, self.size_of_text = name.astype(np.int64), size
        if order is None:
            return
        _, first = np.unique(name[full], return_index=True)
        rows = full[first]
        self.name, self.size = self.name_of_text[rows], size[rows]
        self.start = np.cumsum(self.size) - self.size
        flat = np.arange(self.size.sum()) + np.repeat(start[rows] - self.start, self.size)
        self.codes, self.owner = codes[flat], np.repeat(np.arange(len(rows)), self.size)
        self.codes = order[_slot(self.codes)].astype(np.uint64) << np.uint64(56) | self.codes >> np.uint64(8)
        sort_parts(self.codes, np.append(self.start, len(self.codes)))

    def first(self, percent: int) -> np.ndarray:
        """Places in ``codes`` of the n-grams of which a set that is alike shares one."""
        place = np.arange(len(self.codes)) - self.start[self.owner]
        return np.flatnonzero(place <= (self.size - -(-percent * self.size // 100))[self.owner])

    def parity(self) -> np.ndarray:
        """A bitmap per set; every n-gram flips one bit, so sets differ in at least as many as their bitmaps."""
        bit = (self.codes & np.uint64(64 * PARITY_WORDS - 1)).astype(np.int64) + self.owner * 64 * PARITY_WORDS
        odd = (np.bincount(bit, minlength=len(self.size) * 64 * PARITY_WORDS) & 1).astype(np.uint8)
        return np.packbits(odd).view(np.uint64).reshape(-1, PARITY_WORDS)


class PrefixTree:
    """Sets of ordered n-grams that share the nodes of their common beginnings."""

    def __init__(self, sets: list[tuple[int, ...]], percent: int):
        self.sets, self.percent = sets, percent
        order = sorted(range(len(sets)), key=sets.__getitem__)
        #: Per node: tokens, length up to its end, children, least and greatest set length below, sets below, own set.
        self.parent: dict[int, list] = {}
        self.root = self._build(order, 0)

    def _build(self, order: list[int], depth: int) -> list:
        root: list = [(), 0, [], 0, 0, 0, -1]
        work = [(root, order, depth)]
        nodes = []
        while work:
            parent, members, depth = work.pop()
            at = 0
            while at < len(members):
                head = self.sets[members[at]]
                token, low, high = head[depth], at + 1, len(members)
                while low < high:  # sorted, so those with the same next token follow each other
                    middle = (low + high) // 2
                    low, high = (middle + 1, high) if self.sets[members[middle]][depth] == token else (low, middle)
                group = members[at:low]
                last, end = self.sets[group[-1]], depth + 1
                while end < min(len(head), len(last)) and head[end] == last[end]:
                    end += 1
                sizes = [len(self.sets[m]) for m in group]
                own = group[0] if len(head) == end else -1
                node = [head[depth:end], end, [], min(sizes), max(sizes), len(group), own]
                nodes.append((node, parent))
                parent[2].append(node)
                if own >= 0:
                    self.parent[own] = node
                rest = group[1:] if own >= 0 else group
                if rest:
                    work.append((node, rest, end))
                at = low
        self.above = {id(n): p for n, p in nodes}
        root[5] = len(order)
        return root

    def take(self, member: int) -> None:
        """Take a set out of the tree."""
        node = self.parent[member]
        node[6] = -1
        while node is not None:
            node[5] -= 1
            node = self.above.get(id(node))

    def alike(self, wanted: tuple[int, ...]) -> list[int]:
        """The sets still in the tree whose similarity to ``wanted`` is high enough."""
        percent, tokens, size = self.percent, set(wanted), len(wanted)
        found, work = [], [(self.root, 0)]
        while work:
            node, missed = work.pop()
            for child in node[2]:
                if not child[5] or 100 * size < percent * child[3]:
                    continue
                now = missed + len(child[0]) - len(tokens.intersection(child[0]))
                # A set of n tokens with m misses shares n - m: enough if 100 (n - m) >= percent (size + m).
                if 100 * (child[4] - now) < percent * (size + now):
                    continue
                if child[6] >= 0 and 100 * (child[1] - now) >= percent * (size + now):
                    found.append(child[6])
                work.append((child, now))
        return found


def linked_groups(sets: list[tuple[int, ...]], percent: int) -> list[list[int]]:
    """Groups of places in ``sets`` (all distinct) that chains of high similarity join."""
    tree, groups, open_sets = PrefixTree(sets, percent), [], set(range(len(sets)))
    while open_sets:
        group = [open_sets.pop()]
        tree.take(group[0])
        for member in group:  # grows while it is read
            if not open_sets:
                break
            for other in tree.alike(sets[member]):
                tree.take(other)
                open_sets.discard(other)
                group.append(other)
        groups.append(group)
    return groups


def _may_link(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets at one n-gram may be alike and don't meet at an earlier one, from their outlines ``a`` and ``b``."""
    size_a, size_b = ((x[..., 0] & np.uint64(0xFFFFFFFF)).astype(np.int64) for x in (a, b))
    left_a, left_b = size_a - (a[..., 0] >> np.uint64(32)).astype(np.int64), size_b - (b[..., 0] >> np.uint64(32)).astype(np.int64)
    both = size_a + size_b
    # Where alike sets meet first, no n-gram before is common, so at most the rest of the shorter one is.
    common = np.minimum(left_a, left_b)
    near = np.atleast_1d(100 * common >= percent * (both - common))
    a, b = np.broadcast_arrays(a, b)
    at = np.flatnonzero(near)
    a, b, both = a[at], b[at], np.broadcast_to(both, near.shape)[at]
    # d n-grams apart, sets of x and y share (x + y - d) / 2 and have (x + y + d) / 2 in all.
    apart = np.bitwise_count(a[:, 1:1 + PARITY_WORDS] ^ b[:, 1:1 + PARITY_WORDS]).sum(axis=1).astype(np.int64)
    good = 100 * (both - apart) >= percent * (both + apart)
    near[at[~good]] = False
    at, earlier_a, earlier_b = at[good], a[good, 1 + PARITY_WORDS:], b[good, 1 + PARITY_WORDS:]
    met = ((earlier_a[:, :, None] == earlier_b[:, None, :]) & (earlier_a[:, :, None] != 0)).any(axis=(1, 2))
    near[at[met]] = False
    return near


def possible(outlines: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be alike to another one at their n-gram; the groups of an n-gram begin at ``starts``."""
    ends = np.append(starts[1:], len(outlines))
    out = np.zeros(len(outlines), bool)
    twos = starts[ends - starts == 2]
    for part in np.array_split(twos, len(twos) // 10_000 + 1):
        found = part[_may_link(outlines[part], outlines[part + 1], percent)] if len(part) else part
        out[found] = out[found + 1] = True
    for i, j in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
        if j - i > PAIRED:
            out[i:j] = True
            continue
        for one in range(i, j - 1):
            found = one + 1 + np.flatnonzero(_may_link(outlines[one:one + 1], outlines[one + 1:j], percent))
            if len(found):
                out[one] = out[found] = True
    return out


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Per text: ``key``, ``n_shingles`` (distinct word n-grams) and ``component_id``.

    Texts are linked if their sets share at least ``percent`` of a hundred of
    their union; ``component_id`` is the smallest integer ``key`` that links
    reach. Texts shorter than ``words`` are one n-gram. Null texts and texts
    without words have none and stay alone. Rows with equal keys are linked by
    that key; a row with a null key only takes its component from others.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    batches, buckets = total // BATCH_BYTES + 1, total // BUCKET_BYTES + 1
    order = commonness(rows, words)
    spread = F.coalesce(F.col("id"), F.xxhash64("text"))
    dealt = rows.withColumn("batch", F.pmod(F.xxhash64(spread), F.lit(batches)))

    def load(table: pa.Table) -> tuple[Sets, np.ndarray, np.ndarray]:
        """The batch's sets, the places of their first n-grams and those as gram numbers."""
        sets = Sets(table.column("text").combine_chunks(), words, order)
        first = sets.first(percent)
        return sets, first, grams.gram_numbers(mix(sets.codes[first]), buckets)

    def report(table: pa.Table) -> pa.Table:
        sets, first, numbers = load(table)
        return grams.report(table.column("batch")[0].as_py(), numbers, sets.name[sets.owner[first]])

    def outline(table: pa.Table, heard: pa.Table) -> pa.Table:
        """For each shared first n-gram: the set's name, size, the n-gram's place in it, bitmap and the n-grams before."""
        columns: dict[str, list] = {n: [] for n in ("bucket", "batch", "rows")}
        if len(table):
            sets, first, numbers = load(table)
            shared = grams.is_shared(numbers, heard)
            # Only n-grams that are shared can be where two sets meet earlier.
            first, numbers = first[shared], numbers[shared]
            owner = sets.owner[first]
            place = np.arange(len(first)) - np.searchsorted(owner, owner)
            lead = np.zeros((len(sets.size), EARLIER), np.uint64)
            early = place < EARLIER
            lead[owner[early], place[early]] = numbers[early] + np.uint64(1)
            before = np.where(np.arange(EARLIER) < place[:, None], lead[owner], 0).astype(np.uint64)
            size = sets.size[owner] | (first - sets.start[owner]) << 32
            flat = np.hstack([numbers[:, None], sets.name[owner].astype(np.uint64)[:, None],
                              size.astype(np.uint64)[:, None], sets.parity()[owner], before])
            flat = flat[np.argsort(numbers, kind="stable")]
            for b, i, j in grams.runs_of(grams.buckets_of(flat[:, 0])):
                for name, x in zip(columns, (b, table.column("batch")[0].as_py(), flat[i:j].tobytes())):
                    columns[name].append(x)
        return pa.table({n: pa.array(c, pa.binary() if n == "rows" else pa.int64()) for n, c in columns.items()})

    def choose(table: pa.Table) -> pa.Table:
        """The sets that must be sent to an n-gram's tree, told to a batch that has each."""
        parts = [np.frombuffer(x.as_py(), np.uint64).reshape(-1, 3 + PARITY_WORDS + EARLIER) for x in table.column("rows")]
        source = np.repeat(np.array(table.column("batch").to_pylist()), [len(p) for p in parts])
        flat = np.concatenate(parts)
        kept = np.lexsort((source, flat[:, 1], flat[:, 0]))
        flat, source = flat[kept], source[kept]
        new = np.ones(len(flat), bool)
        new[1:] = (flat[1:, :2] != flat[:-1, :2]).any(axis=1)
        flat, source = flat[new], source[new]
        wanted = possible(flat[:, 2:], grams.starts_of(flat[:, 0]), percent)
        chosen, source = flat[wanted, :2], source[wanted]
        back = np.argsort(source, kind="stable")
        parts = grams.runs_of(source[back])
        return pa.table({"batch": pa.array([b for b, _, _ in parts], pa.int64()),
                         "rows": pa.array([chosen[back][i:j].tobytes() for _, i, j in parts], pa.binary())})

    def send(table: pa.Table, asked: pa.Table) -> pa.Table:
        """The sets asked for, once for each bucket, with the n-grams at which they are wanted."""
        columns: dict[str, list] = {n: [] for n in ("bucket", "wanted", "names", "sizes", "codes")}
        if len(table) and len(asked):
            sets = Sets(table.column("text").combine_chunks(), words, order)
            pairs = np.concatenate([np.frombuffer(x.as_py(), np.uint64).reshape(-1, 2) for x in asked.column("rows")])
            pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
            for b, i, j in grams.runs_of(grams.buckets_of(pairs[:, 0])):
                names = np.unique(pairs[i:j, 1]).astype(np.int64)
                at = np.searchsorted(sets.name, names)
                codes = [sets.codes[s:s + n] for s, n in zip(sets.start[at].tolist(), sets.size[at].tolist())]
                for name, x in zip(columns, (b, pairs[i:j].tobytes(), names.tobytes(), sets.size[at].tobytes(),
                                             np.concatenate(codes).tobytes())):
                    columns[name].append(x)
        return pa.table({n: pa.array(c, pa.int64() if n == "bucket" else pa.binary()) for n, c in columns.items()})

    def join(table: pa.Table) -> pa.Table:
        """Links within each n-gram's tree, as stars."""
        sets: dict[int, tuple[int, ...]] = {}
        for names, sizes, codes in zip(*(table.column(n).to_pylist() for n in ("names", "sizes", "codes"))):
            codes, at = np.frombuffer(codes, np.uint64).tolist(), 0
            for name, size in zip(np.frombuffer(names, np.int64).tolist(), np.frombuffer(sizes, np.int64).tolist()):
                sets[name] = tuple(codes[at:at + size])
                at += size
        pairs = np.concatenate([np.frombuffer(x.as_py(), np.uint64).reshape(-1, 2) for x in table.column("wanted")])
        pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
        starts = grams.starts_of(pairs[:, 0])
        links, done = set(), set()
        for i, j in zip(starts.tolist(), np.append(starts[1:], len(pairs)).tolist()):
            names = pairs[i:j, 1].tolist()
            if (group := tuple(names)) in done:
                continue  # the same sets met at another n-gram
            done.add(group)
            for found in linked_groups([sets[n] for n in names], percent):
                links.update((names[found[0]], names[x]) for x in found[1:])
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def name_sets(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                sets = Sets(part.column(1), words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sets.name_of_text), pa.array(sets.size_of_text.astype(np.int64))],
                    names=["id", "name", "n_shingles"])

    heard = grams.answers(dealt.groupBy("batch").applyInArrow(report, grams.REPORT))
    outlines = dealt.groupBy("batch").cogroup(heard.groupBy("batch")).applyInArrow(
        outline, "bucket long, batch long, rows binary")
    asked = outlines.groupBy("bucket").applyInArrow(choose, "batch long, rows binary")
    sent = dealt.groupBy("batch").cogroup(asked.groupBy("batch")).applyInArrow(
        send, "bucket long, wanted binary, names binary, sizes binary, codes binary")
    links = sent.groupBy("bucket").applyInArrow(join, "a long, b long")
    named = rows.mapInArrow(name_sets, "id long, name long, n_shingles long")
    return label(named, links).select(F.col("id").alias(key), "n_shingles", "component_id")


def label(named: DataFrame, links: DataFrame) -> DataFrame:
    """Add to ``named`` (``id``, ``name``, ``n_shingles``) the component of each row from ``links`` between names."""
    least = named.where("n_shingles > 0 and id is not null").groupBy("name").agg(F.min("id").alias("least"))
    groups = components(links).withColumnRenamed("node", "name")
    least_in = (groups.join(least, "name").groupBy("component").agg(F.min("least").alias("reached")))
    groups = groups.join(least_in, "component").select("name", "reached")
    return (named.join(least, "name", "left").join(groups, "name", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(
            F.coalesce("reached", "least", "id"))))
