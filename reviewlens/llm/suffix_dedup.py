"""Removal of passages that an earlier document already holds, by a distributed sort of suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a
document with a smaller id. Not every suffix is needed for that: each such
string holds an anchor, the lowest-hashed gram of its windows, and equal strings
hold it at the same place. So only the suffixes at anchors are sorted, with the
few bytes before them.

1. Documents are dealt into batches. A batch reports the hashes of its anchors,
   and hears which of them another document has, too.
2. It sorts the suffixes at those anchors and sends them as front-coded runs,
   dealt by anchor, so that equal strings meet.
3. Runs are merged by a loser tree that keeps common-prefix lengths, so bytes
   known to be equal are never compared again. Those lengths then tell which
   strings are equal and which document holds each first.
4. The batches hear the first holders and remove what they hold later.

A suffix that many documents share is sent once for each batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import grams
from reviewlens.llm.grams import runs_of
from reviewlens.llm.words import mix, text_bytes

LENGTH = 50
GRAM = 20
WINDOW = LENGTH - GRAM + 1
#: Text bytes per batch, and per group of anchors that is merged together.
BATCH_BYTES, BUCKET_BYTES = 4 << 20, 16 << 20
_BLOCK = 1 << 16
_FACTORS = np.random.default_rng(50).integers(1, 1 << 63, 3, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _gram_codes(data: np.ndarray) -> np.ndarray:
    """A 64-bit code of the ``GRAM`` bytes from each position on; ``data`` has 32 spare bytes at its end."""
    size = len(data) - 32
    eight = np.empty(size + 16, np.uint64)
    for shift in range(8):
        part = data[shift:shift + (size + 23 - shift) // 8 * 8].view("<u8")
        eight[shift::8] = part[:len(eight[shift::8])]
    codes = eight[:size] * _FACTORS[0] + eight[8:size + 8] * _FACTORS[1] + eight[12:size + 12] * _FACTORS[2]
    codes ^= codes >> np.uint64(32)
    codes *= _FACTORS[1]
    return codes


class Batch:
    """Texts of a batch and the anchors of all their strings of ``LENGTH`` bytes.

    ``anchor`` is an anchor's position; it stands for the strings that start
    from ``farthest`` to ``nearest`` bytes before it.
    """

    def __init__(self, texts: pa.Array, ids: np.ndarray, buckets: int):
        self.data, self.bounds = text_bytes(texts)
        size = len(self.data)
        padded = np.concatenate([self.data, np.zeros(LENGTH + WINDOW + 32, np.uint8)])
        winner = np.full(size + 1, -1, np.int32 if size < 1 << 31 else np.int64)
        codes = np.empty(size, np.uint64)
        places = np.arange(_BLOCK + WINDOW, dtype=np.uint64)
        for at in range(0, size, _BLOCK):
            end = min(size, at + _BLOCK)
            found = _gram_codes(padded[at:end + WINDOW + 32])
            low = (found & np.uint64(0xFFFFFFFF00000000)) | places[:len(found)]  # ties go to the first
            for step in (1, 2, 4, 8, WINDOW - 16):
                low = np.minimum(low[:-step], low[step:])
            winner[at:end] = (low[:end - at] & np.uint64(0xFFFFFFFF)).astype(np.int64) + at
            codes[at:end] = found[:end - at]
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            winner[max(start, end - LENGTH + 1):end] = -1  # no whole string starts here
        first = np.flatnonzero(np.diff(winner, prepend=-1) != 0)
        last = np.append(first[1:], size) - 1
        real = winner[first] >= 0 if len(first) else np.zeros(0, bool)
        first, last = first[real], last[real]
        self.anchor = winner[first].astype(np.int64)
        self.farthest, self.nearest = self.anchor - first, self.anchor - last
        self.doc = ids[np.searchsorted(self.bounds, first, "right") - 1] if len(first) else np.zeros(0, np.int64)
        code = mix(codes[self.anchor])
        self.gram = grams.gram_numbers(code, buckets)
        self.bucket = grams.buckets_of(self.gram)
        self.padded = padded

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("anchor", "farthest", "nearest", "doc", "bucket", "gram"):
            setattr(self, name, getattr(self, name)[chosen])

    def suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct suffixes as rows of bytes, sorted within their buckets; each anchor's row; each row's bucket.

        A row holds the suffix, the bytes before the anchor from near to far, and both distances plus 1.
        """
        windows = np.lib.stride_tricks.sliding_window_view
        column = np.arange(LENGTH)
        right = np.where(column < (LENGTH - self.nearest)[:, None], windows(self.padded, LENGTH)[self.anchor], 0)
        before = np.concatenate([np.zeros(WINDOW - 1, np.uint8), self.padded])
        left = np.where(column[:WINDOW - 1] < self.farthest[:, None],
                        windows(before, WINDOW - 1)[self.anchor][:, ::-1], 0)
        rows = np.hstack([right, left, self.farthest[:, None] + 1, self.nearest[:, None] + 1]).astype(np.uint8)
        texts = np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
        _, place, back = np.unique(texts, return_index=True, return_inverse=True)
        order = np.argsort(self.bucket[place], kind="stable")
        moved = np.empty_like(order)
        moved[order] = np.arange(len(order))
        return rows[place][order], moved[back], self.bucket[place][order]


def front_code(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common-prefix length with the row before, and the bytes after that prefix, all rows joined."""
    differs = np.ones(rows.shape, bool)
    differs[1:] = rows[1:] != rows[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    common[:1] = 0
    return common.astype(np.uint8), rows[np.arange(rows.shape[1]) >= common[:, None]]


def front_decode(common: np.ndarray, tails: np.ndarray, width: int) -> np.ndarray:
    """The rows that ``front_code`` was given."""
    written = np.arange(width) >= common[:, None]
    rows = np.zeros(written.shape, np.uint8)
    rows[written] = tails
    source = np.maximum.accumulate(np.where(written, np.arange(len(rows))[:, None], 0), axis=0)
    return np.take_along_axis(rows, source, 0)


def merge_runs(runs: list[tuple[list[int], list[int]]], width: int = LENGTH) -> tuple[list[int], list[int], list[int]]:
    """Merge sorted runs of strings by a loser tree that keeps common-prefix lengths.

    A run lists its strings as big-endian numbers of ``width`` bytes, and the
    common-prefix length of each with the one before. Returns, in merged order,
    the run and the place there, and the common-prefix length with the string before.
    """
    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    done = 1 << (8 * width + 1)  # larger than any string
    values = [r[0] for r in runs]
    commons = [r[1] for r in runs]
    head = [v[0] if v else done for v in values] + [done] * (leaves - len(runs))
    share = [0] * leaves  # with the string that was output last, or with the winner that beat it
    at = [0] * leaves
    losers = [0] * leaves

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs whose strings are known to share no more than what ``share`` says."""
        x, y = head[a], head[b]
        if y < x or y == x and b < a:
            a, b = b, a
        share[b] = max(0, width - ((x ^ y).bit_length() + 7) // 8)
        return a, b

    winners = list(range(leaves))
    level = leaves // 2
    while level:
        following = []
        for i in range(level):
            winner, losers[level + i] = play(winners[2 * i], winners[2 * i + 1])
            following.append(winner)
        winners, level = following, level // 2
    run, common = winners[0], 0
    order, places, shared = [], [], []
    while head[run] != done:
        order.append(run)
        places.append(at[run])
        shared.append(common)
        at[run] += 1
        i = at[run]
        if i < len(values[run]):
            value, common = values[run][i], commons[run][i]
        else:
            value, common = done, 0
        head[run] = value
        node = (run + leaves) >> 1
        while node:
            other = losers[node]
            theirs = share[other]
            if theirs > common:  # shares more with the last output, so it is the smaller one
                losers[node], share[run] = run, common
                run, value, common = other, head[other], theirs
            elif theirs == common:
                rival = head[other]
                both = max(0, width - ((value ^ rival).bit_length() + 7) // 8)
                if rival < value:
                    losers[node], share[run] = run, both
                    run, value, common = other, rival, theirs
                else:
                    share[other] = both
            node >>= 1
    return order, places, shared


def first_holders(common: np.ndarray, left: np.ndarray, farthest: np.ndarray, nearest: np.ndarray,
                  doc: np.ndarray) -> np.ndarray:
    """The smallest document id that holds each string; a row per suffix, a column per distance to the anchor."""
    owners = np.repeat(doc[:, None], WINDOW, axis=1)
    before = np.zeros(len(doc), np.uint64)
    for distance in range(WINDOW):
        if distance:
            before = mix(before + left[:, distance - 1].astype(np.uint64) + np.uint64(1))
        same = np.cumsum(common < LENGTH - distance).astype(np.uint64)
        rows = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        key = mix(before[rows] ^ mix(same[rows]))
        order = np.argsort(key)
        starts = np.flatnonzero(np.diff(key[order], prepend=~key[order][:1]))
        if len(starts):
            least = np.minimum.reduceat(doc[rows][order], starts)
            owners[rows[order], distance] = np.repeat(least, np.diff(starts, append=len(order)))
    return owners


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove from every text what a document with a smaller integer ``key`` holds, too.

    Returns ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining UTF-8 bytes. Null texts are empty. Rows
    with equal keys keep what they share; a null key counts as the largest.
    Of other columns those in ``carry`` are kept.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       *[F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)])
    carried = rows.schema[2:]
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    batches, buckets = size // BATCH_BYTES + 1, size // BUCKET_BYTES + 1
    dealt = rows.withColumn("batch", F.pmod(F.xxhash64("id"), F.lit(batches)))

    def load(table: pa.Table) -> Batch:
        ids = table.column("id").combine_chunks().fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        return Batch(table.column("text").combine_chunks(), ids, buckets)

    def report(table: pa.Table) -> pa.Table:
        batch = load(table)
        return grams.report(table.column("batch")[0].as_py(), batch.gram, batch.doc)

    def marked(table: pa.Table, answers: pa.Table) -> Batch:
        """The batch with only those anchors that another document has, too."""
        batch = load(table)
        batch.keep(grams.is_shared(batch.gram, answers))
        return batch

    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        columns: dict[str, list] = {n: [] for n in ("bucket", "batch", "common", "tails", "rest", "docs")}
        batch = marked(table, answers) if len(table) else None
        if batch is not None and len(batch.anchor):
            suffixes, row, bucket = batch.suffixes()
            least = np.full(len(suffixes), np.iinfo(np.int64).max)
            np.minimum.at(least, row, batch.doc)
            for b, i, j in runs_of(bucket):
                common, tails = front_code(suffixes[i:j, :LENGTH])
                for name, x in (("bucket", b), ("batch", table.column("batch")[0].as_py()),
                                ("common", common.tobytes()), ("tails", tails.tobytes()),
                                ("rest", suffixes[i:j, LENGTH:].tobytes()), ("docs", least[i:j].tobytes())):
                    columns[name].append(x)
        return pa.table({n: pa.array(c, pa.int64() if n in ("bucket", "batch") else pa.binary())
                         for n, c in columns.items()})

    def merge(table: pa.Table) -> pa.Table:
        runs, rest = [], []
        for common, tails, other in zip(*(table.column(n).to_pylist() for n in ("common", "tails", "rest"))):
            common = np.frombuffer(common, np.uint8)
            data = front_decode(common, np.frombuffer(tails, np.uint8), LENGTH).tobytes()
            runs.append(([int.from_bytes(data[i:i + LENGTH]) for i in range(0, len(data), LENGTH)], common.tolist()))
            rest.append(np.frombuffer(other, np.uint8).reshape(len(common), -1))
        run, place, common = (np.array(x, np.int64) for x in merge_runs(runs))
        starts = np.cumsum([0, *(len(r) for r in rest)])
        flat = starts[run] + place
        rest = np.concatenate(rest)[flat]
        doc = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in table.column("docs")])[flat]
        farthest, nearest = rest[:, -2].astype(np.int64) - 1, rest[:, -1].astype(np.int64) - 1
        owners = first_holders(common, rest[:, :-2], farthest, nearest, doc)
        distance = np.arange(WINDOW)
        inside = (distance >= nearest[:, None]) & (distance <= farthest[:, None])
        told = ((owners < doc[:, None]) & inside).any(axis=1)  # the others are first holders themselves
        new = inside.copy()
        new[:, 1:] &= (owners[:, 1:] != owners[:, :-1]) | ~inside[:, :-1]
        row, start = np.nonzero(new & told[:, None])
        end = np.append(start[1:], 0)
        end = np.where(np.append(row[1:], -1) == row, end - 1, farthest[row]) if len(row) else end[:0]
        owner, order = owners[row, start], np.argsort(run[row], kind="stable")
        parts = runs_of(run[row][order])
        batches_of, bucket = table.column("batch").to_pylist(), table.column("bucket")[0].as_py()
        spans = np.stack([start, end], axis=1).astype(np.uint8)[order]
        place, owner = place[row][order].astype("<u4"), owner[order]
        return pa.table({
            "batch": pa.array([batches_of[r] for r, _, _ in parts], pa.int64()),
            "bucket": pa.array([bucket] * len(parts), pa.int64()),
            "marks": pa.array([None] * len(parts), pa.binary()),
            "places": pa.array([place[i:j].tobytes() for _, i, j in parts], pa.binary()),
            "spans": pa.array([spans[i:j].tobytes() for _, i, j in parts], pa.binary()),
            "owners": pa.array([owner[i:j].tobytes() for _, i, j in parts], pa.binary())})

    def cut(table: pa.Table, heard: pa.Table) -> pa.Table:
        is_mark = heard.column("marks").is_valid()
        batch = marked(table, heard.filter(is_mark))
        covered = np.zeros(len(batch.data) + 1, np.int32)
        if len(batch.anchor):
            suffixes, row, bucket = batch.suffixes()
            begin = {b: i for b, i, _ in runs_of(bucket)}
            told = heard.filter(pa.compute.invert(is_mark)).to_pylist()
            place = np.concatenate([np.zeros(0, np.int64), *(
                begin[t["bucket"]] + np.frombuffer(t["places"], "<u4").astype(np.int64) for t in told)])
            spans = np.concatenate([np.zeros((0, 2), np.uint8), *(
                np.frombuffer(t["spans"], np.uint8).reshape(-1, 2) for t in told)]).astype(np.int64)
            owner = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(t["owners"], np.int64) for t in told)])
            least = np.full(len(suffixes), np.iinfo(np.int64).max)
            np.minimum.at(least, row, batch.doc)
            own = np.setdiff1d(np.arange(len(suffixes)), place)
            place = np.concatenate([place, own])
            spans = np.concatenate([spans, suffixes[own][:, [-1, -2]].astype(np.int64) - 1])
            owner = np.concatenate([owner, least[own]])
            order = np.argsort(place, kind="stable")
            number = np.bincount(place, minlength=len(suffixes))
            each, start = number[row], (np.cumsum(number) - number)[row]
            anchor = np.repeat(np.arange(len(row)), each)
            told_by = order[np.arange(each.sum()) + np.repeat(start - np.cumsum(each) + each, each)]
            late = owner[told_by] < batch.doc[anchor]
            anchor, told_by = batch.anchor[anchor[late]], told_by[late]
            covered += np.bincount(anchor - spans[told_by, 1], minlength=len(covered)).astype(np.int32)
            covered -= np.bincount(anchor - spans[told_by, 0] + LENGTH, minlength=len(covered)).astype(np.int32)
        gone = np.cumsum(covered[:-1]) > 0
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        first[batch.bounds[:-1][batch.bounds[:-1] < len(gone)]] |= gone[batch.bounds[:-1][batch.bounds[:-1] < len(gone)]]
        totals = [np.diff(np.concatenate([[0], np.cumsum(x)])[batch.bounds]) for x in (gone, first)]
        kept = batch.data[~gone].tobytes()
        ends = np.cumsum(np.diff(batch.bounds) - totals[0]).tolist()
        return pa.table({
            "id": table.column("id"), "n_bytes": np.diff(batch.bounds), "n_removed": totals[0].astype(np.int64),
            "n_spans": totals[1].astype(np.int64),
            "kept": pa.array([kept[i:j] for i, j in zip([0, *ends], ends)], pa.binary()),
            **{f.name: table.column(f.name) for f in carried}})

    marks = grams.answers(dealt.groupBy("batch").applyInArrow(report, grams.REPORT))
    runs = dealt.groupBy("batch").cogroup(marks.groupBy("batch")).applyInArrow(
        send, "bucket long, batch long, common binary, tails binary, rest binary, docs binary")
    holders = runs.groupBy("bucket").applyInArrow(
        merge, "batch long, bucket long, marks binary, places binary, spans binary, owners binary")
    heard = marks.unionByName(holders, allowMissingColumns=True)
    found = dealt.groupBy("batch").cogroup(heard.groupBy("batch")).applyInArrow(
        cut, ", ".join(["id long, n_bytes long, n_removed long, n_spans long, kept binary",
                        *(f"{f.name} {f.dataType.simpleString()}" for f in carried)]))
    return found.withColumnsRenamed({"id": key} | {f"carried_{i}": c for i, c in enumerate(carry)})
