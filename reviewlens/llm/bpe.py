"""Byte-pair encoding and decoding of whole texts by speculation and verification.

Merging byte pairs one by one is exact but slow. Here a greedy longest match
proposes the tokens of every new word at once. A proposal is the true encoding
exactly if no merge could ever have crossed the border of two neighbouring
tokens, which numpy checks for all distinct neighbour pairs of a batch. Only
words with a failing pair are merged step by step.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: lower case,
white space dropped, the last symbol of a word marked by a suffix. Its content
travels with the task, so executors need no copy of the file.
"""

from __future__ import annotations

import ctypes
import heapq
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import normalizers

VOCABULARY_FILE = "word_bpe_49k.json"
#: White space as the vocabulary's own pattern sees it (Unicode's White_Space).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Control characters at which Python splits words although they are no white space.
CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Composes marks by the same Unicode data as the vocabulary's tokenizer; Python's own data is newer.
COMPOSED = normalizers.NFC()
LIBC = ctypes.CDLL(None)
NEVER = np.iinfo(np.int64).max
#: Words kept per task before the memory is emptied, and characters per inner batch.
CACHED_WORDS = 300_000
#: Words up to these lengths are merged together, longer ones alone.
MERGE_WIDTHS = (10, 16, 32)
BATCH_CHARS = 1_000_000


def default_vocabulary() -> str:
    """The word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def _byte_symbols() -> list[str]:
    """One printable character per byte: printable Latin-1 stands for itself, the rest follows from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    table = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}
    return [table[b] for b in range(256)]


class WordBpe:
    """Encoder for one word-end vocabulary, given as its JSON text."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.suffix = model["end_of_word_suffix"]
        if not self.suffix or data.get("decoder"):
            raise ValueError("the vocabulary must mark word ends by a suffix and name no decoder")
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.symbols = _byte_symbols()
        specials = "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True))
        self.special_pattern = regex.compile(f"({specials})") if specials else None
        self.word_pattern = regex.compile(
            rf"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
        self._load_trie()
        self._load_merges(model["merges"], size)
        self.forget_words()
        self.checked_pairs = np.zeros(0, np.int64)
        self.checked_fits = np.zeros(0, bool)

    def _load_merges(self, merges: list, size: int) -> None:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([self.ids[a] for a, _ in pairs], np.int64)
        right = np.array([self.ids[b] for _, b in pairs], np.int64)
        made = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        self.size = size
        keys = left * size + right
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self.made, self.made_ids = made.tolist(), made
        self.byte_ids = np.array([self.ids[x] for x in self.symbols], np.int64)
        self.final_byte_ids = np.array([self.ids[x + self.suffix] for x in self.symbols], np.int64)
        order = np.argsort(keys)
        self.merge_keys, self.merge_ranks = keys[order], order.astype(np.int64)
        self.right_edges = self._edges(made, right, size)
        self.left_edges = self._edges(made, left, size)
        self.sound = np.ones(size, bool)
        crossed = self._crossed(left, right, inside=True)
        self.sound[made[crossed]] = False
        for i in range(len(made)):  # a token is only as sound as its parts
            self.sound[made[i]] &= self.sound[left[i]] & self.sound[right[i]]

    @staticmethod
    def _edges(made: np.ndarray, part: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per depth: the piece at a token's edge and the rank of the merge that consumes it (-1: no piece)."""
        inner, rank = np.full(size, -1, np.int64), np.full(size, NEVER, np.int64)
        inner[made], rank[made] = part, np.arange(len(made))
        piece, until, levels = np.arange(size), np.full(size, NEVER, np.int64), []
        while (piece >= 0).any():
            levels.append((piece, until))
            there = np.maximum(piece, 0)
            piece, until = np.where(piece >= 0, inner[there], -1), rank[there]
        return levels

    def _crossed(self, a: np.ndarray, b: np.ndarray, inside: bool = False) -> np.ndarray:
        """Whether a merge would have crossed the border between tokens ``a`` and ``b``.

        An edge piece of ``a`` and one of ``b`` merge if their rank comes before
        the merges that consume them; of equal merges the left one comes first.
        With ``inside``, the merge of ``a`` and ``b`` themselves is expected.
        """
        out = np.zeros(len(a), bool)
        for i, (pieces, until_a) in enumerate(self.right_edges):
            for j, (others, until_b) in enumerate(self.left_edges):
                if inside and i == j == 0:
                    continue
                x, y = pieces[a], others[b]
                at = np.flatnonzero((x >= 0) & (y >= 0) & ~out)
                if not len(at):
                    continue
                key = x[at] * self.size + y[at]
                where = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
                rank = np.where(self.merge_keys[where] == key, self.merge_ranks[where], NEVER)
                out[at] |= (rank < until_a[a[at]]) & (rank <= until_b[b[at]]) & (rank < NEVER)
        return out

    def fits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each token pair can stand side by side; every distinct pair is checked once."""
        keys, back = np.unique(a * self.size + b, return_inverse=True)
        at = np.minimum(np.searchsorted(self.checked_pairs, keys), max(len(self.checked_pairs) - 1, 0))
        known = self.checked_pairs[at] == keys if len(self.checked_pairs) else np.zeros(len(keys), bool)
        result = np.zeros(len(keys), bool)
        if known.any():
            result[known] = self.checked_fits[at[known]]
        fresh = keys[~known]
        if len(fresh):
            result[~known] = ~self._crossed(fresh // self.size, fresh % self.size)
            pairs = np.concatenate([self.checked_pairs, fresh])
            order = np.argsort(pairs)
            self.checked_pairs = pairs[order]
            self.checked_fits = np.concatenate([self.checked_fits, result[~known]])[order]
        return result[back]

    def _load_trie(self) -> None:
        """Token strings as a byte trie; only nodes with several children have a row of 256 links."""
        byte_of = {s: b for b, s in enumerate(self.symbols)}
        links: list[dict[int, int]] = [{}]
        inner, final = [-1], [-1]
        for token, i in self.ids.items():
            ends = token.endswith(self.suffix) and token != self.suffix
            node = 0
            for symbol in token.removesuffix(self.suffix) if ends else token:
                node = links[node].setdefault(byte_of[symbol], len(links))
                if node == len(links):
                    links.append({})
                    inner.append(-1)
                    final.append(-1)
            (final if ends else inner)[node] = i
        self.inner, self.final = np.array(inner, np.int32), np.array(final, np.int32)
        self.row = np.zeros(len(links), np.int32)
        self.only_byte, self.only_child = np.full(len(links), -1, np.int16), np.zeros(len(links), np.int32)
        single = [n for n, x in enumerate(links) if len(x) == 1]
        self.only_byte[single] = [b for n in single for b in links[n]]
        self.only_child[single] = [c for n in single for c in links[n].values()]
        parents = [n for n, x in enumerate(links) if len(x) > 1]
        self.row[parents] = np.arange(1, len(parents) + 1)  # row 0 leads nowhere
        self.links = np.zeros((len(parents) + 1, 256), np.int32)
        for r, n in enumerate(parents, 1):
            self.links[r, list(links[n])] = list(links[n].values())
        self.links = self.links.ravel()

    def _propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest match over the bytes of all words at once: flat tokens and tokens per word.

        The last byte of a word only matches as a word end, so a token that
        reaches it must be one that carries the suffix.
        """
        data = np.frombuffer("\n".join(words).encode("utf-8", "replace") + b"\n", np.uint8)
        ends = np.flatnonzero(data == 10)
        start = np.concatenate([[0], ends[:-1] + 1])
        open_words = np.arange(len(words))
        owners, found = [], []
        while len(open_words):
            end = ends[open_words]
            token, reach = np.full(len(open_words), -1, np.int32), start.copy()
            at, live, node = start.copy(), np.arange(len(open_words)), np.zeros(len(open_words), np.int32)
            while len(live):
                byte = data[at]
                node = np.where(self.only_byte[node] == byte, self.only_child[node],
                                self.links[self.row[node] * 256 + byte])
                at = at + 1
                last = at == end[live]
                hit = np.where(last, self.final[node], self.inner[node])
                good = (hit >= 0) & (node > 0)
                token[live[good]], reach[live[good]] = hit[good], at[good]
                on = (node > 0) & ~last
                live, node, at = live[on], node[on], at[on]
            owners.append(open_words)
            found.append(token)
            more = reach < end
            open_words, start = open_words[more], reach[more]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(found)[order].astype(np.int64), np.bincount(owner, minlength=len(words))

    def merge(self, word: str) -> list[int]:
        """The exact encoding: always the earliest merge rule, leftmost first."""
        symbols = [self.symbols[x] for x in word.encode("utf-8", "replace")]
        symbols[-1] += self.suffix
        parts: list[int] = [self.ids[s] for s in symbols]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank_of, size, made = self.rank_of, self.size, self.made
        heap = [(r, i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (r := rank_of.get(a * size + b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= len(parts) or rank_of.get(parts[i] * size + parts[j]) != rank:
                continue
            parts[i], parts[j], after[i] = made[rank], -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
                if (r := rank_of.get(parts[i] * size + parts[after[i]])) is not None:
                    heapq.heappush(heap, (r, i))
            if before[i] >= 0 and (r := rank_of.get(parts[before[i]] * size + parts[i])) is not None:
                heapq.heappush(heap, (r, before[i]))
        return [p for p in parts if p >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge rule for each pair of neighbours, NEVER without a rule or a neighbour."""
        key = left * self.size + right
        where = np.minimum(np.searchsorted(self.merge_keys, key), len(self.merge_keys) - 1)
        return np.where((self.merge_keys[where] == key) & (right >= 0), self.merge_ranks[where], NEVER)

    def merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Exact encodings of short words, one merge a word in each step: flat tokens and tokens per word."""
        data = np.frombuffer("\n".join(words).encode("utf-8", "replace") + b"\n", np.uint8)
        ends = np.flatnonzero(data == 10)
        lengths = np.diff(ends, prepend=-1) - 1
        width = int(lengths.max()) + 1
        parts = np.full((len(words), width), -1, np.int64)
        inside = np.arange(width) < lengths[:, None]
        parts[inside] = self.byte_ids[data[data != 10]]
        parts[np.arange(len(words)), lengths - 1] = self.final_byte_ids[data[ends - 1]]
        ranks = np.full_like(parts, NEVER)
        ranks[:, :-1] = self._ranks(parts[:, :-1], parts[:, 1:])
        rows, columns, out = np.arange(len(words)), np.arange(width), parts.copy()
        while len(rows):
            at = ranks.argmin(axis=1)
            line = np.arange(len(rows))
            best = ranks[line, at]
            more = best < NEVER
            out[rows[~more]] = parts[~more]
            rows, parts, ranks, at, best = rows[more], parts[more], ranks[more], at[more], best[more]
            line = np.arange(len(rows))
            moved = np.minimum(columns + (columns > at[:, None]), width - 1)  # closes the gap
            parts, ranks = np.take_along_axis(parts, moved, 1), np.take_along_axis(ranks, moved, 1)
            parts[line, at] = self.made_ids[best]
            ranks[line, at] = self._ranks(parts[line, at], parts[line, np.minimum(at + 1, width - 1)])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self._ranks(parts[left, at[left] - 1], parts[left, at[left]])
        return out[out >= 0], (out >= 0).sum(axis=1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat token ids and tokens per word: proposed, verified, and merged only where a border fails."""
        flat, counts = self._propose(words)
        owner = np.repeat(np.arange(len(words)), counts)
        bad = np.zeros(len(words), bool)
        bad[owner[~self.sound[flat]]] = True
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        if len(inner):
            bad[owner[inner[~self.fits(flat[inner], flat[inner + 1])]]] = True
        failed = np.flatnonzero(bad)
        if len(failed):
            size = np.array([len(words[i]) for i in failed.tolist()])
            keep = ~bad[owner]
            owners, tokens = [owner[keep]], [flat[keep]]
            for low, high in zip((0, *MERGE_WIDTHS), MERGE_WIDTHS):
                if len(some := failed[(size > low) & (size <= high)]):
                    exact, lengths = self.merge_all([words[i] for i in some.tolist()])
                    owners.append(np.repeat(some, lengths))
                    tokens.append(exact)
            for i in failed[size > MERGE_WIDTHS[-1]].tolist():
                tokens.append(np.array(self.merge(words[i]), np.int64))
                owners.append(np.full(len(tokens[-1]), i))
            owner, flat = np.concatenate(owners), np.concatenate(tokens)
            order = np.argsort(owner, kind="stable")
            flat, counts = flat[order], np.bincount(owner, minlength=len(words))
        return flat, counts

    def forget_words(self) -> None:
        """Free the memory for learned words; a worker goes on to other tasks."""
        self.codes: dict[str, int] = {}
        self.store: list[np.ndarray] = []
        self.starts: list[np.ndarray] = []
        self.stored = 0
        if hasattr(LIBC, "malloc_trim"):  # the system gets it back, as the executor's heap may need it
            LIBC.malloc_trim(0)

    def _learn(self, chunks: list[str]) -> None:
        """Encode new white-space separated chunks and keep their ids."""
        joined = "\n".join(chunks)
        if not joined.isascii():
            joined = COMPOSED.normalize_str(joined)
        words = self.word_pattern.findall(_lower(joined) + "\n")
        known = {w: i for i, w in enumerate(dict.fromkeys(["\n", *words]))}
        codes = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        del known["\n"]
        if known:
            flat, counts = self.encode_words(list(known))
        else:
            flat, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        counts = np.concatenate([[0], counts])
        tokens, lengths = _gather(flat, np.cumsum(counts) - counts, counts, codes)
        ends = np.cumsum(lengths)[codes == 0]
        self.codes.update(zip(chunks, range(len(self.codes), len(self.codes) + len(chunks))))
        self.store.append(tokens.astype(np.uint32))
        self.starts.append(self.stored + np.concatenate([[0], ends[:-1]]))
        self.stored += len(tokens)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of texts that hold no special token."""
        split = [self._chunks(t) for t in texts]
        counts = [len(c) for c in split]
        chunks = list(chain.from_iterable(split))
        if len(self.codes) > CACHED_WORDS:
            self.forget_words()
        fresh = list(set(chunks).difference(self.codes))
        if fresh:
            self._learn(fresh)
        if not chunks:
            return [np.zeros(0, np.uint32) for _ in texts]
        codes = np.fromiter(map(self.codes.__getitem__, chunks), np.int64, len(chunks))
        self.store, self.starts = [np.concatenate(self.store)], [np.concatenate(self.starts)]
        starts = self.starts[0]
        lengths = np.diff(starts, append=self.stored)
        flat, each = _gather(self.store[0], starts, lengths, codes)
        ends = np.concatenate([[0], np.cumsum(each)])
        bounds = ends[np.concatenate([[0], np.cumsum(counts)])]
        return [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def _chunks(self, text: str) -> list[str]:
        if CONTROL_SEPARATORS.search(text):
            return regex.findall(f"[^{SPACE}]+", text)
        return text.split()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids (uint32) of each text; special tokens written out in a text keep their own id."""
        if self.special_pattern is None or not any(s in t for t in texts for s in self.special):
            return self._plain(texts)
        out = []
        for text in texts:
            parts = self.special_pattern.split(text)
            plain = iter(self._plain(parts[::2]))
            ids = [np.array([self.special[p]], np.uint32) if i % 2 else next(plain)
                   for i, p in enumerate(parts)]
            out.append(np.concatenate(ids))
        return out


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
            codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of ``flat`` that ``codes`` name, one after the other, and the length of each."""
    each = lengths[codes]
    ends = np.cumsum(each)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[codes] - ends + each, each)], each


def _lower(text: str) -> str:
    """Lower case letter by letter: a sigma that ends a word gets no form of its own."""
    return "".join(c.lower() for c in text) if "Σ" in text else text.lower()


def in_batches(texts: Iterable[str | None], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Lists of texts of about ``limit`` characters, one text at least; null becomes empty."""
    batch, chars = [], 0
    for text in texts:
        batch.append(text or "")
        chars += len(batch[-1])
        if chars >= limit:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


@lru_cache(maxsize=2)
def shared(spec: str) -> WordBpe:
    """One encoder for all tasks that a Python worker runs."""
    return WordBpe(spec)


@lru_cache(maxsize=2)
def token_strings(spec: str) -> dict[int, str]:
    """Each id's own string, special tokens included; all that decoding needs."""
    data = json.loads(spec)
    return {i: token for token, i in data["model"]["vocab"].items()} | {
        t["id"]: t["content"] for t in data["added_tokens"]}


def read_vocabulary(vocabulary: str) -> str:
    with open(vocabulary, encoding="utf-8") as f:
        return f.read()


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts: ``key`` and ``token_ids``, little-endian unsigned 32-bit ids as binary.

    Null and empty texts give no ids. Rows with a null or repeated key are
    encoded like any other. Other columns are left out, so their names don't matter.
    """
    spec = read_vocabulary(vocabulary)

    def run(batches):
        bpe = shared(spec)
        for batch in batches:
            done = 0
            for texts in in_batches(x.as_py() for x in batch.column(1)):
                ids = [x.astype("<u4").tobytes() for x in bpe.encode(texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(ids)), pa.array(ids, pa.binary())],
                    names=[key, "token_ids"])
                done += len(ids)
        bpe.forget_words()

    rows = docs.select(F.col(key), F.col(text))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, token_ids binary")


def decode(encoded: DataFrame, vocabulary: str, key: str = "doc_id") -> DataFrame:
    """Decode ``token_ids`` as ``encode`` makes them: ``key``, ``token_ids`` and ``decoded``.

    Null or empty ids give an empty text.
    """
    spec = read_vocabulary(vocabulary)

    def run(batches):
        tokens = token_strings(spec)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in part.column(1))
                texts = [" ".join([tokens[i] for i in each]) for each in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[key, "token_ids", "decoded"])

    rows = encoded.select(F.col(key), "token_ids")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, token_ids binary, decoded string")
