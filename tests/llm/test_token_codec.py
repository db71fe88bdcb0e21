import hashlib
import os
import struct

import pytest
from tokenizers import Tokenizer

from reviewlens.llm import bpe, packing

ODD_TEXTS = [None, "", " ", "\n\t ", "Hello, world's END", "don't I'LL we've", "x" * 5000, "ab " * 4000,
             "<|startoftext|> a <|endoftext|><|endoftext|>b", "ΑΣ ΣΑΣ straße İstanbul ﬁn", "é é ẛ̣",
             "漢字かな交じり文 12345 ٣٤", "a\x1cb\x1db\x85c d​e", "🙂🙃👩‍👩‍👧", "\x00\x01", "1234567890" * 30,
             "internationalization antidisestablishmentarianism", "!!!??? ...---...", "Straße straße", "a b"]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(bpe.default_vocabulary())
    found.no_truncation()
    found.no_padding()
    return found


def check(spark, docs, rows, tokenizer):
    encoded = bpe.encode(docs, bpe.default_vocabulary())
    got = sorted(((r.doc_id, bytes(r.token_ids), r.decoded) for r in
                  bpe.decode(encoded, bpe.default_vocabulary()).collect()), key=repr)
    want = []
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids, skip_special_tokens=False)))
    assert got == sorted(want, key=repr)


def test_codec_equals_tokenizer_on_odd_texts(spark, documents, tokenizer):
    rows = [*enumerate(ODD_TEXTS), (3, "twice"), (3, "twice"), (None, "no key")]
    check(spark, documents(rows), rows, tokenizer)


def test_codec_equals_tokenizer_on_rare_marks(spark, documents, tokenizer):
    """Marks that newer Unicode data puts in another order than the tokenizer does."""
    rows = list(enumerate(f"a{x}{y}b \u0d15{y}{x}" for x in "\u07fd\u0d3c\u0316" for y in "\u0301\u0323\u07fd"))
    check(spark, documents(rows), rows, tokenizer)


def test_codec_equals_tokenizer_on_stored_documents(spark, tokenizer, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    check(spark, docs, [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], tokenizer)


def test_codec_of_empty_table(documents):
    encoded = bpe.encode(documents([]), bpe.default_vocabulary())
    assert bpe.decode(encoded, bpe.default_vocabulary()).count() == 0


def placed(docs):
    return packing.pack(packing.token_pieces(docs, bpe.default_vocabulary())).collect()


def test_packing_is_whole_gapless_and_tight(spark, tokenizer, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = placed(docs)
    lengths = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1
               for r in docs.select("doc_id", "text").collect()}
    by_document, by_sequence = {}, {}
    for r in rows:
        by_document.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sorted(p) for i, p in by_document.items()} == {
        i: [(k, at, min(2048, n - at)) for k, at in enumerate(range(0, n, 2048))] for i, n in lengths.items()}
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(by_sequence) <= -(-sum(lengths.values()) // 2048) * 1.02 + 1


def test_packing_odd_rows(documents):
    assert placed(documents([])) == []
    rows = placed(documents([(1, None), (1, None), (None, ""), (2, "same text"), (2, "same text")]))
    assert sorted(r.length for r in rows)[:3] == [1, 1, 1] and len(rows) == 5
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5


def test_large_items_are_paired():
    runs = packing.plan_places({1500: 3, 548: 3, 1100: 2, 900: 2, 1024: 3, 48: 2})
    assert runs["sequence"].max() < 7  # 3 of 1500+548, 2 of 1100+900+48, 2 for three of 1024


def test_digest_is_of_little_endian_ids(spark, documents, tokenizer):
    row = bpe.encode(documents([(1, "hello world")]), bpe.default_vocabulary()).first()
    ids = tokenizer.encode("hello world", add_special_tokens=False).ids
    assert hashlib.sha256(row.token_ids).digest() == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).digest()
