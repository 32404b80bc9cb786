"""Encoders, token files and packing against the tokenizers library and exact round trips."""

import itertools
import random
import timeit
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from chainloom.llm import packing, token_store, trie_bpe
from chainloom.llm.subwords import _PIECE, encoder

from .conftest import ODD_TEXTS


def test_cached_encoder_equals_library(byte_bpe, sample_docs):
    texts = ODD_TEXTS + [r.text for r in sample_docs.limit(100).collect()]
    library, encode = Tokenizer.from_file(byte_bpe), encoder(byte_bpe)
    for text in texts:
        assert encode(text).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_encoder_takes_no_time_for_special_tokens(byte_bpe):
    word = " international"
    ranks = {bytes([b]): b for b in range(256)} | {word.encode(): 256}
    plain, encode, text = Encoding("words", pat_str=_PIECE, mergeable_ranks=ranks, special_tokens={}), encoder(byte_bpe), word * 20_000

    def seconds(run):
        return min(timeit.repeat(lambda: run(text), number=1, repeat=7))

    assert seconds(encode) < 2 * seconds(plain.encode_ordinary)


def test_trie_encoding_equals_library(word_bpe, make_docs, sample_docs):
    rng = random.Random(0)
    words = ["".join(rng.choice("abeinorst'é1 ") for _ in range(rng.randint(1, 14))) for _ in range(3000)]
    texts = ODD_TEXTS + words + [r.text for r in sample_docs.limit(100).collect()]
    library = Tokenizer.from_file(word_bpe)
    coded = trie_bpe.decode_ids(trie_bpe.encode_texts(make_docs(texts), word_bpe), word_bpe)
    found = {r.doc_id: r for r in coded.collect()}
    assert len(found) == len(texts)
    assert sorted(trie_bpe.encode_texts(make_docs(texts), word_bpe, decoded=True).collect()) == sorted(found.values())
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[k].ids == ids
        assert found[k].decoded == library.decode(ids, skip_special_tokens=False)


def test_trie_encoding_of_rare_characters(word_bpe):
    """Letters, cases and marks that Unicode versions class differently, beside every 97th character."""
    points = [0x0C5C, 0x1C89, 0x7F, 0x85, 0x0130, 0x03C2, 0x212A, *range(0, 0xD800, 97), *range(0xE000, 0x110000, 97)]
    texts = [f"a{chr(p)}b {chr(p)} {chr(p)}1 e\u0301{chr(p)}" for p in points]
    library, own = Tokenizer.from_file(word_bpe), trie_bpe.codec(word_bpe)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode(texts)] == expected


@pytest.mark.parametrize("ids", [[], [1], [5] * 1001, [5] * 999 + [7, 8] * 50, list(range(300)) * 4])
def test_grammar_round_trip_and_random_access(ids):
    ids = np.array(ids, np.uint32)
    rules, symbols = token_store.compress(ids, 1000)
    assert token_store.expand(rules, symbols, 1000).tolist() == ids.tolist()
    width, data = token_store.pack_symbols(symbols)
    shard = {"rules": rules.tobytes(), "spans": token_store.rule_spans(rules, 1000).tobytes(), "n_plain": 1000,
             "width": width, "symbols": data, "lengths": [len(ids)]}
    for start, stop in itertools.product(range(0, len(ids) + 1, 97), repeat=2):
        if start <= stop:
            assert token_store.read_range(shard, start, stop).tolist() == ids[start:stop].tolist()
    if len(ids) > 900:
        assert len(symbols) < len(ids) / 10


def test_no_frequent_pair_is_left():
    rng = np.random.default_rng(5)
    texts = [np.zeros(999, "<u4"), rng.integers(0, 3, 2_000), rng.zipf(1.3, 30_000) % 900, np.tile(rng.integers(0, 50, 40), 60), np.arange(3)]
    for ids in texts:
        rules, symbols = token_store.compress(ids, 1_000)
        assert (token_store.expand(rules, symbols, 1_000) == ids).all()
        taken, counts, previous = -1, Counter(), None
        for k, pair in enumerate(zip(symbols.tolist(), symbols[1:].tolist())):
            if pair != previous or k > taken + 1:  # pairs of a run that do not overlap
                counts[pair] += 1
                taken = k
            previous = pair
        assert max(counts.values(), default=0) < token_store.FREQUENT


def test_token_files_round_trip(spark, byte_bpe, make_docs, sample_docs, scratch_dir):
    texts = ODD_TEXTS + [r.text for r in sample_docs.limit(200).collect()]
    docs = make_docs(texts).repartition(5)
    token_store.write_token_files(docs, f"{scratch_dir}/t", byte_bpe, 2, shard_tokens=5_000)
    found = token_store.read_token_files(spark, f"{scratch_dir}/t").orderBy("doc_id").collect()
    encode, start = encoder(byte_bpe), 0
    assert [r.doc_id for r in found] == list(range(len(texts)))
    for row, text in zip(found, texts):
        ids = [*encode(text).tolist(), 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_tables(spark, byte_bpe, word_bpe, make_docs, scratch_dir):
    none = make_docs([]).limit(0)
    token_store.write_token_files(none, f"{scratch_dir}/t", byte_bpe, 2)
    assert token_store.read_token_files(spark, f"{scratch_dir}/t").count() == 0
    assert packing.pack(packing.token_pieces(none, byte_bpe, 2)).count() == 0
    assert trie_bpe.encode_texts(none, word_bpe).count() == 0


def test_fullest_combination_is_fullest():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(0, 20)
        sums = (sum(n * k for n, k in zip(counts, pick)) for pick in itertools.product(*[range(c + 1) for c in counts.values()]))
        chosen = packing.fullest_combination(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_packing_places_every_token_once(byte_bpe, make_docs, sample_docs):
    texts = ODD_TEXTS + [r.text for r in sample_docs.limit(300).collect()] + ["same text"] * 500
    pieces = packing.token_pieces(make_docs(texts), byte_bpe, 2, 256).withColumn("offset", F.lit("replaced"))
    rows = packing.pack(pieces, 256).orderBy("sequence_id", "offset").collect()
    encode = encoder(byte_bpe)
    by_doc, filled = {}, {}
    for r in rows:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        by_doc.setdefault(r.doc_id, []).append(r)
    assert max(filled.values()) <= 256
    assert len(filled) <= 1.03 * sum(filled.values()) / 256 + 1
    for k, text in enumerate(texts):
        own = sorted(by_doc[k], key=lambda r: r.piece)
        assert zlib.crc32(b"".join(bytes(r.ids) for r in own)) == zlib.crc32(np.append(encode(text), 2).astype("<u4").tobytes())
        assert [r.length for r in own[1:]] == [256] * (len(own) - 1)


def test_lengths_beyond_capacity_are_refused(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(9,)], "length bigint"), 8)
