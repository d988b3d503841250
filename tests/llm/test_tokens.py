"""Token encoding, packed id files and sequence packing: exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chargewise.llm import packing, token_files
from chargewise.llm.cutting_stock import cutting_plan
from chargewise.llm.tokens import MOST_WORDS, WordEncoder, default_folder, encoder

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, id string, length string"


def path(name: str) -> str:
    return os.path.join(default_folder(), name)


def made_up_rows() -> list[tuple]:
    """Made-up texts: short, long, null, repeated, with odd white space."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aeiourstln", k=rng.randint(1, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 30, 200, 3000]))) for _ in range(40)]
    texts += [None, "", " ", "a  b\n\n c", "end ", texts[0]]
    rows = [(i * 3 % 47, t, "x", "y") for i, t in enumerate(texts)]
    return rows + [rows[1], rows[1], (None, "no id", "x", "y")]


@pytest.mark.parametrize("name", FILES)
def test_word_by_word_encoding_equals_whole_texts(name):
    rng = random.Random(1)
    bits = ["a", "B", " ", "  ", "\n", "\t", "é", " ", "1", "'s", ".", ",", "<|endoftext|>", "́", "ab", "\r",
            "中", " ", "🙂", " x", "İ", "Σ", "it's,"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(4000)]
    encoder, whole = WordEncoder(path(name), most_words=500), Tokenizer.from_file(path(name))
    for text in texts:
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", FILES)
def test_words_at_line_starts_are_learned_apart_and_for_many_texts_at_once(name, monkeypatch):
    texts = [f"{a}er.\n{b}en###\n\n{a}é {b}ß\r\n{b}" for a in "abcdefgh" for b in "ABCDEFGH"] + ["", "\nab", "ab\n", "\n"]
    encoder, whole, learned = WordEncoder(path(name)), Tokenizer.from_file(path(name)), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.append(words), learn(words)))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(t.encode() for t in texts)]
    assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    # Pairs of words around a line feed would be far more.
    assert len(learned) == 1 and len(learned[0]) < 64


def test_words_are_learned_once_whatever_their_case_and_the_space_around_them(monkeypatch):
    # Made-up texts. The last ones hold capitals that can't be changed before the tokenizer has seen them.
    texts = ["The  cat\n\nsat", "the Cat\tSAT ", "\r\n CAT", "cat " * 200_000, "H\u0331 h\u0331", "<|ENDOFTEXT|> <|endoftext|>"]
    encoder, whole, learned = WordEncoder(path(FILES[1])), Tokenizer.from_file(path(FILES[1])), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (learned.append(words), learn(words)))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(t.encode() for t in texts[:4])]
    found += [np.frombuffer(encoder.encode(t.encode()), "<u4").tolist() for t in texts[4:]]
    assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert learned[0] == {b"", b"the", b"cat", b"sat"}


@pytest.mark.parametrize("name", FILES)
def test_only_frequent_words_are_remembered(name):
    encoder = WordEncoder(path(name), most_words=20)
    encoder.encode(" ".join(f"{a}{b} often" for a in "abcdefgh" for b in "abcdefgh").encode())
    assert len(encoder.known) == 10 and b"often" in encoder.known


def test_packing_remembers_fewer_words(spark, monkeypatch):
    asked = []
    monkeypatch.setattr(packing, "encoder", lambda *a: (asked.append(a), encoder(*a))[1])
    docs = spark.createDataFrame(made_up_rows()[:1], SCHEMA)
    # Run the tasks' function here, where it can be watched.
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, cut, ddl: (list(cut(iter(df.toArrow().to_batches()))), df)[1])
    packing.token_pieces(docs, path(FILES[1]), 1)
    assert asked == [(path(FILES[1]), packing.LEARNED_WORDS)] and packing.LEARNED_WORDS < MOST_WORDS


def test_blocks_keep_every_value():
    rng = np.random.default_rng(0)
    for n in (1, 127, 128, 129, 3000):
        for high in (1, 2, 300, 50_000, 1 << 32):
            ids = rng.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
            ids[rng.random(n) < 0.05] = 0xFFFFFFFF
            data, index = token_files.pack_blocks(ids)
            assert (token_files.unpack_blocks(np.frombuffer(data, np.uint8), index)[:n] == ids).all()


def test_token_files_hold_all_documents_in_order(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)
    written = token_files.write_tokens(docs, path(FILES[0]))
    found = sorted(token_files.describe_tokens(written).collect(), key=lambda r: r.start)
    whole, expected = Tokenizer.from_file(path(FILES[0])), Counter()
    for name, text, *_ in made_up_rows():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[name, len(ids), zlib.crc32(ids)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == expected
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    names = [r.doc_id for r in found]
    assert names == sorted(names, key=lambda n: -1 if n is None else n)
    file = token_files.TokenFile(written.first()["file"])
    everything = file.read(0, file.tokens)
    assert (file.read(1000, 777) == everything[1000:1777]).all()
    nothing = token_files.write_tokens(docs.limit(0), path(FILES[0]))
    assert token_files.describe_tokens(nothing).collect() == []


def test_cutting_plan_meets_demand_with_few_bars():
    rng = np.random.default_rng(1)
    lengths = np.arange(1, 65)
    for demand in (rng.integers(0, 500, 64), np.eye(64, dtype=np.int64)[9] * 1000, np.ones(64, np.int64)):
        patterns, use = cutting_plan(lengths, demand, 64)
        assert (use @ patterns >= demand).all() and (patterns @ lengths <= 64).all()
    # Six pieces of a third and a bit leave no better way than two per bar.
    assert cutting_plan(np.array([22]), np.array([6]), 64)[1].sum() == 3


def test_packed_pieces_fill_sequences(spark):
    length, whole = 256, Tokenizer.from_file(path(FILES[1]))
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3)
    pieces = packing.token_pieces(docs, path(FILES[1]), 1, length, with_ids=True)
    packed = packing.pack(pieces, length)
    rows, expected, sequences = packed.collect(), Counter(), defaultdict(list)
    for name, text, *_ in made_up_rows():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), length):
            piece = ids[start:start + length]
            expected[name, start, len(piece), zlib.crc32(piece), len(ids)] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == expected
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length, r.ids))
    for found in packing.sequences(packed, length).collect():
        at = 0
        for offset, size, ids in sorted(sequences.pop(found.sequence_id)):
            assert offset == at and found.ids[at:at + size] == np.frombuffer(ids, "<u4").tolist()
            at += size
        assert len(found.ids) == length and not any(found.ids[at:])
    assert not sequences
    assert packing.pack(packing.token_pieces(docs.limit(0), path(FILES[1]), 1)).collect() == []
