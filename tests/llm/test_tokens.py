"""Token counts and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from scorewell.llm import token_counts
from scorewell.llm.packing import Packing, crossed, evolve, pack_sequences
from scorewell.llm.tables import written
from scorewell.llm.token_counts import TokenTransducer, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = ["a", "the", " ", "  ", "   ", "\n", "▁", "ing", "é", "中", "🧿", "<s>", "<0x0A>", "0", "\t", "!!", "<|endoftext|>"]


@pytest.fixture(scope="module")
def random_texts():
    chance = random.Random(4)
    return ["".join(chance.choices(PIECES, k=chance.randrange(25))) for _ in range(3000)]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")


@pytest.mark.parametrize("chunk", [5, 1 << 16])
def test_transducer_counts_like_the_library(library, random_texts, monkeypatch, chunk):
    monkeypatch.setattr(token_counts, "CHUNK_CHARS", chunk)
    transducer = TokenTransducer(f"{FOLDER}/piece_bpe_32k.model")
    assert [transducer.count(t) for t in random_texts] == [len(ids) for ids in library.encode(random_texts)]


def test_long_runs_and_words_behind_spaces(library):
    transducer = TokenTransducer(f"{FOLDER}/piece_bpe_32k.model")
    long_word = "".join(random.Random(1).choices("aeinrst", k=3000))
    texts = [" " * 100_000, "a" + " " * 1003 + "b", f"x  {long_word}   {long_word[5:]}", "  ing  the   " * 50]
    assert [transducer.count(t) for t in texts] == [len(library.encode(t)) for t in texts]


def test_chunk_maps_compose_in_any_grouping():
    transducer = TokenTransducer(f"{FOLDER}/piece_bpe_32k.model")
    a, b, c = map(transducer.chunk_map, ("one tw", "o  three", " four five"))
    compose = transducer.compose
    assert compose(compose(a, b), c) == compose(a, compose(b, c))


def test_token_counts_of_documents(documents, odd_texts, library):
    rows = count_tokens(documents(odd_texts), limit=100).collect()
    for row, text in zip(sorted(rows), odd_texts):
        n = len(library.encode(text or ""))
        assert row[1:] == (len((text or "").encode()), n, n > 100)
    assert count_tokens(documents([])).count() == 0


def test_packed_sequences_hold_every_text(documents, odd_texts, random_texts, corpus):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    texts = [*odd_texts, *random_texts[:300], *(r.text for r in corpus.collect())]
    rows = pack_sequences(documents(texts)).orderBy("doc_id", "piece").collect()
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    total = 0
    for name, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[name]
        assert [p.piece for p in own] == list(range(len(own))) and len(own) == -(-len(ids) // 2048)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
        assert all(p.length == 2048 for p in own[1:])
        total += len(ids)
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(sequences) <= -(-total // 2048) + 1
    assert pack_sequences(documents([])).count() == 0


def test_crossover_keeps_every_piece_once():
    sizes = np.random.default_rng(3).integers(1, 100, 400).tolist()
    first = Packing(sizes, 100).best_fit(list(range(400)))
    second = Packing(sizes, 100).best_fit(list(range(399, -1, -1)))
    for packing in (crossed(first, second), evolve(sizes, 100)):
        assert sorted(p for pieces in packing.bins for p in pieces) == list(range(400))
        assert all(sum(sizes[p] for p in b) + free == 100 for b, free in zip(packing.bins, packing.free))
    assert len(evolve(sizes, 100).bins) <= len(first.bins)


def test_sequences_that_migrate_are_kept_whole_if_nothing_is_better():
    chance = np.random.default_rng(5)
    sizes, full = [], []
    for _ in range(60):
        cuts = sorted(chance.choice(np.arange(1, 1000), 2, replace=False).tolist())
        full.append(list(range(len(sizes), len(sizes) + 3)))
        sizes += np.diff([0, *cuts, 1000]).tolist()
    assert len(evolve(sizes, 1000).bins) > 60
    assert len(evolve(sizes, 1000, full).bins) == 60


def test_many_islands_lose_nothing(documents, monkeypatch):
    from scorewell.llm import packing

    monkeypatch.setattr(packing, "ISLAND_PIECES", 40)
    texts = ["word " * (i * 37 % 900) for i in range(300)]
    rows = pack_sequences(documents(texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    filled = {}
    for row in rows:
        filled[row.sequence_id] = filled.get(row.sequence_id, 0) + row.length
    assert max(filled.values()) <= 2048 and len(filled) <= 1.1 * sum(filled.values()) / 2048 + 1


def test_sequences_follow_the_order_of_the_mix(spark, documents, monkeypatch):
    from scorewell.llm import packing

    monkeypatch.setattr(packing, "ISLAND_PIECES", 40)
    docs = documents(["word " * (i * 37 % 900) for i in range(400)])
    for order in (docs.doc_id.asc(), docs.doc_id.desc()):
        stored = written(docs.repartitionByRange(5, order).sortWithinPartitions(order), "mixed")
        places = {row.doc_id: place for place, row in enumerate(docs.orderBy(order).collect())}
        rows = corpus_pipeline.pack(spark, stored, "").orderBy("sequence_id").collect()
        assert sorted(row.doc_id for row in rows) == list(range(400))
        assert np.corrcoef(range(400), [places[row.doc_id] for row in rows])[0, 1] > 0.9
