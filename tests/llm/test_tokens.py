"""Token ids and packing against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lossbook.llm import packing, sentences


def test_sentence_ids_equal_the_library_on_whole_texts(spark, odd_docs, sf0001, tokenizer_dir):
    import sentencepiece

    model = sentences.read_file(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = sentences.encode_sentences(docs, model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_eos=True)
        assert row.ids == ids
        assert row.decoded == library.decode(ids)


def test_pieces_equal_the_library_on_whole_texts(spark, odd_docs, sf0001, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("doc_id + 1000", "text"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    ids = defaultdict(list)
    for row in sorted(packing.token_pieces(docs, open(path).read()).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start == len(ids[row.doc_id]) and 0 < row.length <= 4096 and len(row.ids) == 4 * row.length
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids == {d: library.encode(t, add_special_tokens=False).ids + [1] for d, t in texts.items()}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=0, max_size=40))
def test_bin_completion_places_every_item(items):
    counts = np.bincount(items, minlength=21) if items else np.zeros(21, int)
    fillings = packing.bin_completion(counts, 20, nodes=500)
    placed = [n for f in fillings for _ in range(f.times) for n in f.lengths]
    assert sorted(placed) == sorted(items)
    assert all(sum(f.lengths) <= 20 for f in fillings)


@pytest.mark.parametrize(("items", "bins"), [([6, 6, 5, 5, 5, 3], 4), ([7, 5, 4, 4, 3, 3, 2, 2], 3), ([4, 4, 4, 3, 3, 3, 3, 3, 3], 3)])
def test_bin_completion_beats_first_fit(items, bins):
    """Small cases whose best number of bins of 10 is known by hand."""
    fillings = packing.bin_completion(np.bincount(items, minlength=11), 10)
    assert sum(f.times for f in fillings) == bins


def test_bin_completion_skips_items_that_fit():
    """4086 + 6 + 2 + 2 and 4000 + 93 + 3: the 3 fits beside 4086 and 6 but belongs elsewhere."""
    fillings = packing.bin_completion(np.bincount([4086, 4000, 93, 6, 3, 2, 2], minlength=4097), 4096)
    assert sum(f.times for f in fillings) == 2


def test_bin_completion_holds_little_for_each_bin():
    """2049 sequences are filled one by one here; a copy of the length counts for each would take over 60 MB."""
    tracemalloc.start()
    try:
        fillings = packing.bin_completion(np.minimum(np.arange(4097), 1), 4096)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(f.times for f in fillings) == 2049
    assert most < 10 << 20


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=9))
def test_bin_completion_finds_the_fewest_bins(items):
    def fewest(rest, rooms):
        if not rest:
            return len(rooms)
        tries = [fewest(rest[1:], rooms[:i] + (r - rest[0],) + rooms[i + 1:]) for i, r in enumerate(rooms) if r >= rest[0] and r not in rooms[:i]]
        return min([*tries, fewest(rest[1:], (*rooms, 12 - rest[0]))])

    fillings = packing.bin_completion(np.bincount(items, minlength=13), 12)
    assert sum(f.times for f in fillings) == fewest(tuple(sorted(items, reverse=True)), ())


def test_sequences_have_no_gaps(spark):
    lengths = [4096, 4096, 4000, 96, 50, 46] + [1] * 300 + [1000] * 700
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = defaultdict(list)
    for r in packing.pack(rows.repartition(7)).collect():
        packed[r.sequence_id].append((r.offset, r.length))
    assert sum(len(p) for p in packed.values()) == len(lengths)
    for places in packed.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(packed) == 2 + 1 + 175


def test_empty_table(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_texts(docs, tokenizer_dir).count() == 0
    assert sentences.encode_sentences(docs, sentences.read_file(tokenizer_dir, "piece_bpe_32k.model")).count() == 0
