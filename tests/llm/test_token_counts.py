"""Section token counts against the character-by-character rule."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from lossbook.llm import token_counts
from lossbook.llm.sentences import read_file


@given(st.lists(st.integers(1, 6), min_size=1, max_size=20), st.data())
def test_tokens_go_where_most_of_their_bytes_lie(tokens, data):
    total = sum(tokens)
    starts = sorted({0, *data.draw(st.lists(st.integers(0, total - 1), max_size=6))})
    counts, crossing = token_counts.attribute(np.array(tokens), np.array(starts), total)
    section_of = [sum(s <= i for s in starts) - 1 for i in range(total)]
    want, at, crossed = Counter(), 0, 0
    for n in tokens:
        shares = Counter(section_of[at:at + n])
        want[min(shares, key=lambda s: (-shares[s], s))] += 1
        crossed += len(shares) > 1
        at += n
    assert counts.tolist() == [want[i] for i in range(len(starts))] and crossing.sum() == crossed


def test_sections_add_up_to_the_whole_text(spark, odd_docs, tokenizer_dir):
    ranks = read_file(tokenizer_dir, "byte_bpe_50k.tiktoken")
    encode, _ = token_counts._load(ranks, token_counts.PATTERN)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    tokens, sizes, sections = Counter(), Counter(), Counter()
    for r in token_counts.section_tokens(odd_docs, ranks).collect():
        tokens[r.doc_id] += r.n_tokens
        sizes[r.doc_id] += r.n_bytes
        sections[r.doc_id] += 1
    for doc_id, text in texts.items():
        assert tokens[doc_id] == len(encode(text)) and sizes[doc_id] == len(text.encode())
        assert sections[doc_id] == max(1, len(text.removesuffix("\n").split("\n")))
