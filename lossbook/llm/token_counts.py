"""Tokens per section of a document, from one encoding of the whole document.

Encoding sections one by one gives other tokens than the whole text has, and costs more.
Here each document is encoded once. The tokens of a byte-level vocabulary cover the
text's bytes without gaps, so their byte spans follow from the tokens' lengths, and an
interval join puts them into sections. A token that crosses a section's end counts
for the section that holds most of its bytes, the earlier one at a tie.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.frames import read_documents, slices
from lossbook.llm.sentences import read_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space too long for PATTERN, whose search needs memory for every character of them.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
_LOADED: dict[int, tuple] = {}


def _load(ranks: bytes, pattern: str) -> tuple:
    """The function from texts to tokens, and the number of bytes of each token."""
    key = hash((ranks, pattern))
    if key not in _LOADED:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        sizes = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            sizes[rank] = len(token)
        of_pattern, of_space = (tiktoken.Encoding("sections", pat_str=p, mergeable_ranks=table, special_tokens={}) for p in (pattern, r"\s+"))

        def encode(text: str) -> list[int]:
            """The text's tokens. Of a long run of white space PATTERN takes all but the last character at once, or all at the end."""
            tokens, at = [], 0
            for run in _LONG_SPACE.finditer(text) if pattern == PATTERN else ():
                end = run.end() - (run.end() < len(text))
                tokens += of_pattern.encode_ordinary(text[at:run.start()]) + of_space.encode_ordinary(text[run.start():end])
                at = end
            return tokens + of_pattern.encode_ordinary(text[at:])

        _LOADED[key] = encode, sizes
    return _LOADED[key]


def line_starts(text: bytes) -> np.ndarray:
    """Byte where each line starts; a line keeps its line break, and an empty text is one line."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.concatenate([[0], breaks[breaks < len(text)]])


def attribute(token_bytes: np.ndarray, sections: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens counted for each section, and how many of them cross its start or end.

    ``token_bytes`` are the lengths of the tokens in order, ``sections`` the sections' start
    bytes, beginning with 0, and ``total`` the bytes of the text.
    """
    ends = np.cumsum(token_bytes)
    starts = ends - token_bytes
    first = np.searchsorted(sections, starts, side="right") - 1
    last = np.searchsorted(sections, ends - 1, side="right") - 1
    bounds = np.append(sections, total)
    crossing = np.flatnonzero(first != last)
    owner = first.copy()
    for i in crossing.tolist():
        touched = np.arange(first[i], last[i] + 1)
        shares = np.minimum(bounds[touched + 1], ends[i]) - np.maximum(bounds[touched], starts[i])
        owner[i] = touched[np.argmax(shares)]
    n = len(sections)
    return np.bincount(owner, minlength=n), np.bincount(owner[crossing], minlength=n)


def _count_batches(ranks: bytes, pattern: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sizes = _load(ranks, pattern)
        for batch in slices(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                raw = (text or "").encode()
                starts = line_starts(raw)
                tokens, crossing = attribute(sizes[np.array(encode(text or ""), np.int64)], starts, len(raw))
                rows.append((starts, np.diff(np.append(starts, len(raw))), tokens, crossing))
            sections = np.array([len(r[0]) for r in rows])
            row = np.repeat(np.arange(len(rows)), sections)
            number = np.arange(len(row)) - np.repeat(np.cumsum(sections) - sections, sections)
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), pa.array(number.astype(np.int32)), *map(pa.array, columns)],
                                             names=["doc_id", "section", "start_byte", "n_bytes", "n_tokens", "n_crossing"])
    return run


def section_tokens(docs: DataFrame, ranks: bytes, pattern: str = PATTERN) -> DataFrame:
    """One row per line of every text: doc_id, section (from 0), start_byte, n_bytes, n_tokens and n_crossing.

    ``ranks`` is a byte-level vocabulary in rank-file form. The sections' n_tokens add up to
    the tokens of the whole text; n_crossing of them also reach into a neighbouring section.
    Null and empty texts have one section without tokens. Every row is counted, also where rows repeat a doc_id or have none.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _count_batches(ranks, pattern), "doc_id long, section int, start_byte long, n_bytes long, n_tokens long, n_crossing long")


def document_section_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_documents(spark, folder), read_file(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
