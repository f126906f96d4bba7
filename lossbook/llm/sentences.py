"""SentencePiece ids and decoded text through a table of distinct marked words.

The model writes a marker for every space. When no piece holds a marker after
another character, no merge crosses the place before a marker, so the ids of a text
are those of its marked words in turn. Each distinct marked word is segmented once
per worker and its ids are put back at every position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook.llm.chunks import ChunkTable, ids_by_text
from lossbook.llm.frames import read_documents, slices
from lossbook.llm.words import text_bytes

MARK = "▁"
_LOADED: dict[bytes, tuple] = {}


def _splits_at_markers(processor) -> bool:
    """Whether the model keeps text as it is and no piece continues past a marker."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces):
        return False
    # Spaces and special forms are kept, and one marker is put in front.
    probe = "a  b \u00c5\ufb01\uff21 "
    return processor.decode(processor.encode(probe)) == probe and processor.encode("b", out_type=str)[0].startswith(MARK)


def _load(model: bytes) -> tuple:
    """The processor and the chunk table of this worker; no table if words can't be told apart."""
    key = model[:64] + len(model).to_bytes(8, "little")
    if key not in _LOADED:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        lone = [processor.piece_to_id(MARK)]

        def encode(chunks: list[bytes]) -> list[list[int]]:
            ids = processor.encode([c.decode() for c in chunks], num_threads=1)
            return [i if c else lone for c, i in zip(chunks, ids)]

        _LOADED[key] = processor, ChunkTable(encode) if _splits_at_markers(processor) else None
    return _LOADED[key]


def marked_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each marked word without its marker, and each text's first word (n+1 values).

    A word begins at a space that follows neither a space nor a literal marker character.
    """
    n = len(data)
    space = data == 32
    cut = np.zeros(n, bool)
    cut[1:] = space[1:] & ~space[:-1]
    if n > 3:
        cut[3:] &= ~((data[2:-1] == 0x81) & (data[1:-2] == 0x96) & (data[:-3] == 0xE2))
    firsts = offsets[:-1][np.diff(offsets) > 0]
    cut[firsts] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], n)
    first_word = np.searchsorted(starts, offsets)
    begins_text = np.zeros(len(starts), bool)
    begins_text[np.searchsorted(starts, firsts)] = True
    return starts + ~begins_text, ends, first_word


def _encode_batches(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, table = _load(model)
        eos = processor.eos_id()
        for batch in slices(batches, limit=4 << 20):
            if table is None:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                lists = [ids + [eos] for ids in processor.encode(texts, num_threads=1)]
            else:
                data, offsets = text_bytes(batch.column("text"))
                starts, ends, first = marked_words(data, offsets)
                ids, sizes = table.lookup(data, starts, ends)
                bounds = ids_by_text(sizes, first).tolist()
                flat = ids.tolist()
                lists = [flat[a:b] + [eos] for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lists, pa.list_(pa.int32())), pa.array(processor.decode(lists), pa.string())],
                names=["doc_id", "ids", "decoded"])
    return run


def encode_sentences(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (with an end id) and the text decoded from them, for every row of ``docs``.

    ``model`` is the serialised SentencePiece model. Null texts count as empty and give the
    end id alone. Equal to encoding each whole text with the library, for every model: one
    whose pieces can cross a marker is applied to whole texts.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode_batches(model), "doc_id long, ids array<int>, decoded string")


def read_file(folder: str, name: str) -> bytes:
    with open(os.path.join(folder, name), "rb") as f:
        return f.read()


def sentence_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Ids and round trip of every document: their number and digests."""
    model = read_file(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_sentences(read_documents(spark, folder), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
