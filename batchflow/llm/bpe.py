"""Byte-pair encoding and decoding of whole texts, with reuse of content-defined chunks.

A rolling hash over the last bytes of a text cuts it wherever the hash hits a
mask.  The cuts depend on the content alone, so passages that documents share
fall into the same chunks, and each distinct chunk is encoded once.  A cut may
run through a word, whose pieces alone would get other tokens: such a word is
taken out of both chunks and encoded again as a whole.  The tokenizer never
joins across white space (``WordEncoder`` makes sure), so after this repair
the joined ids are those of the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.texts import slices
from batchflow.llm.tokens import WordEncoder, expand, ragged_bytes, word_encoder

TOKENIZER_FILE = "word_bpe_49k.json"
#: Bytes under the rolling hash (a power of two), and its mask: one cut per 64 bytes on average.
HASH_WINDOW = 8
CUT_MASK = 63
#: Text that is cut and encoded at a time; the working arrays take some 30 times as much.
SLICE_BYTES = 4 << 20


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def cut_points(data: np.ndarray) -> np.ndarray:
    """For each byte, whether a chunk ends right after it."""
    rolled, factor, span = data.astype(np.uint32) + np.uint32(1), 0x9E3779B1, 1
    while span < HASH_WINDOW:  # the hash of 2n bytes from those of n
        wider = rolled.copy()
        wider[span:] += rolled[:-span] * np.uint32(factor)
        rolled, factor, span = wider, factor * factor % (1 << 32), 2 * span
    return (rolled >> np.uint32(20)) & np.uint32(CUT_MASK) == 0


def chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts, joins repaired, and where each text's begin (one more than texts)."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    first = np.zeros(len(data), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(~blank & (first | np.concatenate([[True], blank[:-1]])))
    ends = np.flatnonzero(~blank & np.concatenate([first[1:] | blank[1:], [True]]))
    chunk = np.concatenate([np.zeros(1, np.int32), np.cumsum(cut_points(data), dtype=np.int32)])
    torn = chunk[starts] != chunk[ends]
    # A repaired word is a piece of its own; other words stay together while they share chunk and text.
    text_of = np.cumsum(first, dtype=np.int32)
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (torn[1:] | torn[:-1] | (chunk[starts[1:]] != chunk[starts[:-1]])
                 | (text_of[starts[1:]] != text_of[starts[:-1]]))
    begins = starts[fresh]
    # Pieces reach to the next one, with the blanks between; what leads a text has no token.
    offsets = np.union1d(np.append(begins, len(data)), np.flatnonzero(first))
    pieces = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [
        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(offsets, bounds)


def encode_chunked(encoder: WordEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``encoder.encode``, but each distinct chunk is encoded once."""
    pieces, bounds = chunks(texts)
    coded = pieces.dictionary_encode()
    ids, begins = encoder.encode(coded.dictionary)
    codes = coded.indices.to_numpy()
    ids, ends = expand(ids, begins[codes], begins[codes + 1] - begins[codes])
    return ids, ends[bounds]


def encode_texts(docs: DataFrame, path: str, text: str = "text", decoded: bool = True) -> DataFrame:
    """Adds ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and, if asked for, ``decoded``; drops the text.

    One row per input row.  NULL and empty texts have no tokens and decode to
    an empty text.  Columns of ``docs`` with a result's name are replaced.
    """
    docs = docs.drop(*[c for c in ("n_tokens", "ids", "decoded") if c != text])
    kept = [c for c in docs.columns if c != text]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text]
    schema = ", ".join([*fields, "n_tokens bigint", "ids binary"] + ["decoded string"] * decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                ids, begins = encode_chunked(encoder, part.column(text))
                out = [part.column(c) for c in kept] + [pa.array(np.diff(begins)), ragged_bytes(ids, begins)]
                if decoded:
                    out.append(encoder.decode(ids, begins))
                yield pa.RecordBatch.from_arrays(out, names=[*kept, "n_tokens", "ids"] + ["decoded"] * decoded)

    return docs.mapInArrow(run, schema)


def document_tokens(spark, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_texts(docs, tokenizer_path(tokenizer_dir))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
