"""Alignment of two tokenizers over the same texts: which tokens of one cover which of the other.

Both tokenizers encode every whole text.  A byte offset where tokens of both
end is a *shared end*; shared ends cut a text into groups, and each token of a
group is linked with each of the other tokenizer in it.  Shared ends before a
token that begins with a space are *anchors*: they cut a text into short
windows of token ids, which recur all over the corpus.  Windows are told apart
by the ids of both sides, and each distinct one of a block of documents is
aligned once.

Links are scored by how many documents hold the same pair of ids linked.  A
block lists its distinct pairs once, with their number of documents; these lists are
summed over the corpus, and the sums go back to the blocks that asked.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm.texts import slices
from batchflow.llm.tokens import expand
from batchflow.workspace import run_dir

#: The byte-level vocabulary (as ranks), how it splits text, and the vocabulary of pieces.
BYTE_FILE = "byte_bpe_50k.tiktoken"
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_FILE = "piece_bpe_32k.model"
#: Text in a block, unless one text alone is longer.
BLOCK_BYTES = 4 << 20


class Vocabulary:
    """The bytes of every token, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.array([t[:1] == b" " for t in tokens])
        self.numbers = pa.array(range(len(tokens))).cast(pa.string())

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return expand(self.data, self.start[ids], self.length[ids])[0]


def lists(begins: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Runs of ``values`` that begin there (one more than runs)."""
    return pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), values)


def align_windows(a: np.ndarray, len_a: np.ndarray, b: np.ndarray, len_b: np.ndarray,
                  first: Vocabulary, second: Vocabulary) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Groups and links of windows of ids, of which each side spells the same bytes.

    Returns each window's number of groups and their text, the linked pairs of all
    windows (first id times 2^32 plus second id), and where each window's begin.
    """
    ends_a, ends_b = np.cumsum(first.length[a]), np.cumsum(second.length[b])
    stop_a, stop_b = (np.append(0, np.flatnonzero(np.isin(x, y, assume_unique=True)) + 1)
                      for x, y in ((ends_a, ends_b), (ends_b, ends_a)))
    texts = pc.binary_join_element_wise(pc.binary_join(lists(stop_a, first.numbers.take(pa.array(a))), ","),
                                        pc.binary_join(lists(stop_b, second.numbers.take(pa.array(b))), ","), "|")
    windows = np.searchsorted(stop_a, np.append(0, np.cumsum(len_a)))
    size_a, size_b = np.diff(stop_a), np.diff(stop_b)
    partners = np.repeat(size_b, size_a)  # of each token of the first side
    right, _ = expand(b, np.repeat(stop_b[:-1], size_a), partners)
    links = np.append(0, np.cumsum(size_a * size_b))
    return (np.diff(windows), pc.binary_join(lists(windows, texts), ";"),
            np.repeat(a, partners) << 32 | right, links[windows])


class Aligner:
    """Both tokenizers."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.bytes = tiktoken.Encoding("bytes", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        p = self.pieces
        self.a = Vocabulary(sorted(ranks, key=ranks.get))
        self.b = Vocabulary([bytes([int(p.id_to_piece(i)[1:-1], 16)]) if p.is_byte(i)
                             else p.id_to_piece(i).replace("▁", " ").encode() for i in range(p.get_piece_size())])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers and how many each text has; none where a text can't be spelled from them."""
        a = [self.bytes.encode_to_numpy(" " + t, disallowed_special=()) if t else [] for t in texts]
        b = self.pieces.encode(texts, num_threads=1)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(texts)) for x in (a, b))
        a = np.concatenate([*a, np.zeros(0, np.uint32)]).astype(np.int64)
        b = np.fromiter(chain.from_iterable(b), np.int64, n_b.sum())
        want = [b" " + t.encode() if t else b"" for t in texts]
        size = np.fromiter(map(len, want), np.int64, len(want))
        for _ in range(2):  # first by length, which lines the rest up, then byte by byte
            owners = [np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b)]
            if _ == 0:
                good = np.all([np.bincount(o, v.length[ids], len(texts)) == size for o, v, ids in (
                    (owners[0], self.a, a), (owners[1], self.b, b))], axis=0)
            else:
                data, text = np.frombuffer(b"".join(want), np.uint8), np.repeat(np.arange(len(texts)), size)
                good = np.ones(len(texts), bool)
                good[text[(self.a.spell(a) != data) | (self.b.spell(b) != data)]] = False
            if not good.all():
                a, b = a[good[owners[0]]], b[good[owners[1]]]
                n_a, n_b, size = n_a * good, n_b * good, size * good
                want = [w if g else b"" for w, g in zip(want, good, strict=True)]
        return a, n_a, b, n_b

    def align(self, texts: pa.Array) -> dict:
        """Per text: counts, groups, and its linked pairs as places in the distinct ``pairs`` of all texts."""
        a, n_a, b, n_b = self.encode(pc.fill_null(texts, "").to_pylist())
        ends = [np.cumsum(self.a.length[a]), np.cumsum(self.b.length[b])]
        mark = np.zeros(int(ends[0][-1]) + 1 if len(a) else 1, np.uint8)
        mark[ends[0]] = 1
        mark[ends[1]] += 1

        def cut(ids: np.ndarray, counts: np.ndarray, end: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
            """Where windows end: at shared ends before a space and at the end of a text."""
            before = np.append(vocabulary.spaced[ids[1:]], True)[:len(ids)]
            before[np.cumsum(counts)[counts > 0] - 1] = True
            return np.flatnonzero((mark[end] == 2) & before) + 1

        stops = cut(a, n_a, ends[0], self.a)
        bounds = np.searchsorted(stops, np.append(0, np.cumsum(n_a)), side="right")
        len_a, len_b = np.diff(stops, prepend=0), np.diff(cut(b, n_b, ends[1], self.b), prepend=0)

        # A window's key: the number of its first ids, these, and the second ones.
        begin = np.append(0, np.cumsum(1 + len_a + len_b))
        keys = np.zeros(begin[-1], np.uint32)
        keys[begin[:-1]] = len_a
        keys[np.repeat(begin[:-1] + 1 - np.cumsum(len_a) + len_a, len_a) + np.arange(len(a))] = a
        keys[np.repeat(begin[1:] - np.cumsum(len_b), len_b) + np.arange(len(b))] = b
        coded = pa.Array.from_buffers(pa.binary(), len(len_a), [
            None, pa.py_buffer((4 * begin).astype(np.int32)), pa.py_buffer(keys)]).dictionary_encode()
        code = coded.indices.to_numpy()
        one = np.zeros(len(coded.dictionary), np.int64)  # a place of each distinct window
        one[code] = np.arange(len(code))
        groups, written, found, at = align_windows(
            expand(a, (np.cumsum(len_a) - len_a)[one], len_a[one])[0], len_a[one],
            expand(b, (np.cumsum(len_b) - len_b)[one], len_b[one])[0], len_b[one], self.a, self.b)

        pairs, place = np.unique(found, return_inverse=True)
        linked, link_ends = expand(place, at[code], at[code + 1] - at[code])
        n_links, many = np.diff(link_ends[bounds]), max(len(pairs), 1)
        held, times = np.unique(np.repeat(np.arange(len(texts)), n_links) * many + linked, return_counts=True)
        text, pair = np.divmod(held, many)
        begins = np.searchsorted(text, np.arange(len(texts) + 1))
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_links": pa.array(n_links),
            "n_groups": pa.array(np.diff(np.append(0, np.cumsum(groups[code]))[bounds])),
            "groups": pc.binary_join(lists(bounds, written.take(pa.array(code))), ";"),
            "link_pairs": lists(begins, pa.array(pair.astype(np.int32))), "link_times": lists(begins, pa.array(times)),
            "pairs": (pairs, np.bincount(pair, minlength=len(pairs)))}


@lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    """The worker's aligner, for all of its tasks."""
    return Aligner(folder)


RESULTS = {"n_a": "bigint", "n_b": "bigint", "n_groups": "bigint", "n_links": "bigint", "groups": "string"}
LINKS = {"block": "bigint", "link_pairs": "array<int>", "link_times": "array<bigint>",
         "pairs": "array<struct<a:int,b:int,docs:bigint>>"}
PAIR_TYPE = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64())])


def fields(docs: DataFrame, without: set[str]) -> list[str]:
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in without]


def align_texts(docs: DataFrame, folder: str | None = None, text: str = "text") -> DataFrame:
    """Aligns the tokens of every text; one row per row of ``docs``, with the text replaced by

    ``n_a, n_b`` (tokens of the byte-level and of the piece tokenizer), ``n_groups``, ``n_links``,
    ``groups`` (such as ``a1,a2|b1;a3|b2,b3``, ids in order) and the columns that ``score_links`` needs.
    NULL and empty texts, and those that the tokens don't spell exactly, have no tokens.  Columns of
    ``docs`` with a result's name are replaced.  ``folder`` holds the vocabularies (default: TOKENIZER_DIR).
    """
    folder, results = folder or os.environ["TOKENIZER_DIR"], RESULTS | LINKS
    docs = docs.drop(*[c for c in results if c != text])
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text, BLOCK_BYTES):
                found = aligner(folder).align(part.column(text))
                keys, n_docs = found.pop("pairs")
                # The first document of a block carries its pairs.
                table = pa.StructArray.from_arrays([pa.array(k.astype(np.int32)) for k in (keys >> 32, keys & 0xFFFFFFFF)]
                                                   + [pa.array(n_docs)], fields=list(PAIR_TYPE))
                ends = np.full(part.num_rows + 1, len(keys), np.int32)
                ends[0] = 0
                found["block"] = pa.array(np.full(part.num_rows, block))
                found["pairs"] = pa.ListArray.from_arrays(pa.array(ends), table)
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [found[c] for c in results],
                                                 names=[*kept, *results])
                block += 1

    return docs.mapInArrow(run, ", ".join([*fields(docs, {text}), *(f"{c} {t}" for c, t in results.items())]))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, pair_docs, best``: documents that hold the ids linked, and whether no other pair of ``a`` has more."""
    pairs = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("docs").alias("pair_docs"))
    top = pairs.groupBy("a").agg(F.max("pair_docs").alias("_top"))
    return pairs.join(top, "a").select("a", "b", "pair_docs", (F.col("pair_docs") == F.col("_top")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Replaces the link columns of a *written* result of ``align_texts`` by ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over a document's links, the number of documents that hold the same ids
    linked; ``n_best`` counts the links whose number is the highest of their first id.
    """
    asked = aligned.select(F.col("block").alias("asking"), F.posexplode("pairs").alias("place", "_p"))
    counts = asked.select("asking", "place", "_p.a", "_p.b").join(pair_counts(aligned), ["a", "b"]).drop("a", "b")
    docs = aligned.drop("pairs")
    kept = [c for c in docs.columns if c not in LINKS]

    def score(held: pa.Table, known: pa.Table) -> pa.Table:
        place = known["place"].to_numpy()
        docs_of, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        docs_of[place], best[place] = known["pair_docs"].to_numpy(), known["best"].to_numpy()
        pairs, times = held["link_pairs"].combine_chunks(), held["link_times"].combine_chunks().flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])
        places = pairs.flatten().to_numpy()

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(values[places] * times)])[ends]))

        return held.select(kept).append_column("n_best", total(best)).append_column("count_sum", total(docs_of))

    return docs.groupBy("block").cogroup(counts.groupBy("asking")).applyInArrow(
        score, ", ".join([*fields(docs, set(LINKS)), "n_best bigint", "count_sum bigint"]))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its tokens, groups and links, how common the links are, and a digest of the groups."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_texts(docs, tokenizer_dir)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    path = run_dir(spark, "token_alignment")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    return score_links(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
