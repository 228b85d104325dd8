"""A compact file format for token ids: canonical Huffman codes of limited length.

Code lengths come from the counts of all ids (package-merge), so a frequent
id takes few bits and none more than ``MAX_BITS``.  A file set is a Parquet
table of independent blocks, each with whole documents, its bit stream, and a
*checkpoint* (bit offset) every ``CHECKPOINT`` ids, plus a small table of code
lengths.  A reader looks codes up in one table of 2^MAX_BITS entries and
decodes all stretches between checkpoints side by side.  Documents stand in
ascending order of their id: ``part`` numbers ranges of ids, ``seq`` the
documents inside one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.llm.bpe import tokenizer_path
from batchflow.llm.texts import slices
from batchflow.llm.tokens import ragged_bytes, word_encoder
from batchflow.workspace import run_dir

MAX_BITS = 20
CHECKPOINT = 256
#: A block takes documents until it holds so many ids.
BLOCK_IDS = 65_536


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code (0: the id doesn't occur): the best lengths up to ``max_bits``."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids can't have codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, from_leaf = weights, []
    for _ in range(max_bits - 1):
        from_leaf.append(np.ones(len(merged), bool) if not from_leaf else leaf)
        pairs = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        merged, leaf = both[rank], rank < len(weights)
    from_leaf.append(leaf)
    take = 2 * len(order) - 2
    for leaf in reversed(from_leaf):  # each level's chosen leaves get one bit more
        leaves = int(leaf[:take].sum())
        lengths[order[:leaves]] += 1
        take = 2 * (take - leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id; they follow from the lengths alone."""
    codes = np.zeros(len(lengths), np.uint64)
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    steps = np.uint64(1) << (MAX_BITS - lengths[order]).astype(np.uint64)
    codes[order] = np.concatenate([[np.uint64(0)], np.cumsum(steps)[:-1]]) >> (MAX_BITS - lengths[order]).astype(np.uint64)
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bit stream of the ids, and the bit offset of every ``CHECKPOINT``-th."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    at = ends - bits
    value = codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
    # Codes fill disjoint bits of 32-bit words, so sums put them together.
    size = int(ends[-1] >> 5) + 2 if len(ids) else 0
    stream = np.bincount(at >> 5, (value >> np.uint64(32)).astype(np.float64), size)
    stream[1:] += np.bincount(at >> 5, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), size)[:-1]
    return stream.astype(np.uint64).astype(">u4").tobytes(), at[::CHECKPOINT]


def lookup_table(lengths: np.ndarray) -> np.ndarray:
    """For the next ``MAX_BITS`` bits of a stream: the id they start with, times 32, plus its length."""
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    return np.repeat(order.astype(np.int64) * 32 + lengths[order], 1 << (MAX_BITS - lengths[order].astype(np.int64)))


def unpack(stream: bytes, checkpoints: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a stream."""
    if not n:
        return np.zeros(0, np.uint32)
    data = np.frombuffer(stream, np.uint8).astype(np.int64)
    data = np.concatenate([data, np.zeros(4, np.int64)])
    ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    at, out = np.array(checkpoints, np.int64), np.zeros((CHECKPOINT, len(checkpoints)), np.uint32)
    for step in range(min(n, CHECKPOINT)):
        if len(at) == len(checkpoints) and (len(at) - 1) * CHECKPOINT + step == n:
            at = at[:-1]  # the last stretch is over
        entry = table[(ahead[at >> 3] >> (32 - MAX_BITS - (at & 7))) & ((1 << MAX_BITS) - 1)]
        out[step, :len(at)] = entry >> 5
        at = at + (entry & 31)
    return out.T.reshape(-1)[:n]


def numbered_ids(docs: DataFrame, path: str, end_id: int, key: str, text: str) -> DataFrame:
    """``part, seq, doc_id, ids``: every document's ids with the end id, in ascending order of the key."""
    ordered = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seq = word_encoder(path), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in slices(batch, "text"):
                ids, begins = encoder.encode(some.column("text"))
                ids, n = np.insert(ids, begins[1:], end_id), some.num_rows
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, part, np.int32)), pa.array(np.arange(seq, seq + n)), some.column("doc_id"),
                    ragged_bytes(ids.astype(np.uint32), begins + np.arange(n + 1))], ["part", "seq", "doc_id", "ids"])
                seq += n

    return ordered.mapInArrow(run, "part int, seq bigint, doc_id bigint, ids binary")


def id_counts(numbered: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for some in slices(batch, "ids"):
                n = np.bincount(np.frombuffer(b"".join(some.column("ids").to_pylist()), "<u4"), minlength=len(total))
                n[:len(total)] += total
                total = n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = numbered.select("ids").mapInArrow(run, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([r["id"] for r in rows], default=-1) + 1, np.int64)
    for r in rows:
        counts[r["id"]] = r["n"]
    return counts


BLOCK_SCHEMA = "part int, seq bigint, doc_ids array<bigint>, n_ids array<bigint>, stream binary, checkpoints array<bigint>"


def to_blocks(numbered: DataFrame, lengths: np.ndarray) -> DataFrame:
    """The blocks of a file set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = canonical_codes(lengths)
        for batch in batches:
            sizes = np.array([len(b) // 4 for b in batch.column("ids").to_pylist()], np.int64)
            part = batch.column("part").to_numpy()
            seq = batch.column("seq").to_numpy()
            start, held = 0, 0
            for i in range(batch.num_rows + 1):
                over = i == batch.num_rows
                if i > start and (over or held >= BLOCK_IDS or part[i] != part[start] or seq[i] != seq[i - 1] + 1):
                    some = batch.slice(start, i - start)
                    stream, marks = pack(np.frombuffer(b"".join(some.column("ids").to_pylist()), "<u4"), codes, lengths)
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part[start]], pa.int32()), "seq": [int(seq[start])],
                        "doc_ids": pa.array([some.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                        "n_ids": [sizes[start:i].tolist()], "stream": [stream], "checkpoints": [marks.tolist()]})
                    start, held = i, 0
                held += 0 if over else sizes[i]

    return numbered.mapInArrow(run, BLOCK_SCHEMA)


def write_token_files(docs: DataFrame, out: str, path: str, end_id: int = 2, key: str = "doc_id",
                      text: str = "text") -> None:
    """Writes ``out/blocks`` and ``out/codes``: the ids of every document, each followed by ``end_id``.

    NULL and empty texts give the end id alone.  Rows with one key stand in
    order of their texts; a NULL key comes first.
    """
    spark = docs.sparkSession
    scratch = run_dir(spark, "token_ids")
    numbered_ids(docs, path, end_id, key, text).write.parquet(scratch)
    numbered = spark.read.parquet(scratch)
    lengths = code_lengths(id_counts(numbered))
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n], "id int, bits int").coalesce(1).write.parquet(
        f"{out}/codes")
    to_blocks(numbered, lengths).write.parquet(f"{out}/blocks")


def read_token_files(spark: SparkSession, out: str) -> DataFrame:
    """``part, seq, doc_id, ids``: the documents of a file set."""
    code = spark.read.parquet(f"{out}/codes").collect()  # at most one row per id of the vocabulary
    lengths = np.zeros(max([r["id"] for r in code], default=0) + 1, np.uint8)
    for r in code:
        lengths[r["id"]] = r["bits"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lookup_table(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                sizes = row["n_ids"].values.to_numpy()
                begins = np.concatenate([[0], np.cumsum(sizes)])
                ids = unpack(row["stream"].as_py(), row["checkpoints"].values.to_numpy(), int(begins[-1]), table)
                n = len(sizes)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, row["part"].as_py(), np.int32)), pa.array(row["seq"].as_py() + np.arange(n)),
                    row["doc_ids"].values, ragged_bytes(ids, begins)], ["part", "seq", "doc_id", "ids"])

    return spark.read.parquet(f"{out}/blocks").mapInArrow(run, "part int, seq bigint, doc_id bigint, ids binary")


def listed(read: DataFrame) -> DataFrame:
    """``part, seq, doc_id, n_tokens, ids_crc32`` of the documents read."""
    return read.select("part", "seq", "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def token_offsets(documents: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: with where each listed document's ids begin among all."""
    inside = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    d = documents.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    # The parts are few: one row per written range.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = documents.groupBy("part").agg(F.sum("n_tokens").alias("_n")).select(
        "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return d.join(parts, "part").select(
        "doc_id", (F.col("_before") + F.col("_inside")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents to token files and lists them as read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = run_dir(spark, "token_files")
    write_token_files(docs, out, tokenizer_path(tokenizer_dir))
    # Written once, so that offsets and totals decode the files a single time.
    index = run_dir(spark, "token_index")
    listed(read_token_files(spark, out)).write.parquet(index)
    return token_offsets(spark.read.parquet(index))
