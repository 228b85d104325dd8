"""N-gram Jaccard join: documents whose sets of five-word shingles overlap by three quarters or more.

The join is a sparse matrix product: documents by shingles, times its
transpose, gives the overlap of every two documents.  Most of it is never
computed.  Similar documents share most shingles, so in any order common to
all they also share several of their first ones.  A document that shares too
few of its own first shingles with others links with nothing and leaves the
join.  Those that stay and share enough first shingles form *candidate groups*:
a few shared by chance, as any large corpus has, don't bring two documents
together.  A group is multiplied in blocks of documents, so a large one is many
tasks, and a pair is discarded when its overlap stays below the bound that both
sizes set.  Each task returns links that span what it joined, not all pairs.

Rare shingles come first.  How often one occurs is read from a fixed table of
counters, filled from all documents.  It only orders shingles: the links are
the same whatever it says.  Equal sets are one *node* of the join (told apart,
like shingles, by 64-bit hashes).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm.shingles import mixed, shingle_sets
from batchflow.llm.texts import slices
from batchflow.llm.tokens import expand, ragged_bytes
from batchflow.operators.components import connected_components
from batchflow.workspace import run_dir

#: Two documents link at this percentage of shared shingles.
MIN_PERCENT = 75
#: Counters of the frequency table (4 bytes each in a task, 1 when sent out), and in how many ranges they are summed.
COUNTERS = 1 << 22
RANGES = 32
#: Similar documents of n shingles or more share n // SHARED_PART + 1 of their first ones.  Smaller: longer prefixes, fewer candidates.
SHARED_PART = 8
#: The first shingles of all documents are dealt to tasks of about so many (12 bytes each).
BUCKET_SHINGLES = 1 << 21
#: Pairs are counted for first shingles of up to so many documents; those of more only tell which documents may belong together.
RARE_DOCS = 8
#: Documents of a group that are multiplied at a time.
BLOCK_DOCS = 1024
#: Up to so many candidate documents (40 bytes each) are sent to all tasks; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def set_hashes(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One hash per set; equal sets have equal ones."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams ^ np.uint64(0x5851F42D4C957F2D)))])
    return mixed(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)).view(np.int64)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, node`` of every document, and rows of ``range, counts``: each task's shingle counters."""
    step = COUNTERS // RANGES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                grams, begins = shingle_sets(part.column("text"))
                np.add.at(total, grams & np.uint64(COUNTERS - 1), np.uint32(1))
                n, none = np.diff(begins), pa.nulls(part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n), pa.array(set_hashes(grams, begins), mask=n == 0),
                     none.cast(pa.int32()), none.cast(pa.binary())], ["doc_id", "n_shingles", "node", "range", "counts"])
        packed = [zlib.compress(total[i * step:(i + 1) * step].tobytes(), 1) for i in range(RANGES)]
        none = pa.nulls(RANGES, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(RANGES), pa.int32()), pa.array(packed, pa.binary())],
                                         ["doc_id", "n_shingles", "node", "range", "counts"])

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, node bigint, range int, counts binary")


def shingle_levels(counters: DataFrame) -> bytes:
    """For each counter, the binary logarithm of how many documents' shingles fall on it."""
    def level(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS // RANGES, np.int64)
        for batch in tables:
            for counts in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        levels = np.ceil(np.log2(total + 1)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([levels.tobytes()], pa.binary())],
                                         ["range", "levels"])

    rows = counters.groupBy("range").applyInArrow(level, "range int, levels binary").collect()
    return b"".join(r["levels"] for r in sorted(rows)) or bytes(COUNTERS)


def first_shingles(docs: DataFrame, levels: bytes, buckets: int) -> DataFrame:
    """``bucket, grams, nodes, runs``: the first shingles of all documents, dealt to buckets by their hash.

    A row holds those of some texts: the hashes' upper halves, and the nodes
    they belong to with the number of hashes of each.  A document of n
    shingles gives the ``n - ceil(t n)`` that a similar one may lack, and as
    many more as it has to share.
    """
    sent = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = np.frombuffer(sent.value, np.uint8)
        for batch in batches:
            for part in slices(batch, "text"):
                grams, begins = shingle_sets(part.column("text"))
                n, nodes = np.diff(begins), set_hashes(grams, begins)
                # One sort key: text, level, and the hash's upper bits.  Ties don't matter: they are all but impossible.
                rank = level[grams & np.uint64(COUNTERS - 1)].astype(np.uint64)
                order = np.argsort((rank << np.uint64(56)) | (grams >> np.uint64(8)))
                text = np.repeat(np.arange(len(n)), n).astype(np.uint16 if len(n) <= 1 << 16 else np.uint32)
                order = order[np.argsort(text[order], kind="stable")]
                take = np.zeros(len(n), np.int64)
                one = np.unique(nodes, return_index=True)[1]  # equal sets of these texts count once
                take[one] = np.where(n[one] > 0, n[one] - -(-MIN_PERCENT * n[one] // 100) + n[one] // SHARED_PART + 1, 0)
                firsts, _ = expand(grams[order], begins[:-1], take)
                text = np.repeat(np.arange(len(n)), take)
                bucket = (firsts & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
                firsts, text, bucket = firsts[order], text[order], bucket[order].astype(np.int64)
                new = np.flatnonzero(np.diff(bucket * len(n) + text, prepend=-1))
                held, cuts = np.unique(bucket, return_index=True)
                cuts = np.append(cuts, len(bucket))
                runs = np.searchsorted(new, cuts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held), ragged_bytes((firsts >> np.uint64(32)).astype(np.uint32), cuts), ragged_bytes(nodes[text[new]], runs),
                     ragged_bytes(np.diff(new, append=len(bucket)).astype(np.uint32), runs)], ["bucket", "grams", "nodes", "runs"])

    return docs.select("text").mapInArrow(run, "bucket bigint, grams binary, nodes binary, runs binary")


def shared_shingles(dealt: DataFrame) -> DataFrame:
    """``gram, node``: the first shingles that several nodes have, once for each of these.

    Few different shingles may meet under one ``gram``; that only adds candidates.
    """
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, nodes = [], []
        for batch in batches:
            for g, n, r in zip(*(batch.column(c).to_pylist() for c in ("grams", "nodes", "runs")), strict=True):
                grams.append(np.frombuffer(g, np.uint32))
                nodes.append(np.repeat(np.frombuffer(n, np.int64), np.frombuffer(r, np.uint32)))
        gram, node = np.concatenate(grams), np.concatenate(nodes)
        order = np.lexsort((node, gram))
        gram, node = gram[order], node[order]
        same = gram[1:] == gram[:-1]
        new = np.append(True, ~same | (node[1:] != node[:-1]))
        gram, node = gram[new], node[new]
        same = np.concatenate([[False], gram[1:] == gram[:-1], [False]])
        keep = same[1:] | same[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(gram[keep].astype(np.int64) | (key[0].as_py() << 32)), pa.array(node[keep])],
                                         ["gram", "node"])

    return dealt.groupBy("bucket").applyInArrow(run, "gram bigint, node bigint")


def shared_by_pairs(shared: DataFrame) -> DataFrame:
    """``src, dst, shares, needs, gram`` of the first shingles ``gram, node, n``.

    A rare shingle counts for each two of its documents: ``shares`` is how many
    they have together in a bucket, ``needs`` how many they must have in all to
    be similar.  Of others, every document is returned as ``src`` with the ``gram``.
    """
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        gram, node, n = (rows.column(c).to_numpy() for c in ("gram", "node", "n"))
        order = np.lexsort((node, gram))
        gram, node, n = gram[order], node[order], n[order]
        cuts = np.append(np.flatnonzero(np.diff(gram, prepend=gram[0] - 1)), len(gram))
        many = np.repeat(np.diff(cuts), np.diff(cuts))
        often = many > RARE_DOCS
        left = [np.flatnonzero(~often[:-k] & (gram[k:] == gram[:-k])) for k in range(1, RARE_DOCS)]
        right = np.concatenate([i + k for k, i in enumerate(left, 1)])
        left = np.concatenate(left)
        needs = np.minimum(n[left], n[right]) // SHARED_PART + 1
        pairs = pa.table({"src": node[left], "dst": node[right], "needs": needs}).group_by(["src", "dst", "needs"]).aggregate([([], "count_all")])
        none = pa.nulls(int(often.sum()), pa.int64())
        yield from pa.table({"src": pairs["src"], "dst": pairs["dst"], "shares": pairs["count_all"], "needs": pairs["needs"],
                             "gram": pa.nulls(len(pairs), pa.int64())}).to_batches()
        yield pa.RecordBatch.from_arrays([pa.array(node[often]), none, none, pa.array(n[often]), pa.array(gram[often])],
                                         ["src", "dst", "shares", "needs", "gram"])

    return shared.withColumn("bucket", F.shiftright("gram", 32)).groupBy("bucket").applyInArrow(
        run, "src bigint, dst bigint, shares bigint, needs bigint, gram bigint")


def candidate_edges(counted: DataFrame) -> DataFrame:
    """``src, dst``: edges that lead from every document to all that may be similar to it.

    Two similar documents share k first shingles or more.  So they share more
    than k / 2 rare ones, or at least k / 2 others; then each has as many of
    these, and they meet at the smallest document that has one of them too.
    """
    rare = counted.where("gram IS NULL").groupBy("src", "dst").agg(F.sum("shares").alias("shares"), F.max("needs").alias("needs"))
    often = counted.where("gram IS NOT NULL").select(F.col("src").alias("node"), "gram", F.col("needs").alias("n"))
    # The smallest set similar to one of n shingles has ceil(t n), and sets how many the two must share.
    fit = often.groupBy("node").agg(F.count(F.lit(1)).alias("shares"), F.first("n").alias("n")).where(
        F.expr(f"2 * shares > ceil({MIN_PERCENT} * n / 100) div {SHARED_PART}"))
    often = often.join(fit.select("node"), "node")
    lowest = often.groupBy("gram").agg(F.min("node").alias("dst"))
    return rare.where("2 * shares > needs").select("src", "dst").unionByName(
        often.join(lowest, "gram").where("node != dst").select(F.col("node").alias("src"), "dst"))


def block_links(sizes: np.ndarray, grams: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that span every linked set of documents in a block of the matrix product.

    ``grams`` holds the documents' shingles one after the other, ``sizes`` how
    many each has, ``left`` which documents are in the left block; links join
    left to right, or any two if all are left.  A document's row of the
    product counts its overlap with all others that no earlier row reached.
    """
    n, begins = len(sizes), np.concatenate([[0], np.cumsum(sizes)])
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    first = np.searchsorted(ranked, grams)  # postings of each shingle: where they begin and how many
    many = np.searchsorted(ranked, grams, "right") - first
    postings, inside = owner[order], left.all()
    open_, src, dst = np.ones(n, bool), [], []
    for root in range(n):
        if not open_[root]:
            continue
        open_[root] = False
        front = [root]
        while front:
            i = front.pop()
            mine = slice(begins[i], begins[i + 1])
            shared = mine.start + np.flatnonzero(many[mine] > 1)
            if not len(shared):
                continue
            met, _ = expand(postings, first[shared], many[shared])
            overlap = np.bincount(met, minlength=n)
            near = (100 + MIN_PERCENT) * overlap >= MIN_PERCENT * (sizes + sizes[i])
            near &= open_ & (overlap > 0)
            if not inside:
                near &= left != left[i]
            found = np.flatnonzero(near)
            open_[found] = False
            src += [i] * len(found)
            dst += found.tolist()
            front += found.tolist()
    return np.array(src, np.int64), np.array(dst, np.int64)


def multiply(blocks: DataFrame) -> DataFrame:
    """``src, dst``: links of ``task, left, node, grams``; rows of a task come together."""
    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        raw = rows.column("grams").to_pylist()
        nodes = rows.column("node").to_numpy()
        src, dst = block_links(np.array([len(g) // 8 for g in raw]), np.frombuffer(b"".join(raw), np.uint64),
                               rows.column("left").to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(nodes[src]), pa.array(nodes[dst])], ["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, task = [], None
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(tasks)) + 1), len(tasks)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                if held and tasks[a] != task:
                    yield links(held)
                    held = []
                task = tasks[a]
                held.append(batch.slice(a, b - a))
        if held:
            yield links(held)

    return blocks.repartition("task").sortWithinPartitions("task").select("task", "left", "node", "grams").mapInArrow(
        run, "src bigint, dst bigint")


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Documents without words (NULL, empty, blank)
    link with nothing.  Repeated rows are equal sets; a NULL ``doc_id`` is
    never a component's id.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    path = run_dir(spark, "near_duplicates")
    measure(docs).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    levels = shingle_levels(sets.where("range IS NOT NULL").select("range", "counts"))
    sets = sets.where("range IS NULL").select("doc_id", "n_shingles", "node")
    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    dealt = first_shingles(docs, levels, RANGES + shingles // BUCKET_SHINGLES)
    shared_shingles(dealt).write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    nodes = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    # The smallest set similar to one of n shingles has ceil(t n), and sets how many the two must share.
    nodes.join(shared.groupBy("node").agg(F.count(F.lit(1)).alias("shares")), "node").where(
        F.expr(f"shares > ceil({MIN_PERCENT} * n / 100) div {SHARED_PART}")).select("node", "doc_id", "n").write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")
    shared_by_pairs(shared.join(nodes.select("node", "n"), "node")).write.parquet(f"{path}/pairs")
    groups = connected_components(candidate_edges(spark.read.parquet(f"{path}/pairs"))).withColumnRenamed("component", "group")
    member = nodes.join(groups, "node")
    member = member.withColumn("block_of", F.pmod(F.xxhash64("node"), F.lit(1 << 20)))
    size = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).alias("blocks"))
    member = member.join(size, "group").select("group", "blocks", "node", F.col("doc_id").alias("_id"), (
        F.col("block_of") % F.col("blocks")).alias("block"))
    member.write.parquet(f"{path}/members")
    member = spark.read.parquet(f"{path}/members")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                grams, begins = shingle_sets(part.column("text"))
                own = pa.array(set_hashes(grams, begins) == part.column("node").to_numpy())  # ids may repeat
                yield part.drop_columns(["text"]).append_column("grams", ragged_bytes(grams, begins)).filter(own)

    if member.count() <= BROADCAST_ROWS:
        member = F.broadcast(member)
    full = docs.join(member, docs["doc_id"].eqNullSafe(member["_id"])).select("group", "blocks", "block", "node", "text").mapInArrow(
        full_sets, "group bigint, blocks bigint, block bigint, node bigint, grams binary")
    # Block i of a group meets every block j: as the left one where i <= j, else as the right one.
    met = full.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    tasks = met.select(F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                       (F.col("block") <= F.col("other")).alias("left"), "node", "grams")
    multiply(tasks).write.parquet(f"{path}/links")
    linked = connected_components(spark.read.parquet(f"{path}/links")).withColumnRenamed("component", "_component")
    own = sets.select("doc_id", "n_shingles", "node").join(linked, "node", "left").withColumn(
        "_component", F.coalesce("_component", "node"))
    smallest = own.groupBy("_component").agg(F.min("doc_id").alias("component_id"))
    return own.join(smallest, "_component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shingle count and the near-duplicate component of every document."""
    return link_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
