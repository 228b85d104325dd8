"""Mixing sources to target weights, in fixed-length blocks of words.

The words of a source, document after document, are packed into blocks of
``BLOCK_WORDS``.  Every source has a target number of words and so a number
of *slots* in the output.  Each slot falls on an output shard by an
independent uniform draw, so the slot counts of a source over the shards are
one multinomial draw, and the mix inside a shard varies around the target
weights.  Slot ``k`` reads block ``permutation(k)`` of its source: a keyed
pseudorandom permutation of the block numbers, another one for every pass
over the source, so nothing repeats before all of the source was read.
Slots and blocks meet in a join on source and block number.

The last slot of a source is cut, so that a source gives exactly its target,
rounded down to whole words.  All draws are hashes of fixed keys: reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchflow.llm.texts import word_count, words
from batchflow.workspace import run_dir

BLOCK_WORDS = 256
#: Slots of an output shard, on average.
SHARD_SLOTS = 4096
#: Weights of the sources in code-point order, repeating, and the share of all words that the mix takes.
WEIGHT_CYCLE = (3, 1, 2)
TOTAL_SHARE = 1.5
#: A source is read this many times at most.
MAX_PASSES = 2
#: Steps of the permutation, and parts in which a source's documents are counted.
ROUNDS = 24
COUNTING_PARTS = 1024


def cycled_weights(sizes: DataFrame) -> DataFrame:
    """Adds ``weight`` to one row per source: the cycle's, by code point, a NULL source last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in WEIGHT_CYCLE])
    return sizes.withColumn("weight", F.get(cycle, order % len(WEIGHT_CYCLE)))


def targets(weighted: DataFrame, share: float = TOTAL_SHARE) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``: words that each source gives.

    Sources share ``share`` of all sizes by weight.  None gives more than
    ``MAX_PASSES`` times its size; the others share what is over, by weight.
    Taken in order of size per weight, a source is full if its limit is below
    its share of what all earlier, full sources leave.  Windows see one row
    per source.
    """
    limit = (MAX_PASSES * F.col("source_size")).cast("double")
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    d = weighted.withColumn("_limit", limit).withColumn(
        "_level", (share * F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        / F.sum("weight").over(after))
    d = d.withColumn("_open", F.col("_limit") > F.col("_level") * F.col("weight"))
    # The first source that isn't full sets the level of all that follow.
    d = d.withColumn("_final", F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(
        by_level.rowsBetween(Window.unboundedPreceding, 0)))
    return d.withColumn("target", F.coalesce(F.least("_limit", F.col("_final") * F.col("weight")), F.col("_limit"))
                        ).drop("_limit", "_level", "_open", "_final")


def place_documents(docs: DataFrame) -> DataFrame:
    """Adds ``start`` to ``doc_id, source, text_hash, size``: the words of the source before the document.

    Sums run inside ``COUNTING_PARTS`` parts of a source and then over the
    parts, so that no task sorts a large source as a whole.
    """
    d = docs.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(COUNTING_PARTS)))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = d.groupBy("source", "_part").agg(F.sum("size").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("source").alias("_source"), F.col("_part").alias("_p"), "_before")
    inside = Window.partitionBy("source", "_part").orderBy("doc_id", "text_hash", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    d = d.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    d = d.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_p")))
    return d.withColumn("start", F.col("_before") + F.col("_inside")).drop(
        "_part", "_source", "_p", "_before", "_inside")


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0..size-1, keyed by ``key``: the swap-or-not shuffle.

    Each round pairs x with (K - x) mod size and swaps the pair or not by a
    bit that both share, so every round, and all together, permute any size.
    """
    def step(x: Column, r: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(r, *key), size) + size - x, size)
        return F.when(F.xxhash64(F.greatest(x, other), r, *key).bitwiseAND(1) == 1, other).otherwise(x)

    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), index, step)


def slots(sources: DataFrame) -> DataFrame:
    """The output slots of ``source, source_size, target``: ``source, slot, pass, shard, block, words``.

    ``words`` is how much of the block the slot takes.  Per pass, the full
    blocks come in permuted order and the source's short last block at the end.
    """
    b = F.lit(BLOCK_WORDS)
    full, size, target = F.floor(F.col("source_size") / b), F.col("source_size"), F.floor("target").cast("bigint")
    per_pass = F.ceil(size / b)
    d = sources.where("target >= 1").select(
        "source", full.alias("_full"), size.alias("_size"), target.alias("_target"), per_pass.alias("_per_pass"),
        F.sum(F.ceil(target / b)).over(Window.partitionBy()).alias("_all"))
    d = d.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
    d = d.withColumn("_words", F.least("_size", F.col("_target") - F.col("pass") * F.col("_size"))).where("_words > 0")
    # Two steps, so that no task makes all slots of a large source.
    last, step = F.ceil(F.col("_words") / b) - 1, F.lit(SHARD_SLOTS)
    d = d.withColumn("_last", last).withColumn("_run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(last / step))))
    # With a number of its own, this shuffle isn't merged into few tasks for the few rows that it has so far.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    d = d.repartition(tasks, "source", "pass", "_run")
    d = d.withColumn("_k", F.explode(F.sequence(F.col("_run") * step, F.least(
        F.col("_last"), (F.col("_run") + 1) * step - 1))))
    slot = F.col("pass") * F.col("_per_pass") + F.col("_k")
    name = F.coalesce("source", F.lit("\x00"))
    return d.select(
        "source", slot.alias("slot"), "pass",
        F.pmod(F.xxhash64(F.lit("shard"), name, slot), F.ceil(F.col("_all") / step)).alias("shard"),
        F.when(F.col("_k") < F.col("_full"), permuted(F.col("_k"), F.greatest("_full", F.lit(1)), name, F.col("pass")))
        .otherwise(F.col("_full")).alias("block"),
        F.least(b, F.col("_words") - F.col("_k") * b).alias("words"))


def mix(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """The mix as spans: ``shard, source, slot, pass, start, from_word, n_words``.

    ``start`` is that of the document in its source; ``from_word`` counts from
    the document's first word.  ``placed`` comes from ``place_documents`` and
    ``sources`` from ``targets``.
    """
    b = F.lit(BLOCK_WORDS)
    pieces = placed.where("size > 0").select(
        F.coalesce("source", F.lit("")).alias("_s"), F.col("source").isNull().alias("_n"), "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / b), F.floor((F.col("start") + F.col("size") - 1) / b))).alias("block"))
    cut = slots(sources).withColumns({"_s": F.coalesce("source", F.lit("")), "_n": F.col("source").isNull()})
    begin = F.greatest(F.col("start"), F.col("block") * b)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * b + F.col("words"))
    # Both sides grow out of few rows, so Spark would take one for small enough to broadcast.
    return cut.join(pieces.hint("merge"), ["_s", "_n", "block"]).where(end > begin).select(
        "shard", "source", "slot", "pass", "start", (begin - F.col("start")).alias("from_word"),
        (end - begin).alias("n_words"))


def sized_documents(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    """``doc_id, source, text_hash, size, start`` of every row, written once: all later steps read few bytes a row."""
    path = run_dir(docs.sparkSession, "mixing")
    place_documents(docs.select(
        F.col(key).alias("doc_id"), F.col(source).alias("source"), F.xxhash64(text).alias("text_hash"),
        word_count(F.col(text)).alias("size"))).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def source_targets(placed: DataFrame) -> DataFrame:
    """One row per source with its size, its weight in the cycle and its target."""
    return targets(cycled_weights(placed.groupBy("source").agg(F.sum("size").alias("source_size"))))


def mixed_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix as documents with the columns of ``docs``: per pass, each document with the words taken from it.

    A document taken whole keeps its text as it is; of others, the taken words
    follow each other with single spaces.  ``n_chars``, if there, is counted
    anew.  Rows that repeat both key and text all get what was taken from the
    first of them, and documents without words give no row.
    """
    placed = sized_documents(docs, key, text, source)
    spans = mix(placed, source_targets(placed)).groupBy("source", "start", "pass").agg(
        F.sum("n_words").alias("_taken"), F.sort_array(F.collect_list(F.struct("from_word", "n_words"))).alias("_spans"))
    at = placed.where("size > 0").select("doc_id", "text_hash", "size", F.col("start").alias("_at"), F.col("source").alias("_source"))
    taken = spans.join(at, spans["source"].eqNullSafe(at["_source"]) & (F.col("start") == F.col("_at"))).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "pass", F.struct("_at", "size", "_taken", "_spans").alias("_first"))
    taken = taken.groupBy("_id", "_hash", "pass").agg(F.min("_first").alias("_first")).drop("pass")
    d = docs.withColumn("_text_hash", F.xxhash64(text)).join(taken, F.col(key).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    part = F.array_join(F.flatten(F.transform("_first._spans", lambda s: F.slice(
        words(F.col(text)), (s["from_word"] + 1).cast("int"), s["n_words"].cast("int")))), " ")
    d = d.withColumn(text, F.when(F.col("_first._taken") == F.col("_first.size"), F.col(text)).otherwise(part))
    if "n_chars" in docs.columns:
        d = d.withColumn("n_chars", F.length(text).cast("bigint"))
    return d.select(*docs.columns)


def document_shares(spark, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, with its source's size and target.

    One row per input row; repeated rows are documents of their own.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = sized_documents(docs, "doc_id", "text", "source")
    sources = source_targets(placed).withColumnRenamed("source", "_source")
    taken = mix(placed, sources.withColumnRenamed("_source", "source")).groupBy(
        F.col("source").alias("_s"), F.col("start").alias("_start")).agg(F.sum("n_words").alias("taken"))
    d = placed.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    d = d.join(taken, F.col("source").eqNullSafe(F.col("_s")) & (F.col("start") == F.col("_start"))
               & (F.col("size") > 0), "left")
    return d.select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
