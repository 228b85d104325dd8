"""Quality rules for documents: repetition rules and the divergence from a language's usual make-up.

A document first has to pass two plain rules: at least ``MIN_WORDS`` words,
and at most ``MAX_REPEAT_PCT`` percent of its words inside five-word windows
that occur more than once in it.  It is then compared with *language
references*: for every language, the shares of character classes and of
common words over all documents of that language.  The comparison is the
Jensen-Shannon distance (base 2, so from 0 to 1) of the document's own
shares; a document is kept if it is near enough to the reference of at least
one language, by both measures.  Texts under the minimum lengths are too short
for stable shares and are not judged by them.

The common words are those of a few languages.  A language that hardly uses
them is compared by character classes alone, and only with its own documents
and with those that no language with common words resembles: otherwise it
would let through every text in the same letters.

A language with less than ``MIN_REFERENCE_CHARS`` characters of text gives no
stable shares and so no reference, however large the corpus.  Its documents
pass on the plain rules alone, and so do unlabelled ones that consist mostly
of letters other than a-z and resemble no reference.

Everything runs on built-in functions.  The references reach the driver: one
row of bounded width per language with enough text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchflow.llm.texts import WORD, words
from batchflow.workspace import run_dir

MIN_WORDS = 10
MAX_REPEAT_PCT = 20
WINDOW = 5
#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: A language needs so many characters of text to become a reference.
MIN_REFERENCE_CHARS = 20_000
#: Minimum lengths for the comparison of character classes and of common words.
MIN_CLASS_CHARS = 100
MIN_COMMON_WORDS = 80
#: Largest accepted distances.
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.31

#: Function words of English, French, German and Spanish whose shares are compared.
COMMON_WORDS = (
    "the of and to in is that for it with as was on be by at from are this or an not "
    "le la les de des du et un une en que qui dans pour est sur pas par avec au ne se "
    "der die das und ist von den zu mit sich des auf für im dem nicht ein eine als auch "
    "el los las y del se por con una su para es no lo como más"
).split()

#: Character classes counted one after the other in what a-z and blanks leave of a text.
RARE_CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"[\p{L}\p{M}]+", r"\p{N}+", r"[.,;:'\"?!()\-]+"]
N_CLASSES = len(RARE_CLASSES) + 3


def class_counts(docs: DataFrame, text: str, word_chars: str) -> DataFrame:
    """Adds ``n_symbols`` and ``classes``: characters that are a-z, blanks, of each rare class, and others."""
    length = F.length(F.coalesce(F.col(text), F.lit("")))
    blanks = length - F.col(word_chars)
    d = docs.withColumn("_left", F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[a-z\s]+", ""))
    without = F.col("_left")
    for s in SYMBOLS:
        without = F.replace(without, F.lit(s), F.lit(""))
    d = d.withColumn("n_symbols", (F.length("_left") - F.length(without)).cast("bigint"))
    counts, last = [length - F.length("_left") - blanks, blanks], "_left"
    for i, pattern in enumerate(RARE_CLASSES):
        d = d.withColumn(f"_left{i}", F.regexp_replace(last, pattern, ""))
        counts.append(F.length(last) - F.length(f"_left{i}"))
        last = f"_left{i}"
    d = d.withColumn("classes", F.array(*counts, F.length(last)).cast("array<double>"))
    return d.drop("_left", *[f"_left{i}" for i in range(len(RARE_CLASSES))])


def common_shares(docs: DataFrame, common_words: Sequence[str]) -> DataFrame:
    """Adds ``common``: each common word of ``_words`` and how often it occurs there."""
    d = docs.withColumn("_hits", F.sort_array(F.filter("_words", lambda w: w.isin(list(common_words)))))
    d = d.withColumn("_starts", F.filter(
        F.transform("_hits", lambda w, i: F.when((i == 0) | (w != F.get(F.col("_hits"), i - 1)), i)),
        lambda i: i.isNotNull()))

    def end(k: Column) -> Column:
        return F.coalesce(F.get(F.col("_starts"), k + 1), F.size("_hits"))

    return d.withColumn("common", F.transform("_starts", lambda s, k: F.struct(
        F.get(F.col("_hits"), s).alias("w"), (end(k) - s).alias("n")))).drop("_hits", "_starts")


def repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside windows of five that occur twice or more in ``_words``.

    Windows are told apart by 64-bit hashes.  Sorted by hash, equal windows
    are neighbours, and the words covered are the union of their spans; texts
    whose windows all differ skip that.
    """
    def repeats(x: Column, k: Column) -> Column:
        def same(other: Column) -> Column:
            return F.coalesce(x["h"] == F.get(F.col("_ordered"), other)["h"], F.lit(False))
        return same(k + 1) | F.when(k > 0, same(k - 1)).otherwise(False)

    windows = F.size("_words") - WINDOW + 1
    d = docs.withColumn("_hash", F.transform("_words", lambda w: F.xxhash64(w)))
    d = d.withColumn("_hash", F.when(windows > 1, F.transform(
        F.slice("_hash", 1, F.greatest(windows, F.lit(0))),
        lambda h, i: F.xxhash64(h, *[F.get(F.col("_hash"), i + k) for k in range(1, WINDOW)]))))
    d = d.withColumn("_ordered", F.when(F.size(F.array_distinct("_hash")) < F.size("_hash"), F.sort_array(
        F.transform("_hash", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = F.sort_array(F.transform(F.filter("_ordered", repeats), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("_hash", "_ordered")


def measure(docs: DataFrame, text: str = "text", common_words: Sequence[str] = COMMON_WORDS) -> DataFrame:
    """Adds the counts of the plain rules, ``base_failed``, ``classes`` and ``common``."""
    d = docs.withColumn("_words", words(F.col(text)))
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n")
    d = d.withColumn("_lines", F.filter(lines, lambda line: line.rlike(WORD)))
    d = d.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
    }).drop("_lines")
    d = common_shares(class_counts(repeated_words(d), text, "word_chars"), common_words).drop("_words")
    return d.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words")))


def language_references(measured: DataFrame, lang: str = "lang") -> list[dict]:
    """One dict per language with enough text: ``lang``, ``classes`` (shares) and ``words`` (share of each common word).

    ``measured`` is a result of ``measure``; every document with a language counts.
    """
    known = measured.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), "classes", "common", "n_words")
    sums = known.groupBy("lang").agg(
        F.array(*[F.sum(F.col("classes")[i]) for i in range(N_CLASSES)]).alias("classes"),
        F.sum("n_words").alias("n_words")).where(
        F.aggregate("classes", F.lit(0.0), lambda a, x: a + x) >= MIN_REFERENCE_CHARS)
    counts = known.select("lang", F.explode("common").alias("c")).groupBy("lang", F.col("c.w").alias("w")).agg(
        F.sum("c.n").alias("n")).groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("w", "n"))).alias("n"))
    rows = sums.join(counts, "lang", "left").collect()
    return [{"lang": r["lang"], "classes": [c / sum(r["classes"]) for c in r["classes"]],
             "words": {w: n / r["n_words"] for w, n in sorted((r["n"] or {}).items())}}
            for r in sorted(rows, key=lambda r: r["lang"])]


def _js_part(p: Column, q: Column) -> Column:
    """A bin's part of twice the Jensen-Shannon divergence of shares p and q."""
    def part(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def has_common_words(reference: dict) -> bool:
    """Whether the reference's common words are so frequent that a text without any is too far from it."""
    listed = min(sum(reference["words"].values()), 1.0)
    rest = 1 - listed
    js = listed + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0.0)
    return math.sqrt(js / 2) > MAX_WORD_DISTANCE


def judge(measured: DataFrame, references: list[dict], lang: str = "lang") -> DataFrame:
    """Replaces ``classes`` and ``common`` by ``class_distance``, ``word_distance`` and ``kept``.

    Both distances are those to one language, the nearest by the larger of the
    two as parts of their limits.  They are NULL for texts too short to judge
    by them and for texts whose language has no reference, and the second also
    for languages without common words.
    """
    schema = "array<struct<lang:string,classes:array<double>,words:map<string,double>,listed:double,worded:boolean>>"
    refs = F.from_json(F.lit(json.dumps([
        r | {"listed": sum(r["words"].values()), "worded": has_common_words(r)} for r in references])), schema)
    d = measured.withColumn("_chars", F.aggregate("classes", F.lit(0.0), lambda a, x: a + x))

    def to_classes(ref: Column) -> Column:
        parts = F.zip_with("classes", ref["classes"], lambda c, q: _js_part(c / F.col("_chars"), q))
        return F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)

    def to_words(ref: Column) -> Column:
        # The bins are the reference's words and one for all others.  A word
        # that the document lacks adds its reference share: so start from
        # all of them and take off those seen.
        seen = F.filter(F.transform("common", lambda c: F.struct(
            (c["n"] / F.col("n_words")).alias("p"), ref["words"][c["w"]].alias("q"))), lambda s: s["q"].isNotNull())
        total = F.aggregate(
            seen, F.struct(F.lit(0.0).alias("js"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q")),
            lambda a, s: F.struct((a["js"] + _js_part(s["p"], s["q"])).alias("js"), (a["p"] + s["p"]).alias("p"),
                                  (a["q"] + s["q"]).alias("q")))
        return F.transform(F.array(total), lambda a: a["js"] + ref["listed"] - a["q"] + _js_part(
            F.greatest(1 - a["p"], F.lit(0.0)), F.greatest(1 - ref["listed"], F.lit(0.0))))[0]

    def distance(js: Column) -> Column:
        return F.sqrt(F.greatest(js, F.lit(0.0)) / 2)

    d = d.withColumn("_all", F.transform(refs, lambda ref: F.struct(
        F.when(F.col("_chars") >= MIN_CLASS_CHARS, distance(to_classes(ref))).alias("classes"),
        F.when((F.col("n_words") >= MIN_COMMON_WORDS) & ref["worded"], distance(to_words(ref))).alias("words"),
        ref["worded"].alias("worded"), ref["lang"].eqNullSafe(F.col(lang)).alias("own"))))
    d = d.withColumn("_worded", F.exists("_all", lambda x: x["worded"] & F.coalesce(
        x["classes"] <= MAX_CLASS_DISTANCE, F.lit(True))))
    d = d.withColumn("_nearest", F.array_min(F.transform(
        F.filter("_all", lambda x: x["worded"] | x["own"] | ~F.col("_worded")),
        lambda x: F.struct(F.greatest(x["classes"] / MAX_CLASS_DISTANCE, x["words"] / MAX_WORD_DISTANCE).alias("far"),
                           x["classes"].alias("classes"), x["words"].alias("words")))))
    other_letters = F.col("classes")[2] + F.col("classes")[4]
    unlearned = F.when(F.col(lang).isNotNull(), ~F.exists("_all", lambda x: x["own"])).otherwise(
        (2 * other_letters > F.col("_chars") - F.col("classes")[1])
        & F.coalesce(F.col("_nearest.classes") > MAX_CLASS_DISTANCE, F.lit(False)))
    d = d.withColumn("_nearest", F.when(~unlearned, F.col("_nearest")))
    d = d.withColumns({"class_distance": F.col("_nearest.classes"), "word_distance": F.col("_nearest.words")}).drop(
        "classes", "common", "_chars", "_all", "_worded", "_nearest")
    near = (F.coalesce(F.col("class_distance") <= MAX_CLASS_DISTANCE, F.lit(True))
            & F.coalesce(F.col("word_distance") <= MAX_WORD_DISTANCE, F.lit(True)))
    return d.withColumn("kept", ~F.col("base_failed") & near)


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """All columns of ``docs`` but the text, and ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance, kept``.

    One row per input row, repeated rows included.  NULL, empty and blank
    texts have no words and fail.  Without any document of a known language
    there is no reference, and the plain rules decide alone.  Columns of
    ``docs`` that bear a result's name are replaced.

    The measures, a few numbers per document, are written once: references
    and verdicts then need a single pass over the texts.
    """
    path = run_dir(docs.sparkSession, "document_quality")
    measure(docs, text).drop(text).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return judge(measured, language_references(measured, lang), lang)


def good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged.

    Whole rows are written next to their measures, so no text is shuffled.
    """
    path = run_dir(docs.sparkSession, "document_quality")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    measure(rows, "_text").drop("_text").write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    judged = judge(measured, language_references(measured, "_lang"), "_lang")
    # A filter on the verdict alone would move below it, with a copy of its formulas for each use; row numbers stop that.
    return judged.withColumn("_at", F.monotonically_increasing_id()).where(F.col("kept") & (F.col("_at") >= 0)).select("_row.*")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The counts and the verdict of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(docs).drop("lang")
