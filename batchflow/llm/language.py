"""Language identification by cross-parsing entropy.

Labelled text of each language becomes a suffix automaton, which accepts
every substring of it.  A text is parsed against each language: the longest
match from the current place is one phrase, and the next starts after it.
The more a text resembles a language, the longer the phrases; the language
that needs the fewest per byte wins.

Texts are compared in lower case with everything but letters as single
blanks.  They are parsed whole, in segments of ``SEGMENT`` bytes that each
start a phrase, so that numpy walks through all segments side by side.

The labelled text is a sample: per language, at most ``SAMPLE_DOCS`` documents
and ``SAMPLE_BYTES`` bytes.  Automata grow with the number of languages, about
ten MB each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchflow.llm.texts import slices

SAMPLE_DOCS = 100
SAMPLE_BYTES = 40_000
#: Of each sampled document so many characters are used.
SAMPLE_CHARS = 2_000
SEGMENT = 512
#: A text whose phrases are shorter than this many bytes resembles no learned language.
MIN_PHRASE_BYTES = 2.2
UNKNOWN = "und"


def normalized(texts: pa.Array) -> pa.Array:
    """Lower-case letters with single blanks between; empty for NULL and for texts without letters."""
    return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL\pM]+", " "), " ")


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of each state of the smallest automaton that accepts all substrings (0 is the start)."""
    after, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        state, p = len(after), last
        after.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p != -1 and byte not in after[p]:
            after[p][byte] = state
            p = link[p]
        if p != -1:
            q = after[p][byte]
            if length[q] != length[p] + 1:
                copy = len(after)
                after.append(dict(after[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and after[p].get(byte) == q:
                    after[p][byte] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[state] = q
        last = state
    return after


class Parser:
    """Counts the phrases of texts against one language's text."""

    def __init__(self, text: bytes):
        used = sorted(set(text))
        self.width = len(used) + 1  # column 0: bytes that the language lacks
        self.code = np.zeros(256, np.uint8)
        self.code[used] = range(1, self.width)
        after = suffix_automaton(text)
        self.table = np.zeros((len(after) + 1) * self.width, np.int32)
        for state, moves in enumerate(after):
            for byte, to in moves.items():
                self.table[state * self.width + int(self.code[byte])] = to * self.width
        # A byte that the language lacks is a phrase; it leads to a last state that nothing leaves.
        start = self.table[:self.width]
        self.restart = np.where(start > 0, start, len(after) * self.width).astype(np.int32)

    def phrases(self, steps: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Phrases of each segment; ``steps`` has a row per place, ``alive`` how many segments reach it."""
        state, count = np.zeros(steps.shape[1], np.int32), np.ones(steps.shape[1], np.int32)
        for place, n in enumerate(alive):
            code = self.code[steps[place, :n]].astype(np.int32)
            to = self.table[state[:n] + code]
            over = np.flatnonzero(to == 0)
            if place:
                count[over] += 1
            to[over] = self.restart[code[over]]
            state[:n] = to
        return count


def segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of all segments side by side (longest first), how many reach each place, their texts, text lengths."""
    texts = pa.concat_arrays([texts])
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    size = np.diff(bounds)
    n = -(-size // SEGMENT)
    owner = np.repeat(np.arange(len(size)), n)
    inside = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * SEGMENT
    start, length = bounds[owner] + inside, np.minimum(SEGMENT, size[owner] - inside)
    order = np.argsort(-length, kind="stable")
    start, length, owner = start[order], length[order], owner[order]
    alive = len(length) - np.searchsorted(length[::-1], np.arange(1, SEGMENT + 1))
    steps = np.zeros((SEGMENT, len(start)), np.uint8)
    for place, many in enumerate(alive):
        steps[place, :many] = data[start[:many] + place]
    return steps, alive[alive > 0], owner, size


@lru_cache(maxsize=2)
def parsers(samples: tuple[tuple[str, bytes], ...]) -> list[tuple[str, Parser]]:
    """One parser per language; a worker keeps them for its next tasks."""
    return [(lang, Parser(text)) for lang, text in samples]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> tuple[tuple[str, bytes], ...]:
    """The sampled text of every language in ``labelled``; rows without text or language don't count."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_hash"))
    known = labelled.select(F.col(lang).alias("lang"), F.substring(text, 1, SAMPLE_CHARS).alias("text")).where(
        "lang IS NOT NULL AND text IS NOT NULL").withColumn("_hash", F.xxhash64("text"))
    # Copies teach nothing new, so they take no places.  Only hashes are shuffled to find the places.
    places = known.select("lang", "_hash").distinct().withColumn("_rank", rank).where(F.col("_rank") <= SAMPLE_DOCS)
    rows = known.join(F.broadcast(places), ["lang", "_hash"]).select("lang", "_rank", "text").distinct()
    texts: dict[str, list[str]] = {}
    for r in rows.orderBy("lang", "_rank", "text").collect():
        texts.setdefault(r["lang"], []).append(r["text"])
    joined = {k: " ".join(normalized(pa.array(v, pa.string())).to_pylist()).encode()[:SAMPLE_BYTES] for k, v in texts.items()}
    return tuple((k, v) for k, v in sorted(joined.items()) if v.strip())


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``phrase_bytes`` to every row.

    ``score`` is how many phrases fewer the winner needs, as a share of the
    runner-up's (1 if there is only one language); ties go to the first in
    order.  NULL texts and texts without letters are ``und`` with score 0, and
    so are all if nothing was learned.  Columns with a result's name are replaced.
    """
    docs = docs.drop(*[c for c in ("lang_pred", "score", "phrase_bytes") if c != text])
    names = docs.columns
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema),
                        "lang_pred string, score double, phrase_bytes double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = parsers(samples)
        langs = np.array([lang for lang, _ in learned] + [UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, text):
                steps, alive, owner, size = segments(normalized(part.column(text)))
                known = (size > 0) & bool(learned)
                counts = np.array([np.bincount(owner, p.phrases(steps, alive), len(size)) for _, p in learned] or [size])
                best = np.where(known, counts.argmin(axis=0), len(langs) - 1)
                ranked = np.maximum(np.sort(counts, axis=0), 1)
                score = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else np.ones(len(size))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(langs[best], pa.string()), pa.array(np.where(known, score, 0.0)),
                     pa.array(np.where(known, size / ranked[0], 0.0))], names=[*names, "lang_pred", "score", "phrase_bytes"])

    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them by a hash of the id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    samples = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "phrase_bytes")
