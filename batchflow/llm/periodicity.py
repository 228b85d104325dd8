"""Detection of periodic runs: stretches of words that repeat with a period at least four times.

A run of period p that is 4p words long meets the grid 0, p, 2p, ... in a point
from which the text agrees with itself, p words on, for 2p words.  Runs of all
periods are found by asking each period's grid for such points; the grids have
n/p points each, so n log n in all, and the first words settle nearly all of
them.  For the rest, *longest common extensions* (LCE) of two places decide.

They come from a difference cover: of any two places, some few words on both
are in the cover (a fixed set of remainders).  Only suffixes at such places
are sorted.  An LCE compares the few words up to there, looks up the least
common prefix between both suffixes in a sparse table, and compares the few
words left.  All texts of a batch are searched at once as one row of numbers,
with a number of its own after each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchflow.llm.shingles import mixed
from batchflow.llm.texts import slices

MIN_REPEATS = 4
MIN_WORDS = 6
#: Any two numbers have an offset below CYCLE at which both have a remainder in COVER.
CYCLE = 13
COVER = (0, 1, 3, 9)
#: Text that is searched at a time.
SLICE_BYTES = 4 << 20
#: Grid points that are asked together.
QUERIES = 1 << 20


class Extensions:
    """Longest common extensions of any two places in a row of numbers that ends in a unique one."""

    def __init__(self, row: np.ndarray):
        low = int(row.min(initial=0)) - 1
        self.row = np.concatenate([row, np.arange(low, low - 2 * CYCLE, -1, row.dtype)])
        inside = np.zeros(CYCLE, bool)
        inside[list(COVER)] = True
        remainders = np.arange(CYCLE)
        both = inside[(remainders[:, None, None] + remainders) % CYCLE] & inside[(remainders[None, :, None] + remainders) % CYCLE]
        self.offset = both.argmax(axis=2)
        places = np.flatnonzero(inside[np.arange(len(row) + CYCLE) % CYCLE])
        self.number = np.full(len(row) + 2 * CYCLE, -1, np.int32)  # of each place in the cover
        self.number[places] = np.arange(len(places))
        self._sort(places)

    def _sort(self, places: np.ndarray) -> None:
        """Sorts the suffixes at the cover's places by blocks of CYCLE words, doubling the blocks compared."""
        block, words = np.zeros(len(places), np.uint64), self.row.astype(np.uint64)
        for k in range(CYCLE):
            block = mixed(block + words[places + k])
        _, rank = np.unique(block, return_inverse=True)
        ranks = [rank.astype(np.int32)]
        follow = np.append(self.number[places + CYCLE], -1)  # the place CYCLE words on; the last ones have none
        while len(places) and ranks[-1].max() < len(places) - 1:
            last = np.append(ranks[-1], -1).astype(np.int64)
            _, rank = np.unique(last[:-1] * (len(places) + 1) + last[follow[:-1]] + 1, return_inverse=True)
            ranks.append(rank.astype(np.int32))
            follow = follow[follow]
        self.rank = ranks[-1]
        # Blocks that neighbours in this order have in common: from the longest stretches ranked to single blocks.
        order = np.argsort(self.rank)
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int32)
        for level in range(len(ranks) - 2, -1, -1):
            same = np.flatnonzero(ranks[level][a] == ranks[level][b])
            common[same] += 1 << level
            a[same], b[same] = (self.number[places[x[same]] + (CYCLE << level)] for x in (a, b))
        self.least = [common]  # of 1, 2, 4, ... neighbours
        while (size := 1 << len(self.least)) <= len(common):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-(size // 2)], last[size // 2:]))

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from both places on, up to ``most``."""
        out, alive = np.zeros(len(i), np.int64), np.arange(len(i))
        for k in range(CYCLE):
            alive = alive[(most[alive] > k)]
            alive = alive[self.row[i[alive] + k] == self.row[j[alive] + k]]
            if not len(alive):
                break
            out[alive] += 1
        return out

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words are equal from places ``i`` and ``j`` (never the same) on."""
        few = self.offset[i % CYCLE, j % CYCLE]
        out = self._compare(i, j, few)
        on = np.flatnonzero(out == few)
        if len(on):
            a, b = i[on] + few[on], j[on] + few[on]
            x, y = self.rank[self.number[a]], self.rank[self.number[b]]
            low, high = np.minimum(x, y), np.maximum(x, y)
            level = np.frexp((high - low).astype(np.float64))[1] - 1
            blocks = np.zeros(len(on), np.int64)
            for at in np.unique(level):
                some = np.flatnonzero(level == at)
                table = self.least[at]
                blocks[some] = np.minimum(table[low[some]], table[high[some] - (1 << int(at))])
            a, b = a + CYCLE * blocks, b + CYCLE * blocks
            out[on] += CYCLE * blocks + self._compare(a, b, np.full(len(on), CYCLE))
        return out


def grid_points(row: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where the text may agree with itself, one period on, for two periods.

    ``longest`` is the number of words of the longest text.  The first words are compared here.
    """
    held, places, periods = 0, [], []
    for period in range(1, longest // MIN_REPEATS + 1):
        grid = row[::period]
        at = np.flatnonzero((grid[:-2] == grid[1:-1]) & (grid[1:-1] == grid[2:])) * period
        for k in range(1, min(period, CYCLE)):
            if not len(at):
                break
            at = at[(row[at + k] == row[at + period + k])]
        if len(at):
            places.append(at)
            periods.append(np.full(len(at), period))
            held += len(at)
        if held > QUERIES:
            yield np.concatenate(places), np.concatenate(periods)
            held, places, periods = 0, [], []
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def find_runs(row: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs, by start and period.

    A negative number in ``row`` occurs once and belongs to no text.
    """
    runs, lce = [np.zeros((3, 0), np.int64)], None
    for at, period in grid_points(row, longest):
        if lce is None:
            lce = Extensions(row)
        ahead = lce.common(at, at + period)
        keep = ahead >= 2 * period
        at, period, ahead = at[keep], period[keep], ahead[keep]
        # Unless the stretch began before the last grid point, it begins within a period.
        first = at < period
        first[~first] = lce.common(at[~first] - period[~first], at[~first]) < period[~first]
        at, period, ahead = at[first], period[first], ahead[first]
        low, high = np.zeros(len(at), np.int64), np.minimum(period - 1, at)
        while (low < high).any():  # the farthest place back from which the texts agree up to here
            back = (low + high + 1) // 2
            reaches = (back == 0) | (lce.common(at - back, at - back + period) >= back)
            low, high = np.where(reaches, back, low), np.where(reaches, high, back - 1)
        start, length = at - low, low + ahead + period
        keep = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        runs.append(np.stack([start, length, period])[:, keep])
    start, length, period = np.concatenate(runs, axis=1)
    # A stretch is found again for multiples of its period.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def word_row(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words, where each text's begin (one more than texts), and the words as numbers with a negative one after each text."""
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words, ends = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # a blank text gives one empty word
    bounds = np.append(0, np.cumsum(real))[ends - ends[0]]
    words = words.filter(pa.array(real))
    row = np.zeros(len(words) + len(texts), np.int32)
    stops = bounds[1:] + np.arange(len(texts))
    row[stops] = -1 - np.arange(len(texts))
    inner = np.ones(len(row), bool)
    inner[stops] = False
    row[inner] = words.dictionary_encode().indices.to_numpy()
    return words, bounds, row


RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the text by ``runs`` and ``collapsed``.

    ``runs`` has ``start`` (number of the first word, from 0), ``length`` and smallest ``period`` of
    every run, by start, then period.  A run is at least four periods and six words long, and no word
    beside it continues its period.  ``collapsed`` keeps each run's first period only: its words are
    joined by one space.  NULL, empty and blank texts have no runs and collapse to an empty text.  One
    row per row of ``docs``; its columns with a result's name are replaced.
    """
    docs = docs.drop(*[c for c in ("runs", "collapsed") if c != text])
    kept = [c for c in docs.columns if c != text]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                words, bounds, row = word_row(part.column(text))
                start, length, period = find_runs(row, int(np.diff(bounds).max(initial=0)))
                owner = np.searchsorted(bounds[1:] + np.arange(part.num_rows), start)
                start = start - owner  # without the numbers between texts
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                stay = np.cumsum(change[:-1]) == 0
                ends = np.append(0, np.cumsum(stay))[bounds]
                found = pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(length), pa.array(period)],
                                                   fields=list(RUN_TYPE))
                offsets = np.searchsorted(owner, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), found),
                    pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words.filter(pa.array(stay))), " ")],
                    names=[*kept, "runs", "collapsed"])

    return docs.mapInArrow(run, ", ".join([*fields, "runs array<struct<start:bigint,length:bigint,period:bigint>>",
                                           "collapsed string"]))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("_l", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("_l.start").alias("start"),
        (-F.col("_l.less")).alias("length"), F.col("_l.period").alias("period"),
        F.floor(-1000 * F.col("_l.less") / F.col("_l.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
