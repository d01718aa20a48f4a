"""Periodic runs of words: stretches that repeat the same few words over and over.

Common prefixes of any two places come from a difference cover.  Only suffixes at
sampled places are sorted.  Any two places reach sampled ones together after
fewer than 13 words; these are compared one by one, and the rest is a minimum over
the sorted samples' common prefixes, read from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from growthlens.llm.bytewords import slices, words

# Any difference modulo 13 is that of two numbers of the cover.
MODULUS, COVER = 13, (0, 1, 3, 9)
SAMPLED = np.isin(np.arange(MODULUS), COVER)
ANCHOR = np.array([next(a for a in COVER if (a + d) % MODULUS in COVER) for d in range(MODULUS)])
PLACES = 1 << 18      # pairs of places looked at together

RUNS = ArrayType(StructType().add("start", LongType()).add("length", LongType()).add("period", LongType()))


class CommonPrefixes:
    """Lengths of common prefixes of the suffixes of a sequence of numbers below
    2**31, whose last number occurs once."""

    def __init__(self, letters: np.ndarray):
        self.letters = np.concatenate([letters, np.full(2 * MODULUS, -1, letters.dtype)])
        places = np.flatnonzero(SAMPLED[np.arange(len(letters)) % MODULUS])
        self.slot = np.full(len(letters) + MODULUS, len(places), dtype=np.int32)
        self.slot[places] = np.arange(len(places))
        levels = self._sort(places)
        order = np.argsort(levels[-1][:-1])
        self.rank = levels[-1]
        self.table = [self._neighbours(places, levels, order)]
        half = 1
        while 2 * half <= len(self.table[0]):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-half], last[half:]))
            half *= 2

    def _sort(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 13 words, then by twice
        as many each time, until all differ.  The last entry stands for the end."""
        blocks = self.letters[places[:, None] + np.arange(MODULUS)].astype(np.int64) + 1
        blocks = np.hstack([blocks, np.zeros((len(places), 1), np.int64)])
        ranks = _ranked(*(blocks[:, k] << 32 | blocks[:, k + 1] for k in range(0, MODULUS, 2)))
        levels, step = [ranks], MODULUS
        while ranks.max() < len(places) - 1:
            after = self.slot[np.minimum(places + step, len(self.slot) - 1)]
            ranks = _ranked(ranks[:-1].astype(np.int64) << 32 | ranks[after] + 1)
            levels.append(ranks)
            step *= 2
        return levels

    def _neighbours(self, places: np.ndarray, levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Common prefix of each sorted sample and the next."""
        a, b = places[order[:-1]], places[order[1:]]
        start = a.copy()
        for level in range(len(levels) - 1, -1, -1):
            ranks = levels[level]
            same = ranks[self.slot[a]] == ranks[self.slot[b]]
            a, b = a + same * (MODULUS << level), b + same * (MODULUS << level)
        return (a - start + self._direct(a, b, np.full(len(a), MODULUS))).astype(np.int32)

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from two places on, up to ``most``."""
        length, going = np.zeros(len(a), dtype=np.int64), np.arange(len(a))
        for k in range(int(most.max(initial=0))):
            going = going[(most[going] > k) & (self.letters[a[going] + k] == self.letters[b[going] + k])]
            length[going] += 1
        return length

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes at ``a`` and at ``b``, two different places each."""
        until = (ANCHOR[(b - a) % MODULUS] - a) % MODULUS
        length = self._direct(a, b, until)
        on = np.flatnonzero(length == until)
        x, y = (self.rank[self.slot[p[on] + until[on]]] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            here, row = level == k, self.table[k]
            length[on[here]] += np.minimum(row[low[here]], row[high[here] - (1 << k)])
        return length


def _ranked(*keys: np.ndarray) -> np.ndarray:
    """Dense ranks of rows, by the first key, then the next; -1 for the end."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.full(len(order) + 1, -1, dtype=np.int32)
    ranks[order] = np.cumsum(new)
    return ranks


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """0, 1, ... below each count: the index of its count, and the number."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def find_runs(letters: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all runs, by start, then period.

    ``letters`` holds documents that begin at ``first`` and have ``count`` words,
    each with a number before and after it that occurs nowhere else.  A run with
    period q has 3q or more places in a row, 5 at least, that equal the one q
    later, so for each q it is enough to look at every 3q-th place, fewer places
    than words in all times a logarithm.
    """
    forward, backward = CommonPrefixes(letters), CommonPrefixes(letters[::-1])
    last = len(letters) - 1
    document, period = _spread(np.where(count >= 6, count // 4, 0))
    period += 1
    stride = np.maximum(3 * period, 5)
    points = -(-(count[document] - period) // stride)
    found = [np.zeros((3, 0), dtype=np.int64)]
    ends = np.cumsum(points)
    at = 0
    while at < len(points):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PLACES, side="right")))
        owner, k = _spread(points[at:upto])
        owner += at
        q = period[owner]
        a = first[document[owner]] + k * stride[owner]
        # A place in a run has a neighbour in it too.
        near = letters[a] == letters[a + q]
        a, q = a[near], q[near]
        near = (letters[a + 1] == letters[a + 1 + q]) | (letters[a - 1] == letters[a - 1 + q])
        a, q = a[near], q[near]
        start = a - backward.length(last - a + 1, last - a - q + 1)
        end = a + q + forward.length(a, a + q)
        long = end - start >= np.maximum(6, 4 * q)
        found.append(np.unique(np.stack([start[long], end[long], q[long]]), axis=1))
        at = upto
    # The same stretch is also found by multiples of its smallest period.
    start, end, q = np.unique(np.hstack(found), axis=1)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, q = start[new], end[new], q[new]
    order = np.lexsort((q, start))
    return start[order], end[order], q[order]


def _work(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed texts of some documents."""
    found = words(column, lower=False)
    count = np.diff(found.first)
    texts = len(count)
    # Each document stands between numbers of its own.
    first = found.first[:-1] + np.arange(texts) + 1
    _, number = np.unique(found.hash, return_inverse=True)
    letters = len(found.hash) + np.arange(len(found.hash) + texts + 1)
    owner = np.repeat(np.arange(texts), count)
    letters[np.arange(len(number)) + owner + 1] = number
    start, end, q = find_runs(letters.astype(np.int32), first, count)

    document = np.searchsorted(first, start, side="right") - 1
    # Of documents without words, which begin where the next one does, none has a run.
    ends = pa.array(np.searchsorted(document, np.arange(texts + 1)), pa.int32())
    runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
        [pa.array(start - first[document]), pa.array(end - start), pa.array(q)], names=["start", "length", "period"]))

    change = np.zeros(len(letters) + 1, dtype=np.int64)
    np.add.at(change, start + q, 1)
    np.add.at(change, end, -1)
    kept = np.cumsum(change)[np.arange(len(number)) + owner + 1] == 0
    return runs, _joined(found.data, found.start[kept], found.end[kept], owner[kept], texts)


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The words of each document, joined by one space."""
    space = np.append(owner[1:] == owner[:-1], False)[:len(owner)].astype(np.int64)
    size = end - start + space
    out = np.full(int(size.sum()), 32, dtype=np.uint8)
    ends = np.cumsum(size)
    mark = np.zeros(len(data) + 1, dtype=np.int8)
    mark[start] += 1
    mark[end] -= 1
    letter = np.ones(len(out), dtype=bool)
    letter[(ends - 1)[space == 1]] = False
    out[letter] = data[np.cumsum(mark[:-1]).astype(bool)]
    offsets = np.concatenate([[0], ends])[np.searchsorted(owner, np.arange(texts + 1))]
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``runs`` and ``collapsed``.

    A run is a stretch of words in which every word equals the one a period
    before it, that no neighbouring word continues, and that is at least four
    periods and six words long; its period is the smallest there is.  ``runs``
    lists them as (start, length, period) in words from 0, by start, then period.
    ``collapsed`` is the text with one period left of each run: a word goes if
    a run holds it after the run's first period.  The others are joined by single
    spaces.

    Words are parted by white space and equal if their bytes are (compared by a
    64-bit hash).  A null, empty or blank text has no runs and an empty
    ``collapsed``.  Repeated rows and null ids give rows of their own; an empty
    table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                runs, collapsed = _work(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("id"), runs, collapsed.cast(pa.string())],
                                                 names=[id_column, "runs", "collapsed"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(run, StructType().add(id_column, rows.schema["id"].dataType).add("runs", RUNS).add("collapsed", StringType()))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest, and digests of all runs and
    of the collapsed text."""
    ranked = F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.col("longest")
    return (periodic_runs(docs).withColumn("longest", F.array_max(ranked))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-longest["col2"]).alias("start"),
                    longest["length"].alias("length"), (-longest["col3"]).alias("period"),
                    F.expr("1000 * longest.length div -longest.col3").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
