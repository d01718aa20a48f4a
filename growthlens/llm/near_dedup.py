"""Near duplicates: MinHash signatures joined through an inverted index of
their coordinates, and confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from growthlens.llm.bytewords import mix, slices, words
from growthlens.llm.disk import stored
from growthlens.llm.graph import components

COORDINATES = 32
BROADCAST_IDS = 500_000   # up to so many ids go to the texts; beyond, the texts are shuffled to the ids
PACKED = [f"p{k}" for k in range(COORDINATES // 8)]
_SKETCH = ("id {id}, n_shingles long, set_a long, set_b long, postings array<long>, "
           + ", ".join(f"{p} long" for p in PACKED))


def matches_needed(percent: int, miss: float = 1e-6) -> int:
    """The most matching coordinates that a pair at the similarity threshold
    still reaches, but for a chance below ``miss``."""
    p, below = percent / 100, 0.0
    for matches in range(COORDINATES + 1):
        below += comb(COORDINATES, matches) * p ** matches * (1 - p) ** (COORDINATES - matches)
        if below > miss:
            return max(matches, 1)
    return COORDINATES


def shingle_sets(column: pa.Array, length: int) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct runs of ``length``
    words; a shorter text is one shingle, a text without words has none."""
    found = words(column)
    size = len(found.hash)
    runs = np.zeros(size, dtype=np.uint64)
    for k in range(min(length, size)):
        runs[:size - k] += mix(found.hash[k:] + np.uint64(k + 1))
    runs = mix(runs)
    sets = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= length:
            sets.append(np.unique(runs[a:b - length + 1]))
        elif b > a:
            whole = sum(int(mix(found.hash[a + k:a + k + 1] + np.uint64(k + 1))[0]) for k in range(b - a))
            sets.append(mix(np.array([(whole + int(b - a)) % 2 ** 64], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def _sketch(length: int, prefix: int):
    k = np.arange(1, COORDINATES + 1, dtype=np.uint64)
    factor, shift = mix(k) | np.uint64(1), mix(k + np.uint64(1000))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), length)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                some = np.flatnonzero(sizes)
                lowest = np.zeros((COORDINATES, len(sets)), dtype=np.uint64)
                sums = np.zeros((2, len(sets)), dtype=np.uint64)
                if len(some):
                    values = np.concatenate([sets[i] for i in some])
                    at = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
                    for c in range(COORDINATES):
                        lowest[c, some] = np.minimum.reduceat(values * factor[c] + shift[c], at)
                    sums[0, some] = np.add.reduceat(mix(values), at)
                    sums[1, some] = np.add.reduceat(mix(values ^ np.uint64(0x5555555555555555)), at)
                lowest = mix(lowest + k[:, None])
                packed = np.ascontiguousarray(lowest.T.astype(np.uint8)).view(np.int64)
                postings = np.ascontiguousarray(lowest[:prefix].T).view(np.int64).ravel()
                ends = np.arange(len(sets) + 1, dtype=np.int32) * prefix
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(postings)),
                     *(pa.array(np.ascontiguousarray(packed[:, c])) for c in range(len(PACKED)))],
                    names=["id", "n_shingles", "set_a", "set_b", "postings", *PACKED])

    return sketch


def _matches(a: str, b: str) -> Column:
    """Equal bytes in the packed signatures of two aliased rows."""
    def unequal(p: str) -> Column:
        x = F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))
        for by in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, by))
        return F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return F.lit(COORDINATES) - reduce(Column.__add__, map(unequal, PACKED))


def _alike(a: str, b: str, percent: int, needed: int) -> Column:
    """Sizes that allow the similarity, and enough matching coordinates."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (x * 100 >= y * percent) & (y * 100 >= x * percent) & (_matches(a, b) >= needed)


def _whole_sets(texts: DataFrame, ids: DataFrame, length: int) -> DataFrame:
    """(id, shingles) for some ids, read from their texts."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = shingle_sets(part.column("text"), length)
                ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], names=["id", "shingles"])

    ids = ids.distinct().transform(stored)
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return (texts.join(ids, "id", "left_semi").dropDuplicates(["id"])
            .mapInArrow(sets, f"id {dict(texts.dtypes)['id']}, shingles array<long>").transform(stored))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for i, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                both = np.sort(np.concatenate([x.values.to_numpy(), y.values.to_numpy()]))
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    kept.append(i)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    kind = dict(pairs.dtypes)["a"]
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(check, f"a {kind}, b {kind}").transform(stored))


def _shared_lists(posted: DataFrame) -> DataFrame:
    """The rows (posting, id, component) of postings that several components
    share, with the largest component of each as ``main``."""
    main = (posted.groupBy("posting", "component").agg(F.count(F.lit(1)).alias("members"))
            .groupBy("posting").agg(F.max_by("component", "members").alias("main"), F.count(F.lit(1)).alias("parts"))
            .where("parts > 1").select("posting", "main"))
    return posted.join(main, "posting")


def _rare_postings(sets: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Each id posted under the rarest shingles of its whole set, as many as it
    must share one of with any document it links to."""
    each = sets.join(component, "id").select("id", "component", F.explode("shingles").alias("posting"))
    held = each.groupBy("posting").agg(F.count(F.lit(1)).alias("held"))
    size = F.size("rarest")
    return (each.join(held, "posting").groupBy("id", "component")
            .agg(F.sort_array(F.collect_list(F.struct("held", "posting"))).alias("rarest"))
            .select("id", "component", F.posexplode(F.slice(
                "rarest", F.lit(1), (size - F.ceil(size * percent / 100) + 1).cast("int"))).alias("place", "rare"))
            .where("rare.held > 1").select("id", "component", "place", F.col("rare.posting").alias("posting")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own id).

    Two documents are linked when their sets of ``shingle_words``-word shingles
    have a Jaccard similarity of ``percent`` or more.  Texts with equal sets are
    one class, represented by its smallest id.  Each class is posted under the
    first coordinates of its MinHash signature, as many as any pair with enough
    matches must share one of.

    1. Each class meets two classes of each of its postings, others in each.
       Confirmed pairs join a group of any size with a few links each.
    2. What has a close match in another component by its signature is posted
       again, under the rarest shingles of its whole set.  There the members
       outside a posting's largest component meet all members of other
       components, so no link between components is lost, while variants of one
       text that drifted apart form few pairs.

    Matches are counted on the packed signatures inside the join, and whole
    shingle sets decide.  A pair at the threshold is missed with a chance of
    about one in a million.

    A null or empty text has no shingles and no links.  A null id is in no
    component and is kept.  Rows that repeat an id are one node: its first
    class by hash stands for it.  An empty table gives an empty result.
    """
    kind = dict(docs.dtypes)[id_column]
    needed = matches_needed(percent)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sketches = texts.mapInArrow(_sketch(shingle_words, COORDINATES - needed + 1), _SKETCH.format(id=kind)).transform(stored)
    classes = (sketches.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b", "n_shingles")
               .agg(F.min("id").alias("id"), F.first("postings").alias("postings"), *(F.first(p).alias(p) for p in PACKED)))
    signed = classes.select("id", "n_shingles", *PACKED).transform(stored)
    posted = classes.select(F.explode("postings").alias("posting"), "id")
    place = F.xxhash64("posting", "id")
    heads = posted.groupBy("posting").agg(F.min_by("id", place).alias("low"), F.max_by("id", place).alias("high")).where("low != high")
    shared = posted.join(heads, "posting").transform(stored)

    near_head = (shared.select("id", F.explode(F.array("low", "high")).alias("head")).where("id != head").distinct()
                 .join(signed.alias("m"), "id").join(signed.withColumnRenamed("id", "head").alias("h"), "head")
                 .where(_alike("m", "h", percent, needed))
                 .select(F.greatest("id", "head").alias("a"), F.least("id", "head").alias("b")).transform(stored))
    sets = _whole_sets(texts, near_head.select(F.explode(F.array("a", "b")).alias("id")), shingle_words)
    links = _confirmed(near_head, sets, percent)
    joined = components(links).transform(stored)

    labelled = (shared.select("posting", "id").join(joined, "id", "left")
                .withColumn("component", F.coalesce("component", "id")))
    open_lists = _shared_lists(labelled).join(signed, "id").transform(stored)
    apart = (F.col("m.component") != F.col("o.component")) & _alike("m", "o", percent, needed)
    closest = (open_lists.alias("m").join(open_lists.alias("o"), (F.col("m.posting") == F.col("o.posting")) & apart, "left_semi")
               .select("id", "component").distinct().transform(stored))
    if not closest.isEmpty():
        sets = _whole_sets(texts, closest.select("id"), shingle_words)
        rare = _shared_lists(_rare_postings(sets, closest, percent).transform(stored)).join(signed, "id").checkpoint()
        # From the first shared shingle on, both sets must hold all that they need in common.
        left = F.least(F.col("m.n_shingles") - F.col("m.place"), F.col("o.n_shingles") - F.col("o.place"))
        room = left * (100 + percent) >= (F.col("m.n_shingles") + F.col("o.n_shingles")) * percent
        across = (rare.where("component != main").alias("m").join(rare.alias("o"), "posting").where(apart & room)
                  .select(F.greatest("m.id", "o.id").alias("a"), F.least("m.id", "o.id").alias("b")).distinct()
                  .join(near_head, ["a", "b"], "left_anti"))
        # Only components are left to join, so the nodes of this graph are components.
        between = (_confirmed(across, sets, percent).join(closest.toDF("a", "x"), "a").join(closest.toDF("b", "y"), "b")
                   .select(F.col("x").alias("a"), F.col("y").alias("b")))
        merged = components(between).transform(stored)
        singles = closest.where("id = component").join(joined, "id", "left_anti").select("id", "component")
        joined = (joined.unionByName(singles).join(merged.toDF("component", "into"), "component", "left")
                  .select("id", F.coalesce("into", "component").alias("component")).transform(stored))

    of_class = (classes.select("set_a", "set_b", "n_shingles", "id").join(joined, "id", "left")
                .select("set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (sketches.select("id", "n_shingles", "set_a", "set_b").join(of_class, ["set_a", "set_b", "n_shingles"], "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
