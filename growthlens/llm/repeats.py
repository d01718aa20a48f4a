"""Passages that repeat across documents, from suffix arrays with their
common-prefix intervals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from growthlens.llm.bytewords import mix, slices, text_bytes
from growthlens.llm.disk import Steps

GRAM = 16            # bytes whose hash places a window
STRINGS = 8_000    # distinct strings around one gram that a suffix array takes
RUN = 64           # window starts that one string holds at most
OCCURRENCES = 1 << 18   # occurrences of repeats that are marked at once, about


def _run_extreme(x: np.ndarray, width: int, extreme) -> np.ndarray:
    """For each place the lowest or highest of ``width`` values from there on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.concatenate([extreme(x[:-step], x[step:]), x[-step:]]) if len(x) > step else x
        done += step
    return x


def window_keys(data: np.ndarray, length: int) -> np.ndarray:
    """For each place the lowest hash among the grams of the ``length`` bytes
    from there on.  Equal strings have equal keys, and neighbours mostly share
    one.  Places too close to the end have no meaning."""
    half = GRAM // 2
    if len(data) < GRAM:
        return np.zeros(0, dtype=np.uint64)
    eight = np.ndarray(len(data) - half + 1, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    code = eight[:-half] * np.uint64(0x9E3779B97F4A7C15) + eight[half:]
    return _run_extreme(mix(code), length - GRAM + 1, np.minimum)


def key_runs(data: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of up to ``RUN`` window starts with one key, for texts that stand one
    after the other from ``first`` on: text, key, first start, last start."""
    keys = window_keys(data, length)[:max(len(data) - length + 1, 0)]
    ends = np.maximum(first[1:] - length + 1, first[:-1])
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:len(keys)] = keys[1:] != keys[:-1]
    edge[first] = edge[ends] = True
    start = np.flatnonzero(edge)
    size = np.diff(start, append=len(data) + 1)
    text = np.searchsorted(first, start, side="right") - 1
    inside = start < np.append(ends, 0)[text]
    start, size, text = start[inside], size[inside], text[inside]
    parts = -(-size // RUN)
    piece = RUN * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    start, size, text = np.repeat(start, parts) + piece, np.minimum(np.repeat(size, parts) - piece, RUN), np.repeat(text, parts)
    return text, keys[start].view(np.int64), start - first[text], start - first[text] + size - 1


def keyed_strings(texts: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """(id, content, key, start, string) for (id, content, text, keys): the strings
    of each text that hold its runs of window starts with one of its ``keys``."""
    data, begin = text_bytes(texts.column("text"))
    row, key, first, last = key_runs(data, begin, length)
    keys = texts.column("keys")

    def pairs(row: np.ndarray, key: np.ndarray) -> np.ndarray:
        return mix(key.view(np.uint64) + mix(row.astype(np.uint64) + np.uint64(1)))

    # Two pairs with one hash would only let a string in that has no match.
    use = np.isin(pairs(row, key), pairs(np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy()), keys.flatten().to_numpy()))
    row, key, first, last = row[use], key[use], first[use], last[use]
    data, at, same = data.tobytes(), begin[row], pa.array(row)
    found = [data[a:b] for a, b in zip((at + first).tolist(), (at + last + length).tolist())]
    return pa.RecordBatch.from_arrays(
        [texts.column("id").take(same), texts.column("content").take(same), pa.array(key), pa.array(first), pa.array(found, pa.binary())],
        names=["id", "content", "key", "start", "string"])


def _seen_again(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """For each of the places ``at``, whether the hash of the ``length`` bytes from
    there on occurs at another one too.  Equal strings have equal hashes."""
    code, done, factor = mix(np.arange(1, 257, dtype=np.uint64))[data], 1, 0x9E3779B97F4A7C15
    while done < length:
        step = min(done, length - done)
        code = code[:-step] * np.uint64(pow(factor, step, 1 << 64)) + code[step:]
        done += step
    code = code[at]
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    again = np.zeros(len(code), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again


def repeat_groups(strings: list[bytes], length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The maximal repeats of at least ``length`` bytes among some strings:
    (size, string, place) with all occurrences of each.

    All suffixes that are long enough are sorted, and a stack follows the
    lengths that neighbours have in common; whatever leaves it is an interval of
    suffixes with a common prefix that can't be longer to the right.  It is
    reported if what stands before its occurrences differs, or one of them
    begins its string; else a longer repeat holds it.
    """
    sizes = np.array([len(s) for s in strings])
    width = int(sizes.max(initial=0))
    if width < length:
        return
    table = np.zeros((len(strings), 2 * width), dtype=np.uint8)
    table[:, :width] = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)
    counts = np.maximum(sizes - length + 1, 0)
    string = np.repeat(np.arange(len(strings)), counts)
    place = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
    again = _seen_again(np.frombuffer(b"".join(strings), np.uint8), (np.cumsum(sizes) - sizes)[string] + place, length)
    string, place = string[again], place[again]
    if not len(string):
        return
    suffix = np.lib.stride_tricks.sliding_window_view(table, width, axis=1)[string, place]
    order = np.argsort(np.ascontiguousarray(suffix).view(f"S{width}").ravel(), kind="stable")
    string, place, suffix = string[order], place[order], suffix[order]
    left = sizes[string] - place
    differ = suffix[1:] != suffix[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    shared = np.minimum(shared, np.minimum(left[1:], left[:-1]))
    before = np.where(place > 0, table[string, place - 1].astype(np.int64), -1 - np.arange(len(place)))
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]).tolist()
    stack: list[tuple[int, int]] = []
    at = np.flatnonzero(shared >= length)
    ends = np.flatnonzero(np.diff(at, append=-2) != 1)
    for i, last in zip(at.tolist(), np.isin(np.arange(len(at)), ends).tolist()):
        for step, common in ((i, int(shared[i])), *([(i + 1, 0)] if last else [])):
            begin = step
            while stack and stack[-1][0] > common:
                size, begin = stack.pop()
                if changes[step] > changes[begin]:
                    yield size, string[begin:step + 1], place[begin:step + 1]
            if common and (not stack or stack[-1][0] < common):
                stack.append((common, begin))


def _together(groups: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[list, list, list]]:
    """Sizes, strings and places of many repeats at a time, as most are small."""
    held, rows = [], 0
    for group in groups:
        held.append(group)
        rows += len(group[1])
        if rows >= OCCURRENCES:
            yield tuple(map(list, zip(*held)))
            held, rows = [], 0
    if held:
        yield tuple(map(list, zip(*held)))


def _covered(strings: list[bytes], least: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of the strings that also occur in one with a smaller ``least`` id,
    joined where they touch: string, start, end."""
    width = max(map(len, strings), default=0) + 1
    edge = np.zeros(len(strings) * width, dtype=np.int32)
    least = np.unique(least, return_inverse=True)[1]
    for sizes, found, places in _together(repeat_groups(strings, length)):
        counts = np.array([len(f) for f in found])
        string, place, size = np.concatenate(found), np.concatenate(places), np.repeat(sizes, counts)
        owner = least[string]
        later = owner > np.repeat(np.minimum.reduceat(owner, np.cumsum(counts) - counts), counts)
        at = string[later] * width + place[later]
        np.add.at(edge, at, 1)
        np.add.at(edge, at + size[later], -1)
    inside = np.concatenate([[False], np.cumsum(edge) > 0])
    start, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    return start // width, start % width, end % width


def _window_spans(placed: DataFrame, length: int) -> DataFrame:
    """(id, content, start, end) of the windows in some strings that a smaller
    id also has.  Each window is a key of its own, so that a common phrase in
    ever new surroundings is spread over tasks."""
    at = F.explode(F.sequence(F.lit(0), F.octet_length("string") - length))
    windows = (placed.select("id", "content", "start", "string", at.alias("at"))
               .select("id", "content", (F.col("start") + F.col("at")).alias("start"),
                       F.substring("string", F.col("at") + 1, F.lit(length)).alias("window")))
    shared = windows.groupBy("window").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return (windows.join(shared, "window").where("id > least")
            .select("id", "content", "start", (F.col("start") + length).alias("end")))


def _text_spans(texts: DataFrame, length: int) -> DataFrame:
    """(id, content, spans) for (id, content, text), see ``repeated_spans``."""
    kind, steps = dict(texts.dtypes)["id"], Steps(texts.sparkSession, "passages")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, first = text_bytes(part.column("text"))
                row, key, _, _ = key_runs(data, first, length)
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
                row = pa.array(row[new])
                yield pa.RecordBatch.from_arrays([part.column("id").take(row), part.column("content").take(row), pa.array(key[new])],
                                                 names=["id", "content", "key"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield keyed_strings(part, length)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The parts of each string that its first document loses, and the whole
        string, which the others lose, if there are any."""
        def found(rows: pa.Table) -> pa.RecordBatch:
            texts, least = rows.column("string").to_pylist(), rows.column("least").to_numpy()
            _, group, members = np.unique(rows.column("key").to_numpy(), return_inverse=True, return_counts=True)
            some = np.flatnonzero(members[group] > 1)
            string, start, end = _covered([texts[k] for k in some], least[some], length)
            string = some[string]
            several = np.flatnonzero(rows.column("most").to_numpy() > least)
            row = pa.array(np.concatenate([string, several]))
            return pa.RecordBatch.from_arrays(
                [rows.column("code").combine_chunks().take(row),
                 pa.array(np.concatenate([start, np.zeros(len(several), np.int64)])),
                 pa.array(np.concatenate([end, np.array([len(texts[k]) for k in several], np.int64)])),
                 pa.array(np.repeat([False, True], [len(string), len(several)])),
                 pa.array(np.isin(row.to_numpy(), several)),
                 rows.column("least").combine_chunks().take(row)], names=["code", "a", "b", "whole", "shared", "least"])

        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held.num_rows >= STRINGS:
                key = held.column("key").to_numpy()
                cut = int(np.searchsorted(key, key[-1]))
                if cut:
                    yield found(held.slice(0, cut))
                    held = held.slice(cut)
        if held is not None and held.num_rows:
            yield found(held)

    digests = texts.select("id", "content", F.octet_length("text").cast("long").alias("end"), F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = steps.store(digests.join(firsts, "digest").where("id > first").select("id", "content", "end"))
    keyed = texts.mapInArrow(keys, f"id {kind}, content long, key long")
    # Copies of a text are repeats as a whole, so a key that no other text has leads to none.
    same = Window.partitionBy("key")
    shared = keyed.withColumns({"low": F.min("content").over(same), "high": F.max("content").over(same)}).where("low < high")
    wanted = steps.store(shared.groupBy("id", "content").agg(F.collect_set("key").alias("keys"))
                         .join(copies.select("id", "content"), ["id", "content"], "left_anti"))
    # Strings of one text overlap, so a compressed table holds them in little space.
    placed = steps.store(texts.join(wanted, ["id", "content"])
                     .mapInArrow(strings, f"id {kind}, content long, key long, start long, string binary")
                     .withColumn("code", F.xxhash64("key", "string")))
    # One key in so many rows at least, so these are few enough for every task.
    crowded = F.broadcast(placed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > STRINGS).select("key").checkpoint())
    crowded = F.broadcast(placed.join(crowded, "key", "left_semi").select("key", "code").distinct().groupBy("key")
                          .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > STRINGS).select("key").checkpoint())
    windows = _window_spans(placed.join(crowded, "key", "left_semi"), length)
    placed = placed.join(crowded, "key", "left_anti")
    distinct = (placed.select("key", "string", "id").repartition("key").groupBy("key", "string")
                .agg(F.min("id").alias("least"), F.max("id").alias("most")).withColumn("code", F.xxhash64("key", "string")))
    parts = steps.store(distinct.sortWithinPartitions("key")
                        .mapInArrow(repeats, f"code long, a long, b long, whole boolean, shared boolean, least {kind}"))
    passages = (placed.select("id", "content", "code", "start").join(parts, "code")
                .where("not shared or whole = (id > least)")
                .select("id", "content", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b")).alias("end")))
    whole = copies.where(F.col("end") >= length).select("id", "content", F.lit(0).cast("long").alias("start"), "end")
    spans = steps.store(passages.unionByName(windows).unionByName(whole).groupBy("id", "content")
                        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))
    steps.delete_all_but_last()
    return spans


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))


def repeated_spans(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, start, end): byte ranges of texts covered by strings of ``length``
    bytes that also occur in a document with a smaller id.  Ranges may overlap.

    Every window of ``length`` bytes goes by its lowest gram hash, so equal
    windows meet wherever they stand.  Grams that one text alone has are
    dropped on their hashes.  Around the others, the distinct strings are
    gathered with the smallest id that holds each, so a passage costs the same
    however often it occurs, and suffix arrays over them find the repeats.
    Where a gram has too many for one array, each window is looked up by itself.
    Of equal texts only the first is searched; the others are repeats as a whole.

    A null text is empty, and shorter texts than ``length`` have no spans.  Rows
    that repeat an id are one document; null ids neither lose nor take text.
    """
    return (_text_spans(_texts(docs, id_column, text_column).where("id is not null"), length)
            .select("id", F.explode("spans").alias("span")).select("id", "span.start", "span.end").distinct())


def remove_repeats(docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, ``n_bytes``, the ``removed`` ranges, joined
    where they touch, and ``kept``, the bytes that are left.  See
    ``repeated_spans`` for what goes."""
    kind = dict(docs.dtypes)[id_column]
    texts = _texts(docs, id_column, text_column)
    spans = _text_spans(texts.where("id is not null"), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                text, out, at, joined = text.as_buffer().to_pybytes(), [], 0, []
                for span in spans or ():
                    if joined and span["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                    else:
                        joined.append(span)
                for span in joined:
                    out.append(text[at:span["start"]])
                    at = span["end"]
                kept.append(b"".join([*out, text[at:]]))
                removed.append(joined)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "removed", "kept"])

    return texts.join(spans, ["id", "content"], "left").mapInArrow(
        cut, f"id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_column)
