"""Token ids in binary shards, found by key through minimal perfect hashes.

A store is a folder with one ``.ids`` and one ``.index`` file per shard and a
``manifest`` table.  Shards hold ascending ranges of document keys.  An ids file
is nothing but unsigned little-endian ids, document after document, of two bytes
each if the vocabulary allows it, else of four.  An index file names that size and
holds the keys in that order and a minimal perfect hash that leads from a key to
its slot, where a fingerprint, the place of its first id and the number of ids
stand.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm.bytewords import Words, mix, slices, words
from growthlens.llm.running import running_total

BITS_PER_KEY = 2
BATCH_BYTES = 1 << 20
KNOWN_WORDS = 1_000_000   # words whose ids a worker remembers before it starts afresh


def key_hashes(keys, occurrence) -> np.ndarray:
    """A 64-bit hash for each key and its count of earlier rows with that key."""
    return np.array([xxhash.xxh64_intdigest(f"{n}" if key is None else f"{n}:{key}") for key, n in zip(keys, occurrence)],
                    dtype=np.uint64)


class PerfectHash(NamedTuple):
    """Maps n distinct hashes one to one onto 0 .. n - 1.

    At each level the hashes left over mark a place in a row of bits; those
    that have theirs alone are done.  A hash's slot is the number of marks
    before its own.
    """

    bits: np.ndarray    # marks of all levels, 64 to a word
    rank: np.ndarray    # marks before each word
    levels: np.ndarray  # first bit of each level, and the end

    @classmethod
    def build(cls, hashes: np.ndarray) -> PerfectHash:
        rows, levels, left = [], [0], hashes
        while len(left):
            if len(rows) == 64:
                raise ValueError("two keys have the same 64-bit hash")
            size = -(-len(left) * BITS_PER_KEY // 64) * 64
            at = _places(left, len(rows), size)
            alone = np.bincount(at, minlength=size) == 1
            rows.append(alone)
            levels.append(levels[-1] + size)
            left = left[~alone[at]]
        marks = np.concatenate(rows) if rows else np.zeros(0, dtype=bool)
        bits = np.packbits(marks, bitorder="little").view("<u8")
        rank = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
        return cls(bits, rank, np.array(levels, dtype=np.int64))

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's slot; -1 for some that were never put in."""
        slots, open_ = np.full(len(hashes), -1, dtype=np.int64), np.arange(len(hashes))
        for level, (a, b) in enumerate(zip(self.levels[:-1], self.levels[1:])):
            at = a + _places(hashes[open_], level, int(b - a))
            word, bit = self.bits[at // 64], (at % 64).astype(np.uint64)
            marked = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[open_[marked]] = (self.rank[at // 64] + below)[marked]
            open_ = open_[~marked]
        return slots


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % 2 ** 64)) % np.uint64(size)).astype(np.int64)


def _open_folder(uri: str):
    from pyarrow import fs
    return fs.FileSystem.from_uri(uri)


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    import os
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


class Shard:
    """Keyed access to one shard: an index held in memory, ids read on demand."""

    def __init__(self, folder: str, name: str):
        self.files, path = _open_folder(folder)
        self.ids_path = f"{path}/{name}.ids"
        with self.files.open_input_stream(f"{path}/{name}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        self.keys = [None if missing else key for key, missing in zip(index["keys"].tolist(), index["missing"].tolist())]
        self.occurrence, self.kind = index["occurrence"], np.dtype(f"<u{index['id_bytes']}")
        self.hash = PerfectHash(index["bits"], index["rank"], index["levels"])
        self.fingerprint, self.start, self.length = index["fingerprint"], index["start"], index["length"]

    def find(self, keys, occurrence) -> np.ndarray:
        """The slots of keys, -1 where the shard doesn't hold them (but for one
        in four billion strangers, whose fingerprint agrees)."""
        hashes = key_hashes(keys, occurrence)
        slots = self.hash.slots(hashes)
        known = slots >= 0
        known[known] = self.fingerprint[slots[known]] == hashes[known].astype(np.uint32)
        return np.where(known, slots, -1)

    def get(self, key, occurrence: int = 0) -> np.ndarray | None:
        """The ids of one document; None if the key is not there."""
        slot = int(self.find([key], [occurrence])[0])
        if slot < 0:
            return None
        with self.files.open_input_file(self.ids_path) as file:
            return self.ids(file.read_at(int(self.length[slot]) * self.kind.itemsize, int(self.start[slot]) * self.kind.itemsize))

    def ids(self, data: bytes) -> np.ndarray:
        """Ids as they stand in the file, widened to four bytes."""
        return np.frombuffer(data, dtype=self.kind).astype("<u4")


def _encoded(tokenizer, column: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text."""
    for found in tokenizer.encode_batch_fast(column.to_pylist(), add_special_tokens=False):
        yield np.array(found.ids, dtype="<u4")


class WordIds:
    """Encodes texts word by word, and remembers the ids of the words it met."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self.hash = np.zeros(0, dtype=np.uint64)    # of known words, rising
        self.start = self.size = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype="<u4")

    def _learn(self, found: Words, hashes: np.ndarray, one: np.ndarray) -> None:
        data = found.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(found.start[one].tolist(), found.end[one].tolist())]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.array([len(x) for x in ids], dtype=np.int64)
        at = np.searchsorted(self.hash, hashes)
        # All at once: a task that fails on the way must leave nothing half done to the next.
        self.hash, self.start, self.size, self.ids = (
            np.insert(self.hash, at, hashes), np.insert(self.start, at, len(self.ids) + np.cumsum(size) - size),
            np.insert(self.size, at, size),
            np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), dtype="<u4", count=int(size.sum()))]))

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        found = words(column, lower=False)
        hashes, one, of_word = np.unique(found.hash, return_index=True, return_inverse=True)
        if len(self.hash) > KNOWN_WORDS:
            self._forget()
        new = ~np.isin(hashes, self.hash, assume_unique=True)
        self._learn(found, hashes[new], one[new])
        word = np.searchsorted(self.hash, hashes)[of_word]
        size = self.size[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        all_ids = self.ids[np.repeat(self.start[word] - ends[:-1], size) + np.arange(ends[-1])]
        for a, b in zip(ends[found.first[:-1]], ends[found.first[1:]]):
            yield all_ids[a:b]


@lru_cache(maxsize=1)
def _known_words(definition: str) -> WordIds:
    """Spark keeps a Python worker for later tasks, which share most words."""
    return WordIds(_tokenizer(definition))


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2, by_word: bool = False,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes the store.

    ``folder`` is a new folder that all executors reach (a local path or a URI).
    Each task writes its shard under a name of its own, and only names that the
    manifest lists are part of the store, so a repeated task does no harm.

    ``by_word`` is for tokenizers that drop white space and look at nothing
    beyond it: a worker then encodes a word once, however many texts and tasks have it.

    A null or empty text has the end id only.  Rows that repeat a key stand next
    to each other, in the order of their texts, and are told apart by their
    number; null keys come first.  An empty table gives a store without shards.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    kind = dict(docs.dtypes)[id_column]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        tokenizer = _tokenizer(definition)
        files, path = _open_folder(folder)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        kind_of_id = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        known, keys, lengths = _known_words(definition) if by_word else None, [], []
        files.create_dir(path)
        with files.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                for part in slices(batch):
                    for found in known.encode(part.column("text")) if by_word else _encoded(tokenizer, part.column("text")):
                        ids = np.append(found, end_id).astype(kind_of_id)
                        out.write(ids.tobytes())
                        lengths.append(len(ids))
                    keys.extend(part.column("id").to_pylist())
        if not keys:
            files.delete_file(f"{path}/{name}.ids")
            return
        occurrence = np.zeros(len(keys), dtype=np.int64)
        for i in range(1, len(keys)):
            occurrence[i] = occurrence[i - 1] + 1 if keys[i] == keys[i - 1] else 0
        length = np.array(lengths, dtype=np.int64)
        start = np.cumsum(length) - length
        hashes = key_hashes(keys, occurrence)
        table = PerfectHash.build(hashes)
        order = np.empty(len(keys), dtype=np.int64)
        order[table.slots(hashes)] = np.arange(len(keys))
        index = io.BytesIO()
        np.savez(index, **table._asdict(), fingerprint=hashes.astype(np.uint32)[order], start=start[order],
                 length=length[order], keys=np.array([str(k) for k in keys]), missing=np.array([k is None for k in keys]),
                 occurrence=occurrence, id_bytes=kind_of_id.itemsize)
        with files.open_output_stream(f"{path}/{name}.index") as out:
            out.write(index.getvalue())
        yield pa.RecordBatch.from_pydict({
            "shard": [name], "first_key": pa.array(keys[:1], batch.column("id").type),
            "last_key": pa.array(keys[-1:], batch.column("id").type), "documents": [len(keys)], "tokens": [int(length.sum())]})

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(write, f"shard string, first_key {kind}, last_key {kind}, documents long, tokens long")
     .write.parquet(f"{folder}/manifest"))


def read_tokens(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Every document of a store: its key, ``start`` (ids of all documents
    before it) and ``ids`` (the bytes of its ids, four to each).

    Shards are read in parallel.  Each document is found through the shard's
    hash; a key that leads elsewhere raises.
    """
    shards = running_total(spark.read.parquet(f"{folder}/manifest"), [F.col("shard")], "tokens", "upto").checkpoint()
    kind = dict(shards.dtypes)["first_key"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(folder, row["shard"])
                slots = shard.find(shard.keys, shard.occurrence)
                start, length = shard.start[slots], shard.length[slots]
                if (slots < 0).any() or (start[1:] != start[:-1] + length[:-1]).any():
                    raise ValueError(f"the index of shard {row['shard']} doesn't match its ids")
                with shard.files.open_input_stream(shard.ids_path) as file:
                    at = 0
                    while at < len(length):
                        upto = max(int(np.searchsorted(start, start[at] + BATCH_BYTES)), at + 1)
                        data = shard.ids(file.read(int(length[at:upto].sum()) * shard.kind.itemsize))
                        ends = np.concatenate([[0], np.cumsum(length[at:upto] * 4)]).astype(np.int64)
                        ids = pa.LargeBinaryArray.from_buffers(
                            pa.large_binary(), upto - at, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data)])
                        keys = pa.array(shard.keys[at:upto], pa.string())
                        yield pa.RecordBatch.from_arrays(
                            [keys, pa.array(row["upto"] - row["tokens"] + start[at:upto]), ids.cast(pa.binary())],
                            names=["key", "start", "ids"])
                        at = upto

    found = shards.repartition(max(1, shards.count())).mapInArrow(read, "key string, start long, ids binary")
    return found.select(F.col("key").cast(kind).alias(id_column), "start", "ids")


def fetch(spark: SparkSession, folder: str, key, occurrence: int = 0) -> np.ndarray | None:
    """The ids of one document of a store; None if it isn't there."""
    holds = (F.col("first_key").isNull() | (F.col("first_key") <= key)) & (F.col("last_key") >= key)
    for row in spark.read.parquet(f"{folder}/manifest").where(holds).collect():
        if (ids := Shard(folder, row["shard"]).get(key, occurrence)) is not None:
            return ids
    return None
