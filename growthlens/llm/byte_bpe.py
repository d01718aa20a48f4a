"""Byte-level BPE encoding and decoding, long texts in overlapping chunks."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from growthlens.llm.bytewords import slices
from growthlens.llm.memory import release

# The split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: a line for each token, its bytes in base64
    and its id."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> list[bytes]:
    pairs = [line.split() for line in ranks.splitlines() if line]
    table = [b""] * (max(int(i) for _, i in pairs) + 1)
    for token, i in pairs:
        table[int(i)] = base64.b64decode(token)
    return table


@lru_cache(maxsize=2)
def _encoder(ranks: bytes):
    import tiktoken
    known = {token: i for i, token in enumerate(_token_bytes(ranks)) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


@lru_cache(maxsize=1)
def _splitter():
    import regex
    # Python's \\s also matches four control characters that are not white space.
    return regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


def boundaries(text: str, offset: int = 0) -> np.ndarray:
    """Where pre-tokens end that don't end in white space, in a scan from the
    start of ``text``.  A cut there changes no match on either side: only runs
    of white space look beyond their end."""
    pieces = _splitter().findall(text)
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    return offset + ends[[not p[-1].isspace() for p in pieces]] if pieces else ends


def _ids(texts: list[str], ranks: bytes) -> pa.Array:
    encoder = _encoder(ranks)
    found = [encoder.encode_to_numpy(text, disallowed_special=()) for text in texts]
    ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint32), *found]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _encode(ranks: bytes, *keep: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in keep), _ids(part.column("text").to_pylist(), ranks)], names=[*keep, "ids"])
        release()
    return encode


def _encode_long(texts: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """(hash, ids) of distinct long texts, whose chunks are spread over tasks."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("hash").to_pylist(), batch.column("text")):
                text = text.as_py()
                for k, at in enumerate(range(0, max(len(text) - overlap, 1), chunk)):
                    yield pa.RecordBatch.from_pydict({"hash": [key], "chunk": pa.array([k], pa.int32()),
                                                      "text": [text[at:at + chunk + overlap]]})

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The boundaries of each chunk's own scan in its first and last
        ``overlap`` characters.  The last match of a cut text may go on beyond
        it, so the tail leaves it out."""
        for batch in batches:
            for key, k, text in zip(*(batch.column(c).to_pylist() for c in ("hash", "chunk", "text"))):
                found = boundaries(text)
                tail = found[(found >= chunk) & (found < len(text))][:-1]
                yield pa.RecordBatch.from_pydict({
                    "hash": [key], "chunk": pa.array([k], pa.int32()),
                    "head": pa.array([found[found <= overlap] + k * chunk], pa.list_(pa.int64())),
                    "tail": pa.array([tail + k * chunk], pa.list_(pa.int64()))})

    chunks = (texts.mapInArrow(cut, "hash binary, chunk int, text string").repartition("hash", "chunk").checkpoint())
    seen = chunks.mapInArrow(ends, "hash binary, chunk int, head array<long>, tail array<long>").checkpoint()
    # Two scans that share one boundary share all later ones: cut at the first.
    cuts = (seen.select("hash", "chunk", "tail")
            .join(seen.select("hash", (F.col("chunk") - 1).alias("chunk"), "head"), ["hash", "chunk"])
            .select("hash", "chunk", F.array_min(F.array_intersect("tail", "head")).alias("cut")).checkpoint())
    apart = cuts.where("cut is null").select("hash").distinct()
    starts = cuts.select("hash", (F.col("chunk") + 1).alias("chunk"), F.col("cut").alias("start"))
    first = F.coalesce("start", F.lit(0)) - F.col("chunk") * chunk
    after = F.col("cut") - F.col("chunk") * chunk
    pieces = (chunks.join(apart, "hash", "left_anti").join(cuts, ["hash", "chunk"], "left")
              .join(starts, ["hash", "chunk"], "left")
              .select("hash", "chunk", F.substring("text", first.cast("int") + 1,
                                                   F.coalesce(after, F.length("text")).cast("int") - first.cast("int"))
                      .alias("text")))
    joined = (pieces.mapInArrow(_encode(ranks, "hash", "chunk"), "hash binary, chunk int, ids array<int>")
              .groupBy("hash").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
              .select("hash", F.flatten("parts.ids").alias("ids")))
    whole = texts.join(apart, "hash", "left_semi").mapInArrow(_encode(ranks, "hash"), "hash binary, ids array<int>")
    return joined.unionByName(whole)


def encode(docs: DataFrame, ranks: bytes, chunk: int = 1 << 16, overlap: int = 1 << 10, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """One row per input row: its id and ``ids``, as one scan of its whole text
    would give them.  Strings of special tokens are ordinary text.

    A text of up to ``chunk`` characters is encoded where it is read.  A longer
    one is cut into chunks that overlap and are pre-tokenised in parallel; where
    the scans of two neighbours reach a common boundary they agree from there
    on, so the text is cut at these places and its pieces are encoded apart.  A
    text in which two scans don't meet within ``overlap`` characters (one
    endless word) is encoded whole.

    A null or empty text has no ids.  Copies of a long text are encoded once.
    Rows may repeat ids or have none.  An empty table gives an empty result.
    """
    kind = dict(docs.dtypes)[id_column]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    short = rows.where(F.length("text") <= chunk).mapInArrow(_encode(ranks, "id"), f"id {kind}, ids array<int>")
    long = rows.where(F.length("text") > chunk).withColumn("hash", F.unhex(F.sha2("text", 256)))
    found = _encode_long(long.select("hash", "text").dropDuplicates(["hash"]), ranks, chunk, overlap)
    return (short.unionByName(long.select("id", "hash").join(found, "hash").select("id", "ids"))
            .withColumnRenamed("id", id_column))


def decode(encoded: DataFrame, ranks: bytes, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """Adds the bytes that the ids stand for, one after the other.  They need
    not be valid UTF-8 where ids were cut.  Null ids give null, no ids give no
    bytes; an id that the ranks don't have fails the job."""
    # The table of tokens comes from a subquery: a constant would stand in every
    # description of the plan that the driver keeps, megabytes each.  In SQL, no
    # Python worker runs beside that of the encoder.
    row = encoded.sparkSession.createDataFrame([(",".join(token.hex() for token in _token_bytes(ranks)),)], "tokens string")
    found = F.transform(ids_column, lambda i: F.coalesce(
        F.try_element_at("__tokens", i + 1), F.raise_error(F.concat(F.lit("no token has the id "), i.cast("string")))))
    return (encoded.withColumn("__tokens", row.select(F.split("tokens", ",")).scalar())
            .withColumn(bytes_column, F.unhex(F.array_join(found, ""))).drop("__tokens"))
