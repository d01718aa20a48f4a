"""Language of documents and of the words inside them."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from growthlens.llm import crf
from growthlens.llm.bytewords import slices, text_bytes, words
from growthlens.llm.memory import release
from growthlens.llm.samples import fit_in_one_task, labelled_sample

UNKNOWN = "und"
PIECE = 20
SPAN = StructType().add("start", IntegerType()).add("end", IntegerType()).add("lang", StringType())


def fit_languages(docs: DataFrame, labels: DataFrame, sample: int = 800, id_column: str = "doc_id",
                  text_column: str = "text") -> tuple[list[str], bytes]:
    """Learns to tell the languages of ``labels`` (id, language) from at most
    ``sample`` labelled documents.

    The labelled texts are cut into pieces of ``PIECE`` words and shuffled into
    one chain, so the transitions learn from text that switches languages.
    """
    def fit(table: pa.Table) -> bytes:
        names = sorted(set(table.column("label").to_pylist()))
        found = words(table.column("text").chunk(0))
        of_text = np.repeat(np.arange(table.num_rows), np.diff(found.first))
        labels = np.array([names.index(x) for x in table.column("label").to_pylist()], dtype=np.int64)[of_text]
        pieces = (np.arange(len(of_text)) - found.first[of_text]) // PIECE
        shuffled = np.random.default_rng(0).permutation(len(of_text) + 1)
        start = np.flatnonzero(np.diff(np.concatenate([[-1], of_text * (pieces.max(initial=0) + 1) + pieces])) != 0)
        order = np.argsort(np.repeat(shuffled[:len(start)], np.diff([*start, len(of_text)])), kind="stable")
        begins = np.zeros(len(order), dtype=bool)
        begins[:1] = True
        model = crf.fit(crf.features(found), order, labels[order], begins, len(names))
        return json.dumps(names).encode() + b"\n" + model.pack()

    names, _, model = fit_in_one_task(labelled_sample(docs, labels, sample, id_column, text_column), fit).partition(b"\n")
    return json.loads(names), model


def tag_languages(docs: DataFrame, model: tuple[list[str], bytes], text_column: str = "text",
                  prefix: str = "lang_") -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` and ``lang_spans`` to each row.

    The prediction is the language with the largest mean probability over all
    words that hold a letter, and the score is that mean.  Spans are the runs of
    words in one language, as byte offsets of the text.

    A text that is null or has no letter is ``und`` with score 0 and no spans.
    All rows and columns are kept; ``prefix`` names the new ones, should the
    table have such columns already.
    """
    names, packed = model
    added = (StructType().add(f"{prefix}pred", StringType()).add(f"{prefix}score", DoubleType())
             .add(f"{prefix}spans", ArrayType(SPAN)))
    if clash := set(added.names) & set(docs.columns):
        raise ValueError(f"columns {sorted(clash)} exist already; choose another prefix")
    text, letters = "__text", "__letters"
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = crf.Crf.unpack(packed)
        for batch in batches:
            for part in slices(batch, text):
                found = words(part.column(text))
                feats = crf.features(found)
                likely = model.marginals(found, feats)
                worded = (feats.core != 0)[feats.of_word]
                label = np.where(worded, likely.argmax(axis=0), -1)
                of_text = np.repeat(np.arange(part.num_rows), np.diff(found.first))
                total = np.stack([np.bincount(of_text, x * worded, part.num_rows) for x in likely])
                count = np.bincount(of_text, worded, part.num_rows)
                known = part.column(letters).to_numpy(zero_copy_only=False) & (count > 0)
                best = total.argmax(axis=0)
                score = np.where(known, total.max(axis=0) / np.maximum(count, 1), 0.0)
                use = np.flatnonzero((label >= 0) & known[of_text])
                doc, lab = of_text[use], label[use]
                new = np.ones(len(use), dtype=bool)
                new[1:] = (doc[1:] != doc[:-1]) | (lab[1:] != lab[:-1])
                a = np.flatnonzero(new)
                b = np.concatenate([a[1:], [len(use)]]).astype(np.int64) - 1 if len(a) else a
                base = text_bytes(part.column(text))[1]
                ends = np.searchsorted(doc[a], np.arange(part.num_rows + 1)).astype(np.int32)
                spans = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    [pa.array((found.start[use[a]] - base[doc[a]]).astype(np.int32)),
                     pa.array((found.end[use[b]] - base[doc[a]]).astype(np.int32)),
                     pa.array(names, pa.string()).take(pa.array(lab[a], pa.int64()))], names=["start", "end", "lang"]))
                pred = pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string())
                kept = [c for c in part.schema.names if c not in (text, letters)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pred, pa.array(score), spans.cast(span_type)],
                                                 names=[*kept, *added.names])
        release()

    filled = F.coalesce(F.col(text_column), F.lit(""))
    return (docs.withColumn(text, filled).withColumn(letters, filled.rlike(r"\p{L}"))
            .mapInArrow(tag, StructType([*docs.schema.fields, *added.fields])))
