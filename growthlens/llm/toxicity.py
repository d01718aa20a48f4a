"""Toxic spans and document scores from a conditional random field."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from growthlens.llm import crf
from growthlens.llm.bytewords import Words, mix, slices, text_bytes, words
from growthlens.llm.samples import fit_in_one_task, has_learned, labelled_sample

SPAN = StructType().add("start", IntegerType()).add("end", IntegerType()).add("score", DoubleType())


def _first_of_copies(of_text: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """Marks the texts that share no pair of lowest word hashes with an earlier
    one, so that near copies don't count as separate evidence."""
    keep = np.ones(size, dtype=bool)
    some, at = np.unique(of_text, return_index=True)
    for k in range(4):
        low = [np.minimum.reduceat(mix(codes + np.uint64(2 * k + i)), at) if len(at) else codes for i in (1, 2)]
        first = np.unique(mix(low[0]) ^ low[1], return_index=True)[1]
        again = np.ones(len(some), dtype=bool)
        again[first] = False
        keep[some[again]] = False
    return keep


def toxic_words(text: np.ndarray, word: np.ndarray, toxic: np.ndarray, size: int, odds: float = 10.0) -> np.ndarray:
    """Which of ``size`` words tell toxic texts, given (text, word) pairs: they
    are far likelier there than in others, and so often that none of them would
    be by chance."""
    bad = np.bincount(word[toxic[text]], minlength=size)
    good = np.bincount(word[~toxic[text]], minlength=size)
    share = np.array([toxic.sum(), (~toxic).sum()]) + 1.0
    rate = share / share.sum()
    held = np.maximum(bad + good, 1)
    evidence = (bad * np.log(np.maximum(bad, 1) / (held * rate[0])) + good * np.log(np.maximum(good, 1) / (held * rate[1])))
    return (bad / share[0] > odds * good / share[1]) & (evidence > np.log(1 + (held >= 5).sum()))


def label_words(found: Words, feats: crf.Features, toxic: np.ndarray) -> np.ndarray:
    """1 for the words of toxic texts that make them so, else 0."""
    of_text = np.repeat(np.arange(len(toxic)), np.diff(found.first))
    names, core = np.unique(feats.core, return_inverse=True)
    text, word = np.divmod(np.unique(of_text * len(names) + core[feats.of_word]), max(len(names), 1))
    keep = _first_of_copies(text, mix(names[word] + np.uint64(1)), len(toxic))
    use = keep[text] & (names[word] != 0)
    kept = np.cumsum(keep) - 1
    told = toxic_words(kept[text[use]], word[use], toxic[keep], len(names))
    return (told[core[feats.of_word]] & toxic[of_text]).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000, chained: int = 500, id_column: str = "doc_id",
                 text_column: str = "text") -> bytes:
    """Learns from at most ``sample`` documents of ``labels`` (id, 0 or 1).

    Documents are labelled as a whole, so the words of the toxic ones are
    labelled first, by comparing all documents of the sample.  The chain then
    learns from up to ``chained`` documents of each class, and once more from
    those that it got most wrong.
    """
    def fit(table: pa.Table) -> bytes:
        found = words(table.column("text").chunk(0))
        feats = crf.features(found)
        toxic = table.column("label").to_numpy() == 1
        labels = label_words(found, feats, toxic)
        begins = np.zeros(len(labels) + 1, dtype=bool)
        begins[found.first] = True
        begins = begins[:-1]
        of_text = np.repeat(np.arange(len(toxic)), np.diff(found.first))
        model, worst = None, np.zeros(len(toxic))
        for _ in range(2):
            use = np.zeros(len(toxic), dtype=bool)
            for kind in (toxic, ~toxic):
                of_kind = np.flatnonzero(kind)
                use[of_kind[np.argsort(-worst[of_kind], kind="stable")][:chained]] = True
            order = np.flatnonzero(use[of_text])
            model = crf.fit(feats, order, labels[order], begins[order], 2)
            worst = np.bincount(of_text, np.abs(model.marginals(found, feats)[1] - labels), len(toxic))
        return model.pack()

    return fit_in_one_task(labelled_sample(docs, labels, sample, id_column, text_column), fit)


def score_toxicity(docs: DataFrame, model: bytes, text_column: str = "text", prefix: str = "toxic_") -> DataFrame:
    """Adds ``toxic_score`` and ``toxic_spans`` to each row.

    A word's probability of being toxic comes from the whole text.  The score is
    that of the text's most toxic word, so length alone adds nothing.  Spans are the runs of words that
    are toxic rather than not, as byte offsets of the text, each with its
    highest probability.

    A null or empty text has score 0 and no spans.  All rows and columns are
    kept; ``prefix`` names the new ones, should the table have such columns.
    """
    added = StructType().add(f"{prefix}score", DoubleType()).add(f"{prefix}spans", ArrayType(SPAN))
    if clash := set(added.names) & set(docs.columns):
        raise ValueError(f"columns {sorted(clash)} exist already; choose another prefix")
    text = "__text"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not has_learned(model, batches):
            return
        field = crf.Crf.unpack(model)
        for batch in batches:
            for part in slices(batch, text):
                found = words(part.column(text))
                likely = field.marginals(found)[1]
                of_text = np.repeat(np.arange(part.num_rows), np.diff(found.first))
                scores = np.zeros(part.num_rows)
                some = np.flatnonzero(np.diff(found.first))
                if len(some):
                    scores[some] = np.maximum.reduceat(likely, found.first[some])
                bad = np.flatnonzero(likely > 0.5)
                new = np.ones(len(bad), dtype=bool)
                new[1:] = (np.diff(bad) != 1) | (np.diff(of_text[bad]) != 0)
                a = np.flatnonzero(new)
                b = np.concatenate([a[1:], [len(bad)]]).astype(np.int64)[:len(a)] - 1
                base = text_bytes(part.column(text))[1][of_text[bad[a]]]
                best = np.maximum.reduceat(likely[bad], a) if len(a) else np.zeros(0)
                ends = np.searchsorted(of_text[bad[a]], np.arange(part.num_rows + 1)).astype(np.int32)
                spans = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    [pa.array((found.start[bad[a]] - base).astype(np.int32)),
                     pa.array((found.end[bad[b]] - base).astype(np.int32)), pa.array(best)], names=["start", "end", "score"]))
                kept = [c for c in part.schema.names if c != text]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(np.clip(scores, 0, 1)), spans],
                                                 names=[*kept, *added.names])

    return (docs.withColumn(text, F.coalesce(F.col(text_column), F.lit("")))
            .mapInArrow(score, StructType([*docs.schema.fields, *added.fields])))
