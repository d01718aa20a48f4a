"""Token stores, byte-level BPE, and source mixing."""

from __future__ import annotations

import os
from collections import Counter
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from growthlens.llm import byte_bpe, token_store
from growthlens.llm.mixing import mix_sources
from growthlens.llm.token_store import PerfectHash, fetch, read_tokens, write_tokens


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, max_examples=50)
@given(st.sets(st.integers(0, 2 ** 64 - 1), max_size=300))
def test_perfect_hash_is_one_to_one(keys):
    hashes = np.array(sorted(keys), dtype=np.uint64)
    assert sorted(PerfectHash.build(hashes).slots(hashes).tolist()) == list(range(len(keys)))


@pytest.mark.parametrize("by_word", [False, True])
def test_store_gives_back_every_document(spark, odd_docs, tmp_path, by_word):
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    write_tokens(odd_docs, path, str(tmp_path / "store"), by_word=by_word)
    found = read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    rows = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    ids = [tokenizer.encode(text, add_special_tokens=False).ids + [2] for _, text in rows]
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == ids
    assert [r.start for r in found] == [sum(map(len, ids[:k])) for k in range(len(ids))]
    assert fetch(spark, str(tmp_path / "store"), 7, 1).tolist() == ids[[i for i, _ in rows].index(7)]
    assert fetch(spark, str(tmp_path / "store"), 12345) is None


def test_later_tasks_of_a_worker_know_the_words_of_earlier_ones():
    class Counting:
        """Gives each word its length as its only id."""
        asked: list[str] = []

        def encode_batch_fast(self, texts, add_special_tokens):
            self.asked += texts
            return [SimpleNamespace(ids=[len(text)]) for text in texts]

    with mock.patch.object(token_store, "_tokenizer", lambda definition: Counting()):
        for texts, ids in ((["one three", "one"], [[3, 5], [3]]), (["three", "", "seven one"], [[5], [], [5, 3]])):
            assert [x.tolist() for x in token_store._known_words("made up for this test").encode(pa.array(texts))] == ids
    assert sorted(Counting.asked) == ["one", "seven", "three"]


def test_chunks_give_the_ids_of_the_whole_text(spark, odd_docs):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    whole = byte_bpe._encoder(ranks)
    texts = [(i, text) for i, text in enumerate(
        ["don't  stop\n\n now'll " * 40, "x" * 700, " " * 90 + "y", "!?'s " * 100, "漢字 é\r\n\t" * 60, *(r.text for r in odd_docs.collect())])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk=64, overlap=24), ranks).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id][1] or ""
        assert row.ids == whole.encode_ordinary(text) and bytes(row.decoded) == text.encode()


def test_the_plan_of_decoding_does_not_spell_out_the_tokens(spark, capsys):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode(spark.createDataFrame([([72, 73],), ([],), (None,)], "ids array<int>"), ranks)
    decoded.explain(True)
    assert len(capsys.readouterr().out) < 20_000
    table = byte_bpe._token_bytes(ranks)
    assert [r.decoded and bytes(r.decoded) for r in decoded.collect()] == [table[72] + table[73], b"", None]


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abcd"[min(i % 10, 3)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sources(docs).collect()
    taken, target, total = Counter(), {}, sum(r.size for r in found)
    for r in found:
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - total) < 1e-6 * total
    assert all(abs(taken[s] - target[s]) <= 7 for s in target)
    again = mix_sources(docs.repartition(5)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}


def test_mix_of_odd_rows(odd_docs, no_docs):
    found = mix_sources(odd_docs).collect()
    assert len(found) == 13 and {r.copies for r in found if r.size == 0} == {1}
    assert len({r.source_size for r in found if r.source is None}) == 1
    assert mix_sources(no_docs).isEmpty()


def test_empty_tables(spark, no_docs, tmp_path):
    write_tokens(no_docs, tokenizer_file("word_bpe_49k.json"), str(tmp_path / "none"))
    assert read_tokens(spark, str(tmp_path / "none")).isEmpty()
    assert byte_bpe.encode(no_docs, byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))).isEmpty()


def test_weights_must_be_positive(odd_docs):
    with pytest.raises(ValueError):
        mix_sources(odd_docs, weights=(1, 0))


def test_text_keys_that_look_like_null(spark, tmp_path):
    docs = spark.createDataFrame([("None", "a b"), (None, "c"), ("", "d")], "doc_id string, text string")
    write_tokens(docs, tokenizer_file("word_bpe_49k.json"), str(tmp_path / "store"), by_word=True)
    found = read_tokens(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, "", "None"] and [len(r.ids) for r in found] == [8, 8, 12]


def test_wide_ids_take_four_bytes(spark, odd_docs, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    write_tokens(odd_docs, path, str(tmp_path / "narrow"), by_word=True)
    write_tokens(odd_docs, path, str(tmp_path / "wide"), end_id=1 << 20)
    ids = [[np.frombuffer(r.ids, "<u4").tolist() for r in read_tokens(spark, str(tmp_path / name)).orderBy("start").collect()]
           for name in ("narrow", "wide")]
    assert [x[:-1] for x in ids[0]] == [x[:-1] for x in ids[1]] and {x[-1] for x in ids[1]} == {1 << 20}
    size = [sum(f.stat().st_size for f in (tmp_path / name).glob("*.ids")) for name in ("narrow", "wide")]
    assert size[1] == 2 * size[0]
