"""Byte-level BPE compared with the tokenizers library. All texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidyline.llm import byte_pairs

PIECES = ["a", "the", " ", "  ", "\n", "\t", "你好", "é", "é", "'s", "12", "!", "...", "\x1c", " ", "ing", "😀",
          "\x00", "<|endoftext|>", "'ll", "ontion", "Ж", "ñ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_ids_and_texts_equal_those_of_the_library(spark, path):
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(2000)]
    texts += [None, "", "x" * 50_000, "好" * 20_000, "word " * 30_000, texts[0]]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    # With a small lexicon most words are merged, with a large one most are looked up.
    reference = Tokenizer.from_file(path)
    for words in (5, 100_000):
        found = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, path, words), path).collect()}
        assert len(found) == len(texts)
        for i, text in enumerate(texts):
            assert found[i].ids == as_bytes(reference.encode(text or "", add_special_tokens=False).ids)
            assert found[i].text == (text or "")
    assert byte_pairs.encode(docs.limit(0), path).count() == 0


def test_frequent_words_are_those_above_one_frequency(spark):
    docs = spark.createDataFrame([("the " * 9 + "a b a b c",), ("the a",), (None,), ("x" * 50 + " x" * 50,)], "text string")
    assert set(byte_pairs.frequent_words(docs, 10)) == {"the", " the", " a", " b", " x"}
    assert set(byte_pairs.frequent_words(docs, 2)) == {" the", " x"}
    assert byte_pairs.frequent_words(docs, 0) == byte_pairs.frequent_words(docs.limit(0)) == []


def test_parts_merged_together_equal_those_merged_alone(path):
    with open(path, "rb") as file:
        vocabulary = byte_pairs.ByteLevelVocabulary(file.read())
    draw = random.Random(2)
    parts = list({"".join(draw.choices(PIECES, k=draw.randint(1, 12))) for _ in range(5000)} | {"ab" * 400, "a"})
    merged = vocabulary.merge_all(parts)
    assert merged == {part: as_bytes(vocabulary.merge(part)) for part in parts}


def test_the_automaton_knows_exactly_its_words_and_shares_their_ends():
    draw = random.Random(3)
    words = {"".join(draw.choices("abcé", k=draw.randint(1, 7))) for _ in range(800)}
    automaton = byte_pairs.WordAutomaton(byte_pairs.WordAutomaton.compile({w: as_bytes([len(w), ord(w[0])]) for w in words}))
    others = {"".join(draw.choices("abcdé", k=draw.randint(0, 8))) for _ in range(2000)} - words
    known, missing = automaton.look_up(words | others)
    assert known == {w: as_bytes([len(w), ord(w[0])]) for w in words} and set(missing) == others
    # Fewer states than different beginnings, which a tree of the words would need.
    assert len(automaton.ends) < len({w.encode()[:n] for w in words for n in range(len(w.encode()) + 1)}) / 2


def test_every_document_is_encoded_and_decoded(spark, odd_dir, path):
    reference = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = byte_pairs.encoding_round_trip(spark, odd_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(as_bytes(ids)).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_texts_looked_up_together_are_bounded():
    import pyarrow as pa

    from tidyline.llm.byte_pairs import _groups

    batch = pa.record_batch([pa.array(range(40)), pa.array(["word " * 20_000] * 40)], names=["doc_id", "text"])
    groups = [sum(map(len, texts)) for _, texts in _groups(iter([batch]))]
    assert sum(groups) == 4_000_000 and max(groups) < 2_000_000
