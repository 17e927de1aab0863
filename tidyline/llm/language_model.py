"""Log-probabilities of texts under a backoff automaton.

The automaton's states are the histories of up to two words that the training
texts continue. A state has an arc for every word seen after it, and a failure
arc to the state of the shorter history, down to the root, where any word has
its smoothed frequency. The weight of a failure arc is Good and Turing's
estimate of what a state hasn't seen yet: the share of words that were seen
once only, taken over all states with about as many words after them. Arcs are
smoothed by what the failure arc leads to, so every state is a distribution.

The model grows with the corpus, so no task holds all of it. Documents are dealt
into blocks; each block asks for the counts of its own words, pairs and triples,
which are added up over all blocks by ranges of their hashes, and gets the part
of the automaton that its texts can reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.llm.storage import read_table, remainder_of_id, stored

BLOCK_CHARS = 10_000_000
# Words of text, at the least, for each range of hashes whose counts one task adds up.
RANGE_WORDS = 1_000_000
ORDERS = (1, 2, 3)
# Hashes of pairs and triples have this many bits more than the number of characters has. With four
# characters a word, one unseen triple in a million is then taken for a seen one, at any corpus size.
SPARE_BITS = 18
# States are pooled by the binary digits of how many words were seen after them.
POOLS = 64

END = np.uint64(0x9AE16A3B2F90404F)  # hash of the end of a text, which also stands before its first word

REQUEST_SCHEMA = "order int, range long, block long, keys binary, counts binary"
REPLY_SCHEMA = "order int, range long, block long, totals binary, tokens long, distinct long"
# ``sums`` stands in one row of each block: training tokens and distinct words, then the figures of ``seen_once``.
COUNTED_SCHEMA = "doc_id long, held_out boolean, counts binary, sums array<long>"
SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, high bytes apart from low ones: small numbers then compress well."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with A-Z lower-cased, compressed one by one: a third less to shuffle than Spark's own codec leaves."""
    for batch in batches:
        texts = [zstandard.compress((text.as_py() or "").encode().lower(), 1) for text in batch.column("text")]
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def tokens(text: bytes) -> np.ndarray:
    """Hashes of the words (between ASCII white space) and of the end."""
    words = text.split()
    found = np.empty(len(words) + 1, np.uint64)
    found[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    found[-1] = END
    return found


def _followed(history: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of histories with the word after them."""
    mixed = history * np.uint64(0x9E3779B97F4A7C15) + words
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


class Block:
    """The tokens of a block's documents, and the hashes of the words, pairs and triples that end at each."""

    def __init__(self, docs: pa.Table, width: int):
        each = [tokens(zstandard.decompress(text.as_py())) for text in docs.column("text")]
        self.lengths = np.array([len(x) for x in each], dtype=np.int64)
        self.training = np.repeat(~docs.column("held_out").to_numpy(), self.lengths)
        words = np.concatenate(each)
        pairs = _followed(np.r_[END, words[:-1]], words)
        # The triple at a text's first word would reach into the text before; it is never looked at.
        triples = _followed(np.r_[END, pairs[:-1]], words)
        triples[np.cumsum(self.lengths) - self.lengths] = END
        short = np.uint64(64 - width)
        self.grams = {1: (words, 64), 2: (pairs >> short, width), 3: (triples >> short, width)}


def requests(docs: pa.Table, bits: int, width: int) -> pa.Table:
    """A block's different words, pairs and triples with their training counts, by range of hashes."""
    block, rows = Block(docs, width), []
    for order, (grams, size) in block.grams.items():
        keys, places = np.unique(grams, return_inverse=True)
        counts = np.bincount(places[block.training], minlength=len(keys))
        ranges = keys >> np.uint64(size - bits)
        starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
        for start, stop in zip(starts, np.r_[starts[1:], len(keys)]):
            rows.append((order, int(ranges[start]), docs.column("block")[0].as_py(),
                         _planes(np.diff(keys[start:stop], prepend=np.uint64(0))), _planes(counts[start:stop])))
    types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                    names=["order", "range", "block", "keys", "counts"])


def replies(asked: pa.Table) -> pa.Table:
    """For every block that asked, the totals over all blocks in the order it asked for them."""
    keys = [np.cumsum(_numbers(x.as_py()), dtype=np.uint64) for x in asked.column("keys")]
    counts = np.concatenate([_numbers(x.as_py()) for x in asked.column("counts")])
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(places, counts.astype(float), len(distinct)).astype(np.uint64)
    answers = np.split(totals[places], np.cumsum([len(x) for x in keys])[:-1])
    first = np.arange(len(keys)) == 0  # the range's own figures stand in one row only
    return pa.table({"order": asked.column("order"), "range": asked.column("range"), "block": asked.column("block"),
                     "totals": pa.array([_planes(x) for x in answers], pa.binary()),
                     "tokens": first * int(totals.sum()), "distinct": first * int((totals > 0).sum())})


def states(counts: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """For histories of one and of two words: words seen after the one before each token, and the arc's own count.

    ``counts`` has a text's tokens in columns, with the counts of the word, pair
    and triple that end there. What can't be a state has no words after it.
    """
    word, pair, triple = counts
    # Every text has an end, so its count is the number of training texts, each of which has a first word.
    return (np.r_[word[-1:], word[:-1]], pair), (np.r_[np.zeros(1, word.dtype), pair[:-1]], triple)


def pool(after: np.ndarray) -> np.ndarray:
    return np.frexp(after.astype(float))[1]


def seen_once(counts: np.ndarray) -> np.ndarray:
    """By order and pool of states: a training text's tokens, and those whose arc was seen once."""
    return np.array([[np.bincount(pool(after), minlength=POOLS), np.bincount(pool(after[arc == 1]), minlength=POOLS)]
                     for after, arc in states(counts)])


def failure_weights(sums: np.ndarray) -> np.ndarray:
    """Weights of failure arcs by order and pool, from the total of ``seen_once``; 1 where no state is."""
    weights = (sums[:, 1] + 1) / (sums[:, 0] + 1)
    weights[:, 0] = 1.0
    return weights


def count_block(docs: pa.Table, answers: pa.Table, width: int) -> pa.Table:
    """Every text of a block with the counts of its words, pairs and triples in all training texts."""
    block = Block(docs, width)
    counts = np.empty((len(ORDERS), len(block.training)), np.uint64)
    parts = list(zip(*(answers.column(name).to_pylist() for name in ("order", "range", "totals"))))
    for order in ORDERS:
        totals = [_numbers(x) for _, x in sorted((number, x) for kind, number, x in parts if kind == order)]
        counts[order - 1] = np.concatenate(totals)[np.unique(block.grams.pop(order)[0], return_inverse=True)[1]]
    texts = np.split(counts, np.cumsum(block.lengths)[:-1], axis=1)
    once = np.zeros((2, 2, POOLS), np.int64)
    for text, held_out in zip(texts, docs.column("held_out").to_pylist()):
        if not held_out:
            once += seen_once(text)
    words = answers.filter(pc.equal(answers.column("order"), 1))
    own = [pc.sum(words.column(name)).as_py() for name in ("tokens", "distinct")]
    return pa.table({"doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
                     "counts": pa.array([_planes(text.ravel()) for text in texts], pa.binary()),
                     "sums": pa.array([[*own, *once.ravel().tolist()]] + [None] * (len(texts) - 1), pa.list_(pa.int64()))})


def walk(counts: np.ndarray, train_tokens: int, vocabulary: int, failure: np.ndarray) -> tuple[float, float]:
    """Log-probabilities (base 10) of a text by word frequencies alone, and by the automaton.

    The state before a token depends on the two words before it and no others,
    so all steps of the walk are taken at once, from the root to longer histories.
    """
    chance = root = (counts[0] + 1.0) / (train_tokens + vocabulary + 1)
    for (after, arc), weights in zip(states(counts), failure):
        fails = weights[pool(after)]
        chance = (1 - fails) * arc / np.maximum(after, 1) + fails * chance
    return float(np.log10(root).sum()), float(np.log10(chance).sum())


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows that aren't ``held_out`` and score all (doc_id, text, held_out).

    Null texts count as empty: they have the end alone. Repeated rows count and
    are scored each time. ``base_score`` is that of smoothed word frequencies.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    bits = max(4, math.ceil(math.log2(chars / 6 / RANGE_WORDS + 1)))
    width = min(64, chars.bit_length() + SPARE_BITS)
    block = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks))
    dealt = docs.select("doc_id", "text", "held_out", block.alias("block")).mapInArrow(
        compressed, "doc_id long, text binary, held_out boolean, block long")
    asked = dealt.groupBy("block").applyInArrow(lambda table: requests(table, bits, width), REQUEST_SCHEMA)
    answers = asked.groupBy("order", "range").applyInArrow(replies, REPLY_SCHEMA)
    counted = stored(dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda texts, counts: count_block(texts, counts, width), COUNTED_SCHEMA), "gram-counts")
    places = counted.select(F.posexplode("sums").alias("place", "value")).groupBy("place").agg(F.sum("value"))
    sums = np.zeros(2 + 4 * POOLS, np.int64)
    for place, value in places.collect():  # one row for each figure, at any corpus size
        sums[place] = value
    train_tokens, vocabulary = map(int, sums[:2])
    failure = failure_weights(sums[2:].reshape(2, 2, POOLS))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for planes in batch.column("counts"):
                counts = _numbers(planes.as_py()).reshape(len(ORDERS), -1)
                rows.append((counts.shape[1], int((counts[0] > 0).sum()), train_tokens,
                             *walk(counts, train_tokens, vocabulary, failure)))
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2
            found = [pa.array([row[n] for row in rows], kind) for n, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *found], names=[
                "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.select("doc_id", "held_out", "counts").mapInArrow(scores, SCORE_SCHEMA)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    held_out = F.coalesce(remainder_of_id("doc_id", 7) == 2, F.lit(False)).alias("held_out")
    return score_texts(read_table(spark, data_dir, "documents").select("doc_id", "text", held_out))
