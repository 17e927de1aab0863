"""Byte-level BPE through an automaton of frequent words.

Words are counted over the whole corpus, and the most frequent ones are
compiled into a minimal acyclic automaton: words share beginnings and endings,
and the numbers on the arcs of a word add up to its place in a table of token
ids. The automaton is one file, which every worker of a machine maps into
memory. Words that it doesn't hold are merged pair by pair, so the ids are
always those that the tokenizer's own rules give.
"""

from __future__ import annotations

import bisect
import heapq
import json
import math
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tidyline.llm.storage import read_table, stored
from tidyline.session import fresh_path

LEXICON_WORDS = 200_000  # frequent words to compile; any number gives the same ids
LONGEST_WORD = 40  # bytes; longer words are merged each time
GROUP_CHARACTERS = 1_500_000  # texts that are looked up together
LONG_PART = 64  # bytes from which a part is merged alone
PARTS_TOGETHER = 4096
COUNTED_TOGETHER = 300_000  # different words that a task counts before it hands them on

# Within what tokens are merged. The tokenizer's own splitter knows the letters of all scripts; up to U+052F this
# pattern gives the same parts and is faster.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
COMMON_LETTERS = re.compile("[\x00-\u052f]*")
NO_MERGE = 1 << 62
PLACE_BITS = (1 << 32) - 1
# A word starts at every space that something visible follows; no token reaches across such a start.
WORD_START = re.compile(r" (?=\S)")


def split_words(text: str) -> list[str]:
    """The words of a text with the space before them; joined, they are the text."""
    first, *others = WORD_START.split(text)
    return [first, *[" " + word for word in others]]


class ByteLevelVocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file."""

    def __init__(self, definition: bytes):
        parts = json.loads(definition)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        byte_of = {letter: byte for byte, letter in enumerate(self._letters())}
        self.tokens = {number: bytes(byte_of[c] for c in token) for token, number in vocabulary.items()}
        self.special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.tokens |= {number: token.encode() for token, number in self.special.items()}
        self._bytes = [vocabulary[letter] for letter in self._letters()]
        self._merged = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merged[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        pairs = np.array([(left << 32 | right, rank, joined) for (left, right), (rank, joined) in self._merged.items()],
                         dtype=np.int64).reshape(-1, 3)
        self._pairs, self._ranks, self._joined = pairs[np.argsort(pairs[:, 0])].T.copy()
        self._byte_ids = np.array(self._bytes)
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    @staticmethod
    def _letters() -> list[str]:
        """The letter that stands for each byte in the file: printable ones for themselves, others from 256 on."""
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = iter(range(256, 512))
        return [chr(byte if byte in printable else next(others)) for byte in range(256)]

    def sections(self, text: str) -> list[str]:
        """The text cut at special tokens, which stand at the odd places."""
        return self._specials.split(text) if self._specials else [text]

    def split(self, word: str) -> list[str]:
        """The parts of a word within which tokens are merged."""
        if COMMON_LETTERS.fullmatch(word):
            return PARTS.findall(word)
        return [word[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(word)]

    def merge(self, part: str) -> list[int]:
        """Join the neighbours with the lowest rank, the first of them, until none can be joined."""
        ids: list[int | None] = [self._bytes[byte] for byte in part.encode()]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        waiting = [(*self._merged[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self._merged]
        heapq.heapify(waiting)
        while waiting:
            _, joined, at, pair = heapq.heappop(waiting)
            right = after[at]
            if right == len(ids) or (ids[at], ids[right]) != pair:
                continue
            ids[at], ids[right] = joined, None
            after[at] = right = after[right]
            if right < len(ids):
                before[right] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids):
                    pair = (ids[left], ids[after[left]])
                    if pair in self._merged:
                        heapq.heappush(waiting, (*self._merged[pair], left, pair))
        return [number for number in ids if number is not None]

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair among the merges, ordered by rank, or ``NO_MERGE``."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where(self._pairs[at] == wanted, self._ranks[at] << 32 | at, NO_MERGE)

    def merge_all(self, parts: list[str]) -> dict[str, bytes]:
        """``merge`` for many parts; those of like length are merged together."""
        sized = sorted((len(octets), part, octets) for part in parts for octets in [part.encode()])
        short = bisect.bisect(sized, LONG_PART, key=lambda row: row[0])
        merged = {part: np.array(self.merge(part), "<u4").tobytes() for _, part, _ in sized[short:]}
        for start in range(0, short, PARTS_TOGETHER):
            _, names, octets = zip(*sized[start:min(start + PARTS_TOGETHER, short)])
            merged |= zip(names, self._merge_together(octets))
        return merged

    def _merge_together(self, parts: tuple[bytes, ...]) -> list[bytes]:
        """Each step joins one pair in every part that has one left."""
        # A row for each part, padded with -1, which no merge knows.
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        ids = np.full((len(parts), lengths.max() + 1), -1, dtype=np.int64)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self._byte_ids[np.frombuffer(b"".join(parts), np.uint8)]
        ranks = self._ranked(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(parts))
        done = np.full(ids.shape, -1, dtype="<i4")
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            left_over = best < NO_MERGE
            done[rows[~left_over], :ids.shape[1]] = ids[~left_over]
            rows, ids, ranks, at, best = (x[left_over] for x in (rows, ids, ranks, at, best))
            # Close the gap that the right one of each joined pair leaves.
            places = np.arange(ids.shape[1] - 1)
            every = np.arange(len(rows))
            ids = np.where(places > at[:, None], ids[:, 1:], ids[:, :-1])
            ids[every, at] = self._joined[best & PLACE_BITS]
            ranks = np.where(places[:-1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            for left in (at - 1, at):
                inside = (left >= 0) & (left < ranks.shape[1])
                row, column = every[inside], left[inside]
                ranks[row, column] = self._ranked(ids[row, column], ids[row, column + 1])
        return [row[:size].tobytes() for row, size in zip(done, (done >= 0).sum(axis=1).tolist())]

    def encode_words(self, words: Iterable[str], known: Callable[[Iterable[str]], tuple] | None = None) -> dict[str, bytes]:
        """The ids of each word as little-endian 32-bit numbers; ``known`` may look up parts that need no merging."""
        split = {word: self.split(word) for word in words}
        parts = {part for inner in split.values() for part in inner}
        table, unseen = known(parts) if known else ({}, list(parts))
        table = table | self.merge_all(unseen)
        return {word: b"".join([table[part] for part in inner]) for word, inner in split.items()}

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids, special tokens included; broken characters become U+FFFD."""
        return b"".join([self.tokens[number] for number in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary_of(definition: bytes) -> ByteLevelVocabulary:
    """Read once in each Python worker."""
    return ByteLevelVocabulary(definition)


def minimal_automaton(words: list[bytes]) -> tuple[list[dict[int, int]], list[bool]]:
    """Arcs and ends of the smallest automaton that accepts exactly these words, given sorted and without repeats.

    A state is final as soon as no later word can change it, and is then
    replaced by an equal one where there is one. State 0 is the start.
    """
    arcs: list[dict[int, int]] = [{}]
    ends = [False]
    known: dict[tuple, int] = {}
    path = [0]  # states of the last word
    last = b""

    def settle(depth: int) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            form = (ends[state], *arcs[state].items())
            arcs[path[-1]][last[len(path) - 1]] = known.setdefault(form, state)

    for word in words:
        common = len(os.path.commonprefix([word, last]))
        settle(common)
        for byte in word[common:]:
            arcs[path[-1]][byte] = len(arcs)
            path.append(len(arcs))
            arcs.append({})
            ends.append(False)
        ends[path[-1]] = True
        last = word
    settle(0)
    return arcs, ends


class WordAutomaton:
    """Token ids of words, held in one array of numbers that may be mapped from a file.

    ``arcs`` holds state * 256 + byte in order, ``targets`` where each leads,
    and ``skipped`` how many words come before those behind it.
    """

    def __init__(self, numbers: np.ndarray):
        cuts = np.cumsum([5, *numbers[:5]])
        self.arcs, self.targets, self.skipped, self.ends, self.starts = (
            numbers[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = numbers[cuts[-1]:]

    @staticmethod
    def compile(lexicon: dict[str, bytes]) -> np.ndarray:
        """The array for words and their ids (little-endian 32-bit numbers)."""
        coded = {word.encode(): ids for word, ids in lexicon.items()}
        words = sorted(coded)
        arcs, ends = minimal_automaton(words)
        behind: dict[int, int] = {}
        waiting = [0]
        while waiting:  # how many words each state leads to, its arcs' ends first
            state = waiting[-1]
            missing = [target for target in arcs[state].values() if target not in behind]
            if missing:
                waiting += missing
            else:
                behind[waiting.pop()] = ends[state] + sum(behind[target] for target in arcs[state].values())
        number = {state: place for place, state in enumerate(sorted(behind))}
        rows = []
        for state in number:
            skipped = int(ends[state])
            for byte, target in sorted(arcs[state].items()):
                rows.append((number[state] << 8 | byte, number[target], skipped))
                skipped += behind[target]
        parts = [*np.array(rows, dtype=np.int64).reshape(-1, 3).T, np.array([ends[state] for state in number]),
                 np.cumsum([0, *[len(coded[word]) // 4 for word in words]])]
        ids = np.frombuffer(b"".join(coded[word] for word in words), "<u4")
        return np.concatenate([[len(part) for part in parts], *parts, ids]).astype(np.int64)

    def find(self, words: list[bytes]) -> np.ndarray:
        """The place of each word among those compiled, or -1. All words take their next step together."""
        place = np.full(len(words), -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        active = np.arange(len(words))
        state = np.zeros(len(words), np.int64)
        passed = np.zeros(len(words), np.int64)
        step = 0
        while len(active):
            done = lengths[active] == step
            accepted = done & (self.ends[state] == 1)
            place[active[accepted]] = passed[accepted]
            active, state, passed = active[~done], state[~done], passed[~done]
            if not len(active) or not len(self.arcs):
                break
            wanted = state << 8 | letters[begins[active] + step]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            active, arc = active[found], arc[found]
            state, passed = self.targets[arc], passed[found] + self.skipped[arc]
            step += 1
        return place

    def look_up(self, words: Iterable[str]) -> tuple[dict[str, bytes], list[str]]:
        """Ids of the words it holds, as little-endian 32-bit numbers, and the words that it doesn't."""
        words = sorted(words)  # neighbours then walk through the same states
        places = self.find([word.encode() for word in words])
        starts, ends = (4 * self.starts[places + after] for after in (0, 1))
        ids = memoryview(self.ids.astype("<u4").tobytes())
        known, missing = {}, []
        for word, place, start, end in zip(words, places.tolist(), starts.tolist(), ends.tolist()):
            if place < 0:
                missing.append(word)
            else:
                known[word] = ids[start:end]
        return known, missing


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """At most ``limit`` words, the most frequent of all texts: those above one frequency, and twice at least.

    Words of over ``LONGEST_WORD`` bytes are left out. The frequency follows
    from how many words fall into each class of frequencies, sixteen to every
    doubling, so that no task has to sort the words of all others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            short = [word for word in counts if len(word.encode()) <= LONGEST_WORD]
            return pa.record_batch([pa.array(short, pa.string()), pa.array(map(counts.get, short), pa.int64())],
                                   names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(split_words(text.as_py() or ""))
                if len(counts) > COUNTED_TOGETHER:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    repeated = stored(counted.where("n > 1 AND word != ''").select(
        "word", F.floor(16 * F.log2("n")).cast("int").alias("class")), "repeated-words")
    taken, lowest = 0, math.inf
    for frequency, words in sorted(repeated.groupBy("class").count().collect(), reverse=True):
        taken += words
        if taken > limit:
            break
        lowest = frequency
    return repeated.where(F.col("class") >= lowest).select("word").toArrow()["word"].to_pylist()


def share_automaton(spark: SparkSession, numbers: np.ndarray) -> str:
    """Store an automaton in the workspace and have Spark bring it to every machine; returns the file's name."""
    name = f"words-{uuid.uuid4().hex}.npy"
    folder = fresh_path(spark, "llm", "lexicon")
    store, inner = fs.FileSystem.from_uri(folder)
    store.create_dir(inner)
    with store.open_output_stream(f"{inner}/{name}") as out:
        np.lib.format.write_array(out, numbers)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of some documents at a time, about ``GROUP_CHARACTERS`` long together."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(number)
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held > GROUP_CHARACTERS:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def encode(docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """(doc_id, ids): the token ids of every text as little-endian unsigned 32-bit numbers.

    ``docs`` has ``doc_id`` and ``text``, other columns are ignored; a null text
    counts as empty and has no ids. Repeated rows are encoded once each.
    ``tokenizer_path`` names the definition of a byte-level BPE tokenizer. Its
    special tokens are recognised in the texts, none are added.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        definition = file.read()
    lexicon = vocabulary_of(definition).encode_words(frequent_words(docs, lexicon_words))
    name = share_automaton(spark, WordAutomaton.compile(lexicon))
    shared = spark.sparkContext.broadcast(definition)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared.value)
        automaton = WordAutomaton(np.load(SparkFiles.get(name), mmap_mode="r"))
        special = {token: np.array([number], "<u4").tobytes() for token, number in vocabulary.special.items()}
        for numbers, texts in _groups(batches):
            split = []
            for text in texts:
                words: list[str] = []
                for place, section in enumerate(vocabulary.sections(text)):
                    words += [section] if place % 2 else split_words(section)
                split.append(words)
            known, unseen = automaton.look_up({word for words in split for word in words} - special.keys())
            table = known | vocabulary.encode_words(unseen, automaton.look_up) | special
            yield pa.record_batch([pa.array(numbers, pa.int64()),
                                   pa.array([b"".join([table[word] for word in words]) for words in split], pa.binary())],
                                  names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode_texts, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids, text): ``encoded`` with the text that its ids stand for."""
    with open(tokenizer_path, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(shared.value)
        for batch in batches:
            texts = [vocabulary.decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.large_string())],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode_ids, "doc_id long, ids binary, text string")


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode(encode(read_table(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
