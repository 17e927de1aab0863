"""Packing tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths reaches the driver. There, patterns of a few
bins of lengths that fill a sequence get repeat counts by non-negative least
squares against the histogram. The counts are rounded, each repeat takes lengths
that fill its sequence exactly, and what is left over is packed best-fit, still
by length. The result is a short list of slots
(length, range of ranks, first sequence, offset), bounded by the sequence
length and not by the corpus, with which every task places its own pieces. Only
then are token ids shuffled, once, to the sequence they belong to.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.llm.storage import read_table, schema_with, stored

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
# Pieces are numbered by length in each task, and in this many tasks at most.
RANK_PARTS = 1024
# How byte-level BPE of this family splits a text before merging, and its one special token.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"
BINS = 64  # of piece lengths, for the patterns
PATTERN_PARTS = (2, 3, 4)  # pieces in a pattern, beside the pattern of one full piece

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


_encodings: dict[str, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, made once in each Python worker."""
    name = hashlib.sha256(ranks).hexdigest()
    if name not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        known = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=known,
                                             special_tokens={END_OF_TEXT: len(known)})
    return _encodings[name]


def cut_lengths(tokens: int, limit: int) -> list[int]:
    """Lengths of a document's pieces: the first takes what full pieces leave over."""
    rest = tokens % limit
    return [rest] * bool(rest) + [limit] * (tokens // limit)


def tokenize(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document and a separator, in pieces of at most ``limit`` tokens.

    ``docs`` has ``doc_id`` and ``text``; a null text counts as empty and gives
    the separator alone. ``tokenizer_path`` names a rank file: a token in base 64
    and its id on each line. ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    separator = np.array([SEPARATOR_ID], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all").tobytes() + separator
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, limit)):
                    rows.append((doc_id, piece, start, length, ids[4 * start:4 * (start + length)]))
                    start += length
                held += len(ids)
                if held > 8 << 20:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


def patterns(total: int, parts: int, least: int, most: int) -> Iterator[tuple[int, ...]]:
    """``parts`` numbers from ``most`` down to ``least`` that add up to ``total``."""
    if parts == 1:
        if least <= total <= most:
            yield (total,)
        return
    for first in range(min(most, total - least * (parts - 1)), max(least, -(-total // parts)) - 1, -1):
        for others in patterns(total - first, parts - 1, least, first):
            yield (first, *others)


def fit_repeats(uses: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |uses x - target|, by the active-set method: few x are above zero."""
    x, active = np.zeros(uses.shape[1]), np.zeros(uses.shape[1], dtype=bool)
    for _ in range(3 * len(target)):
        gain = np.where(active, -np.inf, uses.T @ (target - uses @ x))
        if gain.max() <= 1e-6 * max(1.0, target.max()):
            break
        active[np.argmax(gain)] = True
        while active.any():
            free = np.zeros(len(x))
            free[active] = np.linalg.lstsq(uses[:, active], target, rcond=None)[0]
            below = active & (free <= 1e-9)
            if not below.any():
                x = free
                break
            # Go towards the free solution until the first x reaches zero, and leave that one out.
            x += (x[below] / np.maximum(x[below] - free[below], 1e-300)).min() * (free - x)
            active &= x > 1e-9
            x[~active] = 0.0
    return x


def fill_exactly(pattern: tuple[int, ...], left: np.ndarray, width: int, limit: int) -> list[int] | None:
    """Lengths from a pattern's bins that fill a sequence to the last token, or None if there are none left.

    The longest are taken first; the last two are chosen together, by what is there most often.
    """
    left, lengths = left.copy(), []
    for number in pattern[:-2]:
        there = np.flatnonzero(left[(number - 1) * width + 1:number * width + 1])
        if not len(there):
            return None
        lengths.append((number - 1) * width + 1 + int(there[-1]))
        left[lengths[-1]] -= 1
    one = np.arange((pattern[-2] - 1) * width + 1, min(pattern[-2] * width, limit) + 1)
    other = limit - sum(lengths) - one
    fits = (other > (pattern[-1] - 1) * width) & (other <= pattern[-1] * width)
    one, other = one[fits], other[fits]
    times = np.where(one == other, left[one] // 2, np.minimum(left[one], left[other]))
    if not times.any():
        return None
    return lengths + [int(one[np.argmax(times)]), int(other[np.argmax(times)])]


def pack_patterns(left: np.ndarray, limit: int, least: int) -> list[tuple[list[int], int]]:
    """Sequences that patterns of bins from ``least`` on fill exactly; takes their pieces from ``left``."""
    width = -(-limit // BINS)
    joined = [p for parts in PATTERN_PARTS for p in patterns(round((limit - 1) / width) + 1, parts, least, BINS)]
    plan = [([limit], int(left[limit]))] if left[limit] else []  # the pattern of one full piece
    left[limit] = 0
    if not joined:
        return plan
    histogram = np.bincount(-(-np.arange(limit + 1) // width), left, BINS + 1)
    repeats = fit_repeats(np.array([np.bincount(p, minlength=BINS + 1) for p in joined], dtype=float).T, histogram)
    for place in np.argsort(-repeats, kind="stable"):
        times = round(repeats[place])
        while times and (lengths := fill_exactly(joined[place], left, width, limit)):
            more = min([times, *(int(left[x]) // lengths.count(x) for x in lengths)])
            for x in lengths:
                left[x] -= more
            plan.append((lengths, more))
            times -= more
    return plan


def plan_sequences(counts: np.ndarray, limit: int = SEQUENCE_TOKENS) -> list[tuple[list[int], int]]:
    """Lengths of one sequence and its repeats, using up ``counts[length]`` exactly.

    Short pieces fill what is left over best. If the patterns leave too few of
    them for the least possible number of sequences, shorter bins are kept out
    of the patterns, until in the end only full pieces have one.
    """
    lowest = -(-int(counts @ np.arange(limit + 1)) // limit)
    fewest, best = None, []
    for least in range(1, BINS + 1, 2):
        left = counts.astype(np.int64)
        plan = pack_patterns(left, limit, least) + pack_best_fit(left, limit)
        size = sum(times for _, times in plan)
        if fewest is None or size < fewest:
            fewest, best = size, plan
        if fewest == lowest:
            break
    return best


def pack_best_fit(counts: np.ndarray, limit: int) -> list[tuple[list[int], int]]:
    """Open a sequence with the longest piece left, then add the longest that still fits, again and again.

    All sequences that would come out alike are made in one step.
    """
    left = counts.tolist()
    # shorter[n]: the longest length up to n with pieces left; found by path compression.
    shorter = list(range(len(left)))

    def longest(upto: int) -> int:
        path = []
        while upto and not left[upto]:
            path.append(upto)
            upto = shorter[upto] if shorter[upto] < upto else upto - 1
        for n in path:
            shorter[n] = upto
        return upto

    plan = []
    while top := longest(limit):
        lengths, space = [top], limit - top
        left[top] -= 1
        while add := longest(space):
            lengths.append(add)
            left[add] -= 1
            space -= add
        more = min(left[x] // lengths.count(x) for x in set(lengths))
        for x in lengths:
            left[x] -= more
        plan.append((lengths, more + 1))
    return plan


def slots(plan: list[tuple[list[int], int]], limit: int) -> tuple[np.ndarray, ...]:
    """The plan by length: sorted keys (length, first rank), first sequence, offset."""
    used, rows, sequence = [0] * (limit + 1), [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length << 44 | used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add ``_part``, the task that read a piece, and ``_rank``, its number among those of its length there."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            ranks = []
            for length in batch.column("length").to_pylist():
                ranks.append(seen[length])
                seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * len(ranks), pa.int32()), pa.array(ranks, pa.int64())],
                names=[*batch.schema.names, "_part", "_rank"])

    return pieces.coalesce(RANK_PARTS).mapInArrow(number, schema_with(pieces, "_part int, _rank long"))


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces (``length`` from 1 to ``limit``).

    Other columns stay as they are. Repeated rows are packed once each.
    """
    # Stored with their numbers, so that these are the same when the table is read again.
    # Half the bytes of most token ids are zero, which zstd makes use of and the default doesn't.
    numbered = stored(_numbered(pieces), "pieces", compression="zstd")
    # At most limit x RANK_PARTS rows, however large the corpus.
    counts = numbered.groupBy("length", "_part").count().toArrow()
    sizes = np.zeros((limit + 1, RANK_PARTS), dtype=np.int64)
    sizes[counts["length"].to_numpy(), counts["_part"].to_numpy()] = counts["count"].to_numpy()
    lookup = pieces.sparkSession.sparkContext.broadcast(
        (np.cumsum(sizes, axis=1) - sizes, slots(plan_sequences(sizes.sum(axis=1), limit), limit)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, (keys, sequences, offsets) = lookup.value
        for batch in batches:
            length, part, rank = (batch.column(name).to_numpy() for name in ("length", "_part", "_rank"))
            key = length << 44 | (before[length, part] + rank)
            slot = np.searchsorted(keys, key, side="right") - 1
            kept = batch.drop_columns(["_part", "_rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequences[slot] + key - keys[slot]), pa.array(offsets[slot])],
                names=[*kept.schema.names, "sequence_id", "offset"])

    return numbered.mapInArrow(place, schema_with(pieces, "sequence_id long, offset long"))


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, parts, ids): the token ids of every sequence, and which piece stands where in it.

    ``packed`` is what ``pack`` makes of pieces that carry their ``ids``.
    """
    piece = ["offset", "length", "doc_id", "piece", "start"]
    parts = F.sort_array(F.collect_list(F.struct(*piece, "ids")))
    # Hardly any pieces of a sequence meet before the shuffle, so nothing is gathered there.
    return packed.repartition("sequence_id").groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.transform("parts", lambda part: F.struct(*(part[x].alias(x) for x in piece))).alias("parts"),
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))


def pack_table(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as packed sequences of token ids, as ``sequences`` returns them."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return sequences(pack(tokenize(docs, path)))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences, with a checksum of the ids found there."""
    packed = pack_table(read_table(spark, data_dir, "documents"))
    ids = F.substring("ids", 4 * F.col("part.offset").cast("int") + 1, 4 * F.col("part.length").cast("int"))
    return packed.select("sequence_id", "ids", F.explode("parts").alias("part")).select(
        "part.doc_id", "part.piece", "part.start", "part.length", F.crc32(ids).alias("ids_crc32"), "sequence_id",
        "part.offset")
