"""Toxicity scores from a weighted lexicon.

The lexicon starts from a short list of insults and learns further words and
word stems, with all weights, from labelled documents. Texts are folded first
(case, look-alike letters of other scripts, digits and signs standing for
letters), matched by one Aho-Corasick automaton, and scored by the weight
found for their length. Matches inside an exception phrase don't count.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.llm.storage import read_table, remainder_of_id, schema_with, stored

THRESHOLD = 0.7
# Labelled documents to learn from at most; a larger set is sampled by a hash of doc_id.
MAX_TRAINING_DOCUMENTS = 20_000
SHORTEST_STEM, LONGEST_STEM = 3, 12
# Entries need this log-likelihood ratio (in nats) against appearing in toxic documents by chance.
LEAST_EVIDENCE = 14.0
LEAST_WEIGHT = 2.0

# Mild English insults, the lexicon's starting point.
INSULTS = ("idiot", "idiots", "moron", "morons", "stupid", "pathetic", "worthless", "disgusting", "scum", "loser",
           "losers", "imbecile", "dumb", "trash", "clown")
# Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash cans", "trash bag", "trash bags", "clown fish", "class clown")

# Cyrillic and Greek letters that look like Latin ones, and those Latin letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕһԁѵԛԝкмтαορνυικτ", "aeopcyxijshdvqwkmtaopvuikt"))
_look_alike = re.compile(f"[{''.join(LOOK_ALIKES)}]")
# Digits and signs that stand for letters next to one.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
_stand_ins = re.compile(r"[0134578@$!]+")
_between = re.compile(r"[\W_]+")


def _letters(found: re.Match) -> str:
    """Digits and signs before a letter, and digits that end a word, as the letters they stand for."""
    signs, text, end = found[0], found.string, found.end()
    before_letter = end < len(text) and text[end].isalpha()
    ends_word = signs.isdigit() and found.start() and text[found.start() - 1].isalpha()
    return "".join(map(STAND_INS.__getitem__, signs)) if before_letter or ends_word else signs


def fold(text: str | None) -> str:
    """The words of a text, folded, with one space before and after each."""
    text = (text or "").lower()
    if not text.isascii():
        text = _look_alike.sub(lambda found: LOOK_ALIKES[found[0]], unicodedata.normalize("NFKC", text))
    return f" {_between.sub(' ', _stand_ins.sub(_letters, text))} "


def without_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one of the documents that share their label and their least hash over three-word shingles.

    A text of fewer words is one shingle, so that only its real copies share the hash.
    Copies of one toxic document would otherwise pass for evidence against every word in it.
    """

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(text.as_py() or "").split() for text in batch.column("text")]
            shingles = [zip(w, w[1:], w[2:]) if len(w) > 2 else [w] for w in words]
            found = [min(map(xxhash.xxh32_intdigest, map(" ".join, s))) for s in shingles]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int64())],
                                             names=[*batch.schema.names, "least"])

    return docs.mapInArrow(least, schema_with(docs, "least long")).dropDuplicates(["toxic", "least"]).drop("least")


def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each label (toxic) by the stems of their words; a whole word is a stem with a space at its end."""
    found: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            stems = set()
            for word in set(fold(text.as_py()).split()):
                word = f"{word} "
                stems.update(word[:n] for n in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))
            found[toxic].update(stems)
    stems = list(found[0].keys() | found[1].keys())
    yield pa.record_batch({"stem": pa.array(stems, pa.string()),
                           "clean": pa.array([found[0][x] for x in stems], pa.int64()),
                           "toxic": pa.array([found[1][x] for x in stems], pa.int64())})


def _weight(clean: int, toxic: int, all_clean: int, all_toxic: int) -> float:
    return math.log((toxic + 0.5) / (all_toxic + 1)) - math.log((clean + 0.5) / (all_clean + 1))


def choose_entries(stems: dict[str, tuple[int, int]], all_clean: int, all_toxic: int) -> dict[str, float]:
    """Weights of the stems to keep, from (clean, toxic) document counts of those with enough evidence.

    Of a stem and its extensions one is kept: the shortest, prolonged for as
    long as a single extension covers nearly all of its toxic documents.
    """
    longer: dict[str, list[str]] = {}
    for stem in stems:
        longer.setdefault(stem[:-1], []).append(stem)
    chosen = {}
    for stem in stems:
        if any(stem[:n] in stems for n in range(SHORTEST_STEM, len(stem))):
            continue
        while next_one := next((x for x in longer.get(stem, ()) if stems[x][1] >= 0.95 * stems[stem][1]), None):
            stem = next_one
        chosen[stem] = _weight(*stems[stem], all_clean, all_toxic)
    return chosen


class Lexicon:
    """Weighted stems and words, and the phrases that excuse them, in one automaton."""

    def __init__(self, entries: dict[str, float], exceptions: Sequence[str] = EXCEPTIONS):
        self._automaton = ahocorasick.Automaton()
        for entry, weight in entries.items():
            self._automaton.add_word(f" {entry}", (len(entry), weight))
        for phrase in exceptions:
            self._automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
        self._automaton.make_automaton()

    def features(self, text: str | None) -> tuple[float, float]:
        """Weight found in the text: its logarithm, and that for a hundred words."""
        folded = fold(text)
        hits = list(self._automaton.iter(folded)) if len(self._automaton) else []
        excused = [(end - length, end) for end, (length, weight) in hits if weight is None]
        found = sum(weight for end, (length, weight) in hits if weight is not None
                    and not any(start <= end - length and end <= stop for start, stop in excused))
        return math.log1p(found), math.log1p(100 * found / max(folded.count(" ") - 1, 1))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 25) -> np.ndarray:
    """Intercept and coefficients of a logistic regression, by Newton's method with a small ridge."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (labels - p) - ridge * beta)
    return beta


class ToxicityModel:
    def __init__(self, lexicon: dict[str, float], beta: Sequence[float]):
        self.lexicon, self.beta = lexicon, [float(b) for b in beta]

    def score(self, docs: DataFrame, keep_text: bool = False) -> DataFrame:
        """``docs`` with the column ``text`` replaced by ``score``, from 0 to 1. Null texts count as empty."""
        entries, (bias, total, density) = self.lexicon, self.beta

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(entries)
            for batch in batches:
                found = np.array([lexicon.features(text.as_py()) for text in batch.column("text")]).reshape(-1, 2)
                kept = batch if keep_text else batch.drop_columns(["text"])
                score = 1 / (1 + np.exp(-(bias + found @ [total, density])))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(score)], names=[*kept.schema.names, "score"])

        return docs.mapInArrow(scores, schema_with(docs if keep_text else docs.drop("text"), "score double"))


def sampled(labelled: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> DataFrame:
    """About ``most`` of the rows labelled 0 or 1, chosen by a hash of doc_id; all if there are fewer."""
    labelled = labelled.where("toxic in (0, 1)")
    share = most / max(labelled.count(), most)
    return labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def learn(labelled: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit a model to labelled documents (doc_id, text, toxic 0 or 1); rows without a label are left out.

    Without documents of both labels, only the starting words count.
    """
    sample = sampled(labelled.select("doc_id", "text", F.col("toxic").cast("long").alias("toxic")), most)
    sample = stored(without_near_copies(sample), "labelled")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel({f"{word} ": 5.0 for word in INSULTS}, (-3.0, 1.0, 1.0))
    base = toxic / (clean + toxic)
    stems = sample.select("text", "toxic").mapInArrow(count_stems, "stem string, clean long, toxic long").groupBy(
        "stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    part = F.col("toxic") / (F.col("clean") + F.col("toxic"))
    evidence = F.col("toxic") * F.log(part / base) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - base))).otherwise(0.0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    # The size of the sample bounds how many stems can have enough evidence.
    strong = stems.where((F.col("toxic") > 0) & (part > base) & (evidence >= LEAST_EVIDENCE) & (weight >= LEAST_WEIGHT))
    starting = stems.where(F.col("stem").isin([f"{word} " for word in INSULTS]))
    entries = {row["stem"]: _weight(row["clean"], row["toxic"], clean, toxic) for row in starting.collect()}
    entries = {f"{word} ": 5.0 for word in INSULTS} | entries
    learned = choose_entries({r["stem"]: (r["clean"], r["toxic"]) for r in strong.collect()}, clean, toxic)
    entries = {stem: weight for stem, weight in (entries | learned).items() if weight > 0}

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(entries)
        for batch in batches:
            found = np.array([lexicon.features(text.as_py()) for text in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column("toxic")],
                                             names=["total", "density", "toxic"])

    rows = sample.select("text", "toxic").mapInArrow(features, "total double, density double, toxic long").toPandas()
    rows = rows.sort_values(["total", "density", "toxic"])
    return ToxicityModel(entries, fit_logistic(rows[["total", "density"]].to_numpy(), rows["toxic"].to_numpy()))


def _learn_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    known = labels.where(remainder_of_id("doc_id", 3) != 1).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # The sample has about MAX_TRAINING_DOCUMENTS rows at any size, so it is sent to the texts.
    return learn(docs.select("doc_id", "text").join(F.broadcast(sampled(known)), "doc_id"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, columns unchanged."""
    model = _learn_from_labels(docs, labels)
    # The other columns travel in a struct, so that their names can't clash, and the text only once.
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("doc")
    scored = model.score(docs.select(others, "text"), keep_text=True)
    return scored.where(F.col("score") < threshold).select(
        *[F.col("text") if name == "text" else F.col(f"doc.`{name}`") for name in docs.columns])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with a model that learns from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = _learn_from_labels(docs, read_table(spark, data_dir, "labels"))
    held_out = F.coalesce(remainder_of_id("doc_id", 3) == 1, F.lit(False)).alias("held_out")
    return model.score(docs.select("doc_id", held_out, "text")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
