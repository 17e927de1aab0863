"""Text corpus operators on small rows, compared with brute force. All texts and private data are made up."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidyline.llm import (exact_duplicates, language_model, mixing, neighbours, packing, quality, simhash, surrogates,
                          storage, toxicity, warc)
from tidyline.llm.components import connected_components

DOCS = "doc_id long, text string, source string, size string, _part int"
# Nulls, empty and repeated rows, white space, one long text, and columns whose names operators also use.
ROWS = [(1, "a b  c", "x", "s", 1), (2, "a b c", "x", "s", 1), (2, "a b c", "x", "s", 1), (3, None, None, None, None),
        (4, "", "y", None, 0), (None, "a\tb c", "x", "s", 1), (5, "long " * 30_000, "y", "s", 2),
        (6, "Ünïcode tèxt 你好  three   spaces\n\n end <|endoftext|>", "z", "s", 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_keep_the_smallest_id(docs, none):
    found = exact_duplicates.find_copies(docs).collect()
    kept = {r.doc_id: (r.keeper.doc_id, r.copies) for r in found}
    assert len(found) == len(ROWS)
    assert kept == {1: (1, 4), 2: (1, 4), None: (1, 4), 3: (3, 2), 4: (3, 2), 5: (5, 1), 6: (6, 1)}
    left = exact_duplicates.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3, 5, 6]
    assert exact_duplicates.find_copies(none).count() == 0


def test_copies_are_dropped_whatever_the_columns_are_called(spark):
    rows = [(i, text, i, "x") for i, text in enumerate(["a b c d", "a  b c d", "other words here now", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _at int, document string")
    for drop in (exact_duplicates.drop_copies, simhash.drop_near_duplicates):
        left = drop(docs)
        assert left.columns == docs.columns and sorted(r._at for r in left.collect()) == [0, 2, 3]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_joins_by_a_common_key_lose_and_double_no_row(spark, monkeypatch, how):
    monkeypatch.setattr(storage, "COMMON_KEYS", 4)
    rows = spark.createDataFrame([(7 if i % 2 else i, i) for i in range(200)] + [(None, 0)], "key int, n int")
    entries = rows.where("key != 10").groupBy("key").agg(F.count("*").alias("copies"))
    found = storage.join_by_common_key(rows, entries, "key", how)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, rows.join(entries, "key", how).collect()))


def test_texts_that_share_a_digest_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "c")], "doc_id long, text string")
    found = exact_duplicates.find_copies(docs, digest=lambda text: F.length(text).cast("string")).collect()
    assert {r.doc_id: (r.keeper.doc_id, r.copies) for r in found} == {1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (4, 1)}


def test_fingerprints_link_as_brute_force_does(spark):
    random = np.random.default_rng(1)
    centres = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for centre in centres[:20]:
        for _ in range(30):
            flips = random.choice(64, random.integers(1, 5), replace=False)
            prints.add(int(centre) ^ sum(1 << int(i) for i in flips))
    prints = sorted(prints)
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "print long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    groups = {p[0]: i for i, p in enumerate(signed)}
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3:
                old, new = groups[signed[i][0]], groups[signed[j][0]]
                groups = {k: new if v == old else v for k, v in groups.items()}
    for a, in signed:
        for b, in signed[:50]:
            assert (groups[a] == groups[b]) == (found.get(a, a) == found.get(b, b))


def test_near_duplicates_on_odd_rows(docs, none):
    found = {r.doc_id: r.component.doc_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, None: 1, 3: 3, 4: 3, 5: 5, 6: 6}
    assert simhash.fingerprint("") == simhash.fingerprint(None) == 0
    assert simhash.drop_near_duplicates(docs).columns == docs.columns
    assert simhash.near_duplicates(none).count() == 0


def test_packing_places_every_token_once(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(path + ".json")
    packed = packing.pack(packing.stored(packing.tokenize(docs, path + ".tiktoken"), "test"))
    rows = packed.collect()
    texts = {}
    for row in sorted(rows, key=lambda r: r.piece):
        texts.setdefault(row.doc_id, b"")
        if row.doc_id != 2:
            texts[row.doc_id] += row.ids
    for doc_id, text, *_ in ROWS:
        if doc_id != 2:
            ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
            assert np.frombuffer(texts[doc_id], "<u4").tolist() == ids
    places = {}
    for row in rows:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) == -(-sum(r.length for r in rows) // 2048)
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == 4 * sum(r.length for r in rows)
    assert packing.pack_table(none).count() == 0


@pytest.mark.parametrize("limit, pieces", [(2048, 20_000), (100, 5000), (7, 300), (1, 9), (2048, 0)])
def test_patterns_fill_most_sequences(limit, pieces):
    lengths = np.minimum(np.random.default_rng(7).gamma(1.5, limit / 4, pieces).astype(int) + 1, limit)
    counts = np.bincount(lengths, minlength=limit + 1)
    left = counts.copy()
    from_patterns = packing.pack_patterns(left, limit, 1)
    assert all(sum(filled) == limit and times > 0 for filled, times in from_patterns)
    plan = packing.plan_sequences(counts, limit)
    used = Counter()
    for filled, times in plan:
        assert sum(filled) <= limit
        for length in filled:
            used[length] += times
    assert used == Counter(lengths.tolist())
    total, alone = sum(times for _, times in plan), sum(times for _, times in packing.pack_best_fit(counts.copy(), limit))
    assert total <= alone
    assert 2 * sum(times for _, times in from_patterns) >= total


def test_fitted_repeats_are_the_best_without_negative_ones():
    random = np.random.default_rng(2)
    uses, target = random.integers(0, 3, (8, 40)).astype(float), random.integers(0, 90, 8).astype(float)
    repeats = packing.fit_repeats(uses, target)
    gain = uses.T @ (target - uses @ repeats)
    # No repeat could change for the better: unused patterns wouldn't gain, used ones are at their best.
    assert (repeats >= 0).all() and gain.max() < 1e-3 and np.abs(gain[repeats > 0]).max() < 1e-3
    assert (repeats > 0).sum() <= 8


def test_the_last_pipeline_stage_returns_the_tokens_of_every_document(spark, docs):
    last = corpus_pipeline.STAGES[-1][1]
    tokens = Counter()
    for row in last(spark, docs, "").collect():
        assert len(row.ids) == 4 * sum(part.length for part in row.parts) <= 4 * 2048
        tokens.update(np.frombuffer(row.ids, "<u4").tolist())
    wanted = Counter()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for row in packing.tokenize(docs, path).collect():
        wanted.update(np.frombuffer(row.ids, "<u4").tolist())
    assert tokens == wanted


def test_packed_places_lead_to_the_tokens_of_their_piece(spark, tiny_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.tokenize(spark.read.parquet(f"{tiny_dir}/documents.parquet"), path)
    wanted = Counter((r.doc_id, r.piece, r.start, r.length, zlib.crc32(r.ids)) for r in pieces.collect())
    found = packing.pack_documents(spark, tiny_dir).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == wanted


def test_mixing_meets_targets_within_the_repeat_limit(spark, docs, none):
    rows = [(i, "w " * (1 + i % 50), "abc"[min(i % 10, 2)]) for i in range(600)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = many.select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"), F.lit(0).alias("doc"))
    drawn = mixing.draw(sized, mixing.splits_for(sized)).collect()
    sizes, taken = Counter(), Counter()
    for row in drawn:
        sizes[row.source] += row["size"]
        taken[row.source] += sum(d.words for d in row.draws)
        assert sum(d.words for d in row.draws) <= 3 * row["size"]
    total = sum(sizes.values())
    # Weights 5, 2, 1: a is limited to 3 times its size, b and c share the rest as 2 to 1, b limited too.
    assert taken["a"] == 3 * sizes["a"] and taken["b"] == 3 * sizes["b"]
    assert abs(taken["c"] - (total - taken["a"] - taken["b"])) <= 1
    shards = Counter()
    for row in drawn:
        for d in row.draws:
            shards[d.shard] += d.words
    assert set(shards) == set(range(64))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix(none).count() == 0


def test_a_larger_corpus_is_mixed_into_more_shards(spark):
    rows = [(i, "w " * (1 + i % 50), "abc"[min(i % 10, 2)]) for i in range(6000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = sum(1 + i % 50 for i in range(6000))
    mixed = mixing.mix(many, shard_words=words // 200)
    sizes = Counter()
    for row in mixed.select(F.spark_partition_id().alias("part"), mixing.count_words(F.col("text")).alias("n")).collect():
        sizes[row.part] += row.n
    assert len(sizes) == 256 and max(sizes.values()) < 2 * words / 256 and abs(sizes.total() - words) <= 3


def test_archives_give_back_every_payload(spark):
    page, other = "<p>" + "x" * 200, "<p>" + "y" * 150
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/1", page), (3, None, page), (4, "not a url", "tiny"),
            (5, "http://b.example/?q=1 2", "tiny"), (6, "http://c.example", None), (2, "http://a.example/1", page),
            (7, "http://d.example/a\r\nb", other), (8, "http://d.example/c", other)]
    lines, index, archives = warc.archive(spark.createDataFrame(rows, "page_id long, url string, html string"))
    wanted = lines.select(F.split("line", " ")[0], F.split("line", " ")[1])
    found = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to)
                   for r in warc.read_captures(wanted, index, archives).collect())
    size = len(page)
    assert found == [(1, size, "response", None), (2, size, "revisit", 1), (2, size, "revisit", 1),
                     (3, size, "revisit", 1), (4, 4, "response", None), (5, 4, "response", None),
                     (6, 0, "response", None), (7, len(other), "response", None), (8, len(other), "revisit", 7)]
    captures = warc.CaptureIndex(index, archives)
    assert len(list(captures.find("example,a)/1"))) == 3 and not list(captures.find("example,a)/"))
    empty, index, archives = warc.archive(spark.createDataFrame([], "page_id long, url string, html string"))
    assert empty.count() == 0 and index == []


def test_toxic_words_are_found_under_disguise(spark, docs, none):
    assert toxicity.fold("1d10t M0R0N $tupid іdіоt 12") == " idiot moron stupid idiot 12 "
    lexicon = toxicity.Lexicon({"trash ": 5.0})
    assert lexicon.features("what trash")[0] > 0 == lexicon.features("the trash can")[0]
    rows = [(i, f"plain words number {i} here" + (" you zorgling" if i % 4 == 0 else ""), int(i % 4 == 0))
            for i in range(400)]
    model = toxicity.learn(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    scores = {r.doc_id: r.score for r in model.score(spark.createDataFrame(
        [(1, "a zorgling again"), (2, "some other words"), (3, None), (4, "")], "doc_id long, text string")).collect()}
    assert scores[1] > 0.7 > max(scores[2], scores[3], scores[4])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, labels).count() == len(ROWS)
    assert toxicity.drop_toxic(none, labels).count() == 0


def test_toxic_words_are_learnt_from_short_comments(spark):
    # Made-up comments of one or two words, and of one word in a script without blanks.
    rows = [(i, f"zorgling {i}" if i % 2 else f"thanks {i}", i % 2) for i in range(200)]
    rows += [(1000 + i, "好" * (i + 1), 0) for i in range(5)] + [(2000 + i, "thanks 0", 0) for i in range(5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.without_near_copies(labelled).count() == 205
    scores = {r.doc_id: r.score for r in toxicity.learn(labelled).score(spark.createDataFrame(
        [(1, "zorgling"), (2, "thanks")], "doc_id long, text string")).collect()}
    assert scores[1] > toxicity.THRESHOLD > scores[2]


def test_quality_separates_prose_from_repeats(spark, docs, none):
    rows = [(f"Some words {i}, then others {i * 7} and {i * 3} follow.", 1) for i in range(60)]
    rows += [(f"spam{i} " * 40, 0) for i in range(60)]
    model = quality.learn(spark.createDataFrame(rows, "text string, quality int"))
    scores = {r.doc_id: r.score for r in quality.score(spark.createDataFrame(
        [(1, "Other words 99, then more 12 and 15 follow."), (2, "junk " * 50), (3, None)], "doc_id long, text string"),
        model).collect()}
    assert scores[1] > 0.5 > scores[2] and 0 <= scores[3] <= 1
    assert quality.score(docs.select("doc_id", "text"), None).count() == len(ROWS)
    assert quality.learn(none.select("text", F.lit(1).alias("quality"))) is None


class PlainAutomaton:
    """States, arcs and failure arcs in dictionaries, walked word by word; what the operator must agree with."""

    def __init__(self, texts):
        self.arcs = {}
        for text in texts:
            history = ["START"]
            for word in [*(text or "").lower().split(), "END"]:
                for state in {(), (history[-1],), tuple(history[-2:])}:
                    self.arcs.setdefault(state, Counter())[word] += 1
                history.append(word)
        self.start = ("START",)
        self.seen, self.once = Counter(), Counter()
        for state, arcs in self.arcs.items():
            # The history START alone has one word, START and a word have two.
            self.seen[self.pool(state)] += arcs.total()
            self.once[self.pool(state)] += sum(1 for times in arcs.values() if times == 1)

    def pool(self, state):
        return len(state), self.arcs[state].total().bit_length()

    def chance(self, state, word):
        arcs = self.arcs.get(state, Counter())
        if not state:
            return (arcs[word] + 1) / (arcs.total() + len(arcs) + 1)
        failure = (self.once[self.pool(state)] + 1) / (self.seen[self.pool(state)] + 1)
        return (1 - failure) * arcs[word] / arcs.total() + failure * self.chance(state[1:], word)

    def score(self, text):
        state, total = self.start, 0.0
        for word in [*(text or "").lower().split(), "END"]:
            total += math.log10(self.chance(state, word))
            state = (*state, word)[-2:]
            while state not in self.arcs:
                state = state[1:]
        return total


def test_language_model_scores_as_a_plain_automaton_does(spark, monkeypatch):
    # Blocks of a few texts each, so that counts have to come from other blocks.
    monkeypatch.setattr(language_model, "BLOCK_CHARS", 400)
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(list("abcdeFG"), draw.integers(0, 12), p=[.4, .2, .1, .1, .1, .05, .05]))
             for _ in range(150)] + ["x y z x y z"] * 3 + ["once only here", None, ""]
    rows = [(i, text, i % 5 == 0) for i, text in enumerate([*texts, "unseen words a b x y z"])]
    model = PlainAutomaton([text for _, text, held_out in rows if not held_out])
    found = {r.doc_id: r.score for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    assert len(found) == len(rows)
    assert all(math.isclose(found[i], model.score(text), rel_tol=1e-9) for i, text, _ in rows)
    for state in model.arcs:  # an unknown word included, every state's chances add up to one
        assert math.isclose(sum(model.chance(state, word) for word in [*model.arcs[()], "unknown"]), 1)


def test_language_model_counts_words(spark, docs, none):
    texts = ["a b a c", "a b", "c", "", None]
    rows = [(i, text, False) for i, text in enumerate(texts)] + [(9, "A b new", True)]
    found = {r.doc_id: r for r in language_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    counts = Counter(word for text in texts for word in [*(text or "").split(), "END"])
    total, distinct = sum(counts.values()), len(counts)
    assert found[9].train_tokens == total and found[9].n_known == 3 and found[9].n_tokens == 4
    assert math.isclose(found[9].base_score, sum(math.log10((counts[w] + 1) / (total + distinct + 1))
                                                 for w in ("a", "b", "new", "END")))
    assert language_model.score_texts(docs.select("doc_id", "text", F.lit(False).alias("held_out"))).count() == len(ROWS)
    assert language_model.score_texts(docs.select("doc_id", "text", F.lit(True).alias("held_out"))).count() == len(ROWS)
    assert language_model.score_texts(none.select("doc_id", "text", F.lit(False).alias("held_out"))).count() == 0


def test_neighbours_reach_the_recall_asked_for(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(3000, 16)) + 3 * random.integers(0, 3, (3000, 1))
    points[500:1500] = points[500]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(9001, None), (9002, [0.0] * 16),
                                                             (9003, [float("nan")] * 16), (9004, [None] * 16)]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert vectors.count() == 3000
    found = {}
    for r in neighbours.search(vectors, vectors.where("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        assert len(near) == 10
        hits += len(set(best) & {i for _, i in near})
    assert len(found) == 60 and hits >= 0.9 * 600
    assert neighbours.search(vectors.limit(0), vectors.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0.0, 20.0])
def test_neighbours_are_found_among_many_lists(spark, monkeypatch, spread):
    monkeypatch.setattr(neighbours, "LIST_LENGTH", 4)  # some 1000 lists
    random = np.random.default_rng(5)
    points = random.normal(size=(4000, 32)) + spread * np.repeat(random.normal(size=(200, 32)), 20, axis=0)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<double>")
    found = {(r.query_id, r.vec_id) for r in neighbours.search(vectors, vectors.where("vec_id % 40 = 0")).collect()}
    distance = np.sqrt(((points[::40, None] - points) ** 2).sum(axis=2))
    best = {(40 * i, int(j)) for i, row in enumerate(np.argsort(distance)[:, 1:11]) for j in row}
    assert len(found) == 1000 and len(found & best) >= 900


@pytest.mark.parametrize("copies", [1, 4])
def test_no_neighbour_is_missed_however_vectors_are_spread(spark, monkeypatch, copies):
    monkeypatch.setattr(neighbours, "BUNDLE", 700)
    random = np.random.default_rng(11)
    # Most queries lie in one dense heap, which says nothing about the others.
    points = random.normal(size=(3000, 24)) * np.where(np.arange(3000) % 10 < 8, 0.01, np.exp(random.normal(size=3000)))[:, None]
    points[7::100] = points[7]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] * copies
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {(r.query_id, r["rank"], r.vec_id) for r in neighbours.search(vectors, vectors.where("vec_id % 27 = 0")).collect()}
    best = set()
    for query in range(0, 3000, 27):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best |= {(query, rank, int(i)) for rank, i in enumerate(np.lexsort((np.arange(3000), distance))[:10], 1)}
    assert found == best


def test_surrogates_are_consistent_distinct_and_of_the_same_form(spark, docs, none):
    text = "Mail ana.ko@mail.test, call +1 (843) 555-7672. Frau Petra Koch said {} to Ana: ANA.KO@MAIL.TEST"
    rows = [(i, text.format(f"4651 9712 1285 {i:04}")) for i in range(200)] + [(900, "Nothing private in 2024."),
                                                                             (901, None)]
    found = {r.doc_id: r for r in surrogates.replace(
        spark.createDataFrame(rows, "doc_id long, text string"), "a key").collect()}
    assert found[900].text == rows[200][1] and found[901].text is None
    parts = [[r.text[p.start:p.start + p.length] for p in r.replaced] for i, r in found.items() if i < 900]
    assert {p.kind for p in found[0].replaced} == {"email", "phone", "person", "card"}
    assert len({tuple(p[:3]) for p in parts}) == 1 and len({p[3] for p in parts}) == 200
    assert all(p[0].upper() == p[4] and p[0].endswith(".example") for p in parts)
    assert parts[0][2].split()[0] in surrogates.GIVEN_NAMES[0]
    assert not any("555-7672" in r.text or "ana.ko" in r.text for i, r in found.items() if i < 900)
    assert surrogates.replace(docs, "a key").count() == len(ROWS) and surrogates.replace(none, "a key").count() == 0


def test_a_surrogate_that_is_a_real_entity_is_drawn_again(spark):
    made = surrogates.surrogate("ip", "10.0.0.1", "a key")
    docs = spark.createDataFrame([(1, "at 10.0.0.1 now"), (2, f"at {made} now")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in surrogates.replace(docs, "a key").collect()}
    assert made not in texts[1] and made not in texts[2] and texts[1] != texts[2]


def test_secrets_and_names_are_replaced_to_their_end(spark):
    # Secrets and people are made up for this test.
    long, token = "Zq7" * 3000, "eyJhbGciOiJIUzI1.eyJzdWIiOiIxMjM0.SflKxwRJSMeKKF2QT4"
    private = {f"api_key={long} end": [long[-200:]], f"token: {token}.": token.split("."),
               "password: hunter2, then": ["hunter2"], 'the "password": "my d0g, Rex!" is': ["my d0g", "Rex"],
               "saw Maria Garcia Lopez today": ["Garcia", "Lopez"], "by Ricardo de la Vega Ortiz.": ["Vega", "Ortiz"],
               "My name is Xanthippe Quill.": ["Xanthippe", "Quill"], "Dr. Wenzel F. Brandt said": ["Wenzel", "Brandt"]}
    plain = ["Press any key: the door opens.", "The secret: patience.", "Many a New York Times reader"]
    rows = list(enumerate([*private, *plain]))
    found = {r.doc_id: r.text for r in surrogates.replace(
        spark.createDataFrame(rows, "doc_id long, text string"), "a key").collect()}
    for i, (text, parts) in enumerate(private.items()):
        assert not [part for part in parts if part in found[i]] and len(found[i]) >= len(text) - 9
    assert [found[len(private) + i] for i in range(len(plain))] == plain
