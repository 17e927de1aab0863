"""Ranked word search compared with scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidyline.llm import ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def every_score(docs, items):
    """The ranking by its definition: each document scored for each item."""
    held = [(doc_id, Counter(lowered_words(text))) for doc_id, text in docs if lowered_words(text)]
    documents, total = len(held), sum(sum(words.values()) for _, words in held)
    holding = Counter(word for _, words in held for word in words)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(lowered_words(text))
    found = []
    for item, words in queries.items():
        scores = []
        for doc_id, times in held:
            damping = 50 + 50 * sum(times.values()) * documents // total
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[word] + 1)))
                        * (1_000_000_000 * times[word] // (1000 * times[word] + 20 * damping))
                        for word in words if word in times)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:50], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.randint(1, 60)))) for i in range(3000)]
    docs += [(5000 + i, docs[7][1]) for i in range(80)]  # ties beyond the last rank
    docs += [(9001, None), (9002, ""), (9003, "?! --"), (9004, "W1_w2\tÉté naïve 你好 W1"), (9005, "w9 " * 40_000), (None, "w1 w2")]
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 25)))) for i in range(40)]
    items += [(100, None), (101, "..."), (102, "unheard"), (103, docs[7][1]), (103, "w5"), (104, "été Été w2 你好"), (105, "W0")]
    return docs, items


def test_the_best_documents_are_those_of_scoring_all(spark, tables, monkeypatch):
    docs, items = tables
    wanted = every_score(docs, items)
    frames = (spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
              spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, rank int"))
    assert sorted(map(tuple, ranking.search(*frames).collect())) == wanted
    monkeypatch.setattr(ranking, "QUERIES_TOGETHER", 20)
    assert sorted(map(tuple, ranking.search(*frames).collect())) == wanted


def test_lists_that_are_skipped_lose_no_result(spark, monkeypatch):
    draw = np.random.default_rng(5)
    docs = [(i, " ".join(f"w{int(w)}" for w in draw.zipf(1.3, 30) % 200)) for i in range(4000)]
    vocabulary = {f"w{i}".encode(): i for i in range(200)}
    counted = ranking.count_words(spark.createDataFrame(docs, "doc_id long, text string"), vocabulary).toArrow()
    batch = counted.combine_chunks().to_batches()[0]
    weights = np.arange(1, 201) * 30

    def results(query):
        best = ranking.Best()
        for shard in ranking.shards(batch, weights, 4000, 120_000):
            shard.search(query, best)
        return best.ids.tolist(), best.scores.tolist()

    queries = [draw.choice(200, 12, replace=False).tolist() for _ in range(40)]
    # One shard read at once, with no entry score before its end, against many small ones.
    whole = [results(query) for query in queries]
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", 5000)
    monkeypatch.setattr(ranking, "DOCUMENTS_TOGETHER", 20)
    assert [results(query) for query in queries] == whole


def test_empty_tables_give_no_results(spark, tables):
    docs = spark.createDataFrame(tables[0][:10], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert ranking.search(docs.limit(0), items).count() == 0
    assert ranking.search(docs, items.limit(0)).count() == 0


def test_benchmark_passages_find_their_documents(spark, odd_dir):
    docs, items = (list(map(tuple, spark.read.parquet(f"{odd_dir}/{name}.parquet").select(*columns).collect()))
                   for name, columns in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
    assert sorted(map(tuple, ranking.benchmark_matches(spark, odd_dir).collect())) == every_score(docs, items)
