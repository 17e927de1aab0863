"""Sets with the most in common, against all pairs."""

import random

from tidyline.operators import overlaps


def test_best_pairs_are_those_of_all_pairs_in_any_number_of_groups(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "GROUP_ROWS", 150)
    draw = random.Random(4)
    sets = {f"s{i}": {int(draw.paretovariate(0.6)) % 60 for _ in range(draw.randint(1, 9))} for i in range(120)} | {"alone": {-1}}
    rows = [(name, element) for name, members in sets.items() for element in members]
    wanted = set()
    for name, mine in sets.items():
        best = sorted((-len(mine & other) / len(mine | other), key) for key, other in sets.items() if key != name and mine & other)
        wanted |= {(name, place, key, len(mine & sets[key]), -score) for place, (score, key) in enumerate(best[:3], 1)}
    found = overlaps.most_similar_sets(spark.createDataFrame(rows, "item string, element int"), 3)
    assert {tuple(r) for r in found.collect()} == wanted
