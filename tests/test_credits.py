"""Jobs over the credits network, and whole apps changed across all tables."""

import random

import pytest

from tests.oracle import assert_same_rows, duck_rows
from tidyline.operators.changes import ChangeRejected
from tidyline.plans import listing_changes
from tidyline.session import fresh_path
from tidyline.sources.sinks import look_up_in_blocks, store_in_blocks


def plain_walk(links):
    """Visits by repeating the walk's own rule."""
    nodes = sorted({node for link in links for node in link})
    ways = {node: {b for a, b in links if a == node} for node in nodes}
    share = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        stuck = sum(share[node] for node in nodes if not ways[node])
        new = dict.fromkeys(nodes, (0.15 + 0.85 * stuck) / len(nodes))
        for node in nodes:
            for other in ways[node]:
                new[other] += 0.85 * share[node] / len(ways[node])
        share = new
    return share


def test_blocks_hold_all_rows_and_few_answer_a_lookup(spark):
    draw = random.Random(8)
    # A third of all rows has one title, another third one person; some rows repeat.
    rows = [(f"t{0 if i % 3 == 0 else draw.randint(1, 800)}", f"n{0 if i % 3 == 1 else draw.randint(1, 900)}",
             None if i % 5 else "x") for i in range(9000)]
    rows += rows[:50]
    path = fresh_path(spark, "test", "blocks")
    table = spark.createDataFrame(rows, "tconst string, nconst string, job string").orderBy("nconst")
    blocks = store_in_blocks(table, path, "tconst", "nconst", 100).collect()
    assert_same_rows(spark.read.parquet(path + "/rows").collect(), rows)
    assert max(b.n_rows for b in blocks) <= 100 and len(blocks) <= 2 * len(rows) / 100 + 1
    assert len({b.block_id for b in blocks}) == len(blocks)
    for place, column in enumerate(("tconst", "nconst")):
        values = {row[place] for row in rows}
        read = sum(b[f"min_{column}"] <= value <= b[f"max_{column}"] for b in blocks for value in values)
        assert read / len(values) <= 3 * len(blocks) ** 0.5
        for value in ("t5", "n0", "none"):
            assert_same_rows(look_up_in_blocks(spark, path, column, value).collect(), [r for r in rows if r[place] == value])


# Made-up listings.
NEW = ("new", "New App", "Example Labs", 3)
APP_DDL, LINK_DDL = "id string, title string, developer string, reviews_count int", "app_id string, category_id long"


def additions(spark, app_id="new", category=None, plan=-5):
    return {"apps": spark.createDataFrame([("new", *NEW[1:])], APP_DDL),
            "app_categories": spark.createDataFrame([(app_id, category)], LINK_DDL),
            "pricing_plans": spark.createDataFrame([(plan, app_id, 1.5)], "id long, app_id string, price double")}


def test_changing_whole_apps_leaves_no_orphan(spark, odd_dir):
    busiest = duck_rows(odd_dir, "SELECT app_id FROM app_reviews GROUP BY 1 ORDER BY count(*) DESC LIMIT 1")[0][0]
    removed = spark.createDataFrame([(busiest,), (busiest,), ("unheard",)], "id string")
    report = {r.table_name: r for r in listing_changes.apply_listing_changes(
        spark, odd_dir, additions(spark), removed).collect()}
    apps = {r.id for r in spark.table("changes.apps").collect()}
    assert "new" in apps and busiest not in apps
    for name in listing_changes.CHILDREN:
        rows, lost = (spark.table(f"{space}.{name}").collect() for space in ("changes", "quarantine"))
        assert {r.app_id for r in rows} <= apps and len(rows) == report[name].rows_after and len(lost) == report[name].orphans
        mine = duck_rows(odd_dir, f"SELECT count(*) FROM {name} WHERE app_id = '{busiest}'")[0][0]
        assert report[name].removed == mine
    assert (report["apps"].inserted, report["pricing_plans"].inserted, report["app_reviews"].inserted) == (1, 1, 0)


@pytest.mark.parametrize("change", [{"app_id": "unheard"}, {"category": -7}, {"plan": None}])
def test_a_change_set_with_any_fault_is_refused(spark, odd_dir, change):
    if "plan" in change:
        change = {"plan": duck_rows(odd_dir, "SELECT min(id) FROM pricing_plans WHERE app_id IN (SELECT id FROM apps WHERE reviews_count > 0)")[0][0]}
    with pytest.raises(ChangeRejected):
        listing_changes.apply_listing_changes(spark, odd_dir, additions(spark, **change))
    twice = additions(spark)
    with pytest.raises(ChangeRejected):
        listing_changes.apply_listing_changes(spark, odd_dir, twice | {"apps": twice["apps"].union(twice["apps"])})
