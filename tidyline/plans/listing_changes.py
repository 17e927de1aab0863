"""Whole apps removed and added across all five tables of the app store, as one change set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.operators.changes import ChangeRejected, insert_rows
from tidyline.operators.quality import fk_violations, unique_violations
from tidyline.session import fresh_path
from tidyline.sources.sinks import publish, write_table
from tidyline.tables import Tables

CHILDREN = ("app_categories", "key_benefits", "pricing_plans", "app_reviews")
UNIQUE_KEYS = {"apps": "id", "pricing_plans": "id"}
KEPT, REMOVED, ORPHANED = "kept", "removed", "orphaned"


def fates(t: Tables, removed: DataFrame) -> dict[str, DataFrame]:
    """The rows of all five tables with their ``fate``: kept, removed with their app, or orphaned before.

    ``removed`` has one column of app ids. A row is orphaned if its app, or a
    category that it names, doesn't exist.
    """
    gone = removed.select(F.col(removed.columns[0]).alias("app_id")).distinct().withColumn("is_gone", F.lit(True))
    apps = t.apps.join(gone, F.col("id") == F.col("app_id"), "left").withColumn(
        "fate", F.when(F.col("is_gone"), REMOVED).otherwise(KEPT)).drop("app_id", "is_gone")
    known = t.apps.select(F.col("id").alias("app_id"), F.lit(True).alias("has_app"))
    categories = t.categories.select(F.col("id").alias("category_id"), F.lit(True).alias("has_category"))
    found = {"apps": apps}
    for name in CHILDREN:
        rows = t[name].join(gone, "app_id", "left").join(known, "app_id", "left")
        orphaned = F.col("has_app").isNull()
        if name == "app_categories":
            rows = rows.join(categories, "category_id", "left")
            orphaned |= F.col("category_id").isNotNull() & F.col("has_category").isNull()
        fate = F.when(F.col("is_gone"), REMOVED).when(orphaned, ORPHANED).otherwise(KEPT)
        found[name] = rows.select(*t[name].columns, fate.alias("fate"))
    return found


def check_additions(states: dict[str, DataFrame], additions: dict[str, DataFrame], categories: DataFrame) -> None:
    """Raise :class:`ChangeRejected` if a key repeats in the new ``states`` or an added row names what doesn't exist."""
    problems = [f"{table}.{key} repeats" for table, key in UNIQUE_KEYS.items()
                if not unique_violations(states[table].select(key), [key]).isEmpty()]
    for name in CHILDREN:
        if name in additions:
            rows = additions[name]
            if not fk_violations(rows, "app_id", states["apps"], "id").isEmpty():
                problems.append(f"{name} has a row for an unknown app")
            if "category_id" in rows.columns and not fk_violations(rows, "category_id", categories, "id").isEmpty():
                problems.append(f"{name} has a row for an unknown category")
    if problems:
        raise ChangeRejected("; ".join(problems))


def apply_listing_changes(spark: SparkSession, data_dir: str, additions: dict[str, DataFrame],
                          removed: DataFrame | None = None) -> DataFrame:
    """Remove apps with all that belongs to them and add others; report what happened to each table.

    ``additions`` maps table names to rows, ``removed`` holds app ids (all apps
    without a listed review unless given); an id may stand in both. Rows that
    had no app or category before go to ``quarantine.<table>``. The whole
    change set is checked first and refused as one; then the new tables are
    written to new locations and published as ``changes.<table>``.
    """
    t = Tables(spark, data_dir)
    removed = t.apps.where("reviews_count = 0").select("id") if removed is None else removed
    old = fates(t, removed)
    empty = {name: rows.drop("fate").limit(0) for name, rows in old.items()}
    added = {name: insert_rows(empty[name], rows) for name, rows in additions.items()}
    states = {name: rows.where(F.col("fate") == KEPT).drop("fate").unionByName(added.get(name, empty[name]))
              for name, rows in old.items()}
    check_additions(states, added, t.categories)
    report = []
    for name, rows in old.items():
        path = fresh_path(spark, "changes", name)
        state = write_table(states[name], path + "/state")
        orphans = write_table(rows.where(F.col("fate") == ORPHANED).drop("fate"), path + "/orphans")
        publish(spark, "changes", name, path + "/state")
        publish(spark, "quarantine", name, path + "/orphans")
        inserted = added[name].count() if name in added else 0
        n_orphans, after = orphans.count(), state.count()
        report.append((name, t[name].count() + inserted - n_orphans - after, n_orphans, inserted, after))
    return spark.createDataFrame(
        report, "table_name string, removed bigint, orphans bigint, inserted bigint, rows_after bigint")
