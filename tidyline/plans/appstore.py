"""App-store jobs: lookups, documents, integrity checks and change sets.

Reviews are the large, growing table and one app can hold a big share of
them; apps are one row per app. Filters are written before joins so Parquet
pushdown trims both scans, and per-app gathering is spread for busy apps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyline.frames import union_all
from tidyline.functions.text import composite_key, remove_spaces
from tidyline.operators import changes, quality
from tidyline.operators.documents import embed_records, embed_values, keyed_documents
from tidyline.operators.overlaps import most_similar_sets
from tidyline.operators.relational import top_k
from tidyline.session import fresh_path
from tidyline.sources.documents import read_collection, write_collection
from tidyline.sources.sinks import cluster_for_lookup, publish, write_and_publish, write_table
from tidyline.tables import Tables

APP_COLUMNS = ("id", "url", "title", "developer", "developer_link", "icon", "rating", "reviews_count")
REVIEW_COLUMNS = ("app_id", "author", "rating", "posted_at")
APPS_DDL = ("id STRING, url STRING, title STRING, developer STRING, developer_link STRING, icon STRING, "
            "rating DOUBLE, reviews_count BIGINT")
REVIEWS_DDL = "app_id STRING, author STRING, rating INT, posted_at DATE"
APP_DOCUMENT_DDL = ("id STRING, title STRING, developer STRING, rating DOUBLE, reviews_count BIGINT, "
                    "reviews ARRAY<STRUCT<author: STRING, rating: INT, posted_at: DATE>>")

# The app with the most reviews in the example data; used as the default target of changes.
EXAMPLE_APP_ID = "00000000-d6b4-b4fa-29ca-61a0054b869c"
EXAMPLE_AUTHOR = "Lori Gavenra"

REVIEWS_TO_APP = changes.Reference("app_reviews", "app_id", "apps", "id")


# --------------------------------------------------------------------- lookups

AUTHOR_REVIEWS_OF_TOP_APPS_SQL = f"""
SELECT a.*, r.app_id, r.author, r.rating AS review_rating, r.posted_at
FROM apps a JOIN app_reviews r ON a.id = r.app_id
WHERE a.rating >= 5.0 AND r.author = '{EXAMPLE_AUTHOR}'
"""


def reviews_by_author_of_top_apps(apps: DataFrame, reviews: DataFrame, author: str,
                                  min_rating: float = 5.0) -> DataFrame:
    """One author's reviews of apps rated ``min_rating`` or more, with the app's fields.

    Both predicates reach the Parquet scans; on a copy laid out by author
    (:func:`cluster_reviews_for_lookup`) the author filter skips all but a few
    row groups.
    """
    top = apps.where(F.col("rating") >= min_rating)
    mine = reviews.where(F.col("author") == author).select(
        "app_id", "author", F.col("rating").alias("review_rating"), "posted_at")
    return top.join(mine, top["id"] == mine["app_id"]).select(*APP_COLUMNS, "app_id", "author",
                                                               "review_rating", "posted_at")


def author_reviews_of_top_apps(spark: SparkSession, data_dir: str, author: str = EXAMPLE_AUTHOR) -> DataFrame:
    """One author's reviews of apps rated 5.0 or more (the timed lookup join)."""
    t = Tables(spark, data_dir)
    return reviews_by_author_of_top_apps(t.apps, t.app_reviews, author)


CLUSTER_REVIEWS_FOR_LOOKUP_SQL = "SELECT * FROM app_reviews"


def cluster_reviews_for_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the reviews laid out by (author, app_id) and return it."""
    reviews = Tables(spark, data_dir).app_reviews
    path = fresh_path(spark, "lookup", "reviews_by_author")
    cluster_for_lookup(reviews, path, ["author", "app_id"])
    return publish(spark, "lookup", "reviews_by_author", path)


MOST_REVIEWED_APPS_SQL = """
SELECT id, title, reviews_count FROM apps ORDER BY reviews_count DESC, id LIMIT 10
"""


def most_reviewed_apps(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` apps with the highest listed review count."""
    apps = Tables(spark, data_dir).apps.select("id", "title", "reviews_count")
    return top_k(apps, [F.col("reviews_count").desc(), F.col("id").asc()], k)


REVIEWS_SINCE_DATE_SQL = """
SELECT app_id, count(*)::BIGINT AS n_reviews FROM app_reviews
WHERE posted_at >= DATE '2020-09-30' GROUP BY app_id
"""


def reviews_since_date(spark: SparkSession, data_dir: str, since: str = "2020-09-30") -> DataFrame:
    """Review rows per app posted on or after ``since``."""
    return (Tables(spark, data_dir).app_reviews.where(F.col("posted_at") >= F.to_date(F.lit(since)))
            .groupBy("app_id").agg(F.count(F.lit(1)).alias("n_reviews")))


# ------------------------------------------------------------------- documents

def review_document_id() -> F.Column:
    """app id, underscore, author, with every space removed."""
    return composite_key("app_id", "author")


APPS_IN_CATEGORY_SQL = """
SELECT DISTINCT a.id, a.title FROM apps a JOIN app_categories l ON l.app_id = a.id
JOIN categories c ON c.id = l.category_id WHERE c.title = 'Trust and security'
"""


def apps_in_category(spark: SparkSession, data_dir: str, title: str = "Trust and security") -> DataFrame:
    """Apps linked to any category with exactly this title, each once."""
    t = Tables(spark, data_dir)
    wanted = t.categories.where(F.col("title") == title).select(F.col("id").alias("category_id"))
    listed = t.app_categories.join(wanted, "category_id", "left_semi").select(F.col("app_id").alias("id"))
    return t.apps.select("id", "title").join(listed, "id", "left_semi")


APPS_WITH_CHEAP_PREMIUM_PLAN_SQL = """
SELECT a.id, a.title, min(p.price) AS lowest_price FROM apps a JOIN pricing_plans p ON p.app_id = a.id
WHERE p.title = 'Premium Plan' AND p.price < 12.99::DOUBLE GROUP BY a.id, a.title
"""


def apps_with_cheap_premium_plan(spark: SparkSession, data_dir: str, below: float = 12.99) -> DataFrame:
    """Apps offering a 'Premium Plan' for less than ``below``, with their lowest such price."""
    t = Tables(spark, data_dir)
    plans = t.pricing_plans.where((F.col("title") == "Premium Plan") & (F.col("price") < below))
    lowest = plans.groupBy(F.col("app_id").alias("id")).agg(F.min("price").alias("lowest_price"))
    return t.apps.select("id", "title").join(lowest, "id")


def build_review_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews as keyed documents (latest posting wins), written as a collection."""
    reviews = Tables(spark, data_dir).app_reviews.select(*REVIEW_COLUMNS)
    docs = keyed_documents(reviews, review_document_id(), "posted_at")
    path = fresh_path(spark, "collections", "reviews")
    write_collection(docs, path)
    return read_collection(spark, path, "doc_id STRING, " + REVIEWS_DDL)


BUILD_APP_DOCUMENTS_SQL = """
WITH r AS (SELECT app_id, list(struct_pack(author := author, rating := rating, posted_at := posted_at)) AS reviews
           FROM app_reviews GROUP BY app_id)
SELECT a.id, a.title, a.developer, a.rating, a.reviews_count, r.reviews
FROM apps a LEFT JOIN r ON r.app_id = a.id
"""


def app_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per app embedding its reviews (not written)."""
    t = Tables(spark, data_dir)
    apps = t.apps.select("id", "title", "developer", "rating", "reviews_count")
    return embed_records(apps, "id", t.app_reviews, "app_id", ["author", "rating", "posted_at"], "reviews")


def build_app_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the app collection, one document per app id."""
    path = fresh_path(spark, "collections", "apps")
    write_collection(app_documents(spark, data_dir), path)
    return read_collection(spark, path, APP_DOCUMENT_DDL)


DOCUMENT_STORE_ROUNDTRIP_SQL = BUILD_APP_DOCUMENTS_SQL


def document_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the app documents to a fresh collection folder and read them back."""
    path = fresh_path(spark, "collections", "apps_roundtrip")
    write_collection(app_documents(spark, data_dir), path)
    return read_collection(spark, path, APP_DOCUMENT_DDL)


LISTING_DOCUMENT_DDL = APPS_DDL + (
    ", key_benefits ARRAY<STRUCT<title: STRING, description: STRING>>"
    ", categories ARRAY<STRUCT<id: BIGINT, title: STRING>>"
    ", pricing_plans ARRAY<STRUCT<id: BIGINT, title: STRING, price: DOUBLE, features: ARRAY<STRING>>>"
    ", reviews ARRAY<STRUCT<author: STRING, rating: INT, posted_at: DATE>>")

BUILD_LISTING_DOCUMENTS_SQL = """
WITH b AS (SELECT app_id, list(struct_pack(title := title, description := description)) AS key_benefits
           FROM key_benefits GROUP BY app_id),
c AS (SELECT l.app_id, list(struct_pack(id := c.id, title := c.title)) AS categories
      FROM app_categories l JOIN categories c ON c.id = l.category_id GROUP BY l.app_id),
p AS (SELECT app_id, list(struct_pack(id := id, title := title, price := price,
                                      features := CASE WHEN len(features) > 0 THEN features END)) AS pricing_plans
      FROM pricing_plans GROUP BY app_id),
r AS (SELECT app_id, list(struct_pack(author := author, rating := rating, posted_at := posted_at)) AS reviews
      FROM app_reviews GROUP BY app_id)
SELECT a.id, a.url, a.title, a.developer, a.developer_link, a.icon, a.rating, a.reviews_count,
       b.key_benefits, c.categories, p.pricing_plans, r.reviews
FROM apps a LEFT JOIN b ON b.app_id = a.id LEFT JOIN c ON c.app_id = a.id
LEFT JOIN p ON p.app_id = a.id LEFT JOIN r ON r.app_id = a.id
"""


def build_listing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write one complete document per app: benefits, categories, plans and reviews.

    Also writes the category collection (with the ids of its apps) and the
    plan collection, published as ``documents.categories`` and
    ``documents.pricing_plans``. Children of unknown apps appear in none of them.
    """
    t = Tables(spark, data_dir)
    apps = t.apps.select(*APP_COLUMNS)
    plans = t.pricing_plans.select("id", "app_id", "title", "price",
                                   F.when(F.size("features") > 0, F.col("features")).alias("features"))
    listed = t.app_categories.join(t.categories.select(F.col("id").alias("category_id"), "title"), "category_id")
    children = {
        "key_benefits": t.key_benefits.select("app_id", F.struct("title", "description").alias("record")),
        "categories": listed.select("app_id", F.struct(F.col("category_id").alias("id"), "title").alias("record")),
        "pricing_plans": plans.select("app_id", F.struct("id", "title", "price", "features").alias("record")),
        "reviews": t.app_reviews.select("app_id", F.struct("author", "rating", "posted_at").alias("record")),
    }
    documents = apps
    for name, records in children.items():
        documents = embed_values(documents, "id", records, "app_id", "record", name)
    known = apps.select(F.col("id").alias("app_id"))
    links = t.app_categories.select("app_id", "category_id").join(known, "app_id", "left_semi")
    write_and_publish(embed_values(t.categories.select("id", "title"), "id", links, "category_id", "app_id", "app_ids"),
                      "documents", "categories")
    write_and_publish(plans.join(known, "app_id", "left_semi").select("id", "app_id", "title", "price", "features"),
                      "documents", "pricing_plans")
    path = fresh_path(spark, "collections", "listings")
    write_collection(documents, path)
    return read_collection(spark, path, LISTING_DOCUMENT_DDL)


REVIEWS_WITH_OPTIONAL_APPS_SQL = """
SELECT r.app_id, r.author, r.rating, r.posted_at, a.title
FROM apps a RIGHT OUTER JOIN app_reviews r ON a.id = r.app_id
"""


def reviews_with_optional_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with its app's title, NULL when the app is unknown (right outer join)."""
    t = Tables(spark, data_dir)
    apps = t.apps.select("id", "title")
    reviews = t.app_reviews.select(*REVIEW_COLUMNS)
    return apps.join(reviews, apps["id"] == reviews["app_id"], "right").select(*REVIEW_COLUMNS, "title")


APPS_BY_REVIEW_COUNT_SQL = """
SELECT id, title, reviews_count, rating FROM apps ORDER BY reviews_count DESC, rating DESC NULLS LAST, id
"""


def apps_by_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All apps, most reviewed first (then best rated, NULL last, then id): a full ordered report.

    A range-partitioned sort: each task sorts one key range, no single task sees all rows.
    """
    apps = Tables(spark, data_dir).apps.select("id", "title", "reviews_count", "rating")
    return apps.orderBy(F.col("reviews_count").desc(), F.col("rating").desc_nulls_last(), F.col("id").asc())


WELL_RATED_BUSY_APP_DOCUMENTS_SQL = """
SELECT id, title, rating, reviews_count FROM apps
WHERE rating >= 4.5 AND reviews_count >= 1000 ORDER BY reviews_count DESC, id LIMIT 10
"""


def well_rated_busy_app_documents(spark: SparkSession, data_dir: str, min_rating: float = 4.5,
                                  min_reviews: int = 1000, k: int = 10) -> DataFrame:
    """App documents passing a chain of range filters, busiest first, limited to ``k``."""
    docs = app_documents(spark, data_dir)
    hits = docs.where(F.col("rating") >= min_rating).where(F.col("reviews_count") >= min_reviews)
    return top_k(hits.select("id", "title", "rating", "reviews_count"),
                 [F.col("reviews_count").desc(), F.col("id").asc()], k)


APP_DOCUMENTS_REVIEWED_BY_SQL = f"""
SELECT a.id, a.title FROM apps a
WHERE a.id IN (SELECT app_id FROM app_reviews WHERE author = '{EXAMPLE_AUTHOR}')
"""


def app_documents_reviewed_by(spark: SparkSession, data_dir: str, author: str = EXAMPLE_AUTHOR) -> DataFrame:
    """App documents embedding a review by ``author``, found through the review collection.

    The review documents give the app ids the author reviewed; the app
    documents are then kept by id (a semi join), each app once.
    """
    reviews = Tables(spark, data_dir).app_reviews.select(*REVIEW_COLUMNS)
    hits = reviews.where(F.col("author") == author).select("app_id")
    docs = app_documents(spark, data_dir)
    return docs.join(hits, docs["id"] == hits["app_id"], "left_semi").select("id", "title")


# ----------------------------------------------------------- integrity checks

ORPHAN_REVIEWS_SQL = """
SELECT r.* FROM app_reviews r
WHERE r.app_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM apps a WHERE a.id = r.app_id)
"""


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose app id matches no app."""
    t = Tables(spark, data_dir)
    return quality.fk_violations(t.app_reviews, "app_id", t.apps, "id")


REVIEW_ID_COLLISIONS_SQL = """
WITH d AS (SELECT replace(app_id || '_' || author, ' ', '') AS doc_id, app_id, author, rating, posted_at
           FROM app_reviews WHERE author IS NOT NULL),
g AS (SELECT doc_id, app_id, author, rating, posted_at, count(*) AS c FROM d GROUP BY ALL)
SELECT doc_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct FROM g
GROUP BY doc_id HAVING sum(c) >= 2
"""


def review_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review document ids shared by several rows, with row and distinct-row counts."""
    reviews = Tables(spark, data_dir).app_reviews
    keyed = reviews.select(review_document_id().alias("doc_id"), *REVIEW_COLUMNS).where(
        F.col("doc_id").isNotNull())
    rows = keyed.groupBy("doc_id", *REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("__c"))
    return (rows.groupBy("doc_id").agg(F.sum("__c").cast("bigint").alias("n_rows"),
                                       F.count(F.lit(1)).alias("n_distinct"))
            .where(F.col("n_rows") >= 2))


def approx_distinct_authors_per_app(spark: SparkSession, data_dir: str, lg_k: int = 13) -> DataFrame:
    """Review rows and an estimate of distinct non-NULL authors per app.

    One HyperLogLog sketch per app, merged map-side. Sketches of a few hundred
    authors are exact; larger ones err by about one percent.
    """
    reviews = Tables(spark, data_dir).app_reviews
    return reviews.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("author", F.lit(lg_k))), F.lit(0))
        .cast("bigint").alias("approx_authors"))


# ---------------------------------------------------------------- change sets

def _count_row(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(table).alias("table_name"), column)


def _change_row(new_state: DataFrame, table: str, column: str, changed) -> DataFrame:
    """One report row: ``table``, ``column`` = ``changed`` (a scalar subquery), rows_after."""
    return new_state.agg(F.count(F.lit(1)).alias("rows_after")).select(
        F.lit(table).alias("table_name"), changed.cast("bigint").alias(column), "rows_after")


def insert_app_with_reviews(spark: SparkSession, data_dir: str, new_apps: DataFrame,
                            new_reviews: DataFrame) -> DataFrame:
    """Add apps and their reviews as one change set, validated on the final state.

    Refused (nothing written) if an added app id already exists or repeats,
    or an added review names an app absent from the new state. Otherwise the
    new states are written to new locations. Returns, per table, the rows
    inserted and the rows after.
    """
    t = Tables(spark, data_dir)
    apps, reviews = t.apps, t.app_reviews
    changes.validate_insert({"apps": apps, "app_reviews": reviews},
                            {"apps": new_apps, "app_reviews": new_reviews},
                            unique_keys={"apps": "id"}, references=[REVIEWS_TO_APP])
    new_state_apps = write_and_publish(changes.insert_rows(apps, new_apps), "changes", "apps")
    new_state_reviews = write_and_publish(changes.insert_rows(reviews, new_reviews), "changes", "app_reviews")
    added_apps = new_apps.select(F.count(F.lit(1))).scalar()
    added_reviews = new_reviews.select(F.count(F.lit(1))).scalar()
    return union_all([_change_row(new_state_apps, "apps", "inserted", added_apps),
                      _change_row(new_state_reviews, "app_reviews", "inserted", added_reviews)])


UPDATE_APP_RATING_SQL = f"""
SELECT id, url, title, developer, developer_link, icon,
       CASE WHEN id = '{EXAMPLE_APP_ID}' THEN rating / 2 ELSE rating END AS rating,
       CASE WHEN id = '{EXAMPLE_APP_ID}' THEN 2 ELSE reviews_count END AS reviews_count
FROM apps
"""


def update_app_rating(spark: SparkSession, data_dir: str, app_id: str = EXAMPLE_APP_ID) -> DataFrame:
    """Halve one app's rating and set its review count to 2; returns the new apps state.

    The new state is published as ``changes.apps`` and the number of affected
    rows, a one-row table, as ``changes.apps_affected``.
    """
    apps = Tables(spark, data_dir).apps
    hit = F.col("id") == app_id
    new_state = changes.update_where(apps, hit, {"rating": F.col("rating") / 2,
                                                 "reviews_count": F.lit(2)})
    write_and_publish(_count_row(apps.where(hit), "apps", "affected"), "changes", "apps_affected")
    return write_and_publish(new_state, "changes", "apps")


DELETE_APP_CASCADE_SQL = f"""
SELECT 'apps' AS table_name, count(*) FILTER (WHERE id = '{EXAMPLE_APP_ID}')::BIGINT AS deleted,
       count(*) FILTER (WHERE id <> '{EXAMPLE_APP_ID}')::BIGINT AS rows_after FROM apps
UNION ALL
SELECT 'app_reviews', count(*) FILTER (WHERE app_id = '{EXAMPLE_APP_ID}')::BIGINT,
       count(*) FILTER (WHERE app_id IS DISTINCT FROM '{EXAMPLE_APP_ID}')::BIGINT FROM app_reviews
"""


def delete_app_cascade(spark: SparkSession, data_dir: str, app_id: str = EXAMPLE_APP_ID) -> DataFrame:
    """Remove one app and all its reviews; report rows deleted and rows left per table."""
    t = Tables(spark, data_dir)
    states = {"apps": t.apps, "app_reviews": t.app_reviews}
    keys = spark.range(1).select(F.lit(app_id).alias("id"))
    new_states = changes.delete_cascade(states, "apps", "id", keys, [REVIEWS_TO_APP])
    parts = []
    for name in ("apps", "app_reviews"):
        stored = write_and_publish(new_states[name], "changes", name)
        before = states[name].select(F.count(F.lit(1))).scalar()
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows_after")).select(
            F.lit(name).alias("table_name"), (before - F.col("rows_after")).alias("deleted"), "rows_after"))
    return union_all(parts)


SIMILAR_APPS_BY_REVIEWERS_SQL = """
WITH reviewers AS (SELECT DISTINCT app_id, replace(author, ' ', '') AS author FROM app_reviews WHERE author IS NOT NULL),
sizes AS (SELECT app_id, count(*) AS n FROM reviewers GROUP BY app_id),
shared AS (SELECT a.app_id, b.app_id AS other, count(*) AS n_shared FROM reviewers a JOIN reviewers b
           ON a.author = b.author AND a.app_id <> b.app_id GROUP BY ALL),
scored AS (SELECT s.*, n_shared / (x.n + y.n - n_shared) AS similarity FROM shared s
           JOIN sizes x ON x.app_id = s.app_id JOIN sizes y ON y.app_id = s.other)
SELECT app_id, row_number() OVER w AS position, other, n_shared, similarity FROM scored
WINDOW w AS (PARTITION BY app_id ORDER BY similarity DESC, other) QUALIFY position <= 5
"""


def similar_apps_by_reviewers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` apps whose reviewers overlap most with each app's own, by shared among all reviewers of the two."""
    author = remove_spaces(F.col("author")).alias("element")
    reviewers = Tables(spark, data_dir).app_reviews.where("author IS NOT NULL AND app_id IS NOT NULL").select(
        F.col("app_id").alias("item"), author).distinct()
    return most_similar_sets(reviewers, k).select(F.col("item").alias("app_id"), "position", F.col("other").alias("similar_app_id"),
                                                  "n_shared", "similarity")
