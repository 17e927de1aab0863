"""Library queries over the staged tables, compared with their reference SQL on DuckDB."""

import json

import pytest

from tests.oracle import assert_matches_sql, duck_rows
from tidyline.plans import appstore, catalogue, film_documents, insights, links, regional


def test_full_sort_is_ordered(spark, sf_dir):
    assert_matches_sql(appstore.apps_by_review_count(spark, sf_dir), sf_dir, appstore.APPS_BY_REVIEW_COUNT_SQL,
                       ordered=True)


def test_review_documents_keep_the_latest_posting(spark, odd_dir):
    docs = appstore.build_review_documents(spark, odd_dir).collect()
    latest = dict(duck_rows(odd_dir, """
        SELECT replace(app_id || '_' || author, ' ', ''), max(posted_at) FROM app_reviews
        WHERE author IS NOT NULL GROUP BY 1"""))
    assert len(docs) == len(latest)
    assert all(latest[d.doc_id] == d.posted_at and d.doc_id.startswith(d.app_id + "_") for d in docs)


def test_approx_distinct_authors_within_bounds(spark, sf_dir):
    exact = dict(duck_rows(sf_dir, "SELECT app_id, count(DISTINCT author) FROM app_reviews GROUP BY app_id"))
    rows = appstore.approx_distinct_authors_per_app(spark, sf_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        true = exact[r.app_id]
        if true <= 100:
            assert r.approx_authors == true
        else:
            assert abs(r.approx_authors - true) <= 0.1 * true


def test_approx_quantiles_are_ratings_near_the_target_rank(spark, sf_dir):
    groups = {}
    for t, v in duck_rows(sf_dir, """SELECT b.titleType, r.averageRating FROM (SELECT DISTINCT tconst, titleType
                                     FROM title_basics) b JOIN title_ratings r USING (tconst)"""):
        groups.setdefault(t, []).append(v)
    for r in catalogue.approx_rating_quantiles(spark, sf_dir).collect():
        values = sorted(groups[r.titleType])
        assert r.n_rated == len(values)
        for q, got in ((0.5, r.median_rating), (0.9, r.p90_rating)):
            target = q * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "returned value must be an actual rating"
            slack = 0.01 * len(values) + 1
            assert min(abs(k - target) for k in ranks) <= slack


def test_fingerprints_of_staged_copies_agree(spark, odd_dir):
    fp = catalogue.fingerprint_titles(spark, odd_dir)
    assert fp.count() == fp.select("tconst").count()
    per_row = fp.groupBy(*[c for c in fp.columns if c != "fingerprint"]).agg({"fingerprint": "count"})
    distinct_fp = fp.groupBy(*[c for c in fp.columns if c != "fingerprint"]).agg(
        {"fingerprint": "approx_count_distinct"})
    assert per_row.count() == distinct_fp.count()
    assert {r[-1] for r in distinct_fp.collect()} == {1}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_filters_reach_the_scans(spark, sf_dir):
    plan = _plan(appstore.author_reviews_of_top_apps(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,5.0)" in plan
    assert "EqualTo(author,Lori Gavenra)" in plan


def test_lookup_on_the_clustered_copy_gives_the_same_rows(spark, sf_dir):
    from tidyline.tables import Tables
    t = Tables(spark, sf_dir)
    copy = appstore.cluster_reviews_for_lookup(spark, sf_dir)
    for author in (appstore.EXAMPLE_AUTHOR, "Sazen Tane"):
        on_copy = appstore.reviews_by_author_of_top_apps(t.apps, copy, author).collect()
        on_original = appstore.reviews_by_author_of_top_apps(t.apps, t.app_reviews, author).collect()
        assert sorted(map(tuple, on_copy)) == sorted(map(tuple, on_original))


def test_person_document_parts_hold_every_credit_once(spark, odd_dir):
    from pyspark.sql import functions as F
    parts = film_documents.person_document_parts(spark, odd_dir, max_titles=50)
    got = parts.select("nconst", F.explode("titles").alias("t")).groupBy("nconst", "t").count()
    want = dict(((n, t), c) for n, t, c in duck_rows(odd_dir, """
        SELECT p.nconst, p.tconst, count(*) FROM title_principals p
        WHERE p.nconst IN (SELECT nconst FROM name_basics) GROUP BY ALL"""))
    assert {(r.nconst, r.t): r["count"] for r in got.collect()} == want
    assert parts.select(F.max(F.size("titles"))).first()[0] < 200


def test_name_lookup_equals_filtering_all_title_documents(spark, odd_dir):
    all_docs = film_documents.title_documents(spark, odd_dir)
    names = [r[0] for r in duck_rows(odd_dir, """
        SELECT n.primaryName FROM title_principals p JOIN name_basics n USING (nconst)
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 3""")] + ["Nobody Of That Name"]
    for name in names:
        narrowed = film_documents.titles_with_person_named(spark, odd_dir, name).collect()
        full = film_documents.documents_with_cast_member(all_docs, name).collect()
        assert sorted(map(tuple, narrowed)) == sorted(map(tuple, full))


def test_published_text_copies_hold_the_rows_of_their_table_after_a_rerun(spark, odd_dir):
    for _ in range(2):
        table = links.split_directors(spark, odd_dir)
        lines = [json.loads(r.value) for r in spark.table("refined_text.directors").collect()]
        assert sorted(map(repr, ((x.get("tconst"), x.get("directors")) for x in lines))) == sorted(
            repr(tuple(r)) for r in table.collect())


def test_views_hold_the_rows_of_their_jobs(spark, odd_dir):
    insights.publish_views(spark, odd_dir)
    for view, job in (("higher_than_avg_rating", catalogue.titles_above_average), ("region_votes", catalogue.region_votes)):
        assert sorted(map(repr, spark.table(f"insights.{view}").collect())) == sorted(
            map(repr, job(spark, odd_dir).collect()))


def test_updating_an_app_publishes_the_affected_rows(spark, odd_dir):
    appstore.update_app_rating(spark, odd_dir)
    hits = duck_rows(odd_dir, f"SELECT count(*) FROM apps WHERE id = '{appstore.EXAMPLE_APP_ID}'")[0][0]
    assert spark.table("changes.apps_affected").first().affected == hits


def test_trial_run_samples_source_rows(spark, sf_dir):
    rows = links.split_trial_run(spark, sf_dir).where("link_table = 'directors'").collect()
    assert len(rows) >= links.DIRECTORS.trial_limit


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_similar_names_are_those_one_edit_apart(spark, tmp_path):
    # Made-up names around one-character differences.
    regional_names = ["Ana Ko", "Bo", "", "Éla Ruiz", "Bo"]
    catalogue_names = ["anako", "Ana Koo", "An Ko", "Ana Ka", "Aan Ko", "B", "Bob", "Bobb", "x", "", "Ela Ruiz", "éla ruíz"]
    people = [(f"nm{i}", name) for i, name in enumerate(catalogue_names)]
    spark.createDataFrame([(n,) for n in regional_names], "Name STRING").write.parquet(f"{tmp_path}/bolly_actors.parquet")
    spark.createDataFrame([("Bo",)], "Name STRING").write.parquet(f"{tmp_path}/bolly_actresses.parquet")
    spark.createDataFrame(people, "nconst STRING, primaryName STRING").write.parquet(f"{tmp_path}/name_basics.parquet")

    def plain(name):
        return name.lower().replace(" ", "")

    want = sorted((r, i, n, _edits(plain(r), plain(n))) for r in set(regional_names) for i, n in people
                  if _edits(plain(r), plain(n)) <= 1)
    assert sorted(map(tuple, regional.match_people_by_similar_name(spark, str(tmp_path)).collect())) == want


def test_degrees_of_separation_equal_a_breadth_first_search(spark, odd_dir):
    cast, films = {}, {}
    for person, title in duck_rows(odd_dir, "SELECT DISTINCT nconst, tconst FROM title_principals"):
        cast.setdefault(title, set()).add(person)
        films.setdefault(person, set()).add(title)
    want, last = {max(films): 0}, {max(films)}
    while last:
        near = {p for q in last for t in films[q] for p in cast[t]} - want.keys()
        want |= dict.fromkeys(near, max(want.values()) + 1)
        last = near
    got = {r.nconst: r.distance for r in catalogue.degrees_of_separation(spark, odd_dir).collect()}
    assert got == {person: want.get(person) for person in films}
