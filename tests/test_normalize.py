"""Split jobs: edge cases of the split semantics and the rejoin law."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidyline.operators.normalize import DecomposeSpec, SplitSpec, decompose_table, run_split, split_explode


def pieces(spark, value, **kw):
    df = spark.createDataFrame([("k", value)], "k STRING, v STRING")
    return [r.v for r in split_explode(df, ["k"], "v", **kw).collect()]


def test_plain_split_keeps_empty_pieces_and_repeats(spark):
    assert pieces(spark, "a,b") == ["a", "b"]
    assert pieces(spark, "a,,a,") == ["a", "", "a", ""]
    assert pieces(spark, "nm1,") == ["nm1", ""]


def test_null_gives_one_null_row_and_empty_gives_one_empty_row(spark):
    assert pieces(spark, None) == [None]
    assert pieces(spark, "") == [""]


def test_lowercase_split_does_not_trim(spark):
    assert pieces(spark, "Epic, Drama", lower=True) == ["epic", " drama"]
    assert pieces(spark, "Mythology, drama", lower=True) == ["mythology", " drama"]


def test_bracketed_lists(spark):
    strip = '"[]'
    assert pieces(spark, '["Host","Guest"]', strip=strip) == ["Host", "Guest"]
    assert pieces(spark, '["Doe, Sam"]', strip=strip) == ["Doe", " Sam"]
    assert pieces(spark, "[]", strip=strip) == [""]
    assert pieces(spark, None, strip=strip) == [None]


def test_trim_option(spark):
    assert pieces(spark, "a, b ,c", trim=True) == ["a", "b", "c"]


def test_non_latin_text_is_unchanged(spark):
    assert pieces(spark, "कहानी,ÉTÉ", lower=True) == ["कहानी", "été"]


def test_spec_runs_on_table_with_copies(spark):
    spec = SplitSpec("t", "src", ("id",), "list")
    df = spark.createDataFrame([("x", "a,b"), ("x", "a,b"), ("y", None)], "id STRING, list STRING")
    rows = sorted((r.id, r.list) for r in run_split(df, spec).collect() if r.list is not None)
    assert rows == [("x", "a"), ("x", "a"), ("x", "b"), ("x", "b")]
    assert spec.ddl == "`id` STRING, `list` STRING"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab ,\"[]é", max_size=12), min_size=1, max_size=6))
def test_pieces_rejoin_to_the_stripped_input(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v STRING")
    out = split_explode(df, ["id"], "v", strip='"[]')
    rejoined = {r.id: r.s for r in out.groupBy("id").agg(
        F.concat_ws(",", F.collect_list("v")).alias("s")).collect()}
    for i, v in enumerate(values):
        stripped = v.translate(str.maketrans("", "", '"[]'))
        assert rejoined[i] == stripped


def test_decompose_keeps_every_row(spark):
    df = spark.createDataFrame([(2020, "T", "a,b", "x"), (2020, "T", "a,b", "x")],
                               "Year INT, Title STRING, Cast STRING, Genre STRING")
    out = decompose_table(df, DecomposeSpec(("Title",), "Title", ("Cast", "Genre")))
    assert out["entity"].count() == 2
    assert out["Cast"].columns == ["Title", "Cast"]
    assert out["Genre"].count() == 2
