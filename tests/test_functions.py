"""Fingerprints, strict number parsing and document keys."""

from pyspark.sql import functions as F

from tidyline.functions.casting import parse_whole_number
from tidyline.functions.fingerprint import with_fingerprint
from tidyline.functions.text import composite_key


def test_equal_rows_share_a_fingerprint_and_shifted_nulls_do_not(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("", None)], "x STRING, y STRING")
    fps = [r.fingerprint for r in with_fingerprint(df).collect()]
    assert fps[0] == fps[1]
    assert len({fps[0], fps[2], fps[3]}) == 3


def test_fingerprint_ignores_partitioning(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("k"), (F.col("id") % 7).alias("v"))
    one = {(r.k, r.fingerprint) for r in with_fingerprint(df.coalesce(1)).collect()}
    many = {(r.k, r.fingerprint) for r in with_fingerprint(df.repartition(9)).collect()}
    assert one == many


def test_whole_number_parsing_is_strict(spark):
    values = ["90", "+5", "-3", " 3", "1.5", "Drama", "", None, "99999999999999999999", "٣"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r.n for r in df.select(parse_whole_number("v").alias("n")).collect()]
    assert got == [90, 5, -3, None, None, None, None, None, None, None]


def test_composite_key_removes_only_spaces(spark):
    # Made-up review authors for the test.
    df = spark.createDataFrame([("app", "Ana Ko"), ("app", "AnaKo "), ("app", "ANA KO"), ("app", None)],
                               "a STRING, b STRING")
    keys = [r.k for r in df.select(composite_key("a", "b").alias("k")).collect()]
    assert keys == ["app_AnaKo", "app_AnaKo", "app_ANAKO", None]
