"""Tolerant TSV line parsing with a bad-record budget, and the CSV round trip."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from tidyline.plans.staging import EPISODE_FIELDS, EPISODE_HEADER, parse_episode_lines
from tidyline.session import fresh_path
from tidyline.sources.delimited import (BadRecordBudgetExceeded, append_by_position, create_typed_table,
                                        legal_name, load_with_budget, read_csv, read_csv_inferred, write_csv)

# Made-up raw episode lines covering the malformed cases.
LINES = [
    (0, EPISODE_HEADER),
    (1, "tt1\ttt9\t1\t2"),
    (2, "tt2\t\\N\t\\N\t\\N\r"),
    (3, "tt3\ttt9"),                      # short row: padded with NULL
    (4, "tt4\ttt9\t1\t2\textra"),         # fifth field: rejected
    (5, "tt5\ttt9\tS01\t3"),              # bad integer: rejected
    (6, 'tt6\t"tt9\t-4\t'),               # stray quote kept, empty integer is NULL
    (7, "tt7\ttt9\t1.5\t1"),              # rejected
    (8, "tt8\ttt9\t 3\t1"),               # rejected
    (9, ""),                              # empty line skipped
    (10, "tt1\ttt9\t1\t2"),               # repeated line kept
    (11, "tt11\t\t99999999999\t1"),       # out of 32-bit range: rejected
]


def parsed(spark):
    return parse_episode_lines(spark.createDataFrame(LINES, "line_no BIGINT, line STRING"))


def test_episode_lines_accepted_rows(spark):
    rows = {r.line_no: r for r in parsed(spark).where(F.col("reject_reason").isNull()).collect()}
    assert sorted(rows) == [1, 2, 3, 6, 10]
    assert (rows[1].tconst, rows[1].parentTconst, rows[1].seasonNumber, rows[1].episodeNumber) == ("tt1", "tt9", 1, 2)
    assert (rows[2].parentTconst, rows[2].seasonNumber, rows[2].episodeNumber) == (None, None, None)
    assert (rows[3].seasonNumber, rows[3].episodeNumber) == (None, None)
    assert (rows[6].parentTconst, rows[6].seasonNumber, rows[6].episodeNumber) == ('"tt9', -4, None)


def test_episode_lines_rejects_have_reasons(spark):
    rejected = {r.line_no: r.reject_reason for r in parsed(spark).where(F.col("reject_reason").isNotNull()).collect()}
    assert rejected == {4: "too many fields", 5: "bad integer in seasonNumber", 7: "bad integer in seasonNumber",
                        8: "bad integer in seasonNumber", 11: "bad integer in seasonNumber"}


def test_budget_exceeded_fails_without_writing(spark):
    table = fresh_path(spark, "test", "episodes")
    with pytest.raises(BadRecordBudgetExceeded):
        load_with_budget(parsed(spark), table, 4, ["line_no"], EPISODE_FIELDS)
    assert not os.path.exists(table.replace("file:", ""))


def test_budget_met_writes_table_and_rejects(spark):
    table = fresh_path(spark, "test", "episodes")
    accepted, rejected = load_with_budget(parsed(spark), table, 5, ["line_no"], EPISODE_FIELDS)
    assert accepted.columns == ["line_no", "tconst", "parentTconst", "seasonNumber", "episodeNumber"]
    assert accepted.count() == 5
    assert {r.line_no: r.line for r in rejected.collect()}[4] == "tt4\ttt9\t1\t2\textra"


def test_csv_round_trip_keeps_nulls_empties_quotes_and_blanks(spark):
    ddl = "a STRING, b STRING, n INT, d DATE, x DOUBLE"
    rows = [("x,\"y\"\nz", "", None, datetime.date(2020, 9, 30), 4.3),
            (None, " padded ", 7, None, None),
            ("plain", "ü", -1, datetime.date(2017, 1, 1), 1e7)]
    path = fresh_path(spark, "test", "csv")
    write_csv(spark.createDataFrame(rows, ddl), path)
    assert glob.glob(path.replace("file:", "") + "/*.csv")
    back = read_csv(spark, path, ddl).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_append_by_position_takes_columns_in_order(spark):
    table = fresh_path(spark, "test", "typed")
    create_typed_table(spark, table, "id STRING, n BIGINT")
    src = spark.createDataFrame([("k", "5")], "first STRING, second STRING")
    out = append_by_position(src, table, "id STRING, n BIGINT")
    assert [tuple(r) for r in out.collect()] == [("k", 5)]


def test_inferred_csv_gets_types_and_identifier_names(spark):
    path = fresh_path(spark, "test", "inferred")
    # Made-up actor rows for the test.
    df = spark.createDataFrame([("Ana Ko", 170, 1.5), ("Bo", None, 2.0)],
                               "`Name` STRING, `Height(in cm)` INT, `x y` DOUBLE")
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    assert back.columns == ["Name", "Height_in_cm_", "x_y"]
    assert dict(back.dtypes)["Height_in_cm_"] == "bigint"
    assert legal_name("Debut(as lead role)") == "Debut_as_lead_role_"


def test_a_clean_load_publishes_an_empty_reject_view(spark):
    from tidyline.plans.staging import load_episode_lines
    folder = fresh_path(spark, "test", "clean_lines")
    # Made-up episode lines, all well formed.
    spark.createDataFrame([(0, EPISODE_HEADER), (1, "tt1\ttt9\t1\t2")], "line_no BIGINT, line STRING") \
        .write.parquet(folder + "/episode_lines.parquet")
    assert load_episode_lines(spark, folder).count() == 1
    assert spark.table("staging.title_episode_rejects").count() == 0


def test_types_are_inferred_from_every_field(spark):
    from tidyline.plans.staging import load_inferred_csv
    path = fresh_path(spark, "test", "typed")
    # Made-up fields: each column but the first has one that decides its type.
    rows = [("7", "1", "1", "9223372036854775807", None, "2020-01-01")] * 3 + [
        ("-7", "1.5", "x", "9223372036854775808", None, None), (None, "NaN", None, None, None, None)]
    write_csv(spark.createDataFrame(rows, "`a b` STRING, c STRING, d STRING, e STRING, f STRING, g STRING"), path)
    report = load_inferred_csv(spark, {"made_up": path}).collect()
    assert sorted(map(tuple, report)) == [
        ("made_up", 1, "a_b", "BIGINT", 4), ("made_up", 2, "c", "DOUBLE", 5), ("made_up", 3, "d", "STRING", 4),
        ("made_up", 4, "e", "DOUBLE", 4), ("made_up", 5, "f", "STRING", 0), ("made_up", 6, "g", "STRING", 3)]
    assert spark.table("staging.made_up").count() == 5
