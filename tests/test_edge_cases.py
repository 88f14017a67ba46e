"""Hand-worked edge cases of the line and table operators."""

from __future__ import annotations

import re

from seqtab.operators import index, prepare, profile
from seqtab.plans import tabular


def test_url_pattern_is_loose_and_null_when_absent(spark):
    # made-up index lines: two comma-joined URLs, a .tgz name, no URL at all
    df = spark.createDataFrame([(0, "x\tftp://a.gz,ftp://b.gz\ty"), (1, "ftp://h/r.fastq.tgz z"),
                                (2, "none")], "line_no long, line string")
    got = {r["line_no"]: r["url"] for r in index.extract_urls(df).collect()}
    assert got == {0: "ftp://a.gz,ftp://b.gz", 1: "ftp://h/r.fastq.tgz", 2: None}


def test_term_match_is_case_sensitive(spark):
    df = spark.createDataFrame([(0, "Vardeni x"), (1, "vardeni y"), (2, "see Vardeni")],
                               "line_no long, line string")
    assert sorted(r["line_no"] for r in index.term_lines(df, "Vardeni").collect()) == [0, 2]


def test_only_the_exact_marker_becomes_null(spark):
    df = spark.createDataFrame([("?", 1), ("a?", 2), ("", 3), ("? ", None)], "s string, i int")
    got = [(r["s"], r["i"]) for r in prepare.sentinel_to_null(df).orderBy("i").collect()]
    assert sorted(got, key=str) == sorted([(None, 1), ("a?", 2), ("", 3), ("? ", None)], key=str)


def _flagged(df):
    return {r["column"]: (r["n_distinct"], r["reason"]) for r in prepare.uninformative_columns(df).collect()}


def test_a_row_id_has_one_value_per_distinct_row(spark):
    schema = "id long, a string, b string, n int, gone string"
    # made-up rows: the second is a copy of the first once '?' is null
    copies = [(1, "x", None, 7, None), (1, "x", "?", 7, "?"), (2, None, "x", 7, None), (3, "y", "x", None, None)]
    constant = {"n": (1, "constant"), "gone": (0, "constant")}
    assert _flagged(spark.createDataFrame(copies, schema)) == {"id": (3, "row_id"), "b": (1, "constant"), **constant}
    # the same cells in other columns make another row, so id 1 stands for two rows
    moved = [*copies, (1, None, "x", 7, None)]
    assert _flagged(spark.createDataFrame(moved, schema)) == {"b": (1, "constant"), **constant}
    # a row without an id is a row too
    unnamed = [*copies, (None, "x", None, 7, None)]
    assert _flagged(spark.createDataFrame(unnamed, schema)) == {"b": (1, "constant"), **constant}
    assert _flagged(spark.createDataFrame([], "id long, a string")) == {"id": (0, "constant"), "a": (0, "constant")}


def test_distinct_rows_are_counted_without_shuffling_their_columns(spark):
    df = spark.createDataFrame([(1, "x", "y", 7)], "id long, a string, b string, n int")
    plan = prepare.uninformative_columns(df)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert "Subquery" in plan and keys
    assert not any(re.search(r"\b(id|a|b|n)#", k) for k in keys)


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0,), (10,), (None,)], "x int")
    rows = {r["bin"]: r["n"] for r in profile.histograms(df, ["x"]).collect()}
    assert rows == {0: 1, 9: 1, **{b: 0 for b in range(1, 9)}}
    const = spark.createDataFrame([(5,), (5,)], "x int")
    bins = profile.histograms(const, ["x"]).collect()
    assert min(r["lo"] for r in bins) == 4.5 and max(r["hi"] for r in bins) == 5.5
    assert sum(r["n"] for r in bins) == 2


def test_group_codes_follow_numeric_order(spark):
    df = spark.createDataFrame([(30,), (10,), (30,)], "patient_nbr long")
    got = {r["patient_nbr"]: (r["group_code"], r["n_rows"])
           for r in prepare.encode_group_ids(df).collect()}
    assert got == {10: (0, 1), 30: (1, 2)}


def test_label_codes_use_the_sorted_class_list(spark):
    df = spark.createDataFrame([("<30",), (">30",), ("NO",), ("No",), (None,)], "readmitted string")
    got = [r[0] for r in df.select(prepare.label_code()).collect()]
    assert got == [0, 1, 2, -1, -1]


def test_whole_numbers_of_any_length_that_fit_are_parsed(spark):
    # made-up index lines: READ_COUNT is field 24, BASE_COUNT field 25
    pairs = [("9223372036854775807", "0000000000000000000042"), ("-9223372036854775808", "9223372036854775808"), ("12x", "")]
    lines = [(i, "\t".join(["f"] * 23 + [*pair, "x"])) for i, pair in enumerate(pairs)]
    rows = index.parse_index(spark.createDataFrame(lines, "line_no long, line string")).orderBy("line_no").collect()
    assert [(r.read_count, r.base_count) for r in rows] == [(2**63 - 1, 42), (-2**63, None), (None, None)]


def test_a_mean_over_folds_needs_every_score():
    assert tabular._mean_score([{"score": 0.5}, {"score": 1.0}]) == 0.75
    assert tabular._mean_score([{"score": 0.5}, {"score": None}]) is None
