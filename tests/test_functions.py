"""Edge cases of the column functions and small operators."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countylens.functions import (
    band_label, class_weight, color_scale, fold_case, parse_decimal, period_change, place_key,
    region_code, strip_ws, threshold_label,
)
from countylens.operators.correlation import correlation_matrix, target_correlations
from countylens.operators.counts import conditional_counts
from countylens.operators.evaluation import accuracy, best_matching, class_recall, cluster_agreement
from countylens.operators.models import least_squares_two
from countylens.operators.periods import pair_periods
from countylens.operators.positions import with_global_position
from countylens.operators.ranking import top_correlations
from countylens.operators.winners import winner_per_key


def col_values(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_region_code_layout(spark):
    df = spark.createDataFrame([(1, 11), (11, 1), (1, 1000), (None, 3), (-1, 4), (30, 999)], "s int, c int")
    got = [r[0] for r in df.select(region_code("s", "c")).collect()]
    assert got == ["01011", "11001", "02000", None, None, "30999"]


def test_threshold_label_boundaries(spark):
    upper = col_values(spark, [2999.0, 3000.0, None, float("nan")], "x double", threshold_label("x", 3000, boundary="upper"))
    assert upper == [0, 1, None, None]
    lower = col_values(spark, [10.0, 10.000001, 9.0], "x double", threshold_label("x", 10))
    assert lower == [0, 1, 0]


def test_band_label_middle_is_closed(spark):
    got = col_values(spark, [4.9, 5.0, 15.0, 15.1, None], "x double", band_label("x", (5.0, 15.0), (False, True)))
    assert got == [0, 1, 1, 2, None]
    four = col_values(spark, [4.9, 5.0, 10.0, 10.5, 15.0, 15.5], "x double", band_label("x", (5.0, 10.0, 15.0), (False, True, True)))
    assert four == [0, 1, 1, 2, 2, 3]


def test_class_weight(spark):
    assert col_values(spark, [0, 1], "x int", class_weight("x", {1: 1.0, 0: 0.75})) == [0.75, 1.0]


def test_parse_decimal_markers(spark):
    got = col_values(spark, ["  4.5", "-", None, "n/a", "", "\t12 ", "1e3"], "x string", parse_decimal("x"))
    assert got == [4.5, None, None, None, None, 12.0, 1000.0]


def test_period_change_rounds_to_six_places(spark):
    df = spark.createDataFrame([(6.1, 16.1)], "a double, b double")
    assert df.select(period_change("a", "b")).first()[0] == 10.0
    assert df.select(period_change("a", "b", scale=None)).first()[0] != 10.0


def test_color_scale_stops(spark):
    got = col_values(spark, [30.0, 35.0, 42.5, 46.25, 60.0, None], "x double", color_scale("x"))
    assert got == ["#FF0000", "#FF0000", "#FF00FF", "#8000FF", "#0000FF", None]


def test_place_keys_per_state(spark):
    df = spark.createDataFrame(
        [("Alder", "TX"), ("Dune", "LA"), ("Elm Borough", "BK"), ("Fir Census Area", "BK"), (None, "TX")], "n string, s string"
    )
    got = [r[0] for r in df.select(place_key("n", "s")).collect()]
    assert got == ["Alder County, TX", "Dune Parish, LA", "Elm Borough, BK", "Fir Census Area, BK", None]


def test_strip_and_fold(spark):
    got = col_values(spark, ["  Straße \t", "STRASSE"], "x string", fold_case(strip_ws("x")))
    assert got == ["strasse", "strasse"]


def test_correlation_complete_rows_and_nulls(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 7.0), (2.0, 3.0, 7.0), (3.0, 2.0, 7.0), (9.0, 0.0, None), (float("nan"), 1.0, 7.0)], "x double, y double, k double"
    )
    rows = {(r.target, r.feature): r for r in target_correlations(df, ["x"], ["y", "k"]).collect()}
    assert rows[("x", "y")].n == 3
    assert math.isclose(rows[("x", "y")].r, 0.5)
    assert rows[("x", "k")].r is None


def test_correlation_without_enough_rows(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    none = one.filter(F.col("x") > 5)
    for df in (one, none):
        r = target_correlations(df, ["x"], ["y"]).first()
        assert r.r is None


def test_matrix_is_symmetric(spark):
    df = spark.createDataFrame([(1.0, 2.0, 0.5), (2.0, 1.0, 0.1), (3.0, 5.0, 0.9), (4.0, 3.0, 0.2)], "a double, b double, c double")
    m = {(r.col_a, r.col_b): r.r for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert all(math.isclose(m[(a, b)], m[(b, a)]) for a, b in m)
    assert math.isclose(m[("a", "a")], 1.0)


def test_top_correlations_signed_and_absolute(spark):
    corrs = spark.createDataFrame(
        [("t", "a", -0.9), ("t", "b", 0.2), ("t", "c", 0.2), ("t", "d", None)], "target string, feature string, r double"
    )
    signed = [r.feature for r in top_correlations(corrs, 2).orderBy("rank").collect()]
    absolute = [r.feature for r in top_correlations(corrs, 2, absolute=True).orderBy("rank").collect()]
    assert signed == ["b", "c"]
    assert absolute == ["a", "b"]


def test_accuracy_and_recall(spark):
    rows = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 0)]
    df = spark.createDataFrame(rows, "label int, prediction int")
    acc = accuracy(df, "label", "prediction").first()
    assert (acc.n, acc.correct) == (6, 4)
    recall = {r.label: r.recall for r in class_recall(df, "label", "prediction").collect()}
    assert recall == {0: 0.75, 1: 0.5}


def test_cluster_agreement_ignores_id_permutation(spark):
    rows = [(0, 1)] * 3 + [(0, 0), (1, 0), (1, 1)]
    df = spark.createDataFrame(rows, "label int, cluster int")
    got = {r.method: r.correct for r in cluster_agreement(df, "label", "cluster").collect()}
    assert got == {"aligned": 4, "raw": 2}


def test_best_matching_prefers_identity_on_ties():
    assert best_matching({(0, 0): 2, (1, 1): 2, (0, 1): 2, (1, 0): 2}, 2) == {0: 0, 1: 1}
    assert best_matching({(0, 2): 5, (1, 0): 4, (2, 1): 3}, 3) == {0: 2, 1: 0, 2: 1}


def test_least_squares_recovers_plane(spark):
    grid = [(float(3 + 2 * a - b), float(a), float(b)) for a in range(3) for b in range(3)]
    df = spark.createDataFrame(grid, "y double, a double, b double")
    got = {r.term: r.coefficient for r in least_squares_two(df, "y", "a", "b").collect()}
    assert math.isclose(got["intercept"], 3, abs_tol=1e-9)
    assert math.isclose(got["a"], 2, abs_tol=1e-9)
    assert math.isclose(got["b"], -1, abs_tol=1e-9)
    collinear = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 2.0, 4.0), (4.0, 3.0, 6.0)], "y double, a double, b double")
    assert all(r.coefficient is None for r in least_squares_two(collinear, "y", "a", "b").collect())


def test_pair_periods_needs_both_rows(spark):
    df = spark.createDataFrame(
        [("s1", "M03", 4.0), ("s1", "M04", 14.0), ("s1", "M04", 14.0), ("s2", "M03", 5.0), ("s3", "M03", 5.0), ("s3", "M04", None)],
        "k string, p string, v double",
    )
    got = {r.k: (r.value_before, r.value_after) for r in pair_periods(df, ["k"], "p", "v", "M03", "M04").collect()}
    assert got == {"s1": (4.0, 14.0), "s3": (5.0, None)}


def test_winner_orders_null_lowest(spark):
    df = spark.createDataFrame([(1, 5, None, "a"), (1, 5, 3, "b"), (1, 4, 9, "c"), (2, 1, None, "d")], "k int, o1 int, o2 int, p string")
    got = {r.k: r.p for r in winner_per_key(df, ["k"], ["o1", "o2"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_global_positions_are_exact(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("v"), F.col("id")).repartition(7)
    got = with_global_position(df, ["v", "id"], "pos", total="n").collect()
    assert sorted(r.pos for r in got) == list(range(1, 1001))
    assert all(r.n == 1000 for r in got)
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.v for r in by_pos] == sorted(r.v for r in got)


def test_target_column_equals_matrix_column(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 0.5, None), (2.0, 1.0, 0.1, 1.0), (3.0, 5.0, 0.9, 2.0), (4.0, 3.0, 0.2, 2.5), (5.0, 4.0, 0.4, 3.0)],
        "a double, b double, c double, d double",
    )
    cols = ["a", "b", "c", "d"]
    matrix = {(r.col_a, r.col_b): (r.r, r.n) for r in correlation_matrix(df, cols).collect()}
    single = {r.feature: (r.r, r.n) for r in target_correlations(df, ["a"], cols, complete=cols).collect()}
    for f in cols:
        assert math.isclose(single[f][0], matrix[("a", f)][0], rel_tol=1e-12)
        assert single[f][1] == matrix[("a", f)][1] == 4


def test_conditional_counts_skip_null_predicates(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 5), ("b", 7), ("b", 7)], "g string, v int")
    conds = {"small": F.col("v") < 3, "big": F.col("v") >= 3}
    whole = conditional_counts(df, conds).collect()[0]
    assert (whole.n, whole.small, whole.big) == (5, 1, 3)
    grouped = {r.g: (r.n, r.small, r.big) for r in conditional_counts(df, conds, by=["g"]).collect()}
    assert grouped == {"a": (3, 1, 1), "b": (2, 0, 2)}
    empty = conditional_counts(df.filter(F.lit(False)), conds, total="rows").collect()[0]
    assert (empty.rows, empty.small, empty.big) == (0, 0, 0)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-5, 5))), max_size=40))
def test_conditional_counts_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    conds = {"neg": F.col("v") < 0, "zero": F.col("v") == 0}
    got = {r.g: (r.n, r.neg, r.zero) for r in conditional_counts(df, conds, by=["g"]).collect()}
    want = {}
    for g, v in rows:
        n, neg, zero = want.get(g, (0, 0, 0))
        want[g] = (n + 1, neg + (v is not None and v < 0), zero + (v == 0))
    assert got == want
