"""Misspelt names find the area that is meant."""

from countylens.operators.similar_names import most_similar_names
from countylens.plans.places import suggested_areas, unmatched_place_suggestions, unmatched_places


def test_misspelt_names_find_their_area(spark):
    areas = spark.createDataFrame(
        [("F", "a1", "Ashby County, OH"), ("F", "a2", "Ashton County, OH  "), ("F", "a3", "Ashby County, IN"),
         ("F", "a2", "Ashton County, OH  "), ("F", "a4", "St. Mary, East Parish, la"), ("G", "a5", "Ahsby County, OH"),
         ("F", "a6", "Elsewhere"), ("F", "a7", None)], "area_type_code string, area_code string, area_text string")
    names = spark.createDataFrame(
        [(1, "Ahsby", "OH"), (2, "ASHTN", "OH"), (3, "St Mary, East", "LA"), (4, None, "OH"), (5, "", "OH"), (6, "Xyz", "OH"),
         (7, "Ashby", None)], "county_fips long, name string, state_abbr string")
    found = suggested_areas(names, areas).collect()
    assert {r.county_fips: r.area_code for r in found if r["rank"] == 1} == {1: "a1", 2: "a2", 3: "a4"}
    assert all(r.similarity >= 0.2 for r in found)


def test_only_counties_without_area_get_suggestions(spark, sf001):
    lost = {r.county_fips for r in unmatched_places(spark, sf001).filter("reason = 'no_area'").collect()}
    assert {r.county_fips for r in unmatched_place_suggestions(spark, sf001).collect()} <= lost


def most_rows(df):
    """The largest number of rows that a step of a finished plan gave."""
    waiting, most = [df._jdf.queryExecution().executedPlan()], 0
    while waiting:
        node = waiting.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            waiting.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            waiting.append(node.plan())
        waiting += [node.children().apply(i) for i in range(node.children().size())]
        rows = node.metrics().get("numOutputRows")
        most = max(most, rows.get().value() if rows.isDefined() else 0)
    return most


def test_pairs_of_names_never_become_rows(spark):
    names = [(i, f"Saint {chr(97 + i % 26)}{chr(97 + i // 26)}{i % 7}", "OH") for i in range(300)]
    wanted = spark.createDataFrame(names, "id long, name string, state string")
    areas = wanted.selectExpr("format_string('a%03d', id) AS area", "reverse(name) || name AS name", "state")
    found = most_similar_names(wanted, areas, "id", "area", ["state"])
    rows = found.collect()
    assert len(rows) == 900 and len(names) < most_rows(found) < 20 * len(names)
    in_blocks = most_similar_names(wanted, areas, "id", "area", ["state"], block=70)
    assert sorted(in_blocks.collect()) == sorted(rows)
