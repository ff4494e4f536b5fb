"""Physical plans: no Python evaluation, no window over all rows in one
partition, filters and column pruning reaching the scan, and per-group
top-k limited before the shuffle."""

from __future__ import annotations

import pytest

from dinestat.operators.joins import materialize
from dinestat.operators.typos import one_typo_apart
from dinestat.plans import feed_reports, jobs, place_reports, queries
from dinestat.sources.tables import FEED_TABLE, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL = [n for n in dir(queries) if not n.startswith("_") and callable(getattr(queries, n))
       and getattr(getattr(queries, n), "__module__", "") == queries.__name__]

# Matching place names takes Unicode normalization, which Spark has no function
# for; it runs on whole Arrow batches, never row by row.
ARROW_STEPS = {"place_directory": {"ArrowEvalPythonExec"}}


def _children(node):
    if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _nodes(node):
    yield node
    for child in _children(node):
        yield from _nodes(child)


def _aggregated(node) -> bool:
    """True if every scan below ``node`` is behind an aggregate."""
    name = node.getClass().getSimpleName()
    if "Aggregate" in name:
        return True
    kids = _children(node)
    if not kids:
        return "Scan" not in name
    return all(_aggregated(k) for k in kids)


@pytest.mark.parametrize("name", ALL)
def test_no_python_and_no_global_window_over_rows(spark, small_dir, name):
    root = getattr(queries, name)(spark, small_dir)._jdf.queryExecution().executedPlan()
    for node in _nodes(root):
        cls = node.getClass().getSimpleName()
        assert "Python" not in cls or cls in ARROW_STEPS.get(name, ()), cls
        # A window without partition keys runs in a single task; it may only
        # run over small aggregated tables, never over the rows themselves.
        if cls == "WindowExec" and node.partitionSpec().isEmpty():
            assert all(_aggregated(k) for k in _children(node)), node.toString()


def test_the_plan_walk_sees_global_windows(spark, small_dir):
    root = queries.location_market_share(spark, small_dir)._jdf.queryExecution().executedPlan()
    found = [n for n in _nodes(root) if n.getClass().getSimpleName() == "WindowExec"
             and n.partitionSpec().isEmpty()]
    assert found and all(_aggregated(k) for n in found for k in _children(n))


def test_dashboard_pushes_rating_filter_and_prunes_columns(spark, small_dir):
    plan = plan_of(queries.performance_dashboard(spark, small_dir))
    assert "PushedFilters: [IsNotNull(rate)]" in plan
    assert "cuisines" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["top_listing_per_location", "bottom_three_per_location",
                                  "best_listing_per_name", "top3_by_score", "vote_concentration"])
def test_top_k_per_group_limits_before_shuffle(spark, small_dir, name):
    plan = plan_of(getattr(queries, name)(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_group_stats_are_broadcast_not_shuffled_with_rows(spark, small_dir):
    plan = plan_of(queries.location_avg_votes_window(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_places_are_shuffled_once(spark, small_dir):
    root = queries.place_directory(spark, small_dir)._jdf.queryExecution().executedPlan()
    assert [n.getClass().getSimpleName() for n in _nodes(root)].count("ShuffleExchangeExec") == 1


def test_places_are_joined_after_the_shuffle(spark, small_dir):
    root = queries.place_directory(spark, small_dir)._jdf.queryExecution().executedPlan()
    read = next(n for n in _nodes(root) if n.getClass().getSimpleName() == "ShuffleExchangeExec")
    assert not any(step in n.getClass().getSimpleName() for n in _nodes(read) for step in ("Aggregate", "Sort"))


def test_places_are_shuffled_with_no_more_than_cuisine_bundles_need(spark, small_dir, monkeypatch):
    written = []
    monkeypatch.setattr(place_reports, "materialize", lambda df, *args: written.append(df) or materialize(df, *args))
    jobs.cuisine_bundles(spark, small_dir)
    shuffle = next(n for n in _nodes(written[0]._jdf.queryExecution().executedPlan())
                   if n.getClass().getSimpleName() == "ShuffleExchangeExec")
    assert set(shuffle.schema().fieldNames()) == {"matched_name", "matched_location", "listing_id", "votes", "cuisines"}


def test_feed_lines_are_dealt_out_by_listing_once(spark, small_dir):
    root = feed_reports.listing_history(read_table(spark, small_dir, FEED_TABLE))._jdf.queryExecution().executedPlan()
    assert [n.getClass().getSimpleName() for n in _nodes(root)].count("ShuffleExchangeExec") == 1


def test_typing_errors_are_found_without_shuffling_texts_for_each_character(spark):
    names = spark.createDataFrame([("x", "abcd"), ("x", "abcde"), ("x", "abdc"), ("y", "abcd")], "group string, name string")
    found = one_typo_apart(names)
    lists = [n.schema().simpleString() for n in _nodes(found._jdf.queryExecution().executedPlan())
             if n.getClass().getSimpleName() in ("ShuffleExchangeExec", "BroadcastExchangeExec")
             and any(c.getClass().getSimpleName() == "GenerateExec" for c in _nodes(n))
             and not any("Join" in c.getClass().getSimpleName() for c in _nodes(n))]
    assert lists and all("string" not in columns for columns in lists)
    assert {tuple(r) for r in found.collect()} == {("x", "abcd", "abcde"), ("x", "abcd", "abdc")}


def test_names_of_places_are_normalized_in_one_step(spark, small_dir):
    root = queries.place_directory(spark, small_dir)._jdf.queryExecution().executedPlan()
    assert [n.getClass().getSimpleName() for n in _nodes(root)].count("ArrowEvalPythonExec") == 1


def test_copies_of_listings_collapse_after_one_shuffle(spark, small_dir):
    root = jobs.unique_listings(spark, small_dir)._jdf.queryExecution().executedPlan()
    shuffles = [n for n in _nodes(root) if n.getClass().getSimpleName() == "ShuffleExchangeExec"]
    assert len(shuffles) == 1
    assert not any("Aggregate" in n.getClass().getSimpleName() for n in _nodes(shuffles[0]))


def test_suggestions_are_not_joined_to_places_again(spark, small_dir):
    root = queries.similar_restaurants(spark, small_dir)._jdf.queryExecution().executedPlan()
    assert len([n for n in _nodes(root) if n.getClass().getSimpleName() in ("SortMergeJoinExec", "BroadcastHashJoinExec")
                and any(c.getClass().getSimpleName() == "GenerateExec" and "posexplode" in c.toString().split("\n")[0]
                        for c in _nodes(n))]) == 0
