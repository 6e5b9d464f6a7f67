"""Tests for physical plan properties that matter on large and skewed data."""

import re

import pytest

from formwright.jobs import audits, cells, intake, quality, splits, warehouse
from formwright.jobs.datasets import CAFE_ORDERS, build_3nf_tables
from formwright.operators.conflicts import fd_violations
from formwright.operators.estimates import (
    estimate_heavy_hitters,
    estimate_pair_strengths,
)
from formwright.operators.joins import natural_join
from formwright.operators.lossless import check_lossless
from formwright.operators.relational import deduplicate, project
from formwright.operators.validation import check_fds
from formwright.parallel import spread


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one ``team``, configured to plan as a large table."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session.range(200_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id DIV 2) AS team"
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.audit_2nf,
        audits.audit_4nf,
        cells.renest_list_attributes,
        intake.csv_file_intake_report,
        quality.list_dependency_conflicts,
        splits.check_lossless_splits,
        splits.rejoin_normalized_orders,
        warehouse.customer_allergens_from_normalized,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, data_root, plan_of, job):
    plan = plan_of(job(spark, str(data_root / "sf0.001")))
    assert not re.search("CartesianProduct|NestedLoop|Python|InArrow|InPandas", plan)


def test_all_dependencies_are_checked_in_one_scan(spark, data_root, plan_of):
    orders_df = CAFE_ORDERS.read(spark, str(data_root / "sf0.001"))
    plan = plan_of(check_fds(orders_df, CAFE_ORDERS.declared.fds))
    assert plan.count("ReadSchema") == 1 and "Join" not in plan


def test_table_from_three_step_decomposition_needs_one_pruned_scan_and_one_shuffle(
    spark, data_root, plan_of
):
    result = build_3nf_tables(spark, str(data_root / "sf0.001"), CAFE_ORDERS)
    plan = plan_of(result.table("customer_id_relation").df)
    assert "ReadSchema: struct<customer_id:bigint,customer_name:string>" in plan
    assert plan.count("hashpartitioning") == 1


def test_natural_join_splits_skewed_partition(skewed, plan_of):
    teams_df = project(
        skewed.selectExpr("team", "team + 1 AS floor"), ["team", "floor"]
    )
    result_df = natural_join([teams_df, skewed.distinct()]).selectExpr(
        "sum(id + floor)"
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize(("place", "hot_joins"), [(0, 2), (2, 1)])
def test_consecutive_joins_on_same_key_split_skewed_partition(
    skewed, plan_of, place, hot_joins
):
    skewed.sparkSession.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    dfs = [
        skewed.selectExpr("team", f"-team AS {name}").distinct()
        for name in ("wing", "desk")
    ]
    dfs.insert(place, skewed)
    result_df = natural_join(dfs).selectExpr("count(*)", "sum(id + wing + desk)")
    assert result_df.collect()[0][0] == 200_000
    assert (
        plan_of(result_df).split("== Initial Plan ==")[0].count("skew=true")
        == hot_joins
    )


def test_lossless_check_on_projections_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(60).selectExpr("id % 3 AS a", "id % 4 AS b", "id % 5 AS c")
    cyclic_components = [["a", "b"], ["b", "c"], ["a", "c"]]
    assert (
        check_lossless(df.mapInArrow(count_rows, df.schema), cyclic_components)
        .first()
        .lossless
    )
    assert rows_read.value == 60


def test_fd_violations_splits_skewed_partition(skewed, plan_of):
    result_df = fd_violations(skewed, [("team", "id")]).selectExpr(
        "sum(id + n_rows + n_variants)"
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_only_small_tables_are_repartitioned(spark, plan_of):
    assert "Exchange" in plan_of(spread(spark.range(1000, numPartitions=1)))
    assert "Exchange" not in plan_of(spread(spark.range(10**9, numPartitions=1)))


def test_sketches_are_merged_by_partition_group_then_by_tag(skewed, plan_of):
    for estimate_df in (
        estimate_pair_strengths(skewed),
        estimate_heavy_hitters(skewed, "team"),
    ):
        assert re.findall(r"hashpartitioning\((_[a-z]+)", plan_of(estimate_df)) == [
            "_team",
            "_tag",
        ]


def test_duplicates_are_counted_after_shuffle_and_partitions_scale_with_input(
    spark, plan_of
):
    def count_partitions(n_rows):
        plan = plan_of(
            deduplicate(spark.range(n_rows).selectExpr("string(id) AS text"), "copies")
        )
        assert plan.rindex(") Exchange") < plan.index(") HashAggregate")
        return int(re.search(r"hashpartitioning\(text#\d+, (\d+)\)", plan)[1])

    assert count_partitions(2**30) == 8 * count_partitions(2**27)
