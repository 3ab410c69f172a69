"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from earshot.catalog import all_queries


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name: str) -> str:
        all_queries()[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    # Disable automatic broadcast joins so that the plans do not depend on table size.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_locate_uses_column_pruning_predicate_pushdown_and_partial_aggregation(plan_of):
    plan = plan_of("locate_mean")
    assert (
        "StringStartsWith(adv_addr,18:7a:93:), StringStartsWith(sniffer_addr,b8:27:eb:)"
        in plan
    )
    assert (
        "struct<rssi:int,adv_addr:string,sniffer_addr:string,event_time:timestamp>"
        in plan
    )
    assert "partial_avg" in plan and "partial_min_by" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    {
        "device_filter": 0,
        "decode_snapshot": 0,
        "latest_position": 1,
        "sniffer_scores": 1,
        "update_log": 2,
        "locate_mean": 2,
        "locate_median": 2,
        "method_comparison": 2,
        "fix_confidence": 2,
        "late_data_corrections": 2,
        "beacon_stays": 3,
    }.items(),
)
def test_core_queries_stay_in_jvm_with_expected_shuffle_count(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Cartesian|NestedLoop", plan
    )


def test_filters_on_decoded_fields_do_not_reparse_json(plan_of):
    assert plan_of("locate").count("from_json(StructField(rssi,DoubleType") == 1


def test_loan_enrichment_uses_one_join_and_one_history_scan(plan_of):
    plan = plan_of("holder_daily_presence")
    assert len(re.findall(r"^\(\d+\) \w+Join", plan, re.MULTILINE)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 5
    assert plan.count("fix_history.parquet") == 1
