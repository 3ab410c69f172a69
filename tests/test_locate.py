"""Tests for filtering, scoring and locating readings against hand-computed results."""

import pytest

from earshot import Rules, schemas
from earshot.operators import admission, locate
from tests.builders import at, beacon, fix, make_df, add_row_ids, make_reading, sniffer
from tests.compare import assert_rows_equal

READINGS = [
    make_reading(1, 1, -60, 1),
    make_reading(1, 1, -70, 2),
    make_reading(1, 2, -50, 3),
    make_reading(1, 2, -90, 9.999),
    make_reading(1, 2, -80, 10),
    make_reading(1, 2, -65, 31),
    # An outlier distinguishes the mean from the median.
    *(make_reading(2, 1, rssi, 1) for rssi in (-50, -52, -99)),
    *(make_reading(2, 2, rssi, 4) for rssi in (-60, -62)),
    # An odd reading count distinguishes the median from the legacy median.
    *(make_reading(3, 1, rssi, 1) for rssi in (-50, -52)),
    make_reading(3, 2, -90, 3),
    # Two sniffers tie on score.
    make_reading(4, 2, -55, 1),
    make_reading(4, 1, -55, 2),
]


@pytest.mark.parametrize(
    ("method", "second", "third"),
    [("mean", 2, 1), ("median", 1, 1), ("median_legacy", 1, 2)],
)
def test_each_method_selects_expected_sniffer(spark, method, second, third):
    fixes_df = locate.locate(
        make_df(spark, add_row_ids(READINGS), schemas.READING_SCHEMA), method
    )
    common_fixes = [
        fix(1, 1, 9.999),
        fix(1, 2, 19.999),
        fix(1, 2, 39.999),
        fix(4, 1, 9.999),
    ]
    assert_rows_equal(
        fixes_df, [*common_fixes, fix(2, second, 9.999), fix(3, third, 9.999)]
    )


@pytest.mark.parametrize("method", ["mean", "median"])
def test_result_is_invariant_to_order_partitioning_and_duplicated_input(spark, method):
    original_df = make_df(spark, add_row_ids(READINGS), schemas.READING_SCHEMA)
    duplicated_df = make_df(
        spark, add_row_ids(READINGS[::-1] * 2), schemas.READING_SCHEMA
    ).repartition(5)
    assert_rows_equal(
        locate.locate(duplicated_df, method), locate.locate(original_df, method)
    )


@pytest.mark.parametrize("method", ["max", "Mean", ""])
def test_rejects_unknown_methods(method):
    with pytest.raises(ValueError, match="unknown method"):
        locate.get_score_aggregate(method)


def test_window_length_is_configurable(spark):
    readings_df = make_df(spark, add_row_ids(READINGS[:6]), schemas.READING_SCHEMA)
    fixes_df = locate.locate(readings_df, rules=Rules(window_s=30))
    assert_rows_equal(fixes_df, [fix(1, 1, 29.999), fix(1, 2, 59.999)])


@pytest.mark.parametrize("bad", [{"window_s": 0}, {"expiry_s": -1}, {"grace_s": -1}])
def test_rejects_invalid_rules(bad):
    with pytest.raises(ValueError):
        Rules(**bad)


def test_only_exact_prefixes_pass_the_filter(spark):
    valid_rows = [(beacon(1), sniffer(1)), ("18:7a:93:", "b8:27:eb:zz")]
    unmatched_addrs = ["aa:bb:cc:00", "18:7A:93:00", "18:7a:93", " 18:7a:93:"]
    invalid_rows = [
        (beacon(1), "dd:ee:ff:00:00:05"),
        *((addr, sniffer(1)) for addr in unmatched_addrs),
    ]
    addresses_df = make_df(
        spark, valid_rows + invalid_rows, "adv_addr string, sniffer_addr string"
    )
    assert_rows_equal(admission.filter_own_readings(addresses_df), valid_rows)


def test_lateness_thresholds_are_exact_to_the_millisecond(spark):
    expected_reasons = {-7.001: "future", -7: None, 19.999: None, 20: "late"}
    rows = [
        (at(3), at(publish_s), reason) for publish_s, reason in expected_reasons.items()
    ]
    rows.append((at(3), None, None))
    timestamps_df = make_df(
        spark, rows, "event_time timestamp, publish_time timestamp, reason string"
    )
    assert_rows_equal(
        timestamps_df.withColumn("reason", admission.discard_reason()), rows
    )
