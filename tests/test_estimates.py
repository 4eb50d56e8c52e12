"""Test that sketch-based estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.reports import estimates
from tests.results import query_common_tables, rows
from tests.shop import MARCH, MAY, Shop, make_event, session


@pytest.fixture(scope="module", params=["sample", "odd", "crowd", "empty"])
def source(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.1")
    if request.param == "odd":
        return request.getfixturevalue("odd_scans")
    shop = Shop(tmp_path_factory.mktemp(request.param))
    if request.param == "crowd":
        # Exceed every sketch's capacity and include users near the heavy-hitter thresholds.
        users = [f"once{n}" for n in range(60_000)]
        users += ["guest"] * 30_000 + ["just heavy"] * 91 + ["just light"] * 45
        sessions = [
            session(f"s{n}", seconds=n % 7_001, user_id=u) for n, u in enumerate(users)
        ]
        events = [
            make_event(f"e{n}", details={"user_id": u}) for n, u in enumerate(users)
        ]
        shop.scan(MARCH, user_sessions=sessions, event_logs=events)
    return shop.path


def test_active_user_estimates_are_within_five_percent(spark, source):
    query = """
        SELECT grain, date_trunc(grain, day)::DATE, count(DISTINCT user_id)
        FROM (SELECT day, user_id, unnest(['day', 'week', 'month']) AS grain FROM loaded_sessions)
        GROUP BY ALL
    """
    actual = rows(estimates.approx_active_users(spark, source))
    for (*period, estimate), (*expected_period, exact) in zip(
        actual, query_common_tables(source, query), strict=True
    ):
        assert period == expected_period
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_duration_quantiles_are_observed_values_within_rank_error(spark, source):
    query = """
        SELECT strftime(day, '%Y-%m'), device_type, count(*), list(seconds ORDER BY seconds)
        FROM loaded_sessions GROUP BY ALL
    """
    actual = rows(estimates.approx_duration_quantiles(spark, source))
    for row, (month, device, n, durations) in zip(
        actual, query_common_tables(source, query), strict=True
    ):
        assert row[:3] == (month, device, n)
        for quantile, value in zip(
            estimates.DURATION_QUANTILES.values(), row[3:], strict=True
        ):
            assert value in durations
            assert bisect_left(durations, value) <= (quantile + 0.005) * n + 1
            assert bisect_right(durations, value) >= (quantile - 0.005) * n - 1


def test_finds_all_heavy_hitters_and_excludes_infrequent_users(
    spark, source, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(estimates, "TASKS_PER_SKETCH", 2)
    query = "SELECT details.user_id AS id, count(*) FROM loaded_events WHERE id NOTNULL GROUP BY 1"
    exact_counts = dict(query_common_tables(source, query))
    total = sum(exact_counts.values())

    estimated_counts = dict(rows(estimates.approx_heavy_users(spark, source)))
    assert estimated_counts.keys() >= {
        user for user, count in exact_counts.items() if count >= 0.001 * total
    }
    for user, estimate in estimated_counts.items():
        assert (
            exact_counts[user] >= 0.0005 * total >= abs(estimate - exact_counts[user])
        )


def test_incremental_run_retains_sketches_for_days_missing_from_source(
    spark, shop, warehouse, tmp_path
):
    shop.scan(MARCH, user_sessions=[session("s1", "2024-01-10")])
    estimates.approx_active_users(spark, shop.path, warehouse.path)
    later_shop = Shop(tmp_path / "later").scan(
        MAY, user_sessions=[session("s2", "2024-04-10")]
    )
    active_users_df = estimates.approx_active_users(
        spark, later_shop.path, warehouse.path
    )
    monthly_df = active_users_df.filter("grain = 'month'")
    assert [(start.month, user_count) for _, start, user_count in rows(monthly_df)] == [
        (1, 1),
        (4, 1),
    ]
    table = warehouse.table(estimates.USER_SKETCHES.table)
    assert table.version(2).changed_since(table.version(1)) == ["2024-04-01"]
