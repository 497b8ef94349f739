"""Hand-computed edge cases for time window boundaries, rounding and ties."""

import math
from datetime import date, datetime, timedelta

import pytest

from coinloom.plans.corrections.impact import count_correction_effects
from coinloom.plans.exchanges.history import join_revisions_as_of
from coinloom.plans.exports.by_volume import get_top_records_by_volume
from coinloom.plans.exports.extracts import round_to_standard_precision
from coinloom.plans.markets.anomalies import find_bursts
from coinloom.plans.markets.mining import daily_energy_use
from coinloom.plans.prices.candles import build_daily_candles
from coinloom.plans.prices.closes import get_daily_closes
from coinloom.plans.prices.index import compute_chain_linked_index, compute_market_betas
from coinloom.plans.prices.outliers import find_outliers
from coinloom.plans.prices.quotes import (
    compute_hourly_spreads,
    convert_to_reference_coin,
)
from coinloom.plans.prices.trends import compute_max_drawdowns
from coinloom.plans.quality.drift import measure_drift
from coinloom.plans.quality.gaps import find_missing_ids, find_inactivity_gaps
from coinloom.plans.quality.reconciliation import reconcile
from coinloom.plans.quality.relays import find_relayed_groups
from coinloom.plans.uploads.audit import audit_files
from coinloom.plans.volumes.surges import find_surges
from tests.building import make_dataframe, make_record
from tests.comparing import assert_same_rows, collect_rows

MIDNIGHT = datetime(2025, 3, 9)
INSTANT = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)


def make_records_at_offsets(offsets, first_id=1, **overrides) -> list[dict]:
    """Build one record per offset from midnight, identical except for id and timestamp."""
    id_offsets = enumerate(offsets, start=first_id)
    return [
        make_record(n, timestamp=MIDNIGHT + offset, **overrides)
        for n, offset in id_offsets
    ]


def test_relays_are_grouped_across_midnight_up_to_five_minutes_apart(spark):
    records = [
        *make_records_at_offsets([-5 * MINUTE, 0 * MINUTE], 1, crypto_type="Before"),
        *make_records_at_offsets(
            [-INSTANT, 5 * MINUTE - INSTANT], 11, crypto_type="After"
        ),
        *make_records_at_offsets([-INSTANT, 5 * MINUTE], 21, crypto_type="Too far"),
        *make_records_at_offsets(
            [4 * step * MINUTE for step in range(-3, 4)], 31, crypto_type="Chain"
        ),
    ]
    chain = [(n, 31, 7) for n in range(31, 38)]
    expected = [(1, 1, 2), (2, 1, 2), (11, 11, 2), (12, 11, 2), *chain]
    assert (
        sorted(collect_rows(find_relayed_groups(make_dataframe(spark, records))))
        == expected
    )


def test_surge_lookback_window_includes_start_and_excludes_end(any_scale):
    in_window = make_records_at_offsets([-DAY] * 4 + [-INSTANT], volume_usd=10.0)
    before_window = make_records_at_offsets([-DAY - INSTANT], 10, volume_usd=1e18)
    at_threshold = make_records_at_offsets([0 * DAY], 20, volume_usd=50.0)
    surge = make_records_at_offsets([0 * DAY], 21, volume_usd=50.01)
    surges_df = find_surges(
        make_dataframe(any_scale, in_window * 2 + before_window + at_threshold + surge)
    )
    assert collect_rows(surges_df) == [(21, "Aurel", MIDNIGHT, 50.01, 5, 10.0)]


def test_reference_price_is_valid_for_exactly_one_day(spark):
    reference_records = make_records_at_offsets(
        [0 * DAY] * 5, crypto_type="Lead", price_usd=50.0
    )
    other_records = make_records_at_offsets([-INSTANT, 0 * DAY, DAY, DAY + INSTANT], 11)
    converted_df = convert_to_reference_coin(
        make_dataframe(spark, reference_records + other_records * 3)
    )
    actual = sorted(
        collect_rows(
            converted_df.select("record_id", "lead_record_id", "price_in_lead")
        )
    )
    assert actual == [(11, None, None), (12, 5, 2.0), (13, 5, 2.0), (14, None, None)]


def test_gap_of_exactly_thirty_minutes_does_not_split_burst(spark):
    offsets = [0 * HOUR, HOUR / 2, HOUR, 1.5 * HOUR + INSTANT]
    bursts_df = find_bursts(
        make_dataframe(spark, make_records_at_offsets(offsets, is_anomaly=True) * 3)
    )
    assert collect_rows(bursts_df) == [
        ("Harbour", MIDNIGHT, MIDNIGHT + HOUR, 3, 1, 15_000.0)
    ]


def test_inactivity_gap_must_exceed_six_hours(spark):
    records_df = make_dataframe(
        spark, make_records_at_offsets([0 * HOUR, 6 * HOUR, 12 * HOUR + INSTANT])
    )
    [(_, gap_start, _, hours)] = collect_rows(find_inactivity_gaps(records_df))
    assert (gap_start, hours) == (MIDNIGHT + 6 * HOUR, pytest.approx(6))


def test_missing_id_range_can_span_full_int64_range(spark):
    ranges_df = find_missing_ids(
        make_dataframe(spark, [make_record(-(2**63)), make_record(2**63 - 1)])
    )
    assert collect_rows(ranges_df.select("first_missing", "last_missing")) == [
        (1 - 2**63, 2**63 - 2)
    ]


def test_rounds_shortest_decimal_representation_half_away_from_zero(spark):
    prices = {1.005: 1.01, 2.675: 2.68, -0.125: -0.13, math.inf: math.inf}
    records_df = make_dataframe(
        spark, [make_record(n, price_usd=price) for n, price in enumerate(prices)]
    )
    rounded_df = round_to_standard_precision(records_df).select(
        "record_id", "price_usd"
    )
    assert sorted(collect_rows(rounded_df)) == list(enumerate(prices.values()))


def make_daily_trades(spark, **coins):
    """Build trades from each coin's (quantity, daily prices), skipping days without a price."""
    trades = [
        dict(
            crypto_type=coin,
            timestamp=MIDNIGHT + n * DAY,
            price_usd=p,
            volume_usd=quantity * p,
        )
        for coin, (quantity, prices) in coins.items()
        for n, p in enumerate(prices)
        if p
    ]
    return make_dataframe(
        spark, [make_record(n, **trade) for n, trade in enumerate(trades)]
    )


def test_index_has_no_chain_drift_when_prices_oscillate(spark):
    trades_df = make_daily_trades(
        spark, A=(3, [100.0, 200.0] * 40), B=(1, [200.0, 100.0] * 40)
    )
    index = sorted(
        collect_rows(compute_chain_linked_index(build_daily_candles(trades_df)))
    )
    assert index[0] == (MIDNIGHT.date(), 0, None, 100.0)
    assert [level for *_, level in index] == pytest.approx([100.0, 140.0] * 40)


def test_index_is_unchanged_by_new_coin_and_forward_fills_gaps(spark):
    trades_df = make_daily_trades(
        spark, Old=(1, [10.0, None, None, 30.0]), New=(2, [None, 5.0, 5.0, 5.0])
    )
    index = sorted(
        collect_rows(compute_chain_linked_index(build_daily_candles(trades_df)))
    )
    assert [coin_count for _, coin_count, _, _ in index] == [0, 1, 2, 2]
    assert [level for *_, level in index] == pytest.approx([100.0, 100.0, 100.0, 200.0])


def test_beta_is_two_for_coin_with_double_the_market_returns(spark):
    market_prices = [2.0 + math.sin(n) for n in range(50)]
    trades_df = make_daily_trades(
        spark,
        Market=(1e9, market_prices),
        Keen=(1, [p * p for p in market_prices]),
        Thin=(1, [1.0, 2.0]),
    )
    betas = dict(
        collect_rows(
            compute_market_betas(build_daily_candles(trades_df)).select(
                "crypto_type", "beta"
            )
        )
    )
    assert betas == pytest.approx({"Market": 1.0, "Keen": 2.0, "Thin": None})


@pytest.mark.parametrize("ids", [[2, 54], [*range(1, 20), 54], range(1, 60)])
def test_top_records_by_volume_are_complete_for_small_tables(spark, ids):
    records_df = make_dataframe(
        spark, [make_record(n, volume_usd=100.0 - n) for n in ids] * 2
    )
    actual = collect_rows(
        get_top_records_by_volume(records_df).select("position", "record_id")
    )
    assert actual == list(enumerate(ids[:20], start=1))


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    trades_df = make_daily_trades(
        spark, Falls=(1, [8.0, 8.0, 2.0, 7.0, 2.0, 8.0]), Rises=(1, [1.0])
    )
    first_day, third_day, last_day = (MIDNIGHT.date() + n * DAY for n in (0, 2, 5))
    assert sorted(collect_rows(compute_max_drawdowns(get_daily_closes(trades_df)))) == [
        ("Falls", first_day, 8.0, third_day, 2.0, 0.75, last_day),
        ("Rises", first_day, 1.0, first_day, 1.0, 0.0, None),
    ]


def test_outlier_detection_requires_five_records_and_nonzero_mad(any_scale):
    prices_by_coin = {
        "Even": [1, 2, 3, 4, 5, 20],
        "Few": [1, 2, 3, 99],
        "Flat": [1, 1, 1, 1, 99],
    }
    quotes = [
        (coin, float(price))
        for coin, prices in prices_by_coin.items()
        for price in prices
    ]
    records = [
        make_record(n, crypto_type=coin, price_usd=p)
        for n, (coin, p) in enumerate(quotes)
    ]
    actual = collect_rows(find_outliers(make_dataframe(any_scale, records * 2)))
    assert_same_rows(actual, [(5, "Even", 20.0, 3.5, 0.6745 * 16.5 / 1.5, False)])


def test_drift_between_adjacent_months_handles_tied_values(any_scale):
    prices_by_month = {1: [1, 2, 2, 3], 2: [2, 2, 2, 2, 9], 4: [7]}
    quotes = [
        (datetime(2025, month, 1), float(p))
        for month, prices in prices_by_month.items()
        for p in prices
    ]
    records = [
        make_record(n, timestamp=ts, price_usd=price)
        for n, (ts, price) in enumerate(quotes)
    ]
    drift_df = measure_drift(make_dataframe(any_scale, records), ["price_usd"])
    assert_same_rows(
        collect_rows(drift_df), [("price_usd", date(2025, 2, 1), 5, 4, 0.25)]
    )


def test_hourly_spread_uses_latest_quote_per_exchange(spark):
    records = [
        *make_records_at_offsets([0 * HOUR], 1, exchange="C", price_usd=1.0),
        *make_records_at_offsets([0 * HOUR], 2, exchange="C", price_usd=6.0),
        *make_records_at_offsets([HOUR - INSTANT], 3, exchange="B", price_usd=4.0),
        *make_records_at_offsets([MINUTE, HOUR], 4, exchange="A", price_usd=4.0),
    ]
    spreads_df = compute_hourly_spreads(make_dataframe(spark, records))
    assert collect_rows(spreads_df) == [("Aurel", MIDNIGHT, 3, "A", 4.0, "C", 6.0, 1.5)]


def test_reconciliation_uses_latest_delivery_and_treats_nans_as_equal(spark):
    nan_and_null = {"price_usd": math.nan, "hq": None}
    deliveries = [
        make_record(2),
        make_record(2, **nan_and_null),
        make_record(3, **nan_and_null),
        make_record(4),
    ]
    feed = [
        row | {"delivery_id": n, "received_at": MIDNIGHT}
        for n, row in enumerate(deliveries)
    ]
    records_df = make_dataframe(
        spark, [make_record(1), make_record(2, **nan_and_null), make_record(3)] * 2
    )
    assert sorted(
        collect_rows(reconcile(records_df, make_dataframe(spark, feed, "market_feed")))
    ) == [
        (1, "table_only", None, None),
        (2, "same", None, 1),
        (3, "different", "hq,price_usd", 2),
        (4, "feed_only", None, 3),
    ]


def test_as_of_join_treats_valid_from_as_inclusive(spark):
    hq_history = [(MIDNIGHT, "Overruled"), (MIDNIGHT, "Quay"), (MIDNIGHT + DAY, None)]
    revisions = [
        {"revision_id": n, "exchange": "Harbour", "valid_from": valid_from, "hq": hq}
        for n, (valid_from, hq) in enumerate(hq_history)
    ]
    records_df = make_dataframe(
        spark, make_records_at_offsets([-INSTANT, 0 * DAY, DAY - INSTANT, DAY]) * 2
    )
    enriched_df = join_revisions_as_of(
        records_df, make_dataframe(spark, revisions, "exchange_revisions")
    )
    actual = sorted(collect_rows(enriched_df.select("record_id", "revision_id", "hq")))
    assert actual == [(1, None, None), (2, 1, "Quay"), (3, 1, "Quay"), (4, 2, None)]


def test_upload_is_duplicate_only_if_line_order_matches(spark):
    # Synthetic CSV lines, deliberately malformed.
    body = ["1,2", "", '3,"4', "5"]
    files = {1: body, 2: body[::-1], 3: body, 4: []}
    lines = [
        {"file_id": file_id, "line_no": file_id * n, "line_text": text}
        for file_id, texts in files.items()
        for n, text in enumerate(["record_id,Hq", *texts])
    ]
    assert sorted(
        collect_rows(audit_files(make_dataframe(spark, lines, "landing_lines")))
    ) == [
        (1, 4, 1, 2, 13, 1, None),
        (2, 4, 1, 2, 13, 1, None),
        (3, 4, 1, 2, 13, 1, 1),
        (4, 0, 0, 0, 13, 1, None),
    ]


def test_power_reading_carries_forward_across_midnight_until_stale(any_scale):
    records = [
        *make_records_at_offsets([-6 * HOUR], 1, energy_consumption_kw=100.0) * 3,
        *make_records_at_offsets([-6 * HOUR], 2, energy_consumption_kw=300.0),
        *make_records_at_offsets([3 * DAY, 9 * DAY], 3, energy_consumption_kw=10.0),
    ]
    assert sorted(
        collect_rows(daily_energy_use(make_dataframe(any_scale, records)))
    ) == [
        ("Aurel", date(2025, 3, 8), 6.0, 1_200.0, 200.0),
        ("Aurel", date(2025, 3, 9), 18.0, 3_600.0, 200.0),
        ("Aurel", date(2025, 3, 12), 24.0, 240.0, 10.0),
    ]


def test_correction_is_counted_once_per_changed_column(spark):
    changes = [
        make_record(1, op="upsert", price_usd=None, hq="Elsewhere"),
        make_record(2, op="upsert"),
        make_record(3, op="delete"),
        make_record(4, op="upsert"),
    ]
    change_log = [
        row | {"change_id": n, "changed_at": MIDNIGHT} for n, row in enumerate(changes)
    ]
    records_df = make_dataframe(
        spark, [make_record(1), make_record(2), make_record(3)] * 2
    )
    effects_df = count_correction_effects(
        records_df, make_dataframe(spark, change_log, "record_changes")
    )
    expected = [
        ("Harbour", effect, 1) for effect in ("confirmed", "deleted", "hq", "price_usd")
    ]
    assert sorted(collect_rows(effects_df)) == expected
