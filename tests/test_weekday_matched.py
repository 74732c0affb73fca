"""The weekday-matched nodal summary on rows made up for the test."""

from __future__ import annotations

from gridimpact.plans.impact import nodal_impact_weekday_matched

SCHEMA = "reading_id long, received_at timestamp, source_file string, location string, interval_start_local string, lmp double, spp double, congestion double, loss double"


def test_only_the_events_weekday_is_baseline(spark, tmp_path):
    def row(location, day, price, time="11:00:00Z"):
        return (None, None, "caiso.csv", location, f"{day}T{time}", price, None, 1.0, None)

    rows = [
        row("a", "2025-10-26", 30.0), row("a", "2025-10-19", 10.0), row("a", "2025-10-19", 10.0), row("a", "2025-11-02", 40.0),
        row("a", "2025-11-09", float("nan")), row("a", "2025-10-25", 900.0), row("a", "2025-10-12", 900.0, "13:00:01Z"),
        row("b", "2025-10-27", 5.0), row("c", "2025-10-26", 7.0), row(None, "2025-10-26", 7.0),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/season_prices.parquet")
    found = {r.location: r for r in nodal_impact_weekday_matched(spark, str(tmp_path)).collect()}
    assert set(found) == {"a", "c"}
    a, c = found["a"], found["c"]
    assert (a.game_price, a.baseline_price, a.price_delta, a.price_pct_change, a.baseline_dates) == (30.0, 20.0, 10.0, 50.0, 2)
    assert (a.baseline_congestion, a.congestion_delta, a.baseline_loss) == (1.0, 0.0, None)
    assert (c.game_price, c.baseline_price, c.price_delta, c.baseline_dates) == (7.0, None, None, 0)
