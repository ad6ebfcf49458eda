"""Corrected store cards: hand-worked rows, and each date against two single runs."""

import datetime as dt

from storepulse import jobs
from storepulse.sources.warehouse import Warehouse
from tests.builders import sale, write_tables
from tests.compare import data_dir


def test_late_sales_change_only_the_cards_they_reach(spark, tmp_path):
    def at(text):
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)

    sales = [
        sale("2023-03-10", 1, "21_a", 100.0, synced_at=at("2023-03-10T20:00:00")),
        sale("2023-03-11", 1, "21_a", 10.0, synced_at=at("2023-03-12T06:00:00")),   # just in time
        sale("2023-03-10", 1, "21_a", 5.0, synced_at=at("2023-03-12T06:00:01")),    # after two sendings
        sale("2023-03-12", 1, "21_a", 1.0, synced_at=at("2023-03-12T20:00:00")),
        sale("2023-03-11", 2, "31_a", 7.0, synced_at=at("2023-03-20T00:00:00")),    # no card when sent
        sale("2023-03-12", 3, "41_a", 9.0, synced_at=at("2023-03-12T20:00:00")),
        sale("2023-03-12", 3, "41_a", -9.0, synced_at=at("2023-03-14T20:00:00")),   # returned later
        sale("2023-04-10", 1, "21_a", 2.0, synced_at=at("2023-04-10T20:00:00")),    # all earlier ones were known
    ]
    days = [dt.date(2023, 3, d) for d in (10, 11, 12)] + [dt.date(2023, 4, 10)]
    root = write_tables(spark, str(tmp_path), {"sales_details": sales, "target_till_dec": [
        {"date": d, "store": s, "daytargetmultiplier": 50.0} for d in days for s in (1, 2, 3)]})
    rows = jobs.store_card_corrections(spark, root, "2023-03-01", "2023-04-30").collect()
    got = {(r.date.isoformat(), r.store): tuple(r)[2:7] for r in rows}
    assert got == {
        ("2023-03-10", 1): ("changed", 100, 105, 100, 105),
        ("2023-03-11", 1): ("changed", 10, 10, 110, 115),
        ("2023-03-11", 2): ("added", None, 7, None, 7),
        ("2023-03-12", 3): ("withdrawn", 9, None, 9, None)}


def test_each_date_equals_two_single_runs(spark):
    for source in ("odd", "sf0.001"):
        root = data_dir(source)
        first, last = dt.date(2026, 10, 30), dt.date(2026, 11, 2)
        found = jobs.store_card_corrections(spark, root, first, last, "05:30").collect()
        assert found
        for i in range(4):
            day = first + dt.timedelta(days=i)
            sending = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(5, 30), dt.timezone.utc)
            wh = Warehouse(spark, root)
            sent, now = ({r.store: r for r in jobs.daily_store_scorecard(spark, w, day).collect()}
                         for w in (wh.as_of(sending), wh))
            want = {s for s in sent.keys() | now.keys() if sent.get(s) != now.get(s)}
            got = {r.store: r for r in found if r.date == day}
            assert got.keys() == want, (source, day)
            for store, r in got.items():
                for side, rows in (("sent", sent), ("now", now)):
                    for c in ("amount", "amount_mtd", "amount_lmtd"):
                        assert r[f"{c}_{side}"] == (rows[store][c] if store in rows else None)


def test_both_versions_come_from_one_scan_of_the_sales(spark):
    from tests.compare import plan_text

    plan = plan_text(jobs.store_card_corrections(spark, data_dir("sf0.001"), "2026-11-01", "2026-11-30"))
    assert sum("sales_details" in line and "Location" in line for line in plan.splitlines()) == 1
