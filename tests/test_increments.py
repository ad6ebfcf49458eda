"""Totals kept load by load, the record of sent messages and the shared stream. All rows are made up."""

import datetime as dt
import glob

from storepulse import jobs
from storepulse.plans.daily_totals import DailyTotals
from storepulse.sources.warehouse import Warehouse
from tests.builders import sale, write_tables
from tests.compare import data_dir, normalized

UTC = dt.timezone.utc


def _same_as_a_full_run(spark, kept, root):
    for kind, job in (("store_daily", jobs.store_daily_sales), ("employee_daily", jobs.employee_daily_sales)):
        assert normalized(kept.read(kind).collect()) == normalized(job(spark, root).collect()), kind


def test_a_load_rewrites_only_the_dates_it_touches(spark, tmp_path):
    def at(day, hour=20):
        return dt.datetime(2023, 3, day, hour, tzinfo=UTC)

    root = write_tables(spark, str(tmp_path / "raw"), {"sales_details": [
        sale("2023-03-01", 1, "21_a", 10.9, synced_at=at(1)), sale("2023-03-02", 1, "21_a", 5.0, synced_at=at(2)),
        sale("2023-03-02", 200, "x", 7.0, synced_at=at(2)), sale("2023-03-02", None, "21_a", 99.0, synced_at=at(2)),
        sale("2023-03-01", 1, "21_b", 2.0, synced_at=at(3)), sale("2023-03-01", 1, "21_b", 2.0, synced_at=at(3))]})
    sales, kept = Warehouse(spark, root).sales_details, DailyTotals(spark, str(tmp_path / "kept"))
    assert kept.load(sales, at(2, 23))
    first = set(glob.glob(f"{kept.root}/store_daily/*/billdate=*"))
    assert len(first) == 2
    assert not kept.load(sales, at(2, 23))  # repeated: nothing counts twice
    assert kept.load(sales)
    new = set(glob.glob(f"{kept.root}/store_daily/*/billdate=*")) - first
    assert [path.rsplit("=", 1)[1] for path in new] == ["2023-03-01"]
    _same_as_a_full_run(spark, kept, root)
    assert sorted(tuple(r)[:1] + (r.billdate.day,) + tuple(r)[2:] for r in kept.log().collect()) == [
        (1, 1, 1, 10, 10), (1, 2, 2, 12, 12), (2, 1, 2, 4, 14)]
    assert kept.load(sales) and kept.log().count() == 3  # nothing new


def test_a_load_stopped_before_its_marker_is_repeated_whole(spark, tmp_path, monkeypatch):
    import pytest

    root, kept = data_dir("odd"), DailyTotals(spark, str(tmp_path))
    sales = Warehouse(spark, root).sales_details
    kept.load(sales, dt.datetime(2026, 11, 1, tzinfo=UTC))
    with monkeypatch.context() as stopped:
        stopped.setattr(kept, "_write_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            kept.load(sales)
    kept.load(sales)
    _same_as_a_full_run(spark, kept, root)


def test_cutting_loads_elsewhere_gives_the_same_totals(spark, tmp_path):
    root = data_dir("sf0.001")
    times = ["2026-09-20T01:00:00", "2026-10-31T23:59:59", "2026-12-24T12:00:00"]
    jobs.incremental_daily_totals(spark, root, times, str(tmp_path))
    _same_as_a_full_run(spark, DailyTotals(spark, str(tmp_path)), root)


def test_only_new_and_changed_cards_are_sent(spark, tmp_path):
    day, out = dt.date(2023, 3, 30), str(tmp_path / "out")
    early, late = (dt.datetime(2023, 3, 30 + i, 20, tzinfo=UTC) for i in (0, 1))
    tables = {
        "sales_details": [sale("2023-03-30", 1, "21_a", 10.0, synced_at=early),
                          sale("2023-03-30", 2, "22_a", 10.0, synced_at=early),
                          sale("2023-03-30", 2, "23_a", 10.0, synced_at=late)],
        "target_till_dec": [{"date": day, "store": s, "daytargetmultiplier": 5.0} for s in (1, 2)],
        "store_master": [{"storecode": s, "branch": f"b{s}", "phonenumber": p, "row_seq": s}
                         for s, p in ((1, 5550000001.0), (2, 5550000002.0))],
        "employeedata": [{"empcode": str(c), "wtspnumber": p, "row_seq": c}
                         for c, p in ((21, None), (22, 5550000022.0), (23, 5550000023.0))]}
    wh = Warehouse(spark, write_tables(spark, str(tmp_path / "a"), tables))

    def send(source):
        return {r.card_key: r.reason for r in jobs.send_card_messages(spark, source, day, output_root=out).collect()}

    assert send(wh.as_of(early)) == {"b1": "first", "b2": "first", "22": "first"}  # 21 has no phone
    assert send(wh.as_of(early)) == {}
    assert send(wh) == {"b2": "changed", "23": "first"}
    tables["store_master"][0]["phonenumber"] = 5550000009.0
    moved = write_tables(spark, str(tmp_path / "b"), tables)
    assert send(moved) == {"b1": "changed"}
    assert send(moved) == {}


def test_a_second_report_date_reads_no_sales_file_again(spark, tmp_path):
    root, base, out = data_dir("sf0.001"), str(tmp_path / "streams"), str(tmp_path / "out")
    for day in (dt.date(2026, 12, 15), dt.date(2026, 11, 30)):
        live = jobs.live_employee_scorecard(spark, root, day, base, out)
        want = jobs.daily_employee_scorecard(spark, root, day, publish=False)
        assert normalized(live.collect()) == normalized(want.collect())
        assert len(glob.glob(f"{base}/*/checkpoint/offsets/[0-9]*")) == 1
