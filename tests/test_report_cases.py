"""Report edge cases on a small warehouse the test builds.

Names, logins and phone numbers below are made up for the test.
"""

import datetime as dt
import json

import pytest

from storepulse import jobs
from storepulse.plans.daily_run import KINDS
from storepulse.sources.snapshots import SnapshotStore
from tests.builders import sale, write_tables

D = dt.date(2023, 3, 30)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("cases"))
    sales = [
        sale("2023-03-30", 1, "21_a", 4244.0, 100, 10),      # employee ASP 42.44
        sale("2023-03-30", 1, None, 50.0, 1, 1),             # no login: store only
        sale("2023-03-30", None, "21_a", 999.0, 1, 1),       # no store: dropped
        sale("2023-03-30", 1, "22_b", None, 1, 1),           # missing amount counts 0
        sale("2023-03-30", 3, "31_a", 100.0, 2, 1),          # store missing from master
        sale("2023-03-29", 101, "1000001_a", 60.0, 3, 2),    # franchise, two selling days
        sale("2023-03-30", 101, "1000001_a", 60.0, 3, 2),
    ]
    products = [{"billdate": "2023-03-30", "alternatestorecode": 1, "productcode": 19233,
                 "productname": "TRACKED ONE", "quantity": 2.5}]
    targets = [{"date": D, "store": s, "daytargetmultiplier": 100.0} for s in (1, 3)]
    fofo = [{"date": dt.date(2023, 3, day), "store": 101, "sale_ext": 10.0, "offer_ext": 10.5,
             "otc_ext": 8.25} for day in (29, 30)]
    stores = [
        {"storecode": 1, "branch": "A&B <1>", "asms": "Asha", "phonenumber": 5550000001.0, "row_seq": 1},
        {"storecode": 5, "branch": "107", "asms": "Asha", "phonenumber": 5550000005.0, "row_seq": 2},
        {"storecode": 101, "branch": "Franchise", "asms": None, "phonenumber": None, "row_seq": 3},
    ]
    emps = [
        {"empcode": "21", "empname": "Tw Enty", "wtspnumber": 5552000021.0, "row_seq": 1},
        {"empcode": "E107", "empname": "First Spelling", "wtspnumber": 5552000107.0, "row_seq": 2},
        {"empcode": "107", "empname": "Second Spelling", "wtspnumber": 5553000107.0, "row_seq": 3},
        {"empcode": "41", "empname": "No Sales", "wtspnumber": None, "row_seq": 4},
    ]
    write_tables(spark, root, {"sales_details": sales, "offer_otc_sale": products,
                               "target_till_dec": targets, "fofo_targets": fofo,
                               "store_master": stores, "employeedata": emps})
    return root


def test_store_scorecard_cases(spark, shop):
    rows = {r.store: r for r in jobs.daily_store_scorecard(spark, shop, D).collect()}
    assert set(rows) == {1, 3, 101}
    assert rows[1].amount == 4294 and rows[1].billnumber == 12
    assert rows[3].branch is None
    f = rows[101]
    assert (f.offertarget, f.offertarget_mtd, f.otctarget_mtd) == (10, 21, 16)
    assert (f.daytargetmultiplier_mtd, f.amount_mtd) == (20, 120)
    assert rows[1].prod_19233 == 2
    assert all(rows[1][f"prod_{c}"] == 0 for c in (19343, 19344, 19345, 19346))


def test_store_card_keys_and_escaping(spark, shop):
    keys = {r.card_key: r.store for r in jobs.store_card_keys(spark, shop, D).collect()}
    assert keys == {"A&B <1>": 1, "store-3": 3, "Franchise": 101}
    cards = {r.card_key: r.html for r in jobs.store_report_cards(spark, shop, D).collect()}
    assert "A&amp;B &lt;1&gt;" in cards["A&B <1>"]
    assert "A&B <1>" not in cards["A&B <1>"]


def test_employee_scorecard_cases(spark, shop):
    rows = {(r.store, r.empcode): r for r in
            jobs.daily_employee_scorecard(spark, shop, D, publish=False).collect()}
    # Store 3 is missing from the store master, so its employee leaves the report.
    assert set(rows) == {(1, 21), (1, 22)}
    e = rows[(1, 21)]
    assert (e.amount, e.asp, e.aov, e.basket_size) == (4244, 42.44, 424.0, 10.0)
    assert rows[(1, 22)].amount == 0
    display = {r.empcode: r for r in jobs.employee_scorecard_display(spark, shop, D).collect()}
    assert (display[21].asp, display[21].amount) == ("42", "4,244")


def test_aliased_code_listed_twice(spark, shop):
    master = {r.empcode: r for r in jobs.employee_master(spark, shop).collect()}
    assert master[107].rows == 2
    assert (master[107].empname, master[107].wtspnumber, master[107].latest_wtspnumber) == (
        "First Spelling", "5552000107", "5553000107")


def test_directory_and_outbox(spark, shop):
    directory = {r.card_key: r for r in jobs.recipient_directory(spark, shop, "5559990000").collect()}
    # The employee 107 replaces the store named "107".
    assert (directory["107"].kind, directory["107"].phone) == ("employee", "5553000107")
    assert directory["A&B <1>"].phone == "5550000001"
    assert directory["Franchise"].phone == "5559990000"
    assert directory["41"].phone == "5559990000"
    outbox = {r.card_key: r for r in jobs.delivery_outbox(spark, shop, D, publish=False).collect()}
    assert outbox["41"].has_card is False and outbox["A&B <1>"].has_card is True
    # A store without a master row has a card but no recipient.
    assert "store-3" not in outbox
    payload = json.loads(outbox["21"].payload)
    assert payload == {"campaignName": "daily_report_card", "destination": "5552000021",
                       "userName": "5552000021",
                       "media": {"url": "https://reports.example.com/cards/21.png",
                                 "filename": "21.png"}}
    assert json.loads(outbox["Franchise"].payload)["destination"] is None
    assert all("apiKey" not in r.payload for r in outbox.values())


def test_lines_count(spark, shop):
    lines = jobs.store_scorecard_lines(spark, shop, D).collect()
    assert len(lines) == 26 * 3
    assert sorted({r.line for r in lines}) == list(range(1, 27))
    emp_lines = jobs.employee_scorecard_lines(spark, shop, D).collect()
    assert len(emp_lines) == 10 * 2


def test_tracked_product_labels_take_the_most_frequent_spelling(spark):
    from storepulse.operators.cards import tracked_product_labels

    # Product names made up for the test, in the spellings tills produce.
    rows = [(19233, "CALM  TABS 10 "), (19233, "CALM TABS 10"), (19233, "calm tabs 10"),
            (19233, None), (19233, None), (19233, None), (19343, "B&B <GEL>"), (11111, "OTHER")]
    df = spark.createDataFrame(rows, "productcode long, productname string")
    labels = tracked_product_labels(df)
    assert labels == {19233: "CALM TABS 10", 19343: "B&B <GEL>"}


def test_empty_warehouse(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "empty"), {})
    with pytest.raises(ValueError, match="pass report_date"):
        jobs.daily_store_scorecard(spark, root)
    assert jobs.daily_store_scorecard(spark, root, D).count() == 0
    assert jobs.daily_employee_scorecard(spark, root, D, publish=False).count() == 0
    assert jobs.store_report_cards(spark, root, D).count() == 0
    assert jobs.sales_input_audit(spark, root).count() == 0
    counts = {r.kind: r.rows for r in
              jobs.daily_report_run(spark, root, D, output_root=str(tmp_path / "out")).collect()}
    assert counts == {"store_scorecard": 0, "employee_scorecard": 0, "store_cards": 0,
                      "employee_cards": 0, "outbox": 0}


def test_cards_that_reach_nobody(spark, shop):
    rows = {tuple(r) for r in jobs.undelivered_cards(spark, shop, D).collect()}
    assert rows == {("store-3", "store", 3, "no_recipient"), ("Franchise", "store", 101, "no_phone"),
                    ("22", "employee", 1, "no_recipient")}


def test_sales_needed_per_day(spark, shop):
    rows = {r.store: tuple(r)[1:] for r in jobs.store_target_run_rate(spark, shop, D).collect()}
    assert rows == {1: (100, 4294, -4194, 1, 143.13, 0.0), 3: (100, 100, 0, 1, 3.33, 0.0),
                    101: (20, 120, -100, 1, 4.0, 0.0)}
    before = {r.store: r for r in jobs.store_target_run_rate(spark, shop, "2023-03-29").collect()}
    assert (before[1].remaining, before[1].days_left, before[1].needed_per_day) == (100, 2, 50.0)


def test_rows_that_differ_only_in_what_is_missing_are_no_copies(spark, tmp_path):
    one, other = sale("2023-03-30", 1, "21_a", 5.0, None, 7.0), sale("2023-03-30", 1, "21_a", 5.0, 7.0, None)
    root = write_tables(spark, str(tmp_path), {"sales_details": [one, other, other]})
    rows = {r.issue: (r.rows, r.amount) for r in jobs.sales_input_audit(spark, root).collect()}
    assert rows == {"measure_missing": (3, 15), "repeated_row": (1, 5)}


def test_outputs_of_a_run_appear_together(spark, shop, tmp_path, monkeypatch):
    out = SnapshotStore(spark, str(tmp_path))
    jobs.daily_report_run(spark, shop, D, output_root=str(tmp_path))
    first = {kind: out.latest(kind, D)["run_id"] for kind in KINDS}
    assert len(set(first.values())) == 1
    monkeypatch.setattr(SnapshotStore, "commit_together", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        jobs.daily_report_run(spark, shop, D, output_root=str(tmp_path))
    assert {kind: out.latest(kind, D)["run_id"] for kind in KINDS} == first


def test_product_scorecard_sums_before_truncating_and_counts_stores(spark, tmp_path):
    def line(day, store, code, quantity):
        return {"billdate": day, "alternatestorecode": store, "productcode": code, "productname": "x", "quantity": quantity}

    root = write_tables(spark, str(tmp_path), {
        "offer_otc_sale": [line("2023-03-30", 1, 7, 0.6), line("2023-03-30", 2, 7, 0.6), line("2023-03-30", 2, 7, None),
                           line("2023-03-01", 3, 7, -3.5), line("2023-02-28", 1, 7, 4.0), line("2023-02-10", 1, 8, 2.0),
                           line("2023-03-31", 1, 9, 1.0), line("30-03-2023", 1, 9, 1.0)],
        "product_master": [{"productcode": 7, "productname": "Seven & co"}]})
    rows = {tuple(r) for r in jobs.product_scorecard(spark, root, D).collect()}
    assert rows == {(7, "Seven & co", 1, -2, 4, 2, 3, 1), (8, None, 0, 0, 2, 0, 0, 1)}


def test_superseded_versions_are_listed_and_not_read(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for count in (3, 2, 1):
        store.publish("outbox", spark.range(count), D, run_id=f"run-{9 - count}")
    store.publish("outbox", spark.range(5), dt.date(2023, 3, 29))
    rows = store.superseded(["outbox", "store_cards"], D).orderBy("run_id").collect()
    assert [(r.kind, r.date, r.run_id, r.rows, r.superseded_by) for r in rows] == [
        ("outbox", D, "run-6", 3, "run-7"), ("outbox", D, "run-7", 2, "run-8")]
    assert [spark.read.parquet(r.path).count() for r in rows] == [3, 2] and store.read("outbox", D).count() == 1
