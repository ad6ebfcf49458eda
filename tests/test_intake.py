"""The load step on hand-worked rows, and scorecards from loaded tables. All rows are made up."""

import datetime as dt

from storepulse import jobs
from storepulse.plans.intake import Intake, LoadedWarehouse
from storepulse.schemas import TABLES
from tests.builders import sale, write_tables
from tests.compare import data_dir, normalized

D = dt.date(2023, 3, 30)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_every_row_is_loaded_or_set_aside_with_its_reason(spark, tmp_path):
    root, out = str(tmp_path / "raw"), str(tmp_path / "out")
    line = {"alternatestorecode": 1, "productcode": 5, "quantity": 1.0}
    target = {"date": D, "store": 1, "daytargetmultiplier": None}
    write_tables(spark, root, {
        "sales_details": [sale("2023-03-30", 1, "21_a", 5.0), sale("2023-03-30", 1, "21_a", 5.0),
                          sale("2023-03-30", None, "21_a", 7.0)],
        "offer_otc_sale": [{**line, "billdate": " 2023-03-30 00:00:00"}, {**line, "billdate": "30-03-2023"},
                           {**line, "billdate": None}],
        "target_till_dec": [target, target, target, {**target, "store": 2}],
        "employeedata": [{"empcode": "E107", "row_seq": 1}, {"empcode": " 0021", "row_seq": 2},
                         {"empcode": "admin", "row_seq": 3}]})
    counts = {(r.source, r.outcome): r.rows for r in jobs.warehouse_intake(spark, root, out).collect()}
    assert counts == {
        ("sales_details", "loaded"): 2, ("sales_details", "missing_store"): 1,
        ("offer_otc_sale", "loaded"): 1, ("offer_otc_sale", "unreadable_date"): 2,
        ("target_till_dec", "loaded"): 2, ("target_till_dec", "repeated_row"): 2,
        ("employeedata", "loaded"): 2, ("employeedata", "unusable_code"): 1,
        **{(t, "loaded"): 0 for t in ("offer_otc_target", "fofo_targets", "store_master", "product_master")}}
    loads = Intake(spark, out)
    assert [r.billdate for r in loads.read("offer_otc_sale").collect()] == [D]
    assert _rows(loads.read("employeedata").select("empcode")) == [(21,), (107,)]
    aside = loads.set_aside("offer_otc_sale")
    assert aside.columns == [*TABLES["offer_otc_sale"].names, "outcome"]
    assert {(r.billdate, r.outcome) for r in aside.collect()} == {
        ("30-03-2023", "unreadable_date"), (None, "unreadable_date")}
    assert [r.empcode for r in loads.set_aside("employeedata").collect()] == ["admin"]
    assert _rows(loads.set_aside("target_till_dec").select("store", "outcome")) == [(1, "repeated_row")] * 2
    assert loads.set_aside("store_master").count() == loads.read("store_master").count() == 0


def test_a_rerun_replaces_the_load_and_a_stopped_one_changes_nothing(spark, tmp_path):
    root, out = str(tmp_path / "raw"), str(tmp_path / "out")
    write_tables(spark, root, {"sales_details": [sale("2023-03-30", 1, "21_a", 5.0)]})
    jobs.warehouse_intake(spark, root, out)
    # A load that stops before its marker: some tables are written, none published.
    other = write_tables(spark, str(tmp_path / "other"), {})
    loads, first = Intake(spark, out), Intake(spark, out).latest()["run_id"]
    spark.read.parquet(f"{other}/sales_details.parquet").write.parquet(f"{out}/intake/run=99990101/sales_details")
    assert loads.latest()["run_id"] == first and loads.read("sales_details").count() == 1
    jobs.warehouse_intake(spark, other, out)
    assert loads.read("sales_details").count() == 0


def test_many_copies_of_one_target_are_counted_back(spark, tmp_path, monkeypatch):
    from storepulse.plans import intake

    monkeypatch.setattr(intake, "COPIES_AT_ONCE", 3)
    root = write_tables(spark, str(tmp_path / "raw"), {
        "fofo_targets": [{"date": D, "store": 101, "sale_ext": 1.0}] * 10})
    intake.Intake(spark, str(tmp_path)).load(intake.Warehouse(spark, root))
    rows = intake.Intake(spark, str(tmp_path)).latest()["rows"]["fofo_targets"]
    assert rows == {"loaded": 1, "repeated_row": 9}


def test_a_large_file_is_sorted_in_parts_of_limited_size(spark, tmp_path):
    days = [f"2023-03-{day:02}" for day in range(1, 31)]
    root = write_tables(spark, str(tmp_path / "raw"), {
        "sales_details": [sale(days[n * 7 % 30], n % 9, f"{n}_a", n / 7) for n in range(6000)]})
    sizes = {f"spark.sql.adaptive.{name}": spark.conf.get(f"spark.sql.adaptive.{name}")
             for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")}
    try:
        for name in sizes:
            spark.conf.set(name, "16k")
        jobs.warehouse_intake(spark, root, str(tmp_path))
    finally:
        for name, usual in sizes.items():
            spark.conf.set(name, usual)
    rows = Intake(spark, str(tmp_path)).read("sales_details").selectExpr("_metadata.file_path file", "billdate")
    files = {}
    for r in rows.collect():
        files.setdefault(r.file, []).append(r.billdate)
    assert sum(map(len, files.values())) == 6000 and max(map(len, files.values())) < 3000
    assert all(dates == sorted(dates) for dates in files.values())


def test_scorecards_from_loaded_tables_equal_those_from_raw_ones(spark, tmp_path):
    for source in ("odd", "sf0.001"):
        root, out = data_dir(source), str(tmp_path / source)
        jobs.warehouse_intake(spark, root, out)
        loaded, day = LoadedWarehouse(spark, out), dt.date(2026, 11, 30)
        for job, more in ((jobs.daily_store_scorecard, {}), (jobs.daily_employee_scorecard, {"publish": False}),
                          (jobs.product_scorecard, {}), (jobs.recipient_directory, None)):
            given = () if more is None else (day,)
            got = job(spark, loaded, *given, **(more or {}))
            want = job(spark, root, *given, **(more or {}))
            assert normalized(got.collect()) == normalized(want.collect()), job.__name__
