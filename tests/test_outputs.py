"""Published outputs: reruns replace, empty reruns leave no stale rows,
other dates stay untouched, and streams resume without recounting.

Store names, logins and phone numbers are made up for the test."""

import datetime as dt

import pytest

from storepulse import jobs
from storepulse.sources.snapshots import SnapshotStore
from storepulse.sources.warehouse import Warehouse, jdbc_options
from tests.builders import sale, write_tables

D = dt.date(2023, 3, 30)
STORES = [{"storecode": 1, "branch": "One", "asms": "A", "phonenumber": 5550000001.0, "row_seq": 1}]
EMPS = [{"empcode": "11", "empname": "Eleven", "wtspnumber": 5551000011.0, "row_seq": 1}]


def _shop(spark, root, sales):
    targets = [{"date": s["billdate"], "store": 1, "daytargetmultiplier": 100.0} for s in sales]
    return write_tables(spark, root, {"sales_details": sales, "target_till_dec": targets,
                                      "store_master": STORES, "employeedata": EMPS})


def test_rerun_with_no_sales_leaves_no_stale_rows(spark, tmp_path):
    out = str(tmp_path / "reports")
    busy = _shop(spark, str(tmp_path / "busy"), [sale("2023-03-30", 1, "11_a", 10.0, 1, 1),
                                                 sale("2023-03-29", 1, "11_a", 5.0, 1, 1)])
    quiet = _shop(spark, str(tmp_path / "quiet"), [sale("2023-03-29", 1, "11_a", 5.0, 1, 1)])
    first = jobs.daily_report_run(spark, busy, D, output_root=out).collect()
    assert dict((r.kind, r.rows) for r in first)["employee_scorecard"] == 1
    other = jobs.daily_employee_scorecard(spark, busy, dt.date(2023, 3, 29), output_root=out)
    assert other.count() == 1
    again = {r.kind: r.rows for r in jobs.daily_report_run(spark, quiet, D, output_root=out).collect()}
    assert again["store_scorecard"] == 0 and again["employee_scorecard"] == 0
    store = SnapshotStore(spark, out)
    for kind in ("store_scorecard", "employee_scorecard", "store_cards", "employee_cards"):
        assert store.read(kind, D).count() == 0
    assert store.read("outbox", D).count() == 2
    # The other date's output is untouched.
    assert store.read("employee_scorecard", dt.date(2023, 3, 29)).count() == 1


def test_unpublished_run_is_invisible(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "out"))
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    store.publish("kind", df, D)
    store.write("kind", spark.createDataFrame([(2, "b")], "k long, v string"), "zz-stopped", D)
    assert [tuple(r) for r in store.read("kind", D).collect()] == [(1, "a")]


def test_backfill_publishes_each_date(spark, tmp_path):
    out = str(tmp_path / "reports")
    root = _shop(spark, str(tmp_path / "shop"), [sale("2023-03-02", 1, "11_a", 10.0, 1, 1),
                                                 sale("2023-03-04", 1, "11_a", 7.0, 1, 1)])
    rows = jobs.employee_scorecard_backfill(spark, root, "2023-03-01", "2023-03-04",
                                            output_root=out).collect()
    assert sorted((r.date.day, r.amount, r.amount_mtd) for r in rows) == [(2, 10, 10), (4, 7, 17)]
    store = SnapshotStore(spark, out)
    assert store.read("employee_scorecard", dt.date(2023, 3, 3)).count() == 0
    assert store.read("employee_scorecard", dt.date(2023, 3, 4)).first().amount_mtd == 17


def test_stream_resumes_without_recounting(spark, tmp_path):
    root = str(tmp_path / "shop")
    first = [sale("2023-03-01", 1, "11_a", 10.0, 1, 1), sale("2023-03-02", 1, "11_a", 3.0, 1, 1)]
    _shop(spark, root, first)
    streams = str(tmp_path / "streams")
    got = {(r.billdate.day, r.store): r.amount
           for r in jobs.store_daily_sales_stream(spark, root, streams).collect()}
    assert got == {(1, 1): 10, (2, 1): 3}
    # A late row for the first day and a new day arrive; the same row repeated counts twice.
    more = [sale("2023-03-01", 1, "11_a", 4.0, 1, 1), sale("2023-03-03", 1, "11_a", 1.0, 1, 1),
            sale("2023-03-03", 1, "11_a", 1.0, 1, 1)]
    from storepulse.schemas import SALES_DETAILS
    from tests.builders import as_field_value
    data = [tuple(as_field_value(f, r.get(f.name)) for f in SALES_DETAILS.fields) for r in more]
    spark.createDataFrame(data, SALES_DETAILS).coalesce(1).write.mode("append").parquet(
        f"{root}/sales_details.parquet")
    got = {(r.billdate.day, r.store): r.amount
           for r in jobs.store_daily_sales_stream(spark, root, streams).collect()}
    assert got == {(1, 1): 14, (2, 1): 3, (3, 1): 2}
    # Rerunning with nothing new changes nothing.
    again = {(r.billdate.day, r.store): r.amount
             for r in jobs.store_daily_sales_stream(spark, root, streams).collect()}
    assert again == got


def _totals(spark, root, streams):
    return {(r.billdate.day, r.store): r.amount
            for r in jobs.store_daily_sales_stream(spark, root, streams).collect()}


def test_streams_count_old_files_and_survive_stops_and_new_checkpoints(spark, tmp_path):
    import glob
    import os
    import time

    root, streams = str(tmp_path / "shop"), str(tmp_path / "streams")
    _shop(spark, root, [sale("2023-03-01", 1, "11_a", 10.0, 1, 1)])
    assert _totals(spark, root, streams) == {(1, 1): 10}
    before = set(glob.glob(f"{root}/sales_details.parquet/*.parquet"))
    other = str(tmp_path / "other")
    _shop(spark, other, [sale("2023-03-02", 1, "11_a", 5.0, 1, 1)])
    spark.read.parquet(f"{other}/sales_details.parquet").coalesce(1).write.mode("append").parquet(
        f"{root}/sales_details.parquet")
    for file in set(glob.glob(f"{root}/sales_details.parquet/*.parquet")) - before:
        os.utime(file, (time.time() - 10 * 86400,) * 2)
    both = {(1, 1): 10, (2, 1): 5}
    assert _totals(spark, root, streams) == both
    # A stop after the batch's marker but before Spark's own commit: the batch runs again.
    checkpoint, = glob.glob(f"{streams}/*/checkpoint")
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda x: int(os.path.basename(x)))
    os.remove(last)
    os.remove(f"{checkpoint}/commits/.{os.path.basename(last)}.crc")
    assert _totals(spark, root, streams) == both
    # A new checkpoint beside the old table counts everything anew.
    os.rename(checkpoint, f"{checkpoint}-lost")
    assert _totals(spark, root, streams) == both


def test_stream_refuses_a_rewritten_single_file(spark, tmp_path):
    import glob
    import os

    root, streams = str(tmp_path / "shop"), str(tmp_path / "streams")
    _shop(spark, str(tmp_path / "made"), [sale("2023-03-01", 1, "11_a", 10.0, 1, 1)])
    part = glob.glob(f"{tmp_path}/made/sales_details.parquet/*.parquet")[0]
    os.makedirs(root)
    with open(part, "rb") as made, open(f"{root}/sales_details.parquet", "wb") as table:
        table.write(made.read())
    assert _totals(spark, root, streams) == _totals(spark, root, streams)
    os.utime(f"{root}/sales_details.parquet", (1, 1))
    with pytest.raises(ValueError, match="rewritten"):
        _totals(spark, root, streams)


def test_jdbc_options_split_the_read_into_range_slices():
    opts = jdbc_options("jdbc:postgresql://warehouse/sales", "STORE_MASTER",
                        {"user": "reader", "fetchsize": 10000}, partition_column="STORECODE",
                        lower_bound=1, upper_bound=20, num_partitions=4)
    assert opts == {"url": "jdbc:postgresql://warehouse/sales", "dbtable": "STORE_MASTER",
                    "user": "reader", "fetchsize": "10000", "partitionColumn": "STORECODE",
                    "lowerBound": "1", "upperBound": "20", "numPartitions": "4"}
    assert jdbc_options("jdbc:x", "t") == {"url": "jdbc:x", "dbtable": "t"}
    assert jdbc_options("jdbc:x", "t", partition_column="c", lower_bound=0,
                        upper_bound=9)["numPartitions"] == "8"
    with pytest.raises(ValueError):
        jdbc_options("jdbc:x", "t", partition_column="c")


def test_daily_run_publishes_the_same_results_as_the_queries(spark, tmp_path):
    from storepulse.plans.common_sql import with_report_date
    from storepulse.plans.employee_report_sql import DAILY_EMPLOYEE_SCORECARD_SQL
    from storepulse.plans.presentation_sql import DELIVERY_OUTBOX_SQL
    from storepulse.plans.store_report_sql import DAILY_STORE_SCORECARD_SQL
    from tests.compare import data_dir, differences, duckdb_over

    root = data_dir("sf0.01")
    day = dt.date(2026, 11, 17)
    out = str(tmp_path / "reports")
    jobs.daily_report_run(spark, root, day, output_root=out).collect()
    store = SnapshotStore(spark, out)
    con = duckdb_over(root)
    for kind, sql in (("store_scorecard", DAILY_STORE_SCORECARD_SQL),
                      ("employee_scorecard", DAILY_EMPLOYEE_SCORECARD_SQL),
                      ("outbox", DELIVERY_OUTBOX_SQL)):
        assert differences(store.read(kind, day), con, with_report_date(sql, day)) == [], kind
    assert store.read("store_cards", day).count() == jobs.store_card_keys(spark, root, day).count()


def test_streams_over_several_batches_equal_the_batch_results(spark, tmp_path):
    from storepulse.schemas import SALES_DETAILS
    from storepulse.streaming import live
    from tests.builders import as_field_value
    from tests.compare import normalized

    root = str(tmp_path / "shop")
    write_tables(spark, root, {"store_master": STORES, "employeedata": EMPS,
                               "target_till_dec": [{"date": D, "store": 1,
                                                    "daytargetmultiplier": 100.0}]})
    loads = [
        [sale("2023-03-30", 1, "11_a", 10.0, 1, 1), sale("2023-02-27", 1, "11_a", 4.0, 1, 1)],
        [sale("2023-03-30", 1, "11_b", 5.5, 2, 1), sale("2023-03-29", 2, "11_a", 7.0, 1, 1)],
        # A late row for a day already reported, and the same row twice.
        [sale("2023-02-27", 1, "11_a", 1.0, 1, 1), sale("2023-03-30", 1, "11_a", 2.0, 1, 1),
         sale("2023-03-30", 1, "11_a", 2.0, 1, 1)],
    ]
    path = f"{root}/sales_details.parquet"
    spark.createDataFrame([], SALES_DETAILS).write.mode("overwrite").parquet(path)
    for rows in loads:
        data = [tuple(as_field_value(f, r.get(f.name)) for f in SALES_DETAILS.fields) for r in rows]
        spark.createDataFrame(data, SALES_DETAILS).coalesce(1).write.mode("append").parquet(path)
    base = str(tmp_path / "streams")
    stream = live.store_daily_sales_stream(spark, root, base, files_per_batch=1)
    assert normalized(stream.collect()) == normalized(jobs.store_daily_sales(spark, root).collect())
    emp = live.employee_daily_sales_stream(spark, root, base=base, files_per_batch=1)
    assert normalized(emp.collect()) == normalized(jobs.employee_daily_sales(spark, root).collect())
    card = live.live_employee_scorecard(spark, root, D, base=base,
                                        output_root=str(tmp_path / "out"), files_per_batch=1)
    want = jobs.daily_employee_scorecard(spark, root, D, publish=False)
    assert normalized(card.collect()) == normalized(want.collect())


def test_jdbc_warehouse_maps_names_and_slices_only_the_tables_asked():
    from storepulse.sources.warehouse import JdbcWarehouse

    db = JdbcWarehouse(None, "jdbc:x", properties={"user": "reader"},
                       tables={"sales_details": "SALES_DETAILS"},
                       partitioning={"sales_details": ("alternatestorecode", 0, 200000, 4)})
    assert db.read_arguments("sales_details") == {
        "table": "SALES_DETAILS", "properties": {"user": "reader"},
        "partition_column": "alternatestorecode", "lower_bound": 0, "upper_bound": 200000,
        "num_partitions": 4}
    assert db.read_arguments("store_master") == {"table": "store_master",
                                                 "properties": {"user": "reader"}}
    with pytest.raises(ValueError, match="offer_otc_sale"):
        db.read_arguments("offer_otc_sale")


def test_compacted_stream_table_keeps_the_latest_row_per_key(spark, tmp_path):
    from storepulse.streaming.tables import KeyedStreamTable
    from tests.compare import normalized

    table = KeyedStreamTable(spark, str(tmp_path / "table"), ["k"], compact_every=2)
    schema = "k long, v long"
    batches = [[(1, 10), (2, 20)], [(1, 11)], [(3, 30)], [(2, 21), (4, 40)], [(1, 12)]]
    for i, rows in enumerate(batches):
        table.append(spark.createDataFrame(rows, schema), i)
    table.append(spark.createDataFrame([(1, 99)], schema), 1)  # a replayed batch is skipped
    assert normalized(table.read().collect()) == [(1, 12), (2, 21), (3, 30), (4, 40)]
    assert table.base_batches() == [1, 3]


def test_keys_are_unique_and_a_rerun_changes_nothing(spark, tmp_path):
    from tests.compare import data_dir, normalized

    root = data_dir("odd")
    for job in (jobs.store_card_keys, jobs.employee_card_keys, jobs.recipient_directory,
                jobs.store_report_cards, jobs.employee_report_cards):
        df = job(spark, root)
        assert df.count() == df.select("card_key").distinct().count(), job.__name__
    out = str(tmp_path / "reports")
    first = normalized(jobs.delivery_outbox(spark, root, output_root=out).collect())
    again = normalized(jobs.delivery_outbox(spark, root, output_root=out).collect())
    assert first == again
    store = SnapshotStore(spark, out)
    latest = store.latest("outbox", jobs.resolve_report_date(Warehouse(spark, root), None))
    assert latest is not None and latest["rows"] == len(first)


def test_text_sources_and_the_older_column_spelling(spark, tmp_path):
    from storepulse.sources.warehouse import read_table

    root = str(tmp_path / "wh")
    legacy = spark.createDataFrame([(dt.date(2023, 3, 1), 101, 10.0, 10.5, 8.25)],
                                   "date date, store long, sale_ext double, offer_ext double, "
                                   "`otc ext` double")
    legacy.write.parquet(f"{root}/fofo_targets.parquet")
    got = read_table(spark, root, "fofo_targets").first()
    assert (got.otc_ext, got.offer_ext) == (8.25, 10.5)
    spark.createDataFrame([(1, "One", "A", 5550000001.0, 1), (2, None, None, None, 2)],
                          "storecode long, branch string, asms string, phonenumber double, "
                          "row_seq long").write.option("header", "true").csv(
        f"{root}/store_master.csv")
    stores = read_table(spark, root, "store_master", fmt="csv")
    assert dict(stores.dtypes) == {"storecode": "bigint", "branch": "string", "asms": "string",
                                   "phonenumber": "double", "row_seq": "bigint"}
    assert sorted(tuple(r) for r in stores.collect()) == [(1, "One", "A", 5550000001.0, 1),
                                                          (2, None, None, None, 2)]


def test_backfilled_dates_equal_their_daily_scorecards(spark, tmp_path):
    from tests.compare import data_dir, normalized

    root = data_dir("odd")
    start, end = dt.date(2026, 10, 29), dt.date(2026, 11, 2)
    stores = jobs.store_scorecard_backfill(spark, root, start, end, output_root=str(tmp_path / "s"))
    emps = jobs.employee_scorecard_backfill(spark, root, start, end, publish=False)
    for i in range((end - start).days + 1):
        day = start + dt.timedelta(days=i)
        got = normalized(stores.where(stores.date == day).collect())
        assert got == normalized(jobs.daily_store_scorecard(spark, root, day).collect()), day
        got = normalized(emps.where(emps.date == day).collect())
        want = jobs.daily_employee_scorecard(spark, root, day, publish=False)
        assert got == normalized(want.collect()), day
    published = SnapshotStore(spark, str(tmp_path / "s")).read("store_scorecard", end)
    assert published.count() == stores.where(stores.date == end).count()


def test_a_backfill_writes_few_files_for_each_date(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 30).selectExpr("id", "date_add(date'2023-03-01', cast(id % 3 AS int)) AS date")
    counts = SnapshotStore(spark, str(tmp_path)).write("lines", rows, "r1", date_col="date")
    assert sorted(counts.values()) == [1000, 1000, 1000]
    assert len(list(tmp_path.glob("lines/run=r1/*/*.parquet"))) == 3
