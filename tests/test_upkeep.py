"""Table slices, alias suggestions and prunable files. All rows are made up unless read from the test tables."""

import datetime as dt
import os
import random
import shutil

import pytest

from storepulse import jobs
from storepulse.schemas import TABLES
from storepulse.sources.slices import balanced_slices
from storepulse.sources.snapshots import SnapshotStore
from storepulse.sources.warehouse import JdbcWarehouse, Warehouse
from tests.builders import sale, write_tables
from tests.compare import data_dir, normalized


@pytest.mark.parametrize("source", ["odd", "sf0.01"])
def test_slices_hold_every_row_once_and_are_even(spark, source):
    root = data_dir(source)
    wh, found = Warehouse(spark, root), {}
    for r in jobs.balanced_table_slices(spark, root).collect():
        found.setdefault(r.source, []).append(r)
    assert found.keys() == {t for t in TABLES if wh.table(t).take(1)}
    for name, slices in found.items():
        total = wh.table(name).count()
        assert sum(s.rows for s in slices) == total and len(slices) <= 8
        assert max(s.rows for s in slices) <= 2 * -(-total // 8), name
        assert [s.lower for s in slices[1:]] == [s.upper for s in slices[:-1]]


def test_slice_conditions_select_their_rows(spark):
    chance = random.Random(4)
    values = [None] * 30 + [7] * 300 + [chance.randint(-10 ** 15, 10 ** 15) for _ in range(400)] + [6, 8] * 20
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=chance.choice([0, 0, 0, 5])) for _ in values]
    table = spark.createDataFrame(list(zip(values, days)), "id long, day date").repartition(3)
    for n in (1, 2, 5, 40):
        slices = balanced_slices(table, n)
        assert [table.where(s.predicate()).count() for s in slices] == [s.rows for s in slices]
        assert sum(s.rows for s in slices) == len(values) and len(slices) <= n
        assert max(s.rows for s in slices) <= max(300, 2 * -(-len(values) // n))
    by_day = balanced_slices(table.select("day"), 4)
    assert [table.where(s.predicate()).count() for s in by_day] == [s.rows for s in by_day] and len(by_day) == 2
    assert balanced_slices(table.limit(0)) == []
    database = JdbcWarehouse(None, "jdbc:x", slices={"sales_details": by_day})
    assert database.read_arguments("sales_details")["predicates"] == [
        "(day < DATE '2023-01-06' OR day IS NULL)", "day >= DATE '2023-01-06'"]


def test_codes_one_edit_away_are_suggested(spark, tmp_path):
    logins = ["e107_1", "1234_a", "124_a", " 12 3", "132_pos", "123_x", "0123_x", "99999", "", None, "admin", "12_1"]
    root = write_tables(spark, str(tmp_path), {
        "sales_details": [sale("2023-03-01", 1 + i % 2, login, 10.5) for i, login in enumerate(logins)]
        + [sale("2023-03-01", 300, "1235_a", 1.0)],
        "employeedata": [{"empcode": c, "empname": f"n{c}", "row_seq": i} for i, c in enumerate(["E107", "123", "5"])]})
    rows = jobs.login_alias_suggestions(spark, root).collect()
    assert {(r.code, r.empcode) for r in rows} == {
        ("e107", 107), ("1234", 123), ("124", 123), ("12 3", 123), ("132", 123), ("12", 123)}
    r = next(r for r in rows if r.code == "132")  # sold in store 1; 123 sells in both stores
    assert (r.empname, r.rows, r.amount, r.stores, r.shared_stores) == ("n123", 1, 10, 1, 1)


def test_all_outputs_and_streams_work_without_the_prunable_files(spark, tmp_path):
    root, place = data_dir("sf0.001"), str(tmp_path / "store")
    first, last = dt.date(2026, 12, 30), dt.date(2026, 12, 31)
    for day in (last, first, last):
        jobs.daily_report_run(spark, root, day, output_root=place)
    for _ in range(2):
        jobs.send_card_messages(spark, root, last, output_root=place)
        jobs.warehouse_intake(spark, root, place)
    jobs.store_daily_sales_stream(spark, root, f"{place}/streams")
    from storepulse.plans.daily_run import KINDS

    kinds = [(kind, day) for kind in KINDS for day in (first, last)] + [("card_messages", last)]
    read = lambda at: [normalized(SnapshotStore(spark, at).read(kind, day).collect()) for kind, day in kinds]
    before, listed = read(place), {r.path: r.bytes for r in jobs.prunable_files(spark, place).collect()}
    assert all(os.path.getsize(path) == size for path, size in listed.items())
    assert any("/sales_by_login/" in path for path in listed) and not any("card_messages" in p and "part-" in p for p in listed)
    for r in jobs.superseded_report_runs(spark, root, last, place).collect():
        assert {f"{r.path}/{name}" for name in os.listdir(r.path) if not name.startswith(".")} <= listed.keys()
    # The same place without those files: a copy is put where the store was.
    os.rename(place, f"{place}-whole")
    shutil.copytree(f"{place}-whole", place, ignore=lambda folder, names: [
        n for n in names if os.path.join(folder, n).replace(f"{place}-whole", place, 1) in listed
        or n.endswith(".crc") and os.path.join(folder, n[1:-4]).replace(f"{place}-whole", place, 1) in listed])
    assert read(place) == before and jobs.prunable_files(spark, place).count() == 0
    want = normalized(jobs.store_daily_sales(spark, root).collect())
    assert normalized(jobs.store_daily_sales_stream(spark, root, f"{place}/streams").collect()) == want


def test_superseded_stream_batches_are_prunable(spark, tmp_path):
    from storepulse.sources.snapshots import HadoopFiles
    from storepulse.streaming.tables import KeyedStreamTable

    job = f"{tmp_path}/streams/totals"
    HadoopFiles(spark).write_text(f"{job}/checkpoint/metadata", '{"id": "q"}')
    for query in ("q", "lost"):
        table = KeyedStreamTable(spark, f"{job}/table/{query}", ["k"], compact_every=2)
        for i in range(5):
            table.append(spark.createDataFrame([(i % 2, i)], "k long, v long").coalesce(1), i)
    table = KeyedStreamTable(spark, f"{job}/table/q", ["k"])
    listed = [r.path for r in jobs.prunable_files(spark, str(tmp_path)).collect()]
    assert any("/lost/batch=000000000004" in path for path in listed)
    assert not any("/q/batch=000000000004" in path and "part-" in path for path in listed)
    for path in listed:
        os.rename(path, str(tmp_path / "gone"))
    assert normalized(table.read().collect()) == [(0, 4), (1, 3)]
    assert jobs.prunable_files(spark, str(tmp_path)).count() == 0
