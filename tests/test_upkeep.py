"""Jobs that store tables: their reports against SQL, and the laws that the
stored tables obey."""

import datetime
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aislewise.operators.ranking import number_rows, running_totals
from aislewise.operators.validity import with_valid_version
from aislewise.plans import customers, replication, sales_lines, upkeep
from aislewise.sources import files
from aislewise.sources.versions import TableStore
from aislewise.sources.warehouse import Warehouse

from tests.oracle import assert_same, data_dir, run_sql

JOBS = {
    "repair_fact_tables": (upkeep.repair_fact_tables, upkeep.REPAIR_FACT_TABLES_SQL),
    "purge_old_sales": (upkeep.purge_old_sales, upkeep.PURGE_OLD_SALES_SQL),
    "customer_value_ranking": (customers.customer_value_ranking, customers.CUSTOMER_VALUE_RANKING_SQL),
    "unified_sales_lines": (sales_lines.unified_sales_lines, sales_lines.UNIFIED_SALES_LINES_SQL),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, size):
    job, sql = JOBS[name]
    df = job(spark, data_dir(size))
    columns, expected = run_sql(sql, data_dir(size))
    assert_same([tuple(r) for r in df.collect()], df.columns, expected, columns)


def stored_warehouse(spark, root, store):
    """The warehouse with the tables of a store in place of its own."""
    return Warehouse(spark, root, frames={n: store.read(n) for n in store.tables})


def test_repaired_tables_need_no_repair(spark, odd_dir, scratch_dir):
    wh = Warehouse(spark, odd_dir)
    store = TableStore(spark, f"{scratch_dir}/repaired")
    report = {r.table_name: r for r in upkeep.repair_fact_tables(wh, store=store).collect()}
    assert sum(r.rows_quarantined for r in report.values()) > 0 and sum(r.repeats_removed for r in report.values()) > 0
    for name, row in report.items():
        assert row.rows_read == row.repeats_removed + row.rows_quarantined + row.rows_kept
        assert store.read(name).columns == wh.table(name).columns
        apart = store.read(f"{name}_quarantine")
        assert apart.columns == [*wh.table(name).columns, "broken_keys"] and apart.count() == row.rows_quarantined
    bad = store.read("store_sales_quarantine").where(F.array_contains("broken_keys", "ss_item_sk"))
    assert bad.count() > 0 and bad.join(wh.table("item"), F.col("ss_item_sk") == F.col("i_item_sk")).count() == 0
    again = upkeep.repair_fact_tables(stored_warehouse(spark, odd_dir, store)).collect()
    assert all(r.rows_kept == r.rows_read == report[r.table_name].rows_kept for r in again)


def test_purged_sales_take_their_returns_along(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    store = TableStore(spark, f"{scratch_dir}/purged")
    upkeep.purge_old_sales(wh, store=store)
    left = stored_warehouse(spark, sf001, store)
    assert all(r.rows_archived == 0 for r in upkeep.purge_old_sales(left).collect())
    for name in upkeep.FACT_KEYS:
        both = store.read(name).unionAll(store.read(f"{name}_archive"))
        assert both.exceptAll(wh.table(name)).count() == wh.table(name).exceptAll(both).count() == 0
    sold = left.table("store_sales").select(F.col("ss_item_sk").alias("i"), F.col("ss_ticket_number").alias("t"))
    gone = store.read("store_sales_archive").select("ss_item_sk", "ss_ticket_number").toDF("i", "t")
    returned = left.table("store_returns").select("sr_item_sk", "sr_ticket_number").toDF("i", "t")
    assert returned.join(gone, ["i", "t"], "left_semi").join(sold, ["i", "t"], "left_anti").count() == 0


def test_stopped_writers_leave_the_tables_as_they_were(spark, scratch_dir):
    root = f"{scratch_dir}/store"
    numbers = lambda n: spark.range(n).toDF("n")
    store = TableStore(spark, root)
    store.publish({"a": store.write(numbers(1), "a"), "b": store.write(numbers(1), "b")})
    store.write(numbers(5), "a")  # stopped before publication
    files.create_text(spark, f"{root}/_lists/{2:010}", '{"a": {"path"')  # stopped while publishing
    late = TableStore(spark, root)
    assert late.read("a").count() == 1
    rival = TableStore(spark, root)
    rival.publish({"a": rival.write(numbers(2), "a"), "b": rival.write(numbers(0), "b")})
    with pytest.raises(Exception, match="exists"):
        late.publish({"a": late.write(numbers(9), "a")})
    now = TableStore(spark, root)
    assert (now.read("a").count(), now.read("b").count()) == (2, 0)
    assert store.read("a").count() == 1  # who opened the store before keeps what it saw


def test_unified_lines_join_without_a_shuffle(spark, sf001, scratch_dir):
    lines = sales_lines.unified_sales_lines(spark, sf001, table="lines_to_join", path=f"{scratch_dir}/lines", buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        other = lines.where("returned").select("item_sk", "order_number", F.col("channel").alias("other"))
        joined = lines.join(other, ["item_sk", "order_number"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() >= lines.where("returned").count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_returns_without_a_sold_line_are_kept_apart(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    some = wh.table("store_sales").where("ss_ticket_number % 3 > 0")
    sales_lines.unified_sales_lines(Warehouse(spark, sf001, frames={"store_sales": some}), table="fewer_lines", path=f"{scratch_dir}/x")
    stray = spark.table("fewer_lines_stray_returns")
    expected = wh.table("store_returns").where("sr_ticket_number % 3 = 0").dropDuplicates(["sr_item_sk", "sr_ticket_number"])
    assert stray.count() == expected.count() > 0


def test_valid_version_equals_brute_force(spark):
    """Gaps, open ends, overlaps, and one id that most rows share."""
    rng = random.Random(5)
    day = lambda n: datetime.date(1995, 1, 1) + datetime.timedelta(days=n)
    versions, key = [], 0
    for i in "abcdef":
        for _ in range(rng.randint(0, 5)):
            start, key = rng.randint(0, 3000), key + 1
            versions.append((i, key, rng.choice([None, day(start)]), rng.choice([None, day(start + rng.randint(0, 900))])))
    rows = [(n, rng.choice("aaaaaaaabcdefg"), day(rng.randint(-50, 4000))) for n in range(2000)] + [(-1, None, day(5)), (-2, "a", None)]

    def valid(i, d):
        return max((k for v, k, a, b in versions if v == i and d and (a is None or a <= d) and (b is None or d <= b)), default=None)

    got = with_valid_version(spark.createDataFrame(rows, "n long, id string, sold date"),
                             spark.createDataFrame(versions, "id string, key long, valid_from date, valid_to date"), "id", "sold", "found")
    assert {r.n: r.found for r in got.collect()} == {n: valid(i, d) for n, i, d in rows}


def test_ranks_and_totals_over_range_borders(spark):
    """Ties are spread over many ranges."""
    values = [random.Random(n).randint(0, 6) for n in range(3000)]
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long").repartition(7)
    order = sorted(range(3000), key=lambda i: (-values[i], i))
    got = number_rows(df, [F.desc("v"), F.col("id")], "place").collect()
    assert {r.id: r.place for r in got} == {i: k for k, i in enumerate(order, 1)}
    sums, total = {}, 0
    for i in order:
        total += values[i]
        sums[i] = total
    totals = running_totals(df.withColumn("v", F.col("v").cast("decimal(7,2)")), [F.desc("v"), F.col("id")], {"so_far": F.col("v")})
    assert {r.id: r.so_far for r in totals.collect()} == {i: Decimal(s) for i, s in sums.items()}
    assert number_rows(df.limit(0), [F.col("v")]).count() == 0


def test_merging_prices_twice_changes_nothing(spark, sf001, scratch_dir):
    wh = Warehouse(spark, sf001)
    ids = [r.i_item_id for r in wh.table("item").select("i_item_id").distinct().orderBy("i_item_id").limit(3).collect()]
    changes = spark.createDataFrame([(ids[0], Decimal("1234.50")), (ids[0], Decimal("1234.50")), (ids[1], None), ("unknown", Decimal(1))],
                                    "item_id string, price decimal(7,2)")
    once = upkeep.merge_versions(wh.table("item"), changes, datetime.date(2003, 1, 1))
    new = once.exceptAll(wh.table("item")).orderBy("i_item_sk").collect()
    assert [(r.i_item_id, r.i_rec_end_date) for r in new] == [(ids[0], datetime.date(2002, 12, 31)), (ids[0], None)]
    assert new[1].i_current_price == Decimal("1234.50") and new[1].i_rec_start_date == datetime.date(2003, 1, 1)
    assert new[1].i_item_sk == wh.table("item").agg(F.max("i_item_sk")).first()[0] + 1
    twice = upkeep.merge_versions(once, changes, datetime.date(2003, 1, 1))
    assert twice.exceptAll(once).count() == once.exceptAll(twice).count() == 0


def test_repaired_replica_has_no_difference(spark, scratch_dir):
    ours = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b"), (None, "b")], "n long, s string")
    theirs = spark.createDataFrame([(1, None), (2, "a "), (3, "b"), (3, "b"), (None, "b")], "n long, s string")
    empty = ours.limit(0)
    warehouse = Warehouse(spark, frames={"t": ours, "e": empty})
    store = TableStore(spark, f"{scratch_dir}/replica")
    report = replication.repair_replica(warehouse, Warehouse(spark, frames={"t": theirs, "e": empty}), ["t", "e"], store)
    assert sorted(tuple(r) for r in report.collect()) == [("e", 0, 0, 0, 0), ("t", 5, 5, 2, 2)]
    found = {tuple(r) for r in store.read("t_differences").collect()}
    assert found == {(1, None, "missing", 1), (2, "a", "missing", 1), (2, "a ", "surplus", 1), (3, "b", "surplus", 1)}
    again = replication.repair_replica(warehouse, stored_warehouse(spark, None, store), ["t", "e"])
    assert all(r.missing == r.surplus == 0 for r in again.collect())


def test_repair_moves_only_rows_that_may_differ(spark):
    """All differing rows are marked for the comparison, and few of the others."""
    rows = spark.range(20_000).withColumn("_h1", F.xxhash64("id"))
    got = replication.marked(rows, rows.where("id % 100 = 0").select("_h1"))
    assert got.count() == 20_000
    assert got.where("_maybe and id % 100 = 0").count() == 200
    assert got.where("_maybe and id % 100 <> 0").count() < 20
