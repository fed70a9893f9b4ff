"""Physical plans stay distributed: no Python UDFs, no nested-loop or cartesian joins, no global windows."""

import re

import pytest
from builders import make_tables

from stayspark.operators import changes, lookups, pricing, quality, reports
from stayspark.plans import notices, repricing
from stayspark.schema import SCHEMAS
from stayspark.tables import Tables

QUERIES = {
    "free_rooms": lookups.free_rooms,
    "guests_by_location": lookups.guests_by_location,
    "guest_room_pairs": lookups.guest_room_pairs,
    "manager_bookings": lookups.manager_bookings,
    "number_bookings": reports.number_bookings,
    "hotel_revenue": reports.hotel_revenue,
    "hotel_occupancy": reports.hotel_occupancy,
    "hotel_revpar": reports.hotel_revpar,
    "hotel_cancellations": reports.hotel_cancellations,
    "most_booked_room": reports.most_booked_room,
    "frequent_discount_guests": reports.frequent_discount_guests,
    "reprice_bookings": pricing.reprice_bookings,
    "repriced_hotel_revenue": repricing.repriced_hotel_revenue,
    "validate_hotel_tables": quality.validate_hotel_tables,
    "admit_bookings": changes.admit_bookings,
    "update_room_prices": changes.update_room_prices,
    "assign_ids": changes.assign_ids,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_distributed(spark, sf001, name):
    plan = _plan(QUERIES[name](Tables.read(spark, sf001)))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    # A window may gather rows in one task only if they were aggregated just before.
    below = plan.splitlines()
    for i, line in enumerate(below):
        if "Exchange SinglePartition" in line and any("Window [" in above for above in below[max(0, i - 3):i]):
            assert any("Aggregate" in under for under in below[i + 1:i + 4]), below[i - 3:i + 4]


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_period_filters_reach_the_scan(spark, sf001):
    text = _formatted(reports.hotel_revenue(Tables.read(spark, sf001)))
    scans = text.split("Scan parquet")[1:]
    booking = [s for s in scans if "booking.parquet" in s.split("\n\n")[0]][0].split("\n\n")[0]
    assert "GreaterThanOrEqual(datecheckin,2025-06-01)" in booking
    assert "EqualTo(status,Confirmed)" in booking
    assert "promocode" not in booking


@pytest.mark.parametrize("check", [quality.check_foreign_keys, quality.check_unique, quality.validate_hotel_tables])
def test_checks_of_many_keys_keep_them_on_many_tasks(spark, check):
    assert "REPARTITION_BY_NUM" in _plan(check(make_tables(spark)))  # adaptive execution merges other partitions, millions of ids to one task


def _tasks_of_large_tables(query, t) -> list[int]:
    """The numbers of tasks that ``query`` spreads keys over if every table has 50 million rows."""
    t.__dict__["rows"] = dict.fromkeys([*SCHEMAS, "change_feed"], 50_000_000)
    return [int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", _plan(query(t)))]


@pytest.mark.parametrize("query", [quality.check_unique, quality.validate_hotel_tables, notices.notices])
def test_tasks_grow_in_number_with_the_tables(spark, sf0001, query):
    tasks = _tasks_of_large_tables(query, Tables.read(spark, sf0001))
    assert tasks and min(tasks) > 100


def test_pairs_are_made_in_more_tasks_as_their_number_grows(spark, sf0001, monkeypatch):
    t = Tables.read(spark, sf0001)
    pairs = t.guest.count() * t.room.count()
    monkeypatch.setattr(lookups, "_PAIRS_PER_TASK", pairs // 100, raising=False)
    tasks = re.findall(r"(\d+)\), REPARTITION_BY_NUM", _plan(lookups.guest_room_pairs(t)))
    assert tasks and int(tasks[0]) > 100


@pytest.mark.parametrize("rooms", [400_000, 2_400_000])
def test_references_are_checked_without_sorting_the_children(spark, sf0001, rooms):
    t = Tables.read(spark, sf0001)
    t.__dict__["rows"] = dict.fromkeys([*SCHEMAS, "change_feed"], 50_000_000) | dict.fromkeys(["hotel", "room", "hotelservice"], rooms)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(quality.validate_hotel_tables(t))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
