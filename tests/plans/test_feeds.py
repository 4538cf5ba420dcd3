"""Test the feed jobs across multiple runs."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from kerbside import jobs
from kerbside.plans.feeds import repair
from kerbside.plans.feeds.changes import ORDER_CHANGES
from kerbside.plans.feeds.daily_merge import MERGED_ORDERS
from kerbside.plans.feeds.documents import ORDER_FIELDS
from kerbside.plans.feeds.trip_points import POINTS, QUARANTINE
from kerbside.sinks.documents import validate_fields
from kerbside.sinks.keyed_table import KeyedTable
from kerbside.sources.schemas import SchemaMismatchError
from kerbside.sources.tables import SourceTables
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    run_duckdb_query,
    collect_sorted_rows,
)
from tests.support.faults import commit_path, stopped
from tests.support.tables import at, order

VERSIONS = generate_edge_case_tables(seed=3, size=150)["delivery_orders"]


def test_daily_merge_resumes_after_crash_and_merges_partial_days(
    spark, source, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "max_parts", 5)
    source.add("delivery_orders", VERSIONS[::2])
    with stopped("before", commit_path("merged_orders", 4)):
        source.run(jobs.order_daily_merge)
    third_day = sorted({row["last_updated"].date() for row in VERSIONS[::2]})[2]
    assert (
        max(
            row.last_updated
            for row in KeyedTable(source.store, MERGED_ORDERS).read().collect()
        ).date()
        == third_day
    )

    for batch in (VERSIONS[1::2], VERSIONS[:50], []):
        source.add("delivery_orders", batch)
        assert_matches_sql(
            source.run(jobs.order_daily_merge), source.data_dir, "order_daily_merge"
        )
    merged_df = KeyedTable(source.store, MERGED_ORDERS).read()
    current_df = SourceTables(spark, source.data_dir).current_orders()
    assert str(collect_sorted_rows(merged_df)) == str(collect_sorted_rows(current_df))


def test_second_pull_returns_only_boundary_rows_for_inclusive_rule(source):
    source.add(
        "delivery_orders",
        [order(1, at("09:00")), order(2, at("13:00")), order(3, at("13:00"))],
    )
    assert source.run(jobs.order_changes_since).count() == 6
    assert KeyedTable(source.store, ORDER_CHANGES).notes == {
        "five_minutes": "2025-03-17T13:55:00",
        "one_day": "2025-03-17T13:00:00",
        "today": "2025-03-17T13:00:00",
    }
    second_pull_df = source.run(jobs.order_changes_since)
    assert collect_sorted_rows(second_pull_df.select("start_rule", "order_id")) == [
        ("today", 2),
        ("today", 3),
    ]


def test_sla_refresh_set_is_empty_from_next_offset(spark, sample_dir):
    next_offset = jobs.sla_refresh_set(spark, sample_dir).first().next_position
    assert jobs.sla_refresh_set(spark, sample_dir, position=next_offset).isEmpty()


def test_out_of_order_versions_close_split_and_shift_validity_periods(source):
    for batch_index in range(3):
        source.add("delivery_orders", VERSIONS[batch_index::3])
        history_df = source.run(jobs.order_version_history)
    assert_matches_sql(history_df, source.data_dir, "order_version_history")


def test_repaired_board_has_no_stale_rows(source):
    yesterday = {"scheduled_time": at("08:00", 16)}
    source.add("delivery_orders", [order(key, at("09:00", 16)) for key in (1, 2, 3)])
    source.add("delivery_orders", [order(1, at("09:00"), order_status=5, **yesterday)])
    source.add("delivery_orders", [order(2, at("10:00", 16), order_status=302)])
    assert collect_sorted_rows(
        source.run(jobs.stale_board_repair).select("order_id", "repair")
    ) == [(1, "update"), (2, "delete")]
    assert KeyedTable(source.store, repair.BOARD).commit_number == 2
    assert source.run(jobs.stale_board_repair).isEmpty()
    assert collect_sorted_rows(KeyedTable(source.store, repair.BOARD).read()) == [
        (1, at("09:00"), 5),
        (3, at("09:00", 16), 1),
    ]


def test_valid_trip_points_are_parsed_and_invalid_points_are_quarantined_raw(source):
    # The invalid coordinates are synthetic.
    trip = {
        "pickup_lat": " 12.5",
        "pickup_lng": "77.5",
        "delivered_lat": "12,5",
        "delivered_lng": "77.5",
    }
    source.add(
        "delivery_orders",
        [
            order(
                1,
                at("09:00"),
                trip=trip | {"arrival_lat": "28.470", "arrival_lng": "1"},
            )
        ],
    )
    assert source.run(jobs.trip_point_validation).count() == 4
    assert collect_sorted_rows(KeyedTable(source.store, POINTS).read()) == [
        (1, "pickup", 12.5, 77.5)
    ]
    assert collect_sorted_rows(KeyedTable(source.store, QUARANTINE).read()) == [
        (1, "arrival", "placeholder", "28.470", "1"),
        (1, "delivered", "malformed", "12,5", "77.5"),
    ]


def test_exported_documents_round_trip_to_current_orders(spark, data_dir):
    expected = run_duckdb_query(
        data_dir,
        """
        SELECT order_id, order_status, rider_id, amount, order_time, last_updated, locality, cluster_name,
               if(abs(o.latitude) <= 90 AND o.latitude NOT IN (0, 28.47) AND abs(o.longitude) <= 180,
                  {lat: o.latitude, lon: o.longitude}, NULL) AS location
        FROM delivery_orders o LEFT JOIN service_clusters USING (cluster_id)
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_updated DESC) = 1
        """,
    )
    orders = {
        str(row[0]): dict(zip(expected.columns, row)) for row in expected.fetchall()
    }
    for doc_id, day_tag, document, null_field_count in jobs.order_document_export(
        spark, data_dir
    ).collect():
        fields = json.loads(document)
        expected_fields = orders.pop(doc_id)
        fields["amount"] = json.loads(document, parse_float=Decimal)["amount"]
        for name in ("order_time", "last_updated"):
            fields[name] = fields[name] and datetime.fromisoformat(fields[name])
        assert fields == expected_fields and len(document.splitlines()) == 1
        assert day_tag == (
            str(expected_fields["order_time"].date())
            if expected_fields["order_time"]
            else "unknown"
        )
        assert null_field_count == list(expected_fields.values()).count(None)
    assert not orders


def test_reexporting_a_day_overwrites_only_its_documents(source):
    source.add("delivery_orders", [order(1, at("09:00", 16)), order(2, at("09:00"))])
    source.run(jobs.order_document_export)
    source.add(
        "delivery_orders",
        [
            order(1, at("10:00", 16), order_status=5),
            order(2, at("10:00"), order_status=5),
        ],
    )
    exported_df = source.run(jobs.order_document_export, day=date(2025, 3, 17))
    assert [
        json.loads(row[2])["order_status"] for row in collect_sorted_rows(exported_df)
    ] == [1, 5]
    assert (
        json.loads(Path(source.store_dir, "order_documents/_fields.json").read_text())
        == ORDER_FIELDS
    )


def test_validate_fields_reports_mismatched_columns(spark):
    df = spark.sql("SELECT 1 AS id, 'x' AS amount, 1 AS extra")
    with pytest.raises(SchemaMismatchError, match="amount, extra"):
        validate_fields(df.schema, {"id": "number", "amount": "number"})
