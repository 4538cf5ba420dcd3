"""Job registry. Re-exports every job by name: `from kerbside.jobs import slot_board`."""

from kerbside.plans.audits.codes import code_usage_audit
from kerbside.plans.audits.links import broken_reference_audit
from kerbside.plans.audits.orders import order_consistency_audit
from kerbside.plans.audits.pings import late_location_audit
from kerbside.plans.audits.repeats import repeated_record_audit, shared_phone_audit
from kerbside.plans.audits.requests import request_status_mismatch
from kerbside.plans.boards.attendance import rider_attendance_board
from kerbside.plans.boards.clean_orders import clean_order_board
from kerbside.plans.boards.geo_exceptions import geo_exception_board
from kerbside.plans.boards.loop import run_reporting_loop
from kerbside.plans.boards.order_facts import order_fact_board
from kerbside.plans.boards.refresh import read_board, refresh_all_boards
from kerbside.plans.boards.request_timeline import request_timeline_board
from kerbside.plans.boards.rider_locations import rider_location_board
from kerbside.plans.boards.rider_performance import rider_performance_board
from kerbside.plans.boards.service_levels import order_sla_board
from kerbside.plans.boards.slots import slot_board
from kerbside.plans.boards.tickets import ticket_board
from kerbside.plans.boards.verifications import verification_board
from kerbside.plans.feeds.archive import archive_feeds
from kerbside.plans.feeds.changes import (
    order_changes_since,
    sla_refresh_set,
    verification_refresh_set,
)
from kerbside.plans.feeds.daily_merge import order_daily_merge
from kerbside.plans.feeds.documents import order_document_export
from kerbside.plans.feeds.extract import extract_sources
from kerbside.plans.feeds.history import order_version_history
from kerbside.plans.feeds.order_files import load_order_files
from kerbside.plans.feeds.positions import feed_position_history
from kerbside.plans.feeds.publish import publish_board
from kerbside.plans.feeds.repair import stale_board_repair
from kerbside.plans.feeds.replay import board_after_cycles
from kerbside.plans.feeds.retention import superseded_folders
from kerbside.plans.feeds.trip_points import trip_point_validation
from kerbside.plans.models.breach import score_open_orders, sla_breach_model
from kerbside.plans.models.delivery_time import delivery_time_model
from kerbside.plans.models.demand import cluster_demand_forecast
from kerbside.plans.orders.billing import chain_billing_statement
from kerbside.plans.orders.cancellations import cancellation_breakdown
from kerbside.plans.orders.lifecycle import (
    calls_by_order_status,
    open_order_backlog,
    order_status_transitions,
)
from kerbside.plans.orders.service_levels import (
    approx_delivery_quantiles,
    sla_rollup,
    worst_sla_outlets,
)
from kerbside.plans.orders.slots import slot_fill_summary
from kerbside.plans.orders.stages import (
    clean_order_trend,
    order_funnel,
    stage_duration_percentiles,
)
from kerbside.plans.orders.verification import verification_by_app_version
from kerbside.plans.parcels.attempts import parcel_delivery_attempts
from kerbside.plans.parcels.dwell import request_state_dwell
from kerbside.plans.parcels.odds import parcel_delivery_odds
from kerbside.plans.places.demand import approx_busy_localities, delivery_hotspots
from kerbside.plans.places.outlets import outlet_location_estimate, rider_waiting_points
from kerbside.plans.places.proximity import nearest_cluster_audit, nearest_free_riders
from kerbside.plans.riders.attendance import attendance_adherence_summary
from kerbside.plans.riders.duty import (
    cluster_supply_demand,
    duty_tracking_coverage,
    rider_duty_hours,
    rider_utilization,
)
from kerbside.plans.riders.ledger import rider_cash_ledger
from kerbside.plans.riders.performance import (
    area_lead_scorecard,
    low_performer_streaks,
    rider_performance_history,
)
from kerbside.plans.riders.productivity import cluster_productivity_daily
from kerbside.plans.riders.scorecard import rider_scorecard
from kerbside.plans.riders.tickets import ticket_resolution_summary
from kerbside.plans.tracking.deliveries import delivery_location_check
from kerbside.plans.tracking.maps import approx_rider_coverage, location_heatmap
from kerbside.plans.tracking.movement import rider_daily_distance, rider_idle_stops
from kerbside.plans.tracking.trips import trip_distance_audit
from kerbside.streaming.activity import stream_active_riders, stream_tracking_sessions
from kerbside.streaming.orders import (
    stream_order_sla,
    stream_order_status_counts,
    stream_order_upsert,
)
from kerbside.streaming.parcels import stream_state_timeline
from kerbside.streaming.positions import stream_geofence_alerts, stream_latest_location
from kerbside.streaming.verifications import stream_open_verifications

JOBS = (
    code_usage_audit,
    broken_reference_audit,
    order_consistency_audit,
    late_location_audit,
    repeated_record_audit,
    shared_phone_audit,
    request_status_mismatch,
    rider_attendance_board,
    clean_order_board,
    geo_exception_board,
    order_fact_board,
    refresh_all_boards,
    run_reporting_loop,
    read_board,
    request_timeline_board,
    rider_location_board,
    rider_performance_board,
    order_sla_board,
    slot_board,
    ticket_board,
    verification_board,
    order_changes_since,
    sla_refresh_set,
    verification_refresh_set,
    order_daily_merge,
    order_document_export,
    extract_sources,
    order_version_history,
    load_order_files,
    feed_position_history,
    publish_board,
    stale_board_repair,
    board_after_cycles,
    archive_feeds,
    superseded_folders,
    trip_point_validation,
    sla_breach_model,
    score_open_orders,
    delivery_time_model,
    cluster_demand_forecast,
    chain_billing_statement,
    cancellation_breakdown,
    order_status_transitions,
    open_order_backlog,
    calls_by_order_status,
    sla_rollup,
    worst_sla_outlets,
    approx_delivery_quantiles,
    slot_fill_summary,
    clean_order_trend,
    stage_duration_percentiles,
    order_funnel,
    verification_by_app_version,
    parcel_delivery_attempts,
    request_state_dwell,
    parcel_delivery_odds,
    delivery_hotspots,
    approx_busy_localities,
    outlet_location_estimate,
    rider_waiting_points,
    nearest_cluster_audit,
    nearest_free_riders,
    attendance_adherence_summary,
    rider_duty_hours,
    rider_utilization,
    duty_tracking_coverage,
    cluster_supply_demand,
    rider_cash_ledger,
    rider_performance_history,
    area_lead_scorecard,
    low_performer_streaks,
    cluster_productivity_daily,
    rider_scorecard,
    ticket_resolution_summary,
    delivery_location_check,
    location_heatmap,
    approx_rider_coverage,
    rider_daily_distance,
    rider_idle_stops,
    trip_distance_audit,
    stream_active_riders,
    stream_tracking_sessions,
    stream_order_upsert,
    stream_order_sla,
    stream_order_status_counts,
    stream_state_timeline,
    stream_latest_location,
    stream_geofence_alerts,
    stream_open_verifications,
)
