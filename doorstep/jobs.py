"""Registry of jobs that can be run by name, grouped by category."""

from __future__ import annotations

from doorstep.plans.history import (
    changes,
    event_log,
    flow_events,
    flows,
    lifecycle,
    point_in_time,
    refresh,
    staffing,
    states,
)
from doorstep.plans.learning import early_warnings, motion, recommendations
from doorstep.plans.members import connections, membership, status
from doorstep.plans.tickets import fields, workload
from doorstep.plans.tracking import (
    activity,
    fleet,
    load_audit,
    loads,
    milestones,
    phase_summary,
    places,
    quality,
    report,
    tracks,
)
from doorstep.plans.visits import consistency, trends
from doorstep.plans.warehouse import (
    audit,
    exports,
    models,
    overview,
    profiles,
    snapshots,
    staging,
)
from doorstep.sources import csv_files, json_extracts, tables
from doorstep.streaming import events, nodes

REPORTS = (
    report.location_metrics,
    report.track_node_density,
    tracks.track_steps,
    phase_summary.track_step_stats,
    phase_summary.track_coverage,
    milestones.visit_click_times,
    milestones.visit_mileage,
    milestones.node_phases,
    milestones.marker_completeness_daily,
    activity.node_activity,
    activity.activity_segments,
    activity.driving_compliance,
    quality.track_gap_outliers,
    quality.nodes_after_completion,
    quality.helper_tracking_scorecard,
    quality.track_spike_cleaning,
    quality.click_position_check,
    quality.tracking_dead_zones,
    fleet.approx_gap_percentiles,
    fleet.approx_active_accounts,
    fleet.runaway_trackers,
    load_audit.load_window_audit,
    places.track_stops,
    places.track_simplification,
    places.visit_place_clusters,
    changes.event_payload_fields,
    event_log.visit_event_union,
    states.visit_state_timeline,
    states.visit_transport_timeline,
    states.visit_schedule_ranks,
    flows.event_actors,
    flows.helper_flow_owners,
    point_in_time.vehicle_at_event,
    point_in_time.bonus_at_event,
    lifecycle.visit_state_spells,
    lifecycle.visit_backlog_daily,
    lifecycle.visit_state_reconciliation,
    lifecycle.contacts_by_visit_state,
    lifecycle.visit_completion_odds,
    staffing.helper_flow_outcomes,
    staffing.cancel_click_funnel,
    staffing.push_response_times,
    staffing.bonus_fill_times,
    trends.visits_by_calendar_day,
    trends.rolling_visit_means,
    trends.rolling_means_without_zeros,
    consistency.mileage_correlation,
    consistency.helper_double_bookings,
    status.member_status_day_changes,
    membership.member_status_census,
    membership.member_retention_cohorts,
    membership.visit_eligibility_audit,
    connections.favorite_connection_effect,
    connections.care_network_components,
    fields.ticket_field_documents,
    workload.ticket_rates_by_segment,
    workload.ticket_status_durations,
)

BUILDS = (
    models.warehouse_models_build,
    overview.published_daily_overview,
    exports.sql_report_export,
    flow_events.visit_flow_events,
    status.member_status_daily,
    connections.pair_connection_metrics,
    fields.tickets_wide,
    snapshots.helper_snapshot_merge,
    audit.source_quality_audit,
    loads.location_metrics_load,
    loads.node_activity_load,
    loads.visit_day_backfill,
    refresh.visit_timeline_refresh,
)

SCHEDULED_LOADS = (
    loads.load_tracking_report,
    loads.load_activity_report,
    loads.load_visit_nodes,
    refresh.refresh_timeline,
)

STREAMS = (
    events.keep_latest_taps,
    events.keep_visit_states,
    events.keep_event_feed,
    events.keep_earned_bonuses,
    nodes.keep_track_metrics,
    nodes.keep_tracking_sessions,
    nodes.keep_track_windows,
)

PREDICTIONS = (
    motion.activity_type_model,
    motion.transport_answer_model,
    early_warnings.helper_cancel_risk_model,
    early_warnings.commute_time_model,
    recommendations.helper_recommendations,
)

UTILITIES = (
    csv_files.combine_csv_files,
    json_extracts.ingest_json_extract,
    profiles.profile_coordinate_tables,
    staging.stage_source,
    tables.query_sources,
    exports.export_report,
    overview.daily_overview,
)

JOBS = (*REPORTS, *BUILDS, *SCHEDULED_LOADS, *STREAMS, *PREDICTIONS, *UTILITIES)
