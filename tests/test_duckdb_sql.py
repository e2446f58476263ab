"""Every job with DuckDB SQL returns the same rows as that SQL over the same tables."""

import pytest

from faultscope.plans import loading, monitoring, reports, training
from faultscope.plans.duckdb_sql import duckdb_sql

from compare import assert_same_rows, duck

JOBS = {
    "ingest_readings": loading.ingest_readings,
    "complete_readings": loading.complete_readings,
    "filter_devices": loading.filter_devices,
    "readings_in_range": loading.readings_in_range,
    "readings_lookback": loading.readings_lookback,
    "load_profile": loading.load_profile,
    "newest_readings": loading.newest_readings,
    "active_devices": loading.active_devices,
    "parse_device_list_txt": loading.parse_device_list_txt,
    "parse_device_list_csv": loading.parse_device_list_csv,
    "prediction_summary": reports.prediction_summary,
    "risk_distribution": reports.risk_distribution,
    "latest_prediction": reports.latest_prediction,
    "prediction_json": reports.prediction_json,
    "roster_status": reports.roster_status,
    "device_risk_tier": reports.device_risk_tier,
    "fleet_status_counts": reports.fleet_status_counts,
    "fleet_tier_counts": reports.fleet_tier_counts,
    "alert_candidates": reports.alert_candidates,
    "device_history": reports.device_history,
    "history_report": reports.history_report,
    "chronic_risk_devices": reports.chronic_risk_devices,
    "device_ranking": reports.device_ranking,
    "fleet_overview": reports.fleet_overview,
    "daily_fault_rate": reports.daily_fault_rate,
    "daily_risk_pivot": reports.daily_risk_pivot,
    "top_device_daily_trend": reports.top_device_daily_trend,
    "daily_fleet_risk_trend": reports.daily_fleet_risk_trend,
    "top_fault_rate_devices": reports.top_fault_rate_devices,
    "probability_timeline": reports.probability_timeline,
    "combine_predictions": reports.combine_predictions,
    "probability_histogram": reports.probability_histogram,
    "probability_box_stats": reports.probability_box_stats,
    "sensor_histograms": reports.sensor_histograms,
    "fault_labels": training.fault_labels,
    "label_thresholds": training.label_thresholds,
    "fault_source_counts": training.fault_source_counts,
    "class_balance": training.class_balance,
    "roc_auc": training.roc_auc,
    "classification_report": training.classification_report,
    "sensor_rolling_stats_full": training.sensor_rolling_stats_full,
    "engineer_features": training.engineer_features,
    "labelled_features": training.labelled_features,
    "consolidate_monitor_log": monitoring.consolidate_monitor_log,
    "suppress_alerts": monitoring.suppress_alerts,
    "update_alert_state": monitoring.update_alert_state,
    "append_alert_log": monitoring.append_alert_log,
    "daily_alert_counts": monitoring.daily_alert_counts,
    "alert_outcomes": monitoring.alert_outcomes,
    "audit_roster": reports.audit_roster,
    "tune_alert_threshold": monitoring.tune_alert_threshold,
}

SQL = duckdb_sql()


@pytest.mark.parametrize("name", sorted(set(JOBS) & set(SQL)))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_duckdb_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}" if scale != "odd" else data_root.rstrip("/") + "/odd"
    got = JOBS[name](spark, data_dir)
    expected = duck(data_dir, SQL[name])
    assert_same_rows(got, expected, tol=1e-9)
