"""Reference SQL of the jobs that have one, keyed by job name (DuckDB dialect)."""

from __future__ import annotations

from pathlib import Path

from tripwise.plans import telemetry_reports as T

_HERE = Path(__file__).parent


def _file(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {
        "window_features": _file("window_features"),
        "exploration_features": _file("exploration_features"),
        "assign_trips": T.ASSIGN_TRIPS_SQL,
        "trip_summary": T.TRIP_SUMMARY_SQL,
        "moving_trips": T.MOVING_TRIPS_SQL,
        "window_grid": T.WINDOW_GRID_SQL,
        "window_membership": T.WINDOW_MEMBERSHIP_SQL,
        "row_order": T.ROW_ORDER_SQL,
        "dense_windows": T.DENSE_WINDOWS_SQL,
        "window_distance": T.WINDOW_DISTANCE_SQL,
        "late_arrival_report": T.LATE_ARRIVAL_REPORT_SQL,
        "label_sheet_audit": T.LABEL_SHEET_AUDIT_SQL,
        "fill_gaps": T.FILL_GAPS_SQL,
        "repeated_reports": T.REPEATED_REPORTS_SQL,
        "sensor_dropout_report": T.SENSOR_DROPOUT_SQL,
    }
