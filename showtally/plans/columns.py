"""Column lists and schemas for the stored reports."""

from collections.abc import Iterable

from showtally.functions.money import MONEY_TYPE
from showtally.metrics.hosts import HOST_METRICS

# Metrics of the daily and history reports, in table column order.
DAILY_METRICS = (
    *HOST_METRICS,
    "recipient",
    "presenter",
    "vcy_received",
    "vfc_received",
    "user_registered",
    "user_logined",
    "user_recharged",
    "recharged_amount",
    "total_user",
    "dau",
)
HISTORY_METRICS = (
    "new_compere",
    "active_compere",
    "total_compere",
    "recipient",
    "presenter",
    "vcy_received",
    "vfc_received",
    "user_registered",
    "user_logined",
    "user_recharged",
    "recharged_amount",
)
MONEY_METRICS = ("vcy_received", "vfc_received", "recharged_amount")


def metrics_to_ddl(metrics: Iterable[str]) -> str:
    """Return the DDL column definitions for the given metrics."""
    return ", ".join(
        f"{name} {MONEY_TYPE if name in MONEY_METRICS else 'bigint'}"
        for name in metrics
    )


_STORED_KEY_SCHEMA = "id bigint, update_time timestamp_ntz, processing_date date"

REPORT_SCHEMA = f"id bigint, processing_date date, {metrics_to_ddl(DAILY_METRICS)}"
STORED_REPORT_SCHEMA = f"{_STORED_KEY_SCHEMA}, {metrics_to_ddl(DAILY_METRICS)}"
HISTORY_SCHEMA = f"processing_date date, {metrics_to_ddl(HISTORY_METRICS)}"
STORED_HISTORY_SCHEMA = f"{_STORED_KEY_SCHEMA}, {metrics_to_ddl(HISTORY_METRICS)}"
SNAPSHOT_SCHEMA = f"run_id bigint, run_time timestamp_ntz, processing_date date, {metrics_to_ddl(DAILY_METRICS)}"
