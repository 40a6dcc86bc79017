"""Thresholds, windows and retention settings of the pipeline.

All values are plain data so a deployment can override them; the defaults
are the settings of the original pipeline.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class AlertThresholds:
    """One-minute alert rules."""

    error_rate: float = 0.10          # ERROR_RATE_THRESHOLD when error_rate > this
    security_events: int = 0          # SECURITY_EVENT when count > this
    connection_failures: int = 5      # CONNECTION_FAILURE_STORM when count >= this
    gc_events: int = 10               # GC_PRESSURE when count >= this
    critical_error_rate: float = 0.5  # severity CRITICAL when error_rate > this


@dataclass(frozen=True)
class AnomalyThresholds:
    """Per-event anomaly rules."""

    gc_pause_ms: float = 200.0   # high_gc_pause when gc_pause_ms > this
    latency_ms: float = 5000.0   # high_latency when latency_ms > this
    sample_percent: int = 10     # share of non-anomalous metric events sampled


@dataclass(frozen=True)
class Retention:
    """Retention of stored tables and route outputs, in seconds."""

    logs: int = 7 * 86400
    red: int = 30 * 86400
    hot: int = 86400
    cold: int = 7 * 86400
    dlq: int = 7 * 86400
    payloads: int = 3600
    alerts: int = 3 * 86400


@dataclass(frozen=True)
class Settings:
    alerts: AlertThresholds = field(default_factory=AlertThresholds)
    anomalies: AnomalyThresholds = field(default_factory=AnomalyThresholds)
    retention: Retention = field(default_factory=Retention)
    alert_window: str = "1 minute"
    feature_window_sec: int = 300
    watermark_delay: str = "60 seconds"
    context_limit: int = 100
    representative_traces: int = 50
    cold_block_size: int = 100_000
    cold_block_broken_budget: int = 10


DEFAULTS = Settings()

# A fixed clock used where a job's "now" must be reproducible (replays,
# tests). Jobs take the clock as a parameter; this is only the default.
DEFAULT_NOW = datetime(2026, 3, 2, 11, 0, 0, tzinfo=timezone.utc)
DEFAULT_NODE = "emberlog-node"


def epoch_ms(ts: datetime) -> int:
    return int(ts.timestamp() * 1000)
