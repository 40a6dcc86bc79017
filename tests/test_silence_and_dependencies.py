"""Silent services, services named in messages, and sampled traces against plain computations."""

from __future__ import annotations

import hashlib
import os
import re
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from emberlog.operators import dependencies as D
from emberlog.operators import silence as S

START = datetime(2024, 1, 1, 5, 50)


def test_silences(spark):
    """The arrivals are made up for the test: seconds after START by service."""
    arrivals = {"a": [0, 0, 10, 310, 611, 4000, 4000.5, 20_000], "b": [30], "c": [0, 300, 600.0005, 19_800], "d": []}
    rows = [(s, START + timedelta(seconds=t)) for s, times in arrivals.items() for t in times]
    got = {(r.service_name, r.silent_from): (r.silent_until, r.silent_ms, r.usual_gap_ms)
           for r in S.silences(S.arrival_gaps(spark.createDataFrame(rows, "service_name string, received_at timestamp"))).collect()}
    expected, at = {}, lambda t: START + timedelta(seconds=t)
    for s, times in arrivals.items():
        times = sorted(set(times))
        gaps = [b - a for a, b in zip(times, times[1:])]
        for a, b in zip(times, [*times[1:], None]):
            length = (20_000 if b is None else b) - a
            if length > 300:
                expected[s, at(a)] = (None if b is None else at(b), pytest.approx(1000 * length), pytest.approx(1000 * statistics.median(gaps)) if gaps else None)
    assert got == expected and len(got) == 6


#: Made up for the test: messages and the services that they name.
MESSAGES = [("refused by Ledger-Writer.svc:8010, ledger-writer again", {"ledger-writer"}), ("ledger-writers are not it, nor my_ledger-writer or ledger", set()),
            ("PAY DESK (eu) is down", {"pay desk (eu)", "pay"}), ("pay-desk", set()), ("calling unknown and 123", set()), (None, set()), ("", set()),
            ("über.fluss, x.y", {"über.fluss"}), ("pay" + " x" * 50_000 + " ledger-writer", {"pay", "ledger-writer"}), ("überxfluss", set())]


def test_named_services(spark):
    names = [" Ledger-Writer ", "Pay Desk (EU)", "pay", "unknown", None, "123", "Über.Fluss"]
    rows = [(START, name, "error" if i % 2 else None, body, i % 3 == 0) for name in names for i, (body, _) in enumerate(MESSAGES) for _ in range(2)]
    got = {(r.service_name, r.dependency): (r.events, r.errors, r.connection_failures) for r in D.named_services(
        spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "message int, hour timestamp, service_name string, severity string, body string, connection_failure boolean")).collect()}
    found, named = defaultdict(lambda: [0, 0, 0]), dict(MESSAGES)
    for _, name, severity, body, failed in rows:
        own = (name or "unknown").strip().lower()
        for other in named[body] - {own}:
            found[own, other] = [a + b for a, b in zip(found[own, other], (1, severity == "error", failed))]
    assert got == {k: tuple(v) for k, v in found.items()}
