"""Words looked up before patterns run: no match may be missed. All bodies are made up for the tests."""

from __future__ import annotations

import string

from pyspark.sql import functions as F

from emberlog.functions import text as T

#: Between them, these match every alternative of every pattern with words.
BODIES = [
    "out of memory", "OOM killed", "Heap Space", "GC pause 3 ms", "full GC", "stop-the-world", "Concurrent Mark", "connection timed out", "connection timeout",
    "Connection refused", "connection reset", "pool wait", "pool exhausted", "waited 12 ms for connection", "Waited 12 ms from pool", "SQL exception", "SQLException", "deadlock",
    "query timeout", "Unauthorized", "authentication failed", "invalid token", "Forbidden", "access denied", "permission", "thread pool exhausted", "ThreadPool rejected",
    "RejectedExecution", "circuit breaker open", "retry exhausted", "retries failed", "500 Internal Server", "502 bad gateway", "503 service unavailable", "504 gateway timeout",
    "400 Bad Request", "404 not found", "405 method not allowed", "started", "starting", "stopped", "stopping", "Shutdown", "initializing", "health", "readiness", "liveness", "PING",
    "at a.b.C(D.java:12)", "Traceback (most recent call last)", "goroutine 7", "exception", "Error", "fatal", "panic", "stack trace", "stacktrace", "latency", "response time",
    "duration", "attempt #3", "retry=2", "sql injection", "XSS", "Order accepted", "", "日本語 ERROR", "İnıtializ", "ſtarted", "Kafka ſhutdown", "acceſs denıed",
]


def test_words_miss_no_match(spark):
    bodies = spark.createDataFrame([(b,) for b in BODIES], "b string").withColumn("t", T.folded(F.col("b")))
    for i, pattern in enumerate(T.WORDS):
        plain = F.col("b").rlike((T.CS if pattern == T.STACK_TRACE else T.CI) + pattern)
        bodies = bodies.withColumns({f"plain{i}": plain, f"may{i}": T.may_match(F.col("t"), pattern)})
    rows = bodies.collect()
    for i, pattern in enumerate(T.WORDS):
        assert any(r[f"plain{i}"] for r in rows), pattern
        assert [r.b for r in rows if r[f"plain{i}"] and not r[f"may{i}"]] == [], pattern


def test_four_other_characters_pass_for_ascii_letters(spark):
    others = spark.createDataFrame([(chr(n),) for n in range(0x80, 0x10000) if not 0xD800 <= n < 0xE000], "c string")
    found = others.where(F.col("c").rlike(T.CI + "|".join(string.ascii_lowercase)))
    assert {r.c for r in found.collect()} == {"İ", "ı", "ſ", "K"}
    assert found.where(T.folded(F.col("c")).isNotNull()).count() == 0
