"""Text rules applied to log bodies.

Patterns are Java regular expressions. They are unanchored, case-insensitive
unless noted, Unicode-aware (``\\d``, ``\\s`` and ``\\w`` match all scripts)
and ``.`` matches anything but a newline, so they behave the same on
multi-line stack traces and non-Latin text as the original rule set.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flags: i = ignore case, U = Unicode classes and case folding, d = only
# "\n" ends a line.
CI = "(?iUd)"
CS = "(?Ud)"

# Ordered first-match body categories (rule order matters); the default
# category when none matches is "normal_operation". Rule 14 is the
# stack-trace test below, evaluated in its place in the order.
CATEGORY_RULES = [
    ("oom_error", r"out\s*of\s*memory|OOM|heap\s*space"),
    ("gc_event", r"gc\s*pause|full\s*gc|stop.the.world|concurrent\s*mark"),
    ("connection_timeout", r"connection\s*timed?\s*out"),
    ("connection_refused", r"connection\s*refused"),
    ("connection_pool_wait", r"pool\s*(wait|exhaust)|waited\s*\d+.*for\s*connection"),
    ("db_query_error", r"sql\s*exception|deadlock|query\s*timeout"),
    ("auth_failure", r"unauthorized|authentication\s*fail|invalid\s*token"),
    ("permission_denied", r"forbidden|access\s*denied|permission"),
    ("thread_pool_exhaustion", r"thread\s*pool\s*(exhaust|reject)|RejectedExecution"),
    ("circuit_breaker_open", r"circuit\s*breaker\s*(open|trip)"),
    ("retry_exhausted", r"retr(y|ies)\s*(exhaust|exceed|fail)"),
    ("http_server_error", r"(5\d{2})\s*(internal server|bad gateway|service unavailable|gateway timeout)"),
    ("http_client_error", r"(4\d{2})\s*(bad request|not found|method not allowed)"),
    ("stack_trace", None),
    ("startup_shutdown", r"(start(ed|ing)|stop(ped|ping)|shutdown|initializ)"),
    ("health_check", r"health|readiness|liveness|ping"),
]
DEFAULT_CATEGORY = "normal_operation"
CATEGORIES = [name for name, _ in CATEGORY_RULES] + [DEFAULT_CATEGORY]

# Stack traces: a Java frame, a Python traceback header or a Go goroutine
# header. Case-sensitive.
STACK_TRACE = r"at\s+[\w.$]+\([\w]+\.java:\d+\)|Traceback \(most recent call|goroutine \d+"

# GC: the gate phrases, then the first number followed by a millisecond unit.
GC_GATE = r"(gc\s*pause|stop.the.world|full\s*gc|concurrent\s*mark)"
GC_PAUSE = r"(\d+\.?\d*)\s*(?:ms|milliseconds)"

# Exceptions: a gate word, then a case-sensitive class-like name.
EXCEPTION_GATE = r"(exception|error|fatal|panic|traceback|stack\s*trace)"
EXCEPTION_TYPE = r"([A-Z][a-zA-Z]*(?:Exception|Error|Fault))"

# Latency: gated by a connection-failure, latency, response-time or
# duration phrase; the number after a latency label, no unit conversion.
LATENCY_GATE = r"(connection\s*(?:timeout|refused|reset)|latency|response\s*time|duration)"
LATENCY_VALUE = r"(?:latency|duration|time)[=:\s]*(\d+\.?\d*)\s*(?:ms)?"

# Connection failures and pool waits.
CONNECTION_FAILURE = r"connection\s*(?:timeout|refused|reset)"
POOL_WAIT = r"[Ww]aited?\s*(\d+\.?\d*)\s*(?:ms|milliseconds)?\s*(?:for\s*connection|from\s*pool)"

# Retry attempt written in the body.
RETRY_BODY = r"(?:retry|attempt)\s*[#:=]?\s*(\d+)"

# Security phrases that flag an event as a security event.
SECURITY = r"(unauthorized|forbidden|authentication\s*fail|invalid\s*token|sql\s*injection|xss)"

#: For each pattern, lower-case words of which every match holds at least one. Few bodies
#: hold any, and finding that out costs far less than running the pattern.
WORDS = {
    STACK_TRACE: [".java:", "traceback (most", "goroutine"],
    GC_GATE: ["gc", "world", "concurrent"],
    EXCEPTION_GATE: ["exception", "error", "fatal", "panic", "trace"],
    LATENCY_GATE: ["connection", "latency", "response", "duration"],
    CONNECTION_FAILURE: ["connection"],
    POOL_WAIT: ["wait"],
    RETRY_BODY: ["retry", "attempt"],
    SECURITY: ["unauthorized", "forbidden", "authentication", "token", "injection", "xss"],
} | {pattern: words for (_, pattern), words in zip(CATEGORY_RULES, [
    ["memory", "oom", "heap"],
    ["gc", "world", "concurrent"],
    ["connection"],
    ["refused"],
    ["pool", "waited"],
    ["sql", "deadlock", "query"],
    ["unauthorized", "authentication", "token"],
    ["forbidden", "denied", "permission"],
    ["thread", "rejectedexecution"],
    ["circuit"],
    ["retr"],
    ["server", "gateway", "unavailable"],
    ["bad request", "not found", "not allowed"],
    None,
    ["start", "stop", "shutdown", "initializ"],
    ["health", "readiness", "liveness", "ping"],
], strict=True) if pattern}


def folded(body: Column) -> Column:
    """The lower-case text in which ``WORDS`` are looked up.

    NULL for texts with one of the four other characters that patterns take for an ASCII letter
    when they ignore case: there, only the patterns themselves can tell.
    """
    return F.when(~body.rlike("[\u0130\u0131\u017f\u212a]"), F.lower(body))


def may_match(text: Column, pattern: str) -> Column:
    """False if the ``folded`` text holds no word of the pattern."""
    return F.coalesce(reduce(or_, [text.contains(word) for word in WORDS[pattern]]), F.lit(True))


def matches(body: Column, pattern: str, text: Column, case_sensitive: bool = False) -> Column:
    """Whether the body, whose ``folded`` text is ``text``, matches one of the patterns with ``WORDS``."""
    return may_match(text, pattern) & body.rlike((CS if case_sensitive else CI) + pattern)


def extract(body: Column, pattern: str, case_sensitive: bool = False) -> Column:
    """Group 1 of the first match, or NULL when the pattern does not match."""
    got = F.regexp_extract(body, (CS if case_sensitive else CI) + pattern, 1)
    return F.when(got != F.lit(""), got)


def has_stack_trace(body: Column, text: Column) -> Column:
    return matches(body, STACK_TRACE, text, case_sensitive=True)


def body_category(body: Column, text: Column, stack_trace: Column) -> Column:
    """First matching category of the ordered rule list."""
    chain = None
    for name, pattern in CATEGORY_RULES:
        cond = stack_trace if pattern is None else matches(body, pattern, text)
        chain = F.when(cond, F.lit(name)) if chain is None else chain.when(cond, F.lit(name))
    return chain.otherwise(F.lit(DEFAULT_CATEGORY))
