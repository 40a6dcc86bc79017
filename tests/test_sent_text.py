"""Fields keep the text they were sent with, wherever in a line their event stands."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emberlog.operators.validate import normalized_service
from emberlog.sources.landed import decode_landed_json, explode_events
from tests.helpers import lines

#: Made up for the test: lines, and the text of each event's body.
CASES = [
    ('[{"body":1.5},{"body":1.50}]', ["1.5", "1.50"]),
    ('{"attributes":{"body":200.0},"body":200.00}', ["200.00"]),
    ('{"body": {"a" : 1.50, "b": [1e3, -0.0, "1.50 \\" 2.50", true, null]}}', ['{"a":1.50,"b":[1e3,-0.0,"1.50 \\" 2.50",true,null]}']),
    ('{"note":"\\"body\\": 1.50","body":1.500}', ["1.500"]),
    ('{"body":12345678901234567890123}', ["12345678901234567890123"]),
    ('{"body":-1.5E+10,"x":"7"}', ["-1.5E+10"]),
    ('{"body":[]}', ["[]"]), ('{"body":false}', ["false"]), ('{"body":null}', [None]), ('{"body":"1.50"}', ["1.50"]), ('{"body":404}', ["404"]),
    ('{"x":"' + "long text, 1 2 3 " * 20_000 + '","y":[' + "1.0," * 20_000 + '1],"body":2.50}', ["2.50"]),
]


def test_text_is_that_of_the_event(spark):
    table = lines(spark, [line for line, _ in CASES])
    got = {}
    for r in decode_landed_json(table).orderBy("line_no", "element_index").select("line_no", "body").collect():
        got.setdefault(r.line_no, []).append(r.body)
    assert [got[i + 1] for i in range(len(CASES))] == [bodies for _, bodies in CASES]


@pytest.mark.parametrize("event, name", [('{"service":{"name":"a"},"service_name":1.50}', "1.50"), ('{"service":{"name":"a"},"service_name":7}', "7"),
                                         ('{"service":{"name":1.50}}', "unknown"), ('{"service":{"name":"a"},"service_name":null}', None)])
def test_flat_service_numbers_keep_their_text(spark, event, name):
    events = explode_events(lines(spark, [f"[{event}]"]))
    assert events.select(normalized_service(F.col("ev"), F.col("raw"), F.col("_jpath"))).first()[0] == name
