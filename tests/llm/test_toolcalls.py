"""Tool calls of small made-up chats: linking, order, schema checks and canonical JSON."""

import json

from basketlake.llm import toolcalls as t

TOOLS = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer", "maximum": 5}}},
         "sum": {"type": "object", "properties": {"of": {"type": "array", "items": {"type": "number"}}}, "additionalProperties": False}}


def _link(spark, rows):
    extra = [(*r, 1, "x") for r in rows]
    return t.link_tool_calls(spark.createDataFrame(extra, t.MESSAGES + ", calls int, id string"), TOOLS).collect()


def test_calls_meet_their_results_in_order(spark):
    calls = [("b", "sum", '{"of": {"$from": "a"}}'), ("a", "find", '{"q": "Ä", "n": 2}')]
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), (1, 2, "tool", "3", None, "b"), (1, 3, "tool", "[1,2]", None, "a"),
            (2, 1, "tool", "other chat", None, "a"), (1, 9, "tool", "late", None, "a")]
    got = {(r.conv_id, r.turn): r for r in _link(spark, rows)}
    assert set(got) == {(1, 0), (1, 1), (2, 1), (1, 9)}
    assert got[1, 1].problems == [] and got[1, 1].calls == 2
    assert got[1, 1].message == (
        '[{"content":null,"role":"assistant","tool_calls":[{"arguments":{"n":2,"q":"Ä"},"id":"a","name":"find"},'
        '{"arguments":{"of":{"$from":"a"}},"id":"b","name":"sum"}]},'
        '{"content":"[1,2]","role":"tool","tool_call_id":"a"},{"content":"3","role":"tool","tool_call_id":"b"}]'
    )
    assert got[2, 1].problems == ["result without a call"] and got[1, 9].problems == ["repeated result"]


def test_faults_are_told_and_nothing_is_lost(spark):
    calls = [("a", "find", '{"n": 9}'), ("b", "sum", '{"of": ["x"], "y": 1}'), ("c", "nope", "{}"), (None, "find", "{q"), ("d", "sum", '{"of": [{"$from": "e"}]}'), ("e", "sum", '{"of": [{"$from": "d"}]}')]
    row = (1, 1, "assistant", "x" * 300_000, calls, None)
    rows = [row, row, (None, None, None, None, None, None), (3, 1, "tool", None, None, None), (3, 2, "assistant", "", [], None)]
    got = _link(spark, rows)
    assert len(got) == len(rows)
    bad = [r for r in got if r.conv_id == 1]
    assert len(bad) == 2 and bad[0] == bad[1] and len(json.loads(bad[0].message)[0]["tool_calls"]) == 6
    for part in ("a: arguments.q is missing", "a: arguments.n is out of range", "b: arguments.of[0] is not of type number", "b: arguments.y is unknown",
                 "c: unknown tool", "None: arguments are not JSON", "d: no result", "in a circle"):
        assert any(part in p for p in bad[0].problems), part
    assert _link(spark, []) == []


def test_types_may_be_alternatives():
    schema = {"type": "object", "properties": {"n": {"type": ["integer", "null"]}, "on": {"type": "boolean", "minimum": 1}}}
    assert t.schema_faults({"n": None, "on": False}, schema) == t.schema_faults({"n": 3}, schema) == []
    assert t.schema_faults({"n": True}, schema) == ["arguments.n is not of type integer or null"]
