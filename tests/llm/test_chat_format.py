import json

from lotwatch.llm.chat_format import argument_error, format_chats

SCHEMAS = {"search": {"properties": {"query": {"type": "string"}, "limit": {"type": "integer"}}, "required": ["query"]}}
MESSAGES = "conv_id long, turn long, role string, text string"
CALLS = "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>, level string"
RESULTS = "conv_id long, call_id string, content string"


def test_argument_errors():
    schema = SCHEMAS["search"]
    assert argument_error('{"query":"a","limit":3}', schema) is None
    for bad in (None, "", "{", "[]", "{}", '{"query":1}', '{"query":"a","limit":true}', '{"query":"a","x":1}'):
        assert argument_error(bad, schema)
    assert argument_error("{}", None) == "unknown tool"


def test_schemas_hold_at_every_level():
    kind = {"type": ["string", "null"]}
    place = {"type": "object", "properties": {"city": {"type": "string"}, "unit": {"enum": ["km", "mi"]}}, "required": ["city"]}
    schema = {"properties": {"name": kind, "place": place, "tags": {"type": "array", "items": {"type": "integer"}}}}
    for good in ('{"name":null}', '{"name":"a"}', '{"place":{"city":"x","unit":"km"}}', '{"tags":[1,2]}', "{}"):
        assert argument_error(good, schema) is None
    wrong = {
        '{"name":1}': "name is not of type string or null", '{"place":{}}': "missing city", '{"place":{"city":"x","unit":"m"}}': "unit is not one of the allowed values",
        '{"tags":[1,true]}': "tags[1] is not of type integer", '{"place":{"city":"x","zip":1}}': "unexpected zip", '{"name":NaN}': "arguments are not JSON",
    }
    assert {text: argument_error(text, schema) for text in wrong} == wrong
    assert argument_error('{"tags":' + "[" * 300 + "]" * 300 + "}", schema) == argument_error("[" * 100_000, schema) == "arguments are nested too deeply"


def test_malformed_calls_become_messages(spark):
    """Deliberately malformed arguments, made up for this test."""
    texts = ["{", None, "", "NaN", '{"query": "\\ud800"}', "[" * 5000 + "]" * 5000, '"text"', "{}"]
    calls = [(1, i, f"c{i}", tool, text, None, "") for i, text in enumerate(texts) for tool in ("search", "unheard of", None)]
    frames = spark.createDataFrame([], MESSAGES), spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS)
    rows = format_chats(*frames, SCHEMAS).collect()
    assert len(rows) == len(calls) and all(json.loads(r.message)["role"] == "assistant" for r in rows)
    assert all(r.error for r in rows)


def test_calls_are_linked_ordered_and_checked(spark):
    """The chats are made up for this test."""
    good = '{"query": "é", "limit": 2}'
    messages = [(1, 0, "user", "Find it."), (1, 1, "assistant", None), (2, 0, None, ""), (None, None, None, None)]
    calls = [
        (1, 1, "c", "search", good, ["b", "a"], ""), (1, 1, "b", "search", good, ["a", "gone", "b"], ""), (1, 1, "a", "search", good, None, ""),
        (2, 0, "x", "search", good, ["y"], ""), (2, 0, "y", "search", good, ["x"], ""), (3, 0, "a", "search", "{", None, ""),
        (3, 0, "d", "search", good, [], ""), (3, 1, "d", "search", good, [], ""), (3, 2, None, "search", good, None, None), (3, 3, "e", "search", good, [None], ""),
    ]
    results = [(1, "a", "A"), (1, "b", "B"), (1, "c", None), (2, "x", "X"), (2, "y", "Y"), (3, "d", "D"), (3, "zz", "Z"), (4, None, "N")]
    frames = spark.createDataFrame(messages, MESSAGES), spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS)
    rows = format_chats(*frames, SCHEMAS).collect()
    assert len(rows) == len(messages) + len(calls) + len(results)
    first = sorted((r.turn, r.level, r.part, r.call_id or "", r.error) for r in rows if r.conv_id == 1)
    assert first == [
        (0, 0, 0, "", None), (1, 0, 0, "", None), (1, 0, 1, "a", None), (1, 0, 2, "a", None), (1, 1, 1, "b", None),
        (1, 1, 2, "b", None), (1, 2, 1, "c", None), (1, 2, 2, "c", None),
    ]
    errors = sorted((r.conv_id, r.call_id or "", r.error) for r in rows if r.error)
    assert errors == [
        (2, "x", "circular needs"), (2, "y", "circular needs"), (3, "", "call without id"), (3, "a", "arguments are not JSON"),
        (3, "d", "repeated call id"), (3, "d", "repeated call id"), (3, "e", "no result"), (3, "zz", "result without call"), (4, "", "result without call"),
    ]
    call = next(r.message for r in rows if r.conv_id == 1 and r.call_id == "a" and r.part == 1)
    assert call == '{"role":"assistant","tool_calls":[{"arguments":{"limit":2,"query":"é"},"id":"a","name":"search"}]}'
    assert all(isinstance(json.loads(r.message), dict) for r in rows)


def test_empty_tables(spark):
    none = [spark.createDataFrame([], s) for s in (MESSAGES, CALLS, RESULTS)]
    assert format_chats(*none, SCHEMAS).count() == 0
