"""Tool calls: linking, order, schemas and canonical JSON.  All chat content is made up."""

from random import Random

import pytest

from fleetwise.llm import tool_calls

TOOL = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"},"n":{"type":"integer","maximum":5}},"additionalProperties":false}'
CALLS = "conv_id long, call_id string, turn int, name string, arguments string, after string, status int"
RESULTS = "conv_id long, call_id string, turn int, content string, name int"
TOOLS = "name string, parameters string"


def test_linking(spark):
    calls = [
        (1, "b", 3, "find", '{"q": "é", "n": 2}', "a", 0), (1, "a", 5, "find", '{"n":9,"q":"x"}', None, 0), (1, "c", 6, "find", "{broken", "zz", 0),
        (1, "d", 7, "other", None, "e", 0), (1, "e", 8, "find", '{"q":"y"}', "d", 0), (2, "a", 1, "find", '{"q":1}', None, 0), (None, None, None, None, None, None, None),
    ]
    results = [(1, "a", 6, "later", 1), (1, "a", 5, "first", 1), (1, "b", 4, None, 1), (1, "lone", 9, "r", 1), (None, None, None, None, None)]
    tools = spark.createDataFrame([("find", TOOL), (None, None)], TOOLS)
    found = tool_calls.link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), tools)
    rows = {(r.conv_id, r.call_id): tuple(r)[1:3] + tuple(r)[5:] for r in found.where("conv_id IS NOT NULL").collect()}
    assert rows == {
        (1, "a"): (0, 5, "linked", "$.n: breaks maximum", '{"arguments":{"n":9,"q":"x"},"id":"a","name":"find","result":"first"}'),
        (1, "b"): (1, 3, "linked", None, '{"arguments":{"n":2,"q":"é"},"id":"b","name":"find"}'),
        (1, "c"): (0, 6, "unanswered", "$: not JSON", '{"arguments":"{broken","id":"c","name":"find"}'),
        (1, "d"): (None, 7, "unanswered", "calls use each other", '{"arguments":{},"id":"d","name":"other"}'),
        (1, "e"): (None, 8, "unanswered", "calls use each other", '{"arguments":{"q":"y"},"id":"e","name":"find"}'),
        (2, "a"): (0, 1, "unanswered", "$.q: not string", '{"arguments":{"q":1},"id":"a","name":"find"}'),
        (1, "lone"): (None, 9, "uncalled", None, '{"id":"lone","result":"r"}'),
    }
    assert found.where("conv_id IS NULL").count() == 2


@pytest.mark.parametrize(
    "arguments, schema, error",
    [
        (r'{"q":"\ud800"}', TOOL, "$: half a character"), (r'{"q":"\ud83d\ude00"}', TOOL, None), ('{"q":1e999}', TOOL, "$: not JSON"),
        ('{"q":1}', "{broken", "schema: not JSON"), ('{"q":1}', "true", None), ('{"q":1}', "false", "$: not allowed"), ("1", "[]", "schema: no object"),
        ("1", '{"type":"date"}', "schema: unknown type"), ("1", '{"type":5}', "schema: unknown type"), ('"x"', '{"pattern":"^a"}', "schema: pattern is not supported"),
        ("1", '{"minimum":"x"}', "schema: malformed minimum"), ("[1]", '{"items":{"anyOf":[]}}', "schema: anyOf is not supported"),
        ("[1.0,true]", '{"items":{"enum":[1]}}', "$[1]: breaks enum"), ('{"a":"x"}', '{"additionalProperties":{"type":"null"}}', "$.a: not null"),
        ("[" * 100_000, TOOL, "$: not JSON"), ('{"q":"x","n":2.0}', '{"title":"t","properties":{"n":{"type":"integer"}}}', None), ("{}", None, "unknown tool"),
    ],
)
def test_odd_arguments_and_schemas(arguments, schema, error):
    value, found = tool_calls.checked(arguments, schema)
    assert found == error
    tool_calls.canonical(value).encode()


def test_equal_numbers_have_one_form():
    forms = {tool_calls.canonical(tool_calls.checked(f'{{"a":[{n}]}}', "true")[0]) for n in ("1", "1.0", "10e-1", "0.1e1")}
    assert forms == {'{"a":[1]}'} and tool_calls.canonical([-0.0, 0.10, 1e2]) == "[0,0.1,100]"


def test_long_chains(spark):
    chain = list(range(300))
    Random(1).shuffle(chain)
    calls = [(7, str(a), i, "find", "{}", str(b), 0) for i, (b, a) in enumerate(zip(chain, chain[1:]))] + [(7, str(chain[0]), 0, "find", "{}", None, 0)]
    steps = {r.call_id: r.step for r in tool_calls.call_steps(spark.createDataFrame(calls, CALLS)).collect()}
    assert steps == {str(c): i for i, c in enumerate(chain)}


def longest_path(uses, call, path=()):
    """The step of a call by following all that it uses; null in or behind a circle."""
    if call in path:
        return None
    steps = [longest_path(uses, u, (*path, call)) for u in uses[call] if u in uses]
    return None if None in steps else max(steps, default=-1) + 1


def test_calls_that_use_several(spark):
    random, uses = Random(2), {}
    for conv in range(12):
        for call in range(14):
            uses[conv, call] = {(conv, random.randrange(call)) for _ in range(random.randrange(4)) if call}
    uses[3, 4] |= {(3, 9)}
    uses[3, 9] |= {(3, 4), (3, 2)}
    uses[5, 1] = {(5, 1)}
    uses[6, 2] |= {(6, 99)}
    rows = [(conv, str(call), [str(u) for _, u in used] + [None] if used else None) for (conv, call), used in uses.items()]
    found = tool_calls.call_steps(spark.createDataFrame(rows, "conv_id long, call_id string, after array<string>")).collect()
    assert {(r.conv_id, int(r.call_id)): r.step for r in found} == {call: longest_path(uses, call) for call in uses}


def test_no_rows(spark):
    frames = [spark.createDataFrame([], s) for s in (CALLS, RESULTS, TOOLS)]
    assert tool_calls.link_tool_calls(*frames).count() == 0
