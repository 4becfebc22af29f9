"""The JSON checks against Python's parser. The broken texts are made up for the tests."""

from __future__ import annotations

import json
import random
from boardpulse.queries import insights, log_store, monitoring, quality
from tests.builders import make_log_row, as_incoming_records, user, write_forum
from tests.compare import collect_rows, values

VALID_JSON = [
    "{}",
    '{"code": 500, "reason": "timeout"}',
    '{"reason":"a","cookie":"b"}',
    ' {"a": [1, -0.5e+3, {"reason": "inner"}], "reason": "caf\\u00e9 \\"x\\"\\n"}\r\n',
    '{"reason": "first", "reason": "last"}',
    '{"reason": "first", "reason": 2}',
    '{"note": "\\"reason\\": \\"quoted\\"", "r\\u0065ason": "escaped"}',
    '{"a": "reason", "b": ": ", "reason ": "padded"}',
    '{"reason": "[1]", "b": null}',
    '{"reason": true}',
    '[{"reason": "in a list"}, [], [[]]]',
    '{"a": {}, "reason": "\\ud83d\\ude00 \\\\u0041", "b": {"reason": "inner", "c": [{}]}}',
    '"text"',
    "-12",
    "null",
]
MALFORMED_JSON = [
    "",
    " ",
    "NaN",
    "[1,]",
    '{"a":1,}',
    "{} {}",
    "1,2",
    "1],[2",
    "01",
    "+1",
    "'a'",
    '"\t"',
]
LARGE_JSON = [
    '{"trace": "' + "x\\n" * 100_000 + '", "reason": "long"}',
    "[" + "1," * 100_000 + "1]",
]


def generate_mutated_json(count):
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(VALID_JSON)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(["", *'{}[]:,"\\ 0e.-'])
            text = text[:position] + replacement + text[position + rng.randint(0, 2) :]
        yield text


def refuse_constant(name):
    raise ValueError(f"{name} is no JSON")


def parse_with_python(text):
    try:
        value = json.loads(text, parse_constant=refuse_constant)
    except ValueError:
        return False, None
    reason = value.get("reason") if isinstance(value, dict) else None
    return True, (
        reason.encode(errors="replace").decode() if isinstance(reason, str) else None
    )


def test_jobs_handle_json_with_deep_nesting_long_numbers_and_long_keys(spark, tmp_path):
    edge_case_fields = [
        f'"a":{"[" * 1_001}{"]" * 1_001}',
        f'"a":[{"7" * 1_500}]',
        f'"{"a" * 60_000}":[]',
    ]
    payloads = [f'{{{field},"reason":"x","cookie":"c"}}' for field in edge_case_fields]
    users = [user(f"u{i}") for i in range(3)]
    logs = [
        make_log_row(
            f"u{i}", "07-01", "login", server_response="error", response_details=payload
        )
        for i, payload in enumerate(payloads)
    ]
    tables = {
        "incoming_logs": as_incoming_records(logs),
        "incoming_users": as_incoming_records(users),
    }
    data_dir = write_forum(tmp_path, forum_logs=logs, forum_users=users, **tables)
    assert collect_rows(quality.column_constraints(spark, data_dir)) == []
    assert values(monitoring.error_reasons(spark, data_dir), "reason") == ["x"]
    assert {
        row[1] for row in collect_rows(insights.linked_identities(spark, data_dir))
    } == {"u0"}
    assert log_store.load_users_and_logs(spark, data_dir).count() == 3
