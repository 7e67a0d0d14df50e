import json
import math
import random

import pytest
from pyspark.sql.types import StructType
from riskloom.learning.scoring import score
from riskloom.operators.requests import validate_requests
from riskloom.sources.workspace import create_local_dataframe
from tests.support import get_physical_plan, to_tuples

SCHEMA = StructType().add("size", "double").add("code", "long")

# Synthetic payloads, most of them deliberately invalid or malformed.
VALID_PAYLOADS = {
    '{"size": 1.5, "code": 3}': (1.5, 3),
    ' {\n"code": 3.0, "size": "-2e3"\t} ': (-2000, 3),
    '{"size": "x", "size": 1, "code": "4", "extra": {"size": null, "a": [1, {}]}}': (
        1,
        4,
    ),
    '{"\\u0073ize": 1e308, "code": 1e30, "_seal": [1]}': (1e308, 1e30),
    '{"size": 123456789012345678901234567890, "code": -0}': (1.2345678901234568e29, 0),
}
INVALID_PAYLOADS = {
    "{}": ("code,size", ""),
    '{"Size": 1, "code": null}': ("code,size", ""),
    '{"size": 1, "size": null, "code": 1.5}': ("size", "code"),
    '{"inner": {"size": 1, "code": 1}}': ("code,size", ""),
    '{"size": "NaN", "code": true}': ("", "code,size"),
    '{"size": 1e999, "code": [1]}': ("", "code,size"),
    '{"size": " 1", "code": "+1"}': ("", "code,size"),
    '{"size": "", "code": "01"}': ("", "code,size"),
    '{"size": "1\\n", "code": {"a": 1}}': ("", "code,size"),
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    '"text"',
    '[{"size": 1, "code": 1}]',
    '{"size": 1, "code": 1',
    '{"size": 1, "code": 1,}',
    '{"size": 1, "code": 1} junk',
    '{"size": 1, "code": 1}]',
    '{"size": 1, "code": 1}{}',
    '{"size": 1, "code": 1},{"_seal": ""}',
    '{"size": 1, "code": 1, "extra": [1,]}',
    '{"size": 1, "code": 1, "extra": "line\nbreak"}',
    "{'size': 1, 'code': 1}",
    '{size: 1, "code": 1}',
    '{"size": NaN, "code": 1}',
    '{"size": 01, "code": 1}',
]


@pytest.fixture
def requests(spark):
    return spark.createDataFrame(
        [
            [payload]
            for payload in (*VALID_PAYLOADS, *INVALID_PAYLOADS, *MALFORMED_PAYLOADS)
        ],
        "payload string",
    )


def test_classifies_payloads_as_valid_invalid_or_malformed(requests):
    validated = {
        row.payload: row for row in validate_requests(requests, SCHEMA).collect()
    }
    results = {
        payload: (r.verdict, r.missing_fields, r.invalid_fields)
        for payload, r in validated.items()
    }
    assert results == {
        **dict.fromkeys(VALID_PAYLOADS, ("valid", "", "")),
        **{
            payload: ("invalid", *errors)
            for payload, errors in INVALID_PAYLOADS.items()
        },
        **dict.fromkeys(MALFORMED_PAYLOADS, ("malformed", None, None)),
    }
    assert {
        payload: (validated[payload]["size"], validated[payload]["code"])
        for payload in VALID_PAYLOADS
    } == VALID_PAYLOADS


def test_malformed_detection_matches_strict_parser_on_fuzzed_payloads(spark):
    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    # Fuzz the synthetic payloads with one random deletion, insertion or substitution.
    rng, payloads = random.Random(11), set()
    fuzz_tokens = [*"{}[]\",:\\ \n.-e0'/\x00\xa0", "", "NaN", "\\u12"]
    for payload in [*VALID_PAYLOADS, *INVALID_PAYLOADS] * 500:
        pos = rng.randint(0, len(payload))
        payloads.add(
            payload[:pos] + rng.choice(fuzz_tokens) + payload[pos + rng.randint(0, 1) :]
        )
    requests_df = create_local_dataframe(
        spark, [[payload] for payload in payloads], "payload string"
    )
    results = to_tuples(
        validate_requests(requests_df, SCHEMA).select("payload", "verdict")
    )
    assert len(results) == len(payloads)
    assert [
        payload
        for payload, status in results
        if (status != "malformed") != is_json_object(payload)
    ] == []


def test_filtering_valid_requests_parses_each_payload_once(requests):
    valid_df = validate_requests(requests, SCHEMA).filter("verdict = 'valid'")
    assert get_physical_plan(valid_df).count("from_json") == 1
