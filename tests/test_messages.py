"""Tests for command decoding against Python's JSON parser. Corrupted payloads are synthetic."""

import json
import random

from tests.awkward_fleet import PAYLOADS
from tests.support import make_dataframe, rows_of
from tillbook.operators.messages import commands

PAYLOAD_FRAGMENTS = [
    *(
        bytes([byte])
        for byte in b"{}[]\",:\\ \t\n\x00\x0b\x7f\x80\xc3\xe2\xed\xf0\xff01-+.e/#'"
    ),
    *[
        b'"cmd":',
        b'"x":1,',
        b"NaN",
        b"true",
        b"\\u00e9",
        b"\xef\xbb\xbf",
        b"/**/",
        b'"_seal":1,',
    ],
]


def expected_command(payload: bytes | None) -> str:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        message = json.loads(
            (payload or b"").decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        return ""
    return str(message.get("cmd", "")) if isinstance(message, dict) else ""


def mutate_payload(rng, payload: bytes) -> bytes:
    for _ in range(rng.randint(1, 2)):
        offset = rng.randint(0, len(payload))
        payload = (
            payload[:offset]
            + rng.choice(PAYLOAD_FRAGMENTS)
            + payload[offset + rng.randint(0, 1) :]
        )
    return payload


def test_decoded_commands_match_strict_json_parser(spark):
    rng = random.Random(1)
    payloads = [*PAYLOADS, b'{"note":"' + b"x" * 500_000 + b'","cmd":"sync"}']
    payloads += [
        b'{"cmd":"sync"},{"_seal":"0"}]} x',
        b'{"cmd":{"a":1,"a":2},"cmd":"sync"}',
    ]
    payloads += [b'{"cmd":{"b":[1.50,true,1e2],"a":"it\'s"}}']
    payloads += [b'{"long":%s,"cmd":"sync"}' % (b"9" * 1500)]
    payloads += [b'{"deep":%s%s,"cmd":"sync"}' % (b"[" * 1200, b"]" * 1200)]
    payloads += [
        mutate_payload(rng, rng.choice(PAYLOADS) or b"") for _ in range(20_000)
    ]
    rows = [{"request_id": i, "payload": payload} for i, payload in enumerate(payloads)]

    actual = rows_of(
        commands(make_dataframe(spark, "requests", rows)), "request_id", "cmd"
    )

    assert len(actual) == len(payloads)
    assert [
        (payloads[i], cmd) for i, cmd in actual if cmd != expected_command(payloads[i])
    ] == []
