"""Edge-case data for a small fleet: ties, boundary values, extreme values and malformed text.

All data is synthetic, including the keys and the deliberately corrupted
payloads and files.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import HEADER

DEVICE_IDS = [
    "a",
    "A",
    "a ",
    "",
    "007",
    "7",
    "../é %41/=*",
    "__HIVE_DEFAULT_PARTITION__",
    "長" * 120,
]
UNREGISTERED_DEVICE_ID = "stranger"

LABELS = [
    *["Café noir", "café noir", " CAFÉ NOIR ", "Café noir", "cafe noir", "café noirs"],
    *[
        "aaaaa",
        "aaaaaa",
        "aaaab",
        "aaaba",
        "glace 🍦",
        "glace 🍧",
        "Thé, vert",
        'Pizza 12"',
        "x\\",
    ],
    *["two\nlines", "two\r\nlines", "cr\r", "tab\t", "NULL", "#1", '"', "", "  ", None],
    *["long note " * 300, "long note " * 299 + "long nose "],
]
AMOUNTS = (
    ["2.20"] * 8
    + ["-2.20"] * 2
    + ["9.99", "-9.99", "11", "0.44", "0.004", "-0.004", "0.005"]
)
AMOUNTS += ["0", None, "99999999999999.9999", "-99999999999999.9999"]
QUANTITIES = ["1"] * 8 + ["2", "3", "0.001", "999999999.999", "-1", "0", None]
FLAGS = [0] * 12 + [None, None, 1, 2, -1]

# Each timestamp is a base plus an offset, so that many fall exactly on a boundary.
BASE_TIMESTAMPS = [
    *[
        "2024-01-15 00:00:00",
        "2024-01-15 09:00:00",
        "2024-01-15 13:00:00",
        "2024-01-15 20:00:00",
    ],
    *[
        "2024-01-01 00:00:00",
        "2024-02-01 00:00:00",
        "2024-03-01 00:00:00",
        "2024-03-31 01:59:00",
    ],
    *[
        "2024-04-01 00:00:00",
        "2000-01-01 00:00:00",
        "1969-12-31 23:59:30",
        "1582-10-10 00:00:00",
    ],
    *["0100-01-01 00:00:00", "9999-01-01 00:00:00"],
]
OFFSETS_SECONDS = [
    0,
    0,
    0,
    -1e-6,
    1e-6,
    0.25,
    60,
    60.000001,
    1200,
    3600,
    3600.000001,
    14400,
    14400.000001,
]
OFFSETS_SECONDS += [30 * 86400, 30 * 86400 + 1e-6]

PAYLOADS = [b'{"cmd":"sync"}', b'{"cmd":"status"}'] * 8 + [
    *[
        b'{"cmd":"reconcile","days":3}',
        b' \t{ "cmd" : "\\u0073ync" }\r\n',
        b'{"c\\u006dd":"sync"}',
    ],
    *[
        b'{"cmd":"status","cmd":"sync"}',
        b'{"cmd":"sync","cmd":null}',
        b'{"cmd":"SYNC"}',
    ],
    *[
        b'{"cmd":"7"}',
        b'{"cmd":7}',
        b'{"cmd":["sync"]}',
        b'{"a":{"cmd":"sync"}}',
        b"",
        None,
    ],
    *[
        b'{"cmd":"sync"} x',
        b'{"cmd":"sync"}{}',
        b'{"cmd":"sync"},{}',
        b'{"cmd":"sync"}]}',
        b"null",
    ],
    *[b'[{"cmd":"sync"}]', b"{'cmd':'sync'}", b'{"cmd":"sync"', b'{"CMD":"sync"}'],
    b'{"cmd":"\xf0\x9f \xff"}',
]

ERRORS = [None, "", "upload=OK 100%s", "row 12\r\nof 34", "\nlate", "a٣ 7"]

RECORDS = [
    "1,{day} 09:05:00,9:05:00,Café,1.000,2.20,2.20,2.00,0.20,5,amal",
    "01,{day} 09:05:00,9:05:00,Café,1,2.2,2.200,2,0.20,5,amal",
    '"2","{day} 02:30:00.000100",x,"a,""b""\r\nc\\",-0.250,,-9.99,-8.33,-1.67,6," NULL "',
    ",{day} 23:59:59,,NULL,,,,,,,",
    '-9223372036854775808,{day} 00:00:00,,"",999999999.999,1,5,1,1,9223372036854775807,',
    "3,{day} 10:00:00,,,,,5.00,1.00,,7,",
]
CSV_CORRUPTIONS = [
    *[
        ("\r\n", "\n"),
        (",", ";"),
        ("ART_ID", "\ufeffART_ID"),
        ("ART_ID", "art_id"),
        (HEADER, ""),
    ],
    *[
        ("Café", 'Ca"fé'),
        ("Café", '"Ca"fé'),
        ("Café", "Ca\nfé"),
        ("Café", "Ca,fé"),
        (",amal", ""),
    ],
    *[
        ("0.20", "0.201"),
        ("0.20", "+0.20"),
        ("0.20", "2e-1"),
        ("0.20", " 0.20"),
        (",5,", ",5.0,"),
    ],
    *[
        (",5,", ",9223372036854775808,"),
        ("1.000", "1000000000"),
        (" 09:05:00", " 24:00:00"),
    ],
    *[
        (" 09:05:00", " 09:05:00.5"),
        (" 09:05:00", "T09:05:00"),
        ("-03-", "-02-"),
        ("0.20", "٣"),
    ],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    tickets = _generate_tickets(rng)
    near_duplicate_tickets, near_duplicate_lines = _generate_near_duplicate_tickets(rng)
    return {
        "devices": _generate_devices(),
        "users": [
            {
                "device_id": device_id,
                "id": user_id,
                "login": rng.choice(["sam", "", None, ' a,"b" ']),
            }
            for device_id in DEVICE_IDS
            for user_id in (1, 2)
        ],
        "tickets": tickets + near_duplicate_tickets,
        "lines": _with_duplicates(rng, _generate_lines(rng, tickets))
        + near_duplicate_lines,
        "ticket_updates": _with_duplicates(rng, _generate_updates(rng)),
        "requests": _with_duplicates(rng, _generate_requests(rng)),
        "runs": _with_duplicates(rng, _generate_runs(rng)),
        "status": _with_duplicates(rng, _generate_status_messages(rng)),
        "uploads": _generate_uploads(rng),
        "received_files": _generate_uploads(rng),
    }


def _random_device_id(rng) -> str:
    return rng.choice(
        [*DEVICE_IDS[:-2], DEVICE_IDS[-1], UNREGISTERED_DEVICE_ID, *["a"] * 6]
    )


def _random_timestamp(rng, base_timestamps=BASE_TIMESTAMPS) -> datetime:
    return datetime.fromisoformat(rng.choice(base_timestamps)) + timedelta(
        seconds=rng.choice(OFFSETS_SECONDS)
    )


def _with_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 40
    rng.shuffle(rows)
    return rows


def _generate_devices() -> list[dict]:
    raw_settings = {
        "tva": ["20", " 5.5 ", None, "0", "5,5", "99.9999", "10\n", "", "07.25"],
        "date_col": [
            None,
            " date_update ",
            "date_update",
            None,
            "date_update",
            "",
            *[None] * 3,
        ],
        "schedule_time": [
            "11:75",
            " 12:00 ",
            None,
            "24:00",
            "9:30",
            "",
            "00:00",
            "٢٢:٠٠",
            "23:59",
        ],
        "api_url": [
            " https://r.invalid ",
            "x",
            None,
            "x",
            "x",
            " CHANGE_ME ",
            " ",
            "x",
            "x",
        ],
        "api_key": [
            " made-up ",
            None,
            "made-up",
            "  ",
            "",
            "made-up",
            "\t",
            "made-up",
            "made-up",
        ],
        "heartbeat": [
            "10",
            "400",
            None,
            "5m",
            " 1200 ",
            "999999999",
            "1234567890",
            "",
            "-5",
        ],
    }
    return [
        {
            "device_id": device_id,
            **{name: values[index] for name, values in raw_settings.items()},
        }
        for index, device_id in enumerate(DEVICE_IDS)
    ]


def _generate_ticket(rng, device_id: str, ticket_id: int) -> dict:
    weekly_ts = datetime(2024, 1, 1, 12) + timedelta(weeks=rng.randrange(13))
    created_at = rng.choice([_random_timestamp(rng)] * 12 + [weekly_ts] * 3 + [None])
    return {
        "device_id": device_id,
        "id": ticket_id,
        "date_creation": created_at,
        "date_update": rng.choice(
            [created_at, created_at, _random_timestamp(rng), None]
        ),
        "user_id": rng.choice([1, 1, 1, 2, 99, None]),
        "is_annule": rng.choice(FLAGS),
    }


def _random_id(rng) -> int:
    return rng.choice([0, 0, 0, 2**14, 2**30, 2**46, -(2**50)]) + rng.randrange(-60, 60)


def _generate_tickets(rng) -> list[dict]:
    keys = sorted({(_random_device_id(rng), _random_id(rng)) for _ in range(1500)})
    return [
        _generate_ticket(rng, device_id, ticket_id) for device_id, ticket_id in keys
    ]


def _generate_lines(rng, tickets: list[dict]) -> list[dict]:
    ticket_keys = [(ticket["device_id"], ticket["id"]) for ticket in tickets]
    ticket_keys += [
        (_random_device_id(rng), rng.choice([None, _random_id(rng), 2**20, 2**60]))
        for _ in range(200)
    ]
    lines = []
    for device_id, ticket_id in ticket_keys:
        n_lines = rng.choice([0, 1, 1, 1, 1, 2, 3, 4] * 25 + [70])
        for _ in range(n_lines):
            article_id = rng.randrange(1, 60 if n_lines > 4 else 6)
            lines.append(
                {
                    "device_id": device_id,
                    "mvm_caisse_id": ticket_id,
                    "idx_element": rng.choice([1, 2, 3, None]),
                    "article_id": rng.choice([article_id] * 15 + [None]),
                    "libelle": (
                        rng.choice(LABELS + LABELS[:1] * 20)
                        if n_lines <= 4
                        else rng.choice([None, f"{len(device_id)}-{article_id // 2}"])
                    ),
                    "quantite": rng.choice(QUANTITIES),
                    "mtt_total": rng.choice(AMOUNTS),
                    "is_annule": rng.choice(FLAGS),
                }
            )
    return lines


def _generate_near_duplicate_tickets(rng) -> tuple[list[dict], list[dict]]:
    """Generate tickets up to about a minute apart with identical or near-identical baskets."""
    baskets = [
        [{"article_id": 1}, {"article_id": 2}],
        [{"article_id": 2}, {"article_id": 1, "idx_element": 9}],
        [{"article_id": 1}, {"article_id": 1}],
        [{"article_id": None, "quantite": "0.001"}],
        [{"article_id": 1, "quantite": None}],
    ]
    tickets = []
    lines = []
    ts = datetime(2024, 3, 31, 1, 30)
    for ticket_id in range(1000, 1200):
        ts += timedelta(seconds=rng.choice([0, 20, 40, 60, 60.000001]))
        tickets.append(
            {
                "id": ticket_id,
                "date_creation": ts,
                "user_id": rng.choice([1, None, None]),
            }
        )
        basket = rng.choice(baskets)
        lines += [
            {"mvm_caisse_id": ticket_id, "libelle": None, **line} for line in basket
        ]
    return tickets, lines


def _generate_updates(rng) -> list[dict]:
    return [
        {
            "update_id": n,
            **_generate_ticket(rng, _random_device_id(rng), _random_id(rng)),
        }
        for n in range(400)
    ]


def _generate_requests(rng) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "device_id": _random_device_id(rng),
            "ts": _random_timestamp(rng),
            "payload": payload,
        }
        for request_id, payload in enumerate(PAYLOADS * 5)
    ]


def _generate_runs(rng) -> list[dict]:
    runs = []
    for run_id in rng.sample(range(900), 900):
        ts = _random_timestamp(rng)
        runs.append(
            {
                "run_id": run_id,
                "device_id": _random_device_id(rng),
                "ts": ts,
                "kind": rng.choice(["sync", "scheduled", "reconcile"] * 3 + ["Sync"]),
                "export_date": ts.date() - timedelta(rng.choice([0, 0, 0, 1, 2])),
                "n_rows": rng.choice([0, 1, 2, 3, 4, None]),
                "http_status": rng.choice([200, 200, 299, 199, 300, 503, None]),
                "error": rng.choice(ERRORS),
            }
        )
    return runs


def _generate_status_messages(rng) -> list[dict]:
    messages = []
    base_timestamps = [
        "2024-04-02 23:58:30",
        "2024-04-02 23:40:00",
        "2024-04-02 12:00:00",
        BASE_TIMESTAMPS[7],
    ]
    device_timestamps = [
        "2024-04-02 23:00:00",
        "2024-03-31 02:30:00",
        "2024-02-30 00:00:00",
        "2024-04-02",
        5,
    ]
    for message_id in rng.sample(range(300), 300):
        body = {
            "state": rng.choice(
                ["waiting"] * 4 + ["running", "stopped", "Waiting", None]
            ),
            "last_run": rng.choice(["never", "sync", None, 1]),
            "timestamp": rng.choice(device_timestamps),
        }
        payload = json.dumps(body)
        edge_case_payloads = [
            json.dumps({"response": payload}),
            payload[:-1],
            payload + " x",
            f"[{payload}]",
            "",
            None,
        ]
        messages.append(
            {
                "message_id": message_id,
                "device_id": _random_device_id(rng),
                "ts": _random_timestamp(rng, base_timestamps),
                "payload": rng.choice([payload] * 20 + edge_case_payloads),
            }
        )
    return messages


def _generate_uploads(rng) -> list[dict]:
    def build_csv(records, day: str) -> str:
        return HEADER + "".join(f"{record.format(day=day)}\r\n" for record in records)

    valid_csv = build_csv(RECORDS, "2024-03-31")
    texts = [
        build_csv(
            rng.choices(RECORDS, k=rng.randrange(5)),
            rng.choice(["2024-03-30", "2024-03-31"]),
        )
        for _ in range(80)
    ]
    texts += [valid_csv.replace(*corruption) for corruption in CSV_CORRUPTIONS]
    texts += [
        None,
        "",
        valid_csv[:-2],
        valid_csv + "\r\n",
        valid_csv.replace("03-31", "03-30", 1),
    ]
    texts += [
        build_csv(RECORDS * 3000, "2024-03-30"),
        valid_csv.replace("ART_ID", '"ART_ID"'),
    ]
    rng.shuffle(texts)
    return [
        {
            "upload_id": n,
            "device_id": _random_device_id(rng),
            "received_at": _random_timestamp(rng),
            "csv_text": text,
        }
        for n, text in enumerate(texts)
    ]
