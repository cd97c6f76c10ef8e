"""Small input tables that cover edge cases.

All data is synthetic, including the addresses and the intentionally malformed JSON.
"""

import datetime
import itertools
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")
TIME = pa.timestamp("us")

EDGE_CASE_KEYS = [
    *[
        "",
        " ",
        "10",
        "9",
        "4",
        "7",
        "-0",
        "0",
        "USER",
        "user",
        "user ",
        "user\0",
        "a\nb",
        'q"\\',
    ],
    *["org-", "org.", "org-1", "user2", "user3", "user3 ", "user5", "user6", "user6\0"],
    *["￮", "\U0001f600", "\U0001f600x", "é", "é", "user2" + "x" * 300],
]
KEYS = EDGE_CASE_KEYS + [f"user{number}" for number in range(100, 900, 7)]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    'line\nbreak\r"\\\x01 ',
    '{"$long":"1"}',
    "\U0001f600",
]

GEO = pa.struct([("lat", pa.float64()), ("lon", pa.float64())])
ADDRESS = pa.struct([("city", pa.string()), ("zip", pa.string()), ("geo", GEO)])
USER_FIELDS = [
    ("_id", pa.string()),
    ("tenant_id", pa.int64()),
    ("field0", pa.string()),
    ("field1", pa.string()),
    (
        "profile",
        pa.struct(
            [("nick", pa.string()), ("email", pa.string()), ("address", ADDRESS)]
        ),
    ),
    ("devices", pa.list_(pa.struct([("kind", pa.string()), ("logins", pa.int32())]))),
    ("attrs", pa.map_(pa.string(), pa.string())),
    ("balance", pa.decimal128(12, 2)),
    ("updated_at", TIME),
    ("notes", pa.string()),
]

TIMES = [
    None,
    datetime.datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime.datetime(2025, 3, 9, 2, 30),
    datetime.datetime(2025, 3, 9, 2, 30, 0, 1),
]

TYPED_VALUES = {
    "v_bool": (pa.bool_(), [True, False]),
    "v_byte": (pa.int8(), [-128, 127]),
    "v_short": (pa.int16(), [-32768, 32767, 0]),
    "v_int": (pa.int32(), [-(2**31), 2**31 - 1]),
    "v_long": (pa.int64(), [-(2**63), 2**63 - 1, 2**53 + 1]),
    "v_float": (
        pa.float32(),
        [NAN, INFINITY, -INFINITY, -0.0, 0.1, 1e-45, 3.4028234e38],
    ),
    "v_double": (
        pa.float64(),
        [
            NAN,
            INFINITY,
            -INFINITY,
            -0.0,
            0.0,
            3.0,
            5e-324,
            2e23,
            0.1 + 0.2,
            1.7976931348623157e308,
        ],
    ),
    "v_decimal": (
        pa.decimal128(22, 2),
        [Decimal("-0.50"), Decimal(0), Decimal("9" * 20 + ".99")],
    ),
    "v_date": (
        pa.date32(),
        [datetime.date.min, datetime.date(1582, 10, 10), datetime.date.max],
    ),
    "v_timestamp": (pa.timestamp("us", "UTC"), [*TIMES, datetime.datetime(1500, 1, 1)]),
    "v_local": (TIME, [*TIMES, datetime.datetime.max]),
    "v_interval": (pa.int64(), [-1, 2**63 - 1]),
    "v_binary": (
        pa.binary(),
        [b"", b"\0", b"\0\0", b"\x7f", b"\x80", bytes(range(256))],
    ),
    "v_string": (pa.string(), [*TEXTS, "x:-0.0,"]),
    "v_map": (
        pa.map_(pa.string(), pa.int32()),
        [
            [],
            [("$long", 1)],
            [("$$x", None)],
            [("$", 1)],
            [("b", 1), ("$int", 2)],
            [("", 0)],
        ],
    ),
    "v_array": (pa.list_(pa.int64()), [[], [None], [2, None, 1]]),
    "v_struct": (
        pa.struct([("q", pa.string()), ("z", pa.decimal128(5, 1))]),
        [
            {},
            {"q": "", "z": Decimal("-9999.9")},
            {"z": Decimal("10.0")},
            {"z": Decimal("9.0")},
        ],
    ),
}

INVALID_JSON_OBJECTS = [
    *[
        "",
        " \t\r\n",
        "\x0c",
        "null",
        "17",
        '"text"',
        '""',
        "[]",
        '[{"_id":"a"}]',
        "plain text",
    ],
    *[
        '{"_id":"a"',
        '{"_id":"a"}}',
        '{"_id":"a"} x',
        '{"_id":"a"},',
        '{"_id":"a"}]',
        "{'_id':'a'}",
    ],
    *['{"_id":"a",}', '{"_id":"a"}{"_id":"b"}', '{"_id":"a"},{"_id":"b"}', '{_id:"a"}'],
    *[
        '{"_id":"a"}],"x":[{}',
        '{"_id":"a"},{}]}',
        '{"_id":"a","x":NaN}',
        '{"_id":"a","x":01}',
    ],
    *[
        '{"_id":"a","x":"\t"}',
        '{"_id":"a","x":"\\q"}',
        '{"_id":"a","x":[1,]}',
        '{"_id":"a"} //',
    ],
    *[
        '{"_id":"a","x":{"y":tru}}',
        '{"_id":"a","x":+1}',
        '﻿{"_id":"a"}',
        '{"_id":[1,}]}',
    ],
    *['{"x":1}],"values":[{"y":1,"_id":"b"}', '{"_id":"a"}],"values":[{"_id":"c"}'],
]

EDGE_CASE_LINES = [
    *[
        "{}",
        '{"_ID":"a"}',
        '{"_id":null}',
        '{"_id":true}',
        '{"_id":7.0}',
        '{"_id":7e0}',
    ],
    *[
        '{"_id":["a"]}',
        '{"_id":{"$long":"7"}}',
        '{"_id":9223372036854775808}',
        '{"x":{"_id":"a"}}',
    ],
    *[
        '{"_id":7}',
        '{"_id":"7","field1":"later"}',
        '{"_id":-9223372036854775808}',
        '{"_id":""}',
    ],
    ' \r\n{ "field1" : "spaced" , "\\u005fid" : "\\u0075ser5" }\t',
    '{"_id":"org-a","tenant_id":"17","field1":404,"profile":"withheld","devices":{"kind":"x"}}',
    '{"_id":"org-b","tenant_id":17.0,"Field1":"x","profile":{"email":5,"address":{"city":12}}}',
    '{"_id":"org-c","devices":[1,{"logins":"x"},[2]],"tenant_id":9223372036854775807}',
    '{"_id":"org-d","tenant_id":9223372036854775808,"updated_at":"2025-02-30T00:00:00.000000"}',
    '{"_id":"org-e","tenant_id":null,"updated_at":"2025-03-01T24:00:00.000000","":{"":[]}}',
    '{"_id":"org-f","tenant_id":[1],"updated_at":"2025-03-01T10:00:00.000000\\n","a":{"_id":1}}',
    '{"n":[3.0,-0.0,1E+2,123456789012345678901234567890123456789012.5],"_id":"org-g","s":"1, 2"}',
    '{"profile":{"email":""},"tenant_id":-1}',
]

EDGE_CASE_BODIES = [
    *INVALID_JSON_OBJECTS,
    "{}",
    '{"$long":"12"}',
    '{"_id":"inner","$_id":1}',
    '{"field1":{"$long":"12"},"wrapped":{"$$ref":{"$x":[{"\\u0024y":1}]}}}',
    '{"field1":{"$long":"12","b":1},"meta":{"origin":{"site":null}},"spec":{"size":{}}}',
    '{"field1":3,"meta":{"origin":"manual"},"meta.origin.site":"flat","tags":[]}',
    '{"field1":3.0,"meta":[{"origin":{"site":"in an array"}}],"spec":{"size":[1,[2,{}],null]}}',
    '{"field1":-0.0,"Field1":1,"":{"":""},"a/b":{"~":1},"*":1,"list":{"*":true}}',
    '{"field1":0,"list":[true,"x",null],"meta":{"origin":{"site":"a \\" 1, 2 :"}}}',
    '{"field1":"12","big":[9007199254740993,9223372036854775808,-9223372036854775808,2.5e+30,1e3]}',
    '{"field1":null,"tags":[0.1234567890123456789012345678901234567890123]}',
    '{"deep":' * 40 + "1" + "}" * 40,
]

EDGE_CASE_TAGGED_MEMBERS = [
    *['"v_byte":{"$byte":"128"}', '"v_byte":{"$byte":1}', '"v_byte":1', '"v_byte":{}'],
    '"v_bool":"true"',
    *['"v_int":{"$long":"1"}', '"v_int":{"$int":" 1"}', '"v_int":{"$int":"1.0"}'],
    *['"v_int":{"$int":"1","x":1}', '"v_int":{"$int":null}', '"v_int":{"$int":"-7"}'],
    *[
        '"v_float":{"$float":"1e39"}',
        '"v_float":{"$float":"1f"}',
        '"v_float":{"$float":"-0.0"}',
    ],
    *[
        '"v_double":1e999',
        '"v_double":"NaN"',
        '"v_double":7',
        '"v_double": -0.00 ',
        '"v_string":1',
    ],
    *['"v_decimal":{"$decimal":"1.234"}', '"v_decimal":{"$decimal":"1e2"}'],
    '"v_decimal":{"$decimal":"100000000000000000000.00"}',
    *['"v_date":{"$date":"2021-02-29"}', '"v_date":{"$date":"2021-02"}'],
    '"v_timestamp":{"$timestamp":"2020-01-02T03:04:05.000000"}',
    '"v_timestamp":{"$timestamp":"2025-03-09T02:30:00.000001Z"}',
    '"v_local":{"$timestamp_ntz":"2025-03-09T02:30:00.000000"}',
    *[
        '"v_interval":{"$long":"1"}',
        '"v_interval":{"$interval":"1"}',
        '"unknown":{"$huge":1}',
    ],
    *[
        '"v_binary":{"$binary":"AP8"}',
        '"v_binary":{"$binary":"AP8="}',
        '"v_map":{"$int":"1"}',
    ],
    *[
        '"v_map":{"$$a":null}',
        '"v_map":{"$$a":null,"$b":null}',
        '"v_map":{"a":1}',
        '"v_map":[]',
    ],
    *[
        '"v_array":{}',
        '"v_array":[null,{"$long":"x"}]',
        '"v_array":[null]',
        '"v_struct":{}',
    ],
    *[
        '"v_struct":{"z":{"$decimal":"10000.0"}}',
        '"v_struct":{"$long":"1"}',
        '"v_struct":"x"',
    ],
]

FILES = [
    *[
        "",
        " \n",
        "[]",
        "[ ]",
        "[1]",
        "[{},]",
        "[{}{}]",
        "[{}][{}]",
        "{},{}",
        "[",
        '{"_id":"a"} 1',
    ],
    '{"_id":"a","field1":"}{"}{"_id":"a","field1":"\\\\"} {"_id":7}',
    '[{"x":1},\r\n {"_id":"7","tenant_id":1,"profile":{"address":{"city":"]"}}}]\n',
    '{\n "_id": "cut",\n "payload": {\n  "_id": "nested"\n },\n "x": "\n{\n "_id": "b"\n}\n',
    '{"_id":"c"}\nwriter restarted\n{"_id":"d","x":NaN}\n{"_id":"e"}',
]


def _make_user(rng: random.Random, key: str) -> dict:
    pick = rng.choice
    geo = pick([None, {}, {"lat": NAN, "lon": 1.5}, {"lat": -INFINITY, "lon": 1e-7}])
    address = pick([None, {}, {"city": pick(TEXTS), "zip": "007", "geo": geo}])
    return {
        "_id": key,
        "tenant_id": pick([None, 42, 42, 42, -1, 2**63 - 1, rng.randrange(100)]),
        "field0": pick(TEXTS),
        "field1": pick(TEXTS),
        "profile": pick([None, {}, *[{"email": pick(TEXTS), "address": address}] * 3]),
        "devices": pick(
            [None, [], [None], [{}], [None, {"kind": "a"}], [{"kind": "a"}, None]]
        ),
        "attrs": pick(
            [
                None,
                [],
                [("$long", "1")],
                [("plan", None), ("Plan", "x"), ("locale", "")],
            ]
        ),
        "balance": pick([None, Decimal("-0.50"), Decimal("9999999999.99")]),
        "updated_at": pick(TIMES),
        "notes": pick(TEXTS),
    }


def _make_users_and_replica(rng: random.Random) -> tuple[list[dict], list[dict]]:
    users = [
        _make_user(rng, key) | {"sponsor_key": rng.choice([None, "nobody"])}
        for key in KEYS
    ]
    users_by_key = {user["_id"]: user for user in users}
    sponsor_chain = ["user2", *KEYS[-40:], "", KEYS[-30]]
    for key, sponsor in itertools.pairwise(sponsor_chain):
        users_by_key[key]["sponsor_key"] = sponsor
    users_by_key["user3"]["sponsor_key"] = "user3"

    replica = [_make_user(rng, key) for key in ("extra", "user20", "user7x", "use")]
    for user in rng.sample(users, len(users) - 15):
        replica_user = user | {
            "attrs": user["attrs"] and user["attrs"][::-1],
            "legacy_code": "old",
        }
        if rng.random() < 0.4:
            field_name = rng.choice(USER_FIELDS[1:])[0]
            replica_user[field_name] = _make_user(rng, "")[field_name]
        replica.append(replica_user)
    return users, replica


def _make_import_lines(rng: random.Random) -> list[dict]:
    texts = INVALID_JSON_OBJECTS + EDGE_CASE_LINES
    for index in range(150):
        updated_at = rng.choice(TIMES)
        document = {
            "_id": rng.choice(["hot", rng.choice(KEYS), f"new{index}"]),
            "field1": f"version {index}",
            "profile": {
                "email": rng.choice(TEXTS),
                "address": {"city": rng.choice(TEXTS)},
            },
            "updated_at": updated_at and updated_at.isoformat(timespec="microseconds"),
        }
        texts.append(json.dumps(document))
    days = [datetime.datetime(2025, 3, day) for day in (1, 2, 14, 15, 28)]
    rows = [
        {
            "line_id": 3 * index - 10,
            "feed_id": rng.choice([-1, 1, 1, 2]),
            "file_name": rng.choice(["", "a.json", "A.json"]),
            "sent_at": rng.choice([None, TIMES[2], *days]),
            "raw_text": text,
        }
        for index, text in enumerate(texts)
    ]
    return rows + rng.sample(rows, 40) + rows[-1:] * 100


def _make_tables() -> dict[str, tuple[list, list]]:
    rng = random.Random(1)
    users, replica = _make_users_and_replica(rng)
    typed_docs = [
        {"_id": key}
        | {name: rng.choice([None, *v]) for name, (_, v) in TYPED_VALUES.items()}
        for key in KEYS
    ]
    tagged_lines = [
        f'{{"_id":"user4{n}",{member}}}'
        for n, member in enumerate(EDGE_CASE_TAGGED_MEMBERS)
    ]
    tagged_lines += [
        '{"_id":"user2"}',
        '{"_id":"user2","v_bool":1}',
        '{"_id":7}',
        *INVALID_JSON_OBJECTS,
    ]
    start_keys = [None, None, "", "4", "4", "org-", "user3", "user6", "user7", "￮"]
    splits = [
        (name, start) for name in ("user_docs", "archive_docs") for start in start_keys
    ]
    splits += [("archive_docs", f"user{number}") for number in range(100, 500, 2)]
    splits += [("replica_docs", start) for start in ("user2", "user5", "v", "w")]
    field_lists = [
        None,
        "",
        " , ",
        "_id",
        "profile",
        "profile.addr, field1 ,",
        "profile.address",
    ]
    field_lists += [
        "profile.email.x,.",
        "meta.origin.site,a/b.~",
        "list.*,profile.address.city",
    ]
    bounds = [None, None, *EDGE_CASE_KEYS]
    sinks = [None, "main", "main", "Main", "", "../up"]
    requests = [
        (request_id, *map(rng.choice, (sinks, bounds, bounds, field_lists)))
        for request_id in range(40)
    ]
    string, int64 = pa.string(), pa.int64()
    return {
        "user_docs": ([*USER_FIELDS, ("sponsor_key", string)], users),
        "replica_docs": ([*USER_FIELDS, ("legacy_code", string)], replica),
        "typed_docs": (
            [
                ("_id", string),
                *[(name, dtype) for name, (dtype, _) in TYPED_VALUES.items()],
            ],
            typed_docs,
        ),
        "loose_docs": (
            [("_id", string), ("body", string)],
            list(zip(KEYS, itertools.cycle(EDGE_CASE_BODIES))),
        ),
        "import_lines": (
            [
                ("line_id", int64),
                ("feed_id", int64),
                ("file_name", string),
                ("sent_at", TIME),
            ]
            + [("raw_text", string)],
            _make_import_lines(rng),
        ),
        "tagged_lines": (
            [("line_id", int64), ("file_name", string), ("raw_text", string)],
            [(line_id, "backup", line) for line_id, line in enumerate(tagged_lines)]
            * 2,
        ),
        "json_files": (
            [("file_id", int64), ("file_name", string), ("content", string)],
            [
                (file_id, f"{file_id}.json", content)
                for file_id, content in enumerate(FILES)
            ],
        ),
        "table_splits": (
            [("split_id", int64), ("table_name", string), ("start_key", string)],
            [(split_id, *split) for split_id, split in enumerate(splits)],
        ),
        "copy_requests": (
            [("request_id", int64)]
            + [
                (name, string)
                for name in ("sink_name", "start_key", "end_key", "field_list")
            ],
            requests,
        ),
        "orders": (
            [("o_orderkey", int64), ("o_custkey", int64), ("o_orderstatus", string)],
            [(9, 1, "F"), (10, None, None), (-1, 2**62, "")],
        ),
        "lineitem": (
            [("l_orderkey", int64), ("l_partkey", int64), ("l_linenumber", pa.int32())],
            [
                (9, 5, 2),
                (9, 5, 2),
                (9, None, 2),
                (9, None, None),
                (10, 1, 1),
                (77, 1, 1),
            ],
        ),
        "documents": (
            [("doc_id", int64), ("text", string), ("source", string)],
            [(doc_id, content, content) for doc_id, content in enumerate(TEXTS * 2)],
        ),
        "pages": (
            [("page_id", int64), ("url", string), ("html", string)],
            [(1, None, '<p a="b">\r\n' * 20_000)],
        ),
    }


def write_tables(output_dir: Path, empty: bool = False) -> None:
    """Write every table to ``<output_dir>/<name>.parquet``. If ``empty``, write only the schemas."""
    for name, (fields, rows) in _make_tables().items():
        schema = pa.schema(fields)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist([] if empty else records, schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
