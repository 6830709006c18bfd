"""Small input tables with dense coverage of edge cases.

All data here, including the corrupted timestamps, statuses and files, is synthetic.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us")
_FACT_SCHEMA = pa.schema(
    {
        "event_key": pa.int64(),
        "production_line_id": pa.string(),
        "status_id": pa.int8(),
        "event_time": _TIMESTAMP_TYPE,
    }
)
_LINE_SCHEMA = pa.schema({"production_line_id": pa.string()})
_STATUS_SCHEMA = pa.schema({"status_id": pa.int64(), "status_name": pa.string()})
SCHEMAS = {
    "fact_process_events": _FACT_SCHEMA,
    "import_process_events": _FACT_SCHEMA,
    "dim_production_line": _LINE_SCHEMA,
    "import_production_lines": _LINE_SCHEMA,
    "dim_status": _STATUS_SCHEMA,
    "import_statuses": _STATUS_SCHEMA,
    "raw_status_events": pa.schema(
        {
            "record_id": pa.int64(),
            "delivery_no": pa.int32(),
            "received_at": _TIMESTAMP_TYPE,
            "production_line_id": pa.string(),
            "status": pa.string(),
            "raw_timestamp": pa.string(),
            "note": pa.string(),
        }
    ),
    "csv_exports": pa.schema(
        {"file_id": pa.int64(), "file_name": pa.string(), "csv_text": pa.string()}
    ),
}

STATUSES = ["START", "ON", "STOP"]
LINE_IDS = [
    *(
        "zy-ax-01",
        "zy-ax-01 ",
        "ZY-AX-01",
        "zy-ax-02",
        "zy-ax-é",
        "zy-ax-😀",
        "zy-ax-\uffee",
    ),
    *(f"bb-bj-{number:02}" for number in range(6)),
    *("a", "all", "NA", "it's", "😀" * 10),
]

# Midnights, week boundaries, both DST transitions and the default query parameters.
EDGE_CASE_TIMESTAMPS = [
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 11, 5, 6),
    datetime(2024, 1, 1),
    datetime(2024, 2, 29),
    datetime(2024, 3, 7),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11),
    datetime(2024, 3, 14),
    datetime(2024, 3, 15),
    datetime(2024, 3, 15, 12),
    datetime(2024, 3, 18),
]
HIGH_WATER_MARK = datetime(2024, 3, 20, 10)

INVALID_TIMESTAMPS = [
    *(None, "", "2024", "2024-03", "2024-3-21", "21/03/2024 08:00:00", "0000-01-01"),
    *("2023-02-29", "2024-04-31T08:00", "2024-03-21T24:00:00", "2024-03-21T08:00:60"),
    *("2024-03-21T08", "2024-03-21T", "2024-03-21t08:00", "2024-03-21  08:00"),
    *("2024-03-21T08:00.5", "2024-03-21T08:00:00.", "2024-03-21T08:00:00.1234567890"),
    *("2024-03-21T08:00:00Z", "2024-03-21T08:00:00+02:00", "２０２４-03-21"),
    *(
        " 2024-03-21T08:00:00",
        "2024-03-21T08:00:00 ",
        "2024-03-21T08:00:00\n",
        "\t2024-03-21",
    ),
]
INVALID_STATUSES = [None, "", "on", " ON", "Stop ", "\tON", "IDLE", "2", "ΟΝ", "ſtop"]
NOTES = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"',
        '""',
        '"quoted"',
        "back\\",
        '\\"',
        "#hash",
        "null",
    ),
    *("two\nlines", "dos\r\nlines", "mac\rlines", "\n", "\r", "\ufeffmark", "点検🔧"),
    *("\0", 'nul\0"quote', "x" * 30_000),
]

_HEADER = "production_line_id,status,timestamp"
_RECORD = "zy-ax-01,START,2024-03-21T08:00:00"
CSV_TEXTS = [
    None,
    "",
    "\ufeff",
    _HEADER,
    f"{_HEADER}\r\n",
    f"\n{_HEADER}\n{_RECORD}\n",
    f"{_HEADER}\n{_RECORD}\nzy-ax-01,STOP,2024-03-21T08:10:00.5",
    f"{_HEADER}\nzy-ax-01,STOP,2024-03-21T08:00:00\nzy-ax-01,START,2024-03-21T09:00:00\n",
    f"{_HEADER}\nzy-ax-01,STOP,2024-03-21T10:00:00\nzy-ax-01,ON,2024-03-21T09:59:59.5\n",
    f"\ufeff{_HEADER}\r\n\r\nb,STOP,2024-03-21\r\n\r\nb,ON,2024-03-22\nb,STOP,2024-03-23\r\n",
    '\ufeff"timestamp","status","production_line_id"\r\n"2024-03-21 11:00","STOP","zy-ax-01"',
    f'note,{_HEADER}\r\n"a,""b""\r\n\r\nc\\",c,ON,2024-03-21\r\n"",d,ON,"2024-03-21"\r\n',
    f'{_HEADER},note\ne,ON,2024-03-21,"{"long, " * 9000}"\n"""",ON,2024-03-21, spaced \n',
    f'{_HEADER},note\nNA,"N/A",null,None\n \n""\n,,,\nf\ng,ON,2024-03-21,x,surplus,"y,z"\n',
    f'status,"x,y",{_HEADER},\nON,1,h,STOP,2024-03-21\n',
    f"{_HEADER}\nmuch-too-long,ON,2024-03-21\ni,ON,2024-03-21\ni,ON,2024-03-21\n",
    f"{_HEADER}\nmuch-too-long,IDLE,2024-03-21\nj,on,2024-03-21\nj,ON,2024-03-21\n#k,ON,\n",
    f"production_line_id,status,Timestamp\n{_RECORD}\n",
    f"production_line_id, status,timestamp\n{_RECORD}\n",
    f"line,state,time\n{_RECORD}\n",
]


def _generate_facts(rng):
    events = {
        ("lone-on", EDGE_CASE_TIMESTAMPS[4]): 2,
        ("lone-stop", EDGE_CASE_TIMESTAMPS[6]): 3,
        ("a", HIGH_WATER_MARK): 1,
    }
    events |= {
        ("beats", EDGE_CASE_TIMESTAMPS[0]): 2,
        ("beats", HIGH_WATER_MARK - timedelta(seconds=1200)): 2,
    }
    offsets = [
        -1201,
        -1200,
        -61,
        -60,
        -59,
        -30,
        -1,
        0,
        1,
        2,
        59,
        60,
        61,
        120,
        1200,
        1801,
        50_000,
    ]
    for line_id in LINE_IDS:
        for base_time in rng.sample(EDGE_CASE_TIMESTAMPS, 7):
            for offset in rng.sample(offsets, rng.randint(1, 7)):
                events[line_id, base_time + timedelta(seconds=offset)] = rng.randint(
                    1, 3
                )
    keys = rng.sample(range(-50, 10 * len(events)), len(events))
    rows = [
        (key, line_id, events[line_id, event_time], event_time)
        for key, (line_id, event_time) in zip(keys, events)
    ]
    rng.shuffle(rows)
    return rows


def _inject_faults(rng, values, faults, fault_rate):
    return [
        rng.choice(invalid_values) if rng.random() < fault_rate else value
        for value, invalid_values in zip(values, faults)
    ]


def _format_random_precision(rng, timestamp):
    text = timestamp.isoformat(rng.choice("T "))
    fractions = ["", "", ".5", ".49", ".499999999", ".999999999"]
    return rng.choice(
        [text[:10], text[:16], *(text + fraction for fraction in fractions)]
    )


def _generate_feed(rng, facts):
    rows = []
    for record_id in rng.sample(range(-100, 5000), 900):
        delivery_no = rng.choice([-1, 3, 10])
        received_at = HIGH_WATER_MARK + timedelta(
            days=delivery_no + 2, microseconds=rng.randrange(10**9)
        )
        line_id = rng.choice([*LINE_IDS, "new-1", "new-1 "])
        status = rng.choice(STATUSES)
        event_time = HIGH_WATER_MARK + timedelta(
            days=rng.randint(0, delivery_no + 3), seconds=rng.randint(-2, 2)
        )
        if rng.random() < 0.2:
            _, line_id, _, event_time = rng.choice(facts)
        fields = [line_id, status, _format_random_precision(rng, event_time)]
        faults = [
            [None, "", "eleven-long", "😀" * 11],
            INVALID_STATUSES,
            INVALID_TIMESTAMPS,
        ]
        fields = _inject_faults(rng, fields, faults, 0.12)
        rows.append((record_id, delivery_no, received_at, *fields, rng.choice(NOTES)))
    rows.append(
        (6000, 3, HIGH_WATER_MARK, "only-late", "START", "1969-12-31T23:59:59.4", None)
    )
    rows.append((6001, 7, HIGH_WATER_MARK, "all-bad", "IDLE", "never", None))
    return rows + rng.sample(rows, 60)


def _generate_imports(rng, facts):
    rows = []
    for _, line_id, _, event_time in rng.choices(facts[:120], k=400):
        offset = timedelta(
            microseconds=rng.choice([0, 0, 0, -500_000, 499_999, 500_000])
        )
        valid_row = (
            rng.randint(-5, 200),
            line_id,
            rng.randint(1, 3),
            event_time + offset,
        )
        faults = (
            [None],
            [None, "", "unknown", "eleven-long"],
            [None, 0, -128, 127],
            [None],
        )
        rows.append(_inject_faults(rng, valid_row, faults, 0.1))
    rows.append((1, "no-facts", 1, datetime(1969, 12, 31, 23, 59, 58, 500_000)))
    return rows + rng.sample(rows, 30)


def build_tables(seed=7):
    rng = random.Random(seed)
    facts = _generate_facts(rng)
    return {
        "fact_process_events": facts,
        "dim_production_line": sorted(
            {(line_id,) for _, line_id, _, _ in facts} | {("no-facts",)}
        ),
        "raw_status_events": _generate_feed(rng, facts),
        "import_process_events": _generate_imports(rng, facts),
        "import_production_lines": [
            (line_id,) for line_id in (*LINE_IDS[2:], "a", None, None, "x" * 15)
        ],
        "import_statuses": [
            (1, "START"),
            (1, "ON"),
            (3, "ON"),
            (None, "STOPPED"),
            (258, None),
        ],
        "csv_exports": [
            (file_id, "export.csv", text)
            for file_id, text in enumerate(CSV_TEXTS, start=-8)
        ],
    }


def write(output_dir, tables):
    """Write all input tables as Parquet files. Tables missing from `tables` are written empty."""
    tables = {"dim_status": list(enumerate(STATUSES, start=1)), **tables}
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
