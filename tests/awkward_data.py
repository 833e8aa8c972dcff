"""Small synthetic test datasets covering ties, hot keys, boundary values and malformed text."""

import random
from datetime import datetime, timedelta

from payloom.schema import WORKER

HOT_ID = 7
STORED_IDS = [-(2**63), -5, *range(90), 2**63 - 1]
UNKNOWN_IDS = [100, 101, 102, 103, 104, 105]

NAMES = ["Ada", "ada", "Bo", "", " ", "Ed, Jr.", 'The "Fox"', "a\\b", "x\ny\r\nz"]
NAMES += ["😀😀Ax", "ĉĉáb", "NULL", "\tta"]
DEPARTMENTS = ["Field"] * 5 + [
    "field ",
    "",
    "É",
    "E\N{COMBINING ACUTE ACCENT}",
    "😀",
    "～",
    "fİeld",
    "คลัง",
]
TITLES = ["Executive", "Lead", "lead", "", "Clerk", "Chief", "😀", "～"]
SALARIES = [40_000] * 6 + [
    0,
    -3,
    1,
    49,
    7_999,
    29_000,
    49_999,
    50_000,
    100_001,
    300_001,
    10**15,
]
VALID_DATES = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "2016-12-31 23:59:59",
    "2017-01-01 00:00:00",
    "2023-03-01 00:00:00",
    "2024-02-29 00:00:00",
    "2024-03-10 02:30:00",
    "2024-03-10 03:15:00",
    "2024-03-14 00:00:00",
    "2024-03-28 00:00:01",
    "2024-12-10 00:00:00",
    "9999-12-31 23:59:59",
]
INVALID_DATES = [
    "",
    "soon",
    "2015-01-01",
    "2015-01-01T00:00:00",
    "2015-02-29 00:00:00",
    "2015-01-01 24:00:00",
    "2015-01-01 23:59:60",
    "0000-01-01 00:00:00",
    "2015-01-01 00:00:00\n",
    "2015-1-1   00:00:00",
    "２０１５-01-01 00:00:00",
]
BAD_INTEGERS = [
    "1.0",
    "1e3",
    "1_0",
    "٣",
    " ",
    "\t4",
    "4\n",
    "+",
    "--1",
    "9223372036854775808",
]
START = datetime(2025, 1, 1)


def generate_inputs(seed):
    """Generate rows for every input of a data folder, keyed by input name."""
    rng = random.Random(seed)
    workers = [(worker_id, *_random_worker_values(rng)) for worker_id in STORED_IDS]
    return {
        "worker": workers,
        "bonus": [
            (_random_id(rng), _random_amount(rng), _random_date(rng))
            for _ in range(260)
        ],
        "title": [
            (_random_id(rng), rng.choice(TITLES), _random_date(rng)) for _ in range(150)
        ],
        "worker_changes": _generate_changes(rng),
        "csv_lines": _generate_csv_lines(rng, workers),
        **_generate_deliveries(rng, workers),
    }


def _random_id(rng):
    return HOT_ID if rng.random() < 1 / 3 else rng.choice(STORED_IDS + UNKNOWN_IDS)


def _random_amount(rng):
    return rng.choice([500, 500, 500, 1, 0, -500, -70_000, 333])


def _random_date(rng):
    if rng.random() < 0.3:
        return str(datetime(2023, 1, 1) + timedelta(days=rng.randrange(700)))
    return rng.choice(VALID_DATES + VALID_DATES[4:6] * 8 + INVALID_DATES)


def _random_worker_values(rng):
    first_name, last_name = rng.choices(NAMES, k=2)
    return (
        first_name,
        last_name,
        rng.choice(SALARIES),
        _random_date(rng),
        rng.choice(DEPARTMENTS),
    )


def _generate_changes(rng):
    kinds = (
        ["insert"] * 4
        + ["update"] * 8
        + ["delete"] * 2
        + ["renumber"] * 6
        + ["DELETE", "", None]
    )
    changes = []
    for change_id in range(600):
        kind = rng.choice(kinds)
        null_rate = 0.04 if kind == "insert" else 0.5
        worker_id = None if rng.random() < 0.05 else _random_id(rng)
        new_id = rng.choice([None, worker_id, 3, *rng.sample(range(200, 230), 4)])
        values = (
            None if rng.random() < null_rate else value
            for value in _random_worker_values(rng)
        )
        changed_at = START + timedelta(minutes=rng.randrange(40))
        changes.append((change_id, changed_at, kind, worker_id, new_id, *values))
    changes += rng.choices(changes, k=30) + [changes[0]] * 40
    rng.shuffle(changes)
    return changes


def _add_random_padding(rng, value):
    text = (
        rng.choice(["{}", "{:+}", "{:03}"]).format(value)
        if isinstance(value, int)
        else value
    )
    return rng.choice(["{}", "{}", " {} ", '"{}"', ' " {}"']).format(text)


def _generate_deliveries(rng, workers):
    records = {"worker_raw": [], "bonus_raw": [], "title_raw": []}

    def add_record(input_name, delivery_no, values, error_rate):
        fields = [_add_random_padding(rng, value) for value in values]
        for index, value in enumerate(values):
            if rng.random() < error_rate:
                fields[index] = rng.choice(
                    [None, "", *(BAD_INTEGERS if isinstance(value, int) else [])]
                )
        if rng.random() < 0.05:
            fields[0] = rng.choice([None, ""])
        received_at = START + timedelta(days=rng.randrange(20))
        records[input_name].append(
            (len(records[input_name]) * 7 % 1009, delivery_no, received_at, *fields)
        )

    for delivery_no in range(-3, 36):
        is_dirty = delivery_no % 13 == 0
        size, error_rate = (40, 0.08) if is_dirty else (2, 0)
        candidate_ids = [
            UNKNOWN_IDS[0] + delivery_no + offset for offset in range(3, 7)
        ]
        hired_ids = rng.choices(
            candidate_ids + [HOT_ID, 11] * is_dirty,
            k=size if is_dirty else rng.randrange(3),
        )
        for worker_id in hired_ids:
            add_record(
                "worker_raw",
                delivery_no,
                (worker_id, *_random_worker_values(rng)),
                error_rate,
            )
        ref_ids = [HOT_ID] * 4 + [0, 2**63 - 1, candidate_ids[0], *hired_ids[:2]]
        for _ in range(size):
            add_record(
                "bonus_raw",
                delivery_no,
                (rng.choice(ref_ids), _random_amount(rng), _random_date(rng)),
                error_rate,
            )
            add_record(
                "title_raw",
                delivery_no,
                (rng.choice(ref_ids), rng.choice(TITLES), ""),
                error_rate,
            )
    for worker in workers[20:30]:
        add_record("worker_raw", 2**40, worker, 0)
    records["title_raw"].append((5000, 99, START, "", None, None))
    return records


def _generate_csv_lines(rng, workers):
    def format_csv_line(values):
        fields = [str(value) for value in values]
        should_quote = [
            any(char in field for char in ',"\n') or rng.random() < 0.3
            for field in fields
        ]
        quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
        return ",".join(
            variants[use_quotes]
            for *variants, use_quotes in zip(fields, quoted, should_quote, strict=True)
        )

    exported = [
        row if rng.random() < 0.7 else (row[0], *_random_worker_values(rng))
        for row in workers
    ]
    header = [
        "WORKER_ID",
        "FIRST_NAME",
        "LAST_NAME",
        "SALARY",
        "JOINING_DATE",
        "DEPARTMENT",
    ]
    files = {
        "worker/a.csv": [
            "\N{BYTE ORDER MARK}" + format_csv_line(header),
            *map(format_csv_line, exported[5:50]),
            "",
            "500,a,b,1,,",
            '501,a,b,1,c,"d',
        ],
        "worker/b c/d.csv": [
            format_csv_line(["SALARY", *header[::-1]]),
            *(format_csv_line(["x", *row[::-1]]) for row in exported[45:]),
        ],
        "worker/ragged.csv": [
            format_csv_line(header),
            "600,short",
            ",,,,,,,",
            '601,"a"b"c,d"e,+5,f,g,h',
            "1.5,,,1,,",
        ],
        "worker/only_header.csv": ["WORKER_ID,,worker_id"],
        "bonus/blank_header.csv": ["", "1,2,3"],
        "title/no_key.csv": ["ID,WORKER_TITLE,AFFECTED_FROM", "1,Lead,", " "],
        "notes/ignored.csv": ["WORKER_ID", "1"],
        f"{WORKER.folder}.csv": [format_csv_line(header), "700,a,b,1,c,d"],
    }
    lines = [
        (name, 3 * index - 4, line)
        for name, file_lines in files.items()
        for index, line in enumerate(file_lines)
    ]
    rng.shuffle(lines)
    return lines
