"""A small synthetic test dataset with skewed keys, ties and malformed records."""

import random
from datetime import datetime, timedelta
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
VECTOR_TYPE = pa.list_(DOUBLE)
TABLE_SCHEMAS = {
    "ratings": dict(
        user_id=LONG, item_id=LONG, rating=DOUBLE, rated_at=TIME, received_at=TIME
    ),
    "rating_lines": dict(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "item_files": dict(file_path=TEXT, file_text=TEXT),
    "user_factors": dict(user_id=LONG, factors=VECTOR_TYPE),
    "item_factors": dict(item_id=LONG, factors=VECTOR_TYPE),
    "user_updates": dict(user_id=LONG, round_no=LONG, factors=VECTOR_TYPE),
    "item_updates": dict(item_id=LONG, round_no=LONG, factors=VECTOR_TYPE),
    "w_lines": dict(line_no=LONG, line_text=TEXT),
    "h_pieces": dict(line_no=LONG, first_col=LONG, piece_text=TEXT),
    "score_requests": dict(
        request_id=LONG, user_id=LONG, item_id=LONG, requested_at=TIME
    ),
    "epoch_log": dict(
        run_id=LONG, epoch_no=LONG, loss=DOUBLE, delta_w=DOUBLE, delta_h=DOUBLE
    ),
}

HOT_USER, HOT_ITEM = 17, 7
USERS = [-(2**63), *range(-1, 60)]
ITEMS = [-(2**62), *range(0, 36)]
INVALID_VECTORS = [
    None,
    [],
    [0.5] * 7,
    [0.5] * 9,
    *([0.5] * 7 + [invalid_value] for invalid_value in (None, nan, inf, -inf)),
]
EDGE_CASE_INTEGERS = [" 4 ", "\t+05\r", "\v3\f", "-2", "0", "0" * 30 + "4"]
INVALID_INTEGERS = [
    "",
    " ",
    "3.5",
    "4.",
    "1e1",
    "N/A",
    "+-4",
    '"4"',
    "9223372036854775808",
]
EDGE_CASE_FIELDS = [
    *EDGE_CASE_INTEGERS,
    *INVALID_INTEGERS,
    "４",
    "4\x00",
    "4 ",
    "\xa04",
    "4\r4",
]
EDGE_CASE_NUMBERS = [
    "nan",
    "inf",
    "",
    "1e999",
    "0x1p3",
    "1d",
    " .5 ",
    "5.\r",
    "-2E-1",
    "+0e+00",
    "1,",
]


def write_edge_case_dataset(folder):
    rng = random.Random(5)
    tables = {
        "ratings": _generate_ratings(rng),
        "rating_lines": _generate_rating_lines(rng),
        "item_files": _generate_item_files(rng),
        "user_factors": _factors(rng, USERS),
        "item_factors": _factors(rng, ITEMS),
        "user_updates": _generate_updates(rng, USERS),
        "item_updates": _generate_updates(rng, ITEMS),
        "w_lines": _generate_w_lines(rng),
        "h_pieces": _generate_h_pieces(rng),
        "score_requests": _generate_score_requests(rng),
        "epoch_log": _generate_epoch_log(rng),
    }
    return write_dataset(folder, tables)


def write_empty_dataset(folder):
    return write_dataset(folder, dict.fromkeys(TABLE_SCHEMAS, []))


def write_dataset(folder, tables):
    for name, rows in tables.items():
        records = [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _random_user_item_pair(rng):
    user = HOT_USER if rng.random() < 0.35 else rng.choice([*USERS, None, 2**63 - 1])
    return user, HOT_ITEM if rng.random() < 0.35 else rng.choice([*ITEMS, None, 99])


def _random_vector(rng, rank=8):
    # Multiples of 1/16 keep dot products exact in floating point, so ties match across engines.
    return [rng.randint(-2, 22) / 16 for _ in range(rank)]


def _generate_ratings(rng):
    rows = []
    for _ in range(900):
        received_at = datetime(2023, 1, 1) + timedelta(days=10 * rng.randint(0, 72))
        delay_hours = rng.choice([0, 0, 0, -5, 24, 25, 900, None])
        rated_at = (
            None if delay_hours is None else received_at - timedelta(hours=delay_hours)
        )
        rating = rng.choice(
            [1.0, 2.0, 3.0, 4.0, 5.0] * 6 + [0.0, -1.0, 2.5, None, nan, inf, -inf]
        )
        rows.append((*_random_user_item_pair(rng), rating, rated_at, received_at))
    return rows + rng.sample(rows, 60)


def _generate_rating_lines(rng):
    valid_lines = [
        f"{rng.randint(1, 45)},{rng.randint(1, 33)},{rng.randint(0, 5)}"
        for _ in range(400)
    ]
    edge_case_lines = [
        template.format(field)
        for field in EDGE_CASE_FIELDS
        for template in ("{},2,3", "1,{},3", "1,2,{}")
    ]
    edge_case_lines += [
        "user,item,rating",
        "",
        " \t\r",
        "1,2",
        "1;2;3",
        ",,",
        '1,2,3,"é ミ',
        "1,2,3,,,,",
    ]
    files = {
        "big.csv": valid_lines + edge_case_lines,
        "odd name+100%.csv": edge_case_lines,
        "one [a].csv": [""],
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_item_files(rng):
    def random_lines(count):
        return "\n".join(
            f"{rng.randint(1, 45)},{rng.randint(1, 5)}" for _ in range(count)
        )

    edge_case_text = "\n".join(
        line for field in EDGE_CASE_FIELDS for line in (f"{field},3", f"1,{field},x")
    )
    return [
        (f"a/mv_{item:07d}.txt", f"{item}:\n{random_lines(25)}\n")
        for item in range(1, 12)
    ] + [
        ("a/mv_0000013.txt", f"\n \n99:\n{edge_case_text}\n\n7\n1,1\n \n\n"),
        ("a/mv_0000014.txt", "14:\r\n3,4\r\n5,1,2024-01-01\r\n"),
        ("a/mv_0000015.txt", random_lines(3)),
        ("a/MV-31.dat", f"31:\n{random_lines(2)}"),
        ("a/mv_ +16.txt", f"16:\n{random_lines(2)}"),
        ("a/mv_0000002.txt.bak", f"2:\n{random_lines(2)}"),
        ("a/x", "stray\n\nfile"),
        ("b c/mv_0000001.txt", f"1:\n{random_lines(4)}"),
        ("hollow/mv_0000020.txt", ""),
        ("hollow/mv_0000021.txt", "21:\n"),
    ]


def _factors(rng, ids):
    vectors = {key: _random_vector(rng) for key in ids if key not in (3, 11)}
    vectors |= dict(zip(range(20, 28), INVALID_VECTORS))
    vectors |= {
        4: [0.0] * 8,
        5: vectors[2],
        9: vectors[2],
        6: [2 * x for x in vectors[2]],
    }
    return [*vectors.items(), (70, _random_vector(rng))]


def _generate_updates(rng, ids):
    keys = {
        (rng.choice([*ids, 80]), rng.choice([1, 2, 3, 200, 10**6])) for _ in range(90)
    }
    rows = [
        (*key, rng.choice([_random_vector(rng)] * 30 + INVALID_VECTORS))
        for key in sorted(keys)
    ]
    rng.shuffle(rows)
    return rows + rows[:15]


def _generate_w_lines(rng):
    lines = {
        line_no: ",".join(map(str, _random_vector(rng, 6)))
        for line_no in range(1, 44)
        if line_no != 8
    }
    lines |= {
        20 + offset: f"1,1,{text},1,1,1"
        for offset, text in enumerate(EDGE_CASE_NUMBERS)
    }
    return list((lines | {2: "0,0.0,0e+00,-0,0,0", 3: "1,2,3", 5: ""}).items())


def _generate_h_pieces(rng):
    chunks = []
    for line_no in range(1, 7):
        values = [f"{value:.18e}" for value in _random_vector(rng, 30)]
        values[3] = "0"
        values[10 + 2 * line_no], values[11 + 2 * line_no] = rng.sample(
            EDGE_CASE_NUMBERS[:-1], 2
        )
        if line_no == 3:
            values[0] = values[-1] = ""
        boundaries = [0, *sorted(rng.sample(range(1, 24), 2)), 26, 28, 30]
        spans = [
            span
            for span in zip(boundaries, boundaries[1:])
            if (line_no, span[0]) != (5, 26)
        ]
        chunks += [
            (line_no, start + 1, ",".join(values[start:end])) for start, end in spans
        ]
    return chunks


def _generate_score_requests(rng):
    rows = [
        (2**40 + i, *_random_user_item_pair(rng), datetime(2024, 1, 1 + i % 28))
        for i in range(150)
    ]
    return rows + rows[:20] + [rows[0]] * 60


def _generate_epoch_log(rng):
    values = [4.0, 4.0, 3.999999, 1.0, 0.5, 9.0, 2e9] * 3 + [None, nan, inf, -inf]
    rows = [
        (2**40 + run, epoch, *(rng.choice(values) for _ in range(3)))
        for run in range(40)
        for epoch in rng.sample(
            [*range(1, 9), 16_383, 16_384, 10**9], rng.randint(1, 7)
        )
    ]
    return rows + rows[:20] + [(1, 1, None, None, None)]
