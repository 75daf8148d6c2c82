"""Small synthetic test tables with nulls, ties, hot keys and deliberately malformed text."""

import gzip
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import LONG_MAX, LONG_MIN

ID = pa.int64()
TEXT = pa.string()
TIME = pa.timestamp("us")
RECORD_FIELDS = {"state": TEXT, "locality": TEXT, "population": ID}
COLUMNS = {
    "population_lines": dict(
        line_id=ID, batch_id=ID, sender=TEXT, sent_at=TIME, received_at=TIME, line=TEXT
    ),
    "population_files": dict(
        file_id=ID, file_name=TEXT, received_at=TIME, file_bytes=pa.binary()
    ),
    "place_fields": dict(row_id=ID, field_values=pa.list_(TEXT)),
    "places": dict(
        place_id=ID,
        **RECORD_FIELDS,
        district_id=ID,
        dwellings=ID,
        land_km2=pa.float64(),
        remark=TEXT,
    ),
    "district_returns": dict(
        return_id=ID,
        state=TEXT,
        entries=pa.list_(pa.struct({"locality": TEXT, "population": ID})),
    ),
    "yearly_counts": dict(
        state=TEXT, locality=TEXT, count_year=pa.int32(), population=ID
    ),
    "place_revisions": dict(
        revision_id=ID,
        place_id=ID,
        withdrawn=pa.bool_(),
        **RECORD_FIELDS,
        revised_at=TIME,
        received_at=TIME,
        found_wrong=pa.bool_(),
    ),
    "place_mergers": dict(place_id=ID, into_place_id=ID, filed_on=pa.date32()),
    "state_divisions": dict(state=TEXT, division=TEXT),
    "orders": dict(
        o_orderkey=ID, o_custkey=ID, o_totalprice=pa.float64(), o_orderpriority=TEXT
    ),
}

OFFICIAL_STATE_REGIONS = {
    "Alder": "North",
    "Birch": "North",
    "Cedar": "South",
    "Öre": "South",
    "Yew": "East",
}
STATES = ["Alder"] * 8 + [
    "Birch",
    "Birch",
    "Cedar",
    "Öre",
    "alder",
    "Alder ",
    " Birch",
    "",
    "N/A",
]
LOCALITIES = [
    *("a", "b", "c", "B", "", " ", " a", "a\t", "é", "e\u0301", "\uffee", "😀", "null"),
    *("#x", "a\\", 'q"', '"a\\"', '\\"\\', "a\x00b", "\u2028", "\x85", "a;b", "\xa0"),
]
NUMBERS = [0, 1, 2, 7, 7, 10, 50, 50, 999, -3, 999_999, 1_000_000, 5_000_000_000]
BOUNDARY_NUMBERS = [LONG_MAX, LONG_MAX - 1, LONG_MIN]
EDGE_CASE_NUMBERS = [
    *("", "+", "-", "+7", "-0", "007", "0" * 30 + "9", "1.5", "1e3", "1_000", "(n/a)"),
    *(" 5", "5 ", "١٢", str(LONG_MAX + 1), str(LONG_MIN - 1), '"12"'),
]
LINE_TEMPLATES = ["{},{},{}"] * 25 + [
    *(
        "",
        " \t",
        ",",
        ",,",
        ", ,",
        " ,",
        "{}",
        "{},{}",
        "{},{},",
        "{},{}, ",
        "{}, {},  {}",
    ),
    *(
        "{},{},{},",
        "{},{},{},more",
        "{},{},,{}",
        "\x01{},{},{}\t",
        ",,{2}",
        "{},{},{}, ,",
    ),
    *(
        '"{}","{}, ""x""",{}',
        '{},"{}","{}"',
        '{}, "{}",{}',
        "{};{};{}",
        "{}|{}|{}",
        "{}\t{}\t{}",
    ),
]
START_TIME = datetime(2024, 1, 30)
PLACE_COUNT = 1200


def awkward(seed=0):
    """Generate edge-case rows for every table. Hot keys get about a third of a table's rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def skew(hot_value, other_value):
        return hot_value if rng.random() < 1 / 3 else other_value

    def make_population():
        if rng.random() < 0.004:
            return choice(BOUNDARY_NUMBERS)
        return choice(NUMBERS) if rng.random() < 0.5 else int(rng.lognormvariate(8, 3))

    def make_record():
        return (
            maybe_null(choice(STATES)),
            maybe_null(choice(LOCALITIES)),
            maybe_null(make_population()),
        )

    def make_number_text():
        return (
            choice(EDGE_CASE_NUMBERS) if rng.random() < 0.1 else str(make_population())
        )

    def make_line(templates=LINE_TEMPLATES):
        return choice(templates).format(
            choice(STATES), choice(LOCALITIES), make_number_text()
        )

    def make_line_row(line_id):
        batch_id = skew(0, rng.randrange(1, 60))
        received_at = START_TIME + timedelta(
            days=choice([0, 1, 2, 70]), hours=choice([0, 11, 23])
        )
        delay = timedelta(
            hours=choice([-2, 1, 24, 24, 90]), microseconds=choice([0, 1])
        )
        delimiter = ",;|\t"[batch_id % 4]
        text = make_line(
            [delimiter.join(["{}"] * 3)] if batch_id > 40 else LINE_TEMPLATES
        )
        text = skew("Birch,copy,5000000000", text) if batch_id < 20 else text
        return (
            line_id,
            batch_id,
            maybe_null(choice("xxyz")),
            maybe_null(received_at - delay),
            received_at,
            text,
        )

    def make_file_row(file_id):
        content = "".join(
            make_line() + choice(["\n", "\r\n", "\r"]) for _ in range(file_id * 3)
        ).encode()
        name = (
            choice(["", "", "", "_", "."])
            + f"counts {file_id}"
            + choice([".csv", ".csv.gz"])
        )
        return (
            file_id,
            name,
            START_TIME,
            gzip.compress(content) if name.endswith(".gz") else content,
        )

    def make_fields():
        values = [
            maybe_null(choice(STATES)),
            maybe_null(choice(LOCALITIES)),
            maybe_null(make_number_text()),
            "more",
        ]
        return maybe_null(values[: choice([0, 1, 2, 3, 3, 3, 3, 4])])

    def make_place(place_id):
        return (
            place_id,
            *skew(("Birch", "copy", 5_000_000_000), make_record()),
            maybe_null(skew(0, rng.randrange(300))),
            maybe_null(choice([-1, 0, 3, 400, LONG_MAX])),
            maybe_null(choice([0.0, -1.0, 2.5, 1e-300, 1e300, math.inf, math.nan])),
            choice([None, 'two\nlines, "quoted"']),
        )

    def make_entries():
        return maybe_null(
            [maybe_null(make_record()[1:]) for _ in range(choice([0, 1, 4, 30]))]
        )

    def make_revision(revision_id):
        place_id = skew(7, rng.randrange(PLACE_COUNT + 100))
        revised_at = maybe_null(START_TIME + timedelta(days=rng.randrange(3)))
        label = choice([None, True, False])
        return (
            revision_id,
            place_id,
            rng.random() < 0.2,
            *make_record(),
            revised_at,
            START_TIME,
            label,
        )

    def make_merger():
        into_place_id = maybe_null(skew(3, rng.randrange(PLACE_COUNT + 20)))
        return (
            rng.randrange(200, PLACE_COUNT + 20),
            into_place_id,
            maybe_null(date(2024, 1, choice([1, 2]))),
        )

    def make_yearly_count():
        state, locality, population = make_record()
        return state, locality, choice([2015, 2019, 2020, 2021, 2023]), population

    def make_order(order_id):
        price = maybe_null(choice([1.0, 2.5, -0.0, 0.0, math.nan, math.inf]))
        return (
            order_id,
            maybe_null(skew(0, rng.randrange(50))),
            price,
            maybe_null(choice(["1-A", "1-a", "2"])),
        )

    revisions = [make_revision(i) for i in rng.sample(range(10**6), 1500)]
    chain = [(i, i + 1, None) for i in range(20, 90)]
    cycle_with_tail = [
        (100, 101, None),
        (101, 102, None),
        (102, 103, None),
        (103, 102, None),
    ]
    lines = [make_line_row(i) for i in rng.sample(range(-9999, 9999), 3000)]
    resent_lines = [(row[0] + 20_000, 99, *row[2:]) for row in lines if row[1] == 44]
    return {
        "population_lines": lines + resent_lines[3:],
        "population_files": [make_file_row(i) for i in range(16)],
        "place_fields": [(i, make_fields()) for i in range(400)],
        "places": [make_place(i) for i in rng.sample(range(PLACE_COUNT), PLACE_COUNT)],
        "district_returns": [
            (i, maybe_null(choice(STATES)), make_entries()) for i in range(80)
        ],
        "yearly_counts": [make_yearly_count() for _ in range(700)],
        "place_revisions": revisions + revisions[:80],
        "place_mergers": [make_merger() for _ in range(900)]
        + chain
        + cycle_with_tail
        + [(5, 5, None)],
        "state_divisions": list(OFFICIAL_STATE_REGIONS.items()),
        "orders": [make_order(i) for i in range(400)],
    }


def write(tables, data_dir, files=4):
    """Write each table as a directory of Parquet part files. Omitted tables are written empty."""
    for table_name in COLUMNS:
        rows = tables.get(table_name, [])
        for part_index in range(files if rows else 1):
            append(data_dir, table_name, rows[part_index::files])
    return str(data_dir)


def append(data_dir, table_name, rows):
    """Append rows to a table as a new Parquet part file."""
    schema = pa.schema(COLUMNS[table_name])
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(records, schema), part_path)
