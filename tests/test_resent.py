import random
import re
from datetime import datetime

import pytest

from tallyrank.operators.resent import _find_shared_records, find_resent_batches
from tallyrank.operators.skew import detect_hot_keys
from tallyrank.sources.scratch import materialize
from tests.support import (
    to_multiset,
    largest_partition_fraction,
    overridden,
    physical_plan,
    input_rows_per_stage,
    table,
)

LINE_SCHEMA = "batch_id bigint, received_at timestamp_ntz, line string"


def make_delivery_lines(spark, batches):
    """Build one synthetic batch per list of record numbers, with batch IDs starting at 0."""
    day = datetime(2024, 1, 1)
    rows = [
        (batch, day, f"A,x,{n}")
        for batch, records in enumerate(batches)
        for n in records
    ]
    return materialize(table(spark, LINE_SCHEMA, rows))


def test_find_resent_batches_matches_brute_force(spark, either_join):
    # Synthetic batches: duplicates, subsets and supersets, with one record shared by nearly all.
    rng = random.Random(5)
    batches = [set(range(n * 20, n * 21 + 3)) for n in range(8)]
    for new_record in range(1000, 1120):
        source = sorted(rng.choice(batches))
        subset = source[: len(source) - rng.choice([0, 0, 1, 2])]
        batches.append({*subset, *rng.choice([[], [], [0], [0, new_record]])})
    days = [rng.randrange(1, 9) for _ in batches]
    rows = [
        (batch, datetime(2024, 1, day + delay), line)
        for batch, (day, records) in enumerate(zip(days, batches))
        for delay, line in [
            (0, "bad"),
            *[(rng.randrange(9), f"A,x,{n}") for n in [*records] * 2],
        ]
    ]

    arrival_order = sorted(range(len(days)), key=lambda batch: days[batch])
    expected = []
    for position, batch in enumerate(arrival_order):
        current = batches[batch]
        pairs = [
            (batch, i, len(current & batches[i]), len(current), len(batches[i]))
            for i in arrival_order
        ]
        matches = [
            p for p in pairs[:position] if p[2] >= 3 and 5 * p[2] >= 4 * min(p[3:])
        ]
        expected += sorted(matches, key=lambda pair: -pair[2])[:1]
    lines_df = table(
        spark, "batch_id bigint, received_at timestamp_ntz, line string", rows
    )
    assert len(expected) > 50
    assert to_multiset(find_resent_batches(lines_df)) == to_multiset(expected)


def test_read_amplification_is_bounded(spark, no_broadcasts):
    # Each batch shares two records with the next, and the last one resends most of the first.
    batches = [range(18 * n, 18 * n + 20) for n in range(200)] + [range(17)]
    lines_df = make_delivery_lines(spark, batches)
    baseline = input_rows_per_stage(spark)
    assert to_multiset(find_resent_batches(lines_df)) == to_multiset(
        [(200, 0, 17, 17, 20)]
    )
    assert (input_rows_per_stage(spark) - baseline).total() < 7 * sum(map(len, batches))


def test_handles_large_batches_and_hot_record(spark, either_join):
    large = [
        range(5000),
        range(5000),
        range(4000),
        [0, *range(1001, 6000)],
        range(2002, 7002),
    ]
    small = [[0, -2 * n - 1, -2 * n - 2] for n in range(4000)]
    lines_df = make_delivery_lines(spark, [*large, *small, [0, -1, -2, 9000]])
    assert to_multiset(find_resent_batches(lines_df)) == to_multiset(
        [
            (1, 0, 5000, 5000, 5000),
            (2, 0, 4000, 4000, 5000),
            (3, 0, 4000, 5000, 5000),
            (4005, 5, 3, 4, 3),
        ]
    )


@pytest.mark.parametrize("batch, record", [("id", "0L"), ("id % 2", "id DIV 2")])
def test_hot_records_and_batches_are_salted_across_partitions(spark, batch, record):
    df = spark.range(0, 40_000, numPartitions=32).selectExpr(
        f"{batch} batch_id", f"{record} high", "0L low", "struct(20000L AS size) batch"
    )
    shared_df = _find_shared_records(
        df, detect_hot_keys(df, ["high", "low"]), detect_hot_keys(df, ["batch_id"])
    )
    assert re.search(r"hashpartitioning\([^)]*__lane", physical_plan(shared_df))
    assert shared_df.count() == 40_000
    with overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert largest_partition_fraction(shared_df) < 0.4


def test_handles_nulls_and_duplicate_rows(spark, either_join):
    # Synthetic batches. Rejected lines also count toward a batch's date, and null dates sort first.
    days = {None: 1, 1: 3, 2: 4, 3: None}
    sizes = {None: 9, 1: 4, 2: 5, 3: 3}
    rows = [
        (batch, day and datetime(2024, 1, day), f",,{n}")
        for batch, day in days.items()
        for n in range(sizes[batch])
    ]
    rows += [
        (2, datetime(2024, 1, 2), None),
        (1, None, ""),
        (4, datetime(2024, 1, 1), "bad"),
    ]
    result_df = find_resent_batches(table(spark, LINE_SCHEMA, rows * 2))
    assert to_multiset(result_df) == to_multiset([(2, 3, 3, 5, 3), (1, 2, 4, 4, 5)])
