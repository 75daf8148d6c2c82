"""Compare the parsing policies, both per line and by their top-N results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct, when

from tallyrank.functions.text import format_record
from tallyrank.operators.parsing import (
    DETAIL_COLUMNS,
    MIN_FIELDS,
    PADDED,
    POLICIES,
    ParsePolicy,
    parse_record_fields,
)
from tallyrank.operators.top_n import largest_n
from tallyrank.records import RECORD, TOP_COUNT

# Matches lines that all policies parse identically: three fields, no padding and a short unsigned
# number. Most lines qualify, and one regex match is cheaper than parsing once per policy.
_PLAIN_LINE_PATTERN = r"\A(?![\x00-\x20])[^,]*+,(?! )[^,]*+,[0-9]{1,18}\z"


def audit_bad_numbers(lines: DataFrame) -> DataFrame:
    """Return a row per line and lenient ``policy`` that coerces its number, ``bad_value``, to 0."""
    splits = array(
        *[_split_with_policy_labels([policy]) for policy in (MIN_FIELDS, PADDED)]
    )
    return (
        parse_record_fields(
            _filter_irregular_lines(lines).select("*", inline(splits)), col("__split")
        )
        .filter("__number_text IS NOT NULL AND __number IS NULL")
        .selectExpr("*", "__policies[0] AS policy", "__number_text AS bad_value")
        .drop("__policies", "__split", *RECORD, *DETAIL_COLUMNS)
    )


def compare_policies(lines: DataFrame) -> DataFrame:
    """Return the lines on which the parsing policies disagree.

    Each ``<policy>_record`` column holds that policy's parsed record, or null if it drops the line.
    """
    compared = _filter_irregular_lines(lines)
    formatted_record = format_record(RECORD)
    for policy in POLICIES:
        record = when(expr(policy.accepts), formatted_record)
        compared = parse_record_fields(compared, policy.split("line", ","))
        compared = compared.withColumn(f"{policy.name}_record", record)
    all_equal = " AND ".join(
        f"{policy.name}_record <=> {PADDED.name}_record" for policy in POLICIES
    )
    return compared.filter(f"NOT ({all_equal})").drop(*RECORD, *DETAIL_COLUMNS)


def top_populations_by_policy(lines: DataFrame, n: int = TOP_COUNT) -> DataFrame:
    """Return the top ``n`` populations per state, pivoted to one column per policy.

    ``<policy>_population`` is null where a policy has too few records for a ``pos``, and ``agree``
    is true when all policies have the same value at that position.
    """
    per_policy_splits = array(
        *[_split_with_policy_labels([policy]) for policy in POLICIES]
    )
    is_plain = col("line").rlike(_PLAIN_LINE_PATTERN)
    splits = when(is_plain, array(_split_with_policy_labels(POLICIES))).otherwise(
        per_policy_splits
    )
    is_accepted = " OR ".join(
        f"(__policies[0] = '{p.name}' AND {p.accepts})" for p in POLICIES
    )
    records = (
        parse_record_fields(lines.select(inline(splits)), col("__split"))
        .filter(is_accepted)
        .selectExpr(
            "state",
            "population",
            "IF(size(__policies) = 1, __policies[0], NULL) AS only",
        )
    )

    # Rank plain lines once and replicate only their top n to each policy.
    names = [policy.name for policy in POLICIES]
    candidates = (
        largest_n(records, ["state", "only"], "population", n=n)
        .withColumn("policy", explode(lit(names)))
        .filter("only IS NULL OR only = policy")
        .drop("pos", "only")
    )
    agg_exprs = [
        f"max(IF(policy = '{name}', population, NULL)) {name}_population"
        for name in names
    ]
    agg_exprs.append(
        f"count(*) = {len(names)} AND min(population) = max(population) AS agree"
    )
    top_by_policy = largest_n(candidates, ["state", "policy"], "population", n=n)
    return top_by_policy.groupBy("state", "pos").agg(*map(expr, agg_exprs))


def _filter_irregular_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~col("line").rlike(_PLAIN_LINE_PATTERN))


def _split_with_policy_labels(policies: Sequence[ParsePolicy]) -> Column:
    """Split a line into fields, labelled with the policies that produce this split."""
    return struct(
        lit([policy.name for policy in policies]).alias("__policies"),
        policies[-1].split("line", ",").alias("__split"),
    )
