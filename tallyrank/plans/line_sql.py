"""DuckDB common table expressions (CTEs) for the three parsing policies."""


def trim_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing characters up to U+0020 from ``expr``."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def number(expr: str) -> str:
    """Build SQL that parses ``expr`` as a plain 64-bit integer, returning null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


# `checked` holds every line with its strict parse status; `valid` holds the lines that parsed.
STRICT_LINES_SQL = f"""
checked AS (
    SELECT *, CASE WHEN text = '' THEN 'blank'
                   WHEN len(fields) < 3 THEN 'format_error'
                   WHEN population IS NULL THEN 'number_error'
                   ELSE 'ok' END AS status
    FROM (SELECT *, fields[1] AS state, fields[2] AS locality,
                 CASE WHEN len(fields) = 3 THEN {number("fields[3]")} END AS population
          FROM (SELECT *, {trim_sql("line")} AS text, string_split(text, ',') AS fields
                FROM population_lines))
),
valid AS (SELECT * FROM checked WHERE status = 'ok')
"""

PADDED_LINES_SQL = f"""
padded AS (
    SELECT *, coalesce(fields[1], 'N/A') AS state, coalesce(fields[2], 'N/A') AS locality,
           coalesce({number("fields[3]")}, 0) AS population
    FROM (SELECT *, regexp_replace(line, ',[, ]*$', '') AS body,
                 CASE WHEN body = '' AND line <> '' THEN []
                      ELSE regexp_split_to_array(body, ', *') END AS fields
          FROM population_lines)
)
"""

MIN_FIELDS_LINES_SQL = f"""
min_fields AS (
    SELECT *, fields[1] AS state, fields[2] AS locality,
           coalesce({number("fields[3]")}, 0) AS population
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM population_lines)
    WHERE len(fields) >= 3
)
"""
