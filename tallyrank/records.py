"""Population record schema and defaults shared by all jobs."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

RECORD_SCHEMA = StructType(
    [
        StructField("state", StringType(), nullable=False),
        StructField("locality", StringType(), nullable=False),
        StructField("population", LongType(), nullable=False),
    ]
)
RECORD = tuple(RECORD_SCHEMA.names)

# Placeholder for a state or locality missing from a line.
MISSING_TEXT = "N/A"

# Line statuses assigned by strict parsing.
OK = "ok"
BLANK = "blank"
FORMAT_ERROR = "format_error"
NUMBER_ERROR = "number_error"

# Places strictly above this population count as large.
POPULATION_THRESHOLD = 999_999
# Limits for top-N rows, distinct populations per state in the report, and report preview rows.
TOP_COUNT = 5
TOP_RANKS = 2
PREVIEW_ROWS = 20
