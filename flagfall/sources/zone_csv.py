"""Read and parse the manually edited zone lookup, a CSV file with one record per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv, monotonically_increasing_id, when

from flagfall.schemas import ZONE_LOOKUP

HEADER = ",".join(ZONE_LOOKUP.names)

# The CSV parser silently accepts stray quotes and missing fields, so validate each line against
# this pattern first: an ID followed by three fields, each either quote-free or fully quoted.
_ID_PATTERN = r'(?:\d{1,18}|"\d{1,18}")'
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_ID_PATTERN}(?:,{_FIELD_PATTERN}){{3}}\z"

_CSV_OPTIONS = {"quote": '"', "escape": '"'}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one text file, adding a ``line_no`` that increases in file order but may have gaps."""
    lines_df = spark.read.text(path)
    return lines_df.select(
        (monotonically_increasing_id() + 1).alias("line_no"),
        col("value").alias("line_text"),
    )


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Assign each line a ``status``: ``header``, ``loaded`` or ``rejected``.

    Loaded lines are also parsed into the four lookup columns, with empty fields as null.
    """
    line_text = col("line_text")
    status = when(line_text == HEADER, "header").when(
        line_text.rlike(_RECORD_PATTERN), "loaded"
    )
    record = from_csv(line_text, ZONE_LOOKUP.toDDL(), _CSV_OPTIONS)
    return (
        lines_df.withColumn("status", status.otherwise("rejected"))
        .withColumn("record", when(col("status") == "loaded", record))
        .select("line_no", "line_text", "status", "record.*")
    )
