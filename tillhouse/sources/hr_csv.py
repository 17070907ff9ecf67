"""HR CSV exports read as text, keeping each line's file and position.

Files are parsed by Spark's CSV reader in multi-line mode, so a quoted field
may hold commas, doubled quotes or line breaks and a file is never split
between tasks.  Within a task rows keep file order, so a line's position is its row
id minus the first row id of its file: one small aggregate per file, no sort.
An unquoted empty field is null, a quoted empty field ("") is empty text, and
nothing is trimmed.  Lines whose field count does not match the header are
kept, flagged malformed, with their fields null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import fresh_dir
from tillhouse.sources.paths import relative_path

# Token for null fields that never occurs in exports: an unquoted empty field
# maps to it (hence to null), while a quoted "" stays empty text.
_NULL_TOKEN = "\u0001"


def file_path() -> Column:
    """The path of the file a row was read from, as readers take it: blanks and other marks not escaped."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_hr_csv(spark: SparkSession, root: str, columns: Sequence[str],
                paths: Sequence[str] | None = None, parsed_dir: str | None = None) -> DataFrame:
    """Rows of every CSV file under `root` (or of `paths`): source_file (relative
    to root), line_no (header = 1), the fields as text, and malformed.

    The parsed rows are landed as Parquet in `parsed_dir` (a new folder under
    the warehouse folder by default) and read back; malformed lines are also
    written to the quarantine folder `malformed_dir(parsed_dir)`.  Spark decides whether a
    line is malformed only while parsing every field; landing the parse once
    keeps that decision whatever columns a later query selects.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns) + ", _corrupt_record STRING"
    reader = (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
              .option("quote", "\"").option("escape", "\"")
              .option("nullValue", _NULL_TOKEN).option("emptyValue", "")
              .option("encoding", "UTF-8").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.csv"))
    raw = reader.csv(list(paths) if paths else root)
    rows = raw.select(
        *columns, "_corrupt_record",
        relative_path(file_path(), root).alias("source_file"),
        F.monotonically_increasing_id().alias("_row_id"))
    first = rows.groupBy("source_file").agg(F.min("_row_id").alias("_first_id"))
    malformed = F.col("_corrupt_record").isNotNull()
    numbered = rows.join(first, "source_file")
    parsed = numbered.select(
        "source_file", (F.col("_row_id") - F.col("_first_id") + 2).cast("int").alias("line_no"),
        *[F.when(~malformed, F.col(c)).alias(c) for c in columns], malformed.alias("malformed"))
    target = parsed_dir or fresh_dir(spark, "parsed_csv")
    parsed.write.mode("overwrite").parquet(target)
    landed = spark.read.schema(parsed.schema).parquet(target)
    # Malformed lines are also kept apart, with their position, for review.
    landed.filter("malformed").select("source_file", "line_no").write.mode("overwrite").parquet(
        malformed_dir(target))
    return landed


def malformed_dir(parsed_dir: str) -> str:
    """Where `read_hr_csv` quarantines the malformed lines of a read."""
    return f"{parsed_dir.rstrip('/')}__malformed"
