"""HR absence extracts loaded as they arrive, file by file.

The file source hands over newly landed extracts, oldest first, as many in a
micro-batch as `BATCH_BYTES` holds, so the number of batches follows the amount of
data and not the number of files.  Each batch is read by the HR CSV reader, so lines
keep their file and position, and classified against the employee-days already
taken by earlier extracts.  The first line of an employee-day ever seen wins for good:
it is loaded, or quarantined as an anomaly, and every later line of that day,
in this extract or any later one, is a duplicate.

Each micro-batch writes its rows under its batch id with a dynamic partition
overwrite, and compares only with batches before it, so a batch replayed
after a failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import hr
from tillhouse.sinks import read_stored, table_exists
from tillhouse.sources.hr_csv import file_path, read_hr_csv

FIELDS = ["employee_id", "absence_date", "hours", "category"]
BATCH_BYTES = 1 << 30  # of extracts in one micro-batch
TAKEN = "employee_id BIGINT, absence_date DATE, batch_id BIGINT"
FACT = ("employee_id BIGINT, absence_date DATE, hours DECIMAL(6,2), category STRING, "
        "home_store_id BIGINT, source_file STRING, line_no INT, batch_id BIGINT")
QUARANTINE = ("source_file STRING, line_no INT, reason STRING, detail STRING, employee_id STRING, "
              "absence_date STRING, hours STRING, category STRING, batch_id BIGINT")


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def classify_extract(lines: DataFrame, taken: DataFrame, staff_changes: DataFrame) -> DataFrame:
    """Classify one extract's lines given the employee-days taken before it."""
    spec = hr.absence_export()
    rows = lines.filter(~F.col("malformed")).drop("malformed")
    classified = hr.classify(rows, staff_changes, spec)
    seen = taken.select(F.col("employee_id").alias("p_employee_id"), F.col("absence_date").alias("p_date"),
                        F.lit(True).alias("_seen")).distinct()
    out = classified.join(seen, ["p_employee_id", "p_date"], "left")
    return (out.withColumn("reason", F.when(F.col("_seen") & (F.col("reason") != "bad_key"), F.lit("duplicate"))
                           .otherwise(F.col("reason")))
            .withColumn("detail", F.when(F.col("reason") == "duplicate", F.lit(None).cast("string"))
                        .otherwise(F.col("detail")))
            .drop("_seen"))


CLASSIFIED = ("source_file STRING, line_no INT, r_employee_id STRING, r_absence_date STRING, r_hours STRING, "
              "r_category STRING, p_employee_id BIGINT, p_date DATE, p_hours DECIMAL(6,2), p_category STRING, "
              "reason STRING, detail STRING, entries BIGINT, batch_id BIGINT")


def ingest_absence(spark: SparkSession, landing: str, staff_changes: DataFrame, target: str,
                   checkpoint: str, files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the extract stream until the landed files are processed.

    Every classified line is written as its extract is processed (one table,
    partitioned by batch); the fact is its loaded lines and the quarantine the
    rest.  Extracts share micro-batches of `BATCH_BYTES`, or of `files_per_batch`
    files: lines are ranked by file, then line, so with extracts named in the order
    they arrive the result is the same as one by one.
    Returns (absence fact, quarantine).
    """
    spec = hr.absence_export()
    classed_path = f"{target}/classified"
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    arrivals = (spark.readStream.format("text").option(*limit)
                .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true").load(landing)
                .select(file_path().alias("path")))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.select("path").distinct().collect())
        if not paths:
            return
        lines = read_hr_csv(spark, landing, FIELDS, paths, parsed_dir=f"{target}/_parsed/{batch_id}")
        taken = (read_stored(spark, classed_path, CLASSIFIED)
                 .filter((F.col("batch_id") < batch_id) & F.col("reason").isin("loaded", "anomaly"))
                 .select(F.col("p_employee_id").alias("employee_id"), F.col("p_date").alias("absence_date"))
                 if table_exists(spark, classed_path) else spark.createDataFrame([], TAKEN).drop("batch_id"))
        classified = classify_extract(lines, taken, staff_changes)
        _write(classified.select("*", F.lit(batch_id).cast("bigint").alias("batch_id")), classed_path)

    query = (arrivals.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    classified = read_stored(spark, classed_path, CLASSIFIED).drop("batch_id")
    return hr.loaded_fact(classified, staff_changes, spec), hr.quarantine(classified, spec)
