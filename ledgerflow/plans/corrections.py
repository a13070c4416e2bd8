"""Every version of each extracted invoice: when it was valid and what each correction changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.versions import BucketedTables, new_version
from . import common

HISTORY = "invoice_history"
READ = ("extracted_at", "run_id")
COMPARED = [c for c in common.HEADER_LOG_COLUMNS if c not in ("file_name", *READ)]


def invoice_versions(readings: DataFrame) -> DataFrame:
    """One row per version of a file's header, with all header columns.

    ``readings`` are rows of the header log in any order; those of one file
    and run are alike and count once. A version lasts as long as readings in
    a row give the same header, so a value that comes back opens a new one.
    ``runs`` lists the readings of the version, from which ``readings_of``
    restores the rows. Everything is worked out in one shuffle by file.
    """
    file = Window.partitionBy("file_name").orderBy(*READ)
    before = F.lag(F.struct(*COMPARED, "run_id")).over(file)
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), c) for c in sorted(COMPARED)]),
                       lambda name: name.isNotNull())
    first = F.col("before").isNull()
    compared = (readings.withColumn("before", before).where(first | ~F.col("run_id").eqNullSafe(F.col("before.run_id")))
                .withColumn("changed_fields", F.when(first, F.array().cast("array<string>")).otherwise(changed))
                .withColumn("opens", first | (F.size("changed_fields") > 0)).drop("before"))
    numbered = compared.withColumn("version", F.count_if("opens").over(file.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    opening = F.struct(*READ, "changed_fields", *COMPARED)
    versions = numbered.groupBy("file_name", "version").agg(
        F.min_by(opening, F.struct(*READ)).alias("opening"), F.sort_array(F.collect_list(F.struct(*READ))).alias("runs"))
    return versions.select(
        "file_name", "version", F.col("opening.extracted_at").alias("valid_from"),
        F.lead("opening.extracted_at").over(Window.partitionBy("file_name").orderBy("version")).alias("valid_to"),
        F.size("runs").cast("bigint").alias("readings"), "opening.changed_fields",
        *[F.col("opening")[c].alias(c) for c in COMPARED], "runs")


def readings_of(history: DataFrame) -> DataFrame:
    """The header log rows that a history was made from, each once."""
    return history.select("file_name", *COMPARED, F.inline("runs")).select(*common.HEADER_LOG_COLUMNS)


def apply_readings(spark: SparkSession, out: str, readings: DataFrame, buckets: int = 32) -> DataFrame:
    """Brings the history under ``out`` up to date with log rows and returns it.

    Rows may come in any order, also late ones of an earlier run, and applying
    them again changes nothing. Only buckets with a file among the rows are
    read and written; readers see the new history when it is complete.
    """
    tables = BucketedTables(spark, out, buckets)
    readings = readings.select(*common.HEADER_LOG_COLUMNS)
    touched = tables.buckets_of(readings, "file_name")
    like = invoice_versions(readings)
    history = invoice_versions(readings_of(tables.read(HISTORY, like, touched)).unionByName(readings))
    with new_version(spark, out) as folder:
        tables.write(folder, HISTORY, history.withColumn("bucket", tables.bucket("file_name")).repartition("bucket"), touched)
        tables.write_parts(folder)
    return tables.read(HISTORY, like)


def track_invoice_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Applies the extraction log to the invoice history under ``out``, by default a new one, and returns its versions."""
    history = apply_readings(spark, out or scratch_path(spark, "invoice-history"), common.header_log(spark, root))
    return history.select("file_name", "version", "valid_from", "valid_to", "readings", "changed_fields",
                          "total", "extraction_status")


_CHANGES = ", ".join(f"case when {c} is distinct from lag({c}) over file then '{c}' end" for c in sorted(COMPARED))
TRACK_INVOICE_HISTORY_SQL = f"""
with readings as (select distinct * from extracted_headers),
compared as (
  select *, row_number() over file as place, list_filter([{_CHANGES}], lambda c: c is not null) as changes
  from readings window file as (partition by file_name order by extracted_at, run_id)),
numbered as (
  select *, sum(case when place = 1 or len(changes) > 0 then 1 else 0 end)
              over (partition by file_name order by place) as version
  from compared),
versions as (
  select file_name, cast(version as int) as version, min(extracted_at) as valid_from, count(*) as readings,
    case when version = 1 then [] else arg_min(changes, place) end as changed_fields,
    any_value(total) as total, any_value(extraction_status) as extraction_status
  from numbered group by file_name, version)
select file_name, version, valid_from, lead(valid_from) over (partition by file_name order by version) as valid_to,
  readings, changed_fields, total, extraction_status
from versions"""
