"""Restartable month-by-month backfill of all historical charge sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.dates import month_label
from quaybook.operators.joins import lookup_join, bloom_prefilter, skew_join
from quaybook.plans.sheets import charges as details
from quaybook.plans.sheets.charge_sheet import sheet_columns, sheet_jobs
from quaybook.plans.shipments.consols import all_links
from quaybook.sources.scratch import resolve_output_folder
from quaybook.sources.tables import Source, Tables, open_tables
from quaybook.sources.versioned import VERSION, VersionedTable, parse_partition_value

MONTH = "departure_month"


def _filter_by_departure_months(tables: Tables, months: list[str]) -> Tables:
    """Filter shipments and jobs by departure month. A Bloom filter drops most other jobs' charges without a shuffle."""
    shipments = tables.shipments.filter(month_label("js_e_dep").isin(months))
    jobs = lookup_join(
        tables.jobs,
        shipments.select(F.col("js_pk").alias("jh_parentid")),
        "jh_parentid",
        "left_semi",
    )
    charges = bloom_prefilter(
        tables.charges, jobs.withColumnRenamed("jh_pk", "jr_jh"), "jr_jh"
    )
    return tables.replace(job_shipment=shipments, job_header=jobs, job_charge=charges)


def _read_staged_month(table: VersionedTable, month: str | None) -> DataFrame:
    folders = [
        folder
        for folder in table.manifest.folders
        if parse_partition_value(folder, MONTH) == month
    ]
    return table.read(folders).drop(VERSION)


class SheetBackfill:
    """Charge sheets stored under ``root``, partitioned by departure month. The manifest tracks completed months.

    Each run reads the source tables once and stages the inputs for its months under ``root``. Each month is then built
    from its staged partition and committed separately, so an interruption loses only the step in progress.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, root, [MONTH])
        self._jobs = VersionedTable(spark, f"{root}/inputs/jobs", [MONTH])
        self._charges = VersionedTable(spark, f"{root}/inputs/charges", [MONTH])

    @property
    def complete_months(self) -> dict[str, int]:
        """Mapping from each completed month to the number of the run that wrote it."""
        return self._table.manifest.notes.get("months", {})

    def run(self, tables: Tables, before: str | None = None) -> list[str]:
        """Write and return the missing months, optionally only those earlier than ``before`` (e.g. ``2024-01``).

        Files from an incomplete month are not in any manifest, so that month is simply rewritten.
        """
        departures = tables.shipments.select(
            "js_pk", month_label("js_e_dep").alias(MONTH)
        )
        all_months = {
            row[MONTH] for row in departures.select(MONTH).distinct().collect()
        }
        missing_months = sorted(all_months - self.complete_months.keys())
        if self._table.exists and not missing_months:
            return []
        months_to_write = [
            month for month in missing_months if before is None or month < before
        ]
        run_number = self._table.manifest.notes.get("runs", 0) + 1
        tables = details.salt_by_job(
            _filter_by_departure_months(tables, months_to_write)
        )
        join_keys = details.job_join_keys(tables)
        job_months = lookup_join(
            details.keyed_jobs(tables), departures, "js_pk", "inner"
        ).select(*join_keys, MONTH)
        charges = details.charges_with_accounts(
            tables, details.document_numbers(tables)
        )
        # Overwrite inputs staged by earlier runs, which may be stale.
        self._jobs.replace(
            sheet_jobs(tables, all_links(tables)).withColumn(
                MONTH, month_label("js_e_dep")
            )
        )
        self._charges.replace(
            details.with_codes(
                tables, lookup_join(charges, job_months, join_keys, "inner")
            )
        )
        columns = [*sheet_columns(), F.lit(run_number).alias("written_in_run"), MONTH]
        # Commit once even if there are no months to write, to record the run and the table schema.
        for month in months_to_write or [None]:
            # Hint a sort-merge join: broadcasting each small month would send the entire history through the driver.
            rows = skew_join(
                _read_staged_month(self._charges, month),
                _read_staged_month(self._jobs, month).drop(MONTH).hint("merge"),
                join_keys,
            )
            completed_months = self.complete_months | (
                {month: run_number} if month else {}
            )
            self._table.append(
                rows.select(*columns), months=completed_months, runs=run_number
            )
        return months_to_write

    def rows(self) -> DataFrame:
        """Return the sheet rows for completed months, including ``js_pk``, the departure month and the run number."""
        return self._table.read().drop(VERSION)


def charge_sheet_restartable_backfill(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    pause_before: str | None = "2024-01",
) -> DataFrame:
    """Backfill all charge sheets by departure month and return each month's counts.

    The first run writes the months before ``pause_before``. A second run resumes from the state persisted in the
    output folder and writes the remaining months.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, folder, "backfill")
    SheetBackfill(spark, folder).run(tables, before=pause_before)
    resumed_backfill = SheetBackfill(spark, folder)
    resumed_backfill.run(tables)
    return (
        resumed_backfill.rows()
        .groupBy(MONTH, "written_in_run")
        .agg(
            F.count("*").alias("sheet_rows"),
            F.count_distinct("js_pk").alias("shipment_count"),
            F.count("ar_transaction_num").alias("invoiced_rows"),
        )
    )
