"""An indexed archive of header and charge sheets that supports single-shipment lookups without a full scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.money import zero_if_null
from quaybook.plans.selection import (
    ALL_SHIPMENTS,
    Key,
    ShipmentSelector,
    matches_key,
    filter_by_shipments,
)
from quaybook.plans.sheets.charge_sheet import charge_sheet
from quaybook.plans.sheets.header import header_sheet
from quaybook.plans.sheets.totals import GRAND_TOTALS
from quaybook.plans.shipments.consols import DEFAULT_COUNTRY
from quaybook.session import run_concurrently
from quaybook.sources.keyed import KeyedTable
from quaybook.sources.scratch import resolve_output_folder
from quaybook.sources.tables import Source, Tables, open_tables
from quaybook.sources.versioned import VERSION, StagedWrite, VersionedTable

# Legacy archives are partitioned by this column, and their index points to a partition folder instead of files.
FILE_GROUP = "shelf"

_PATH_SEPARATOR = ","


class SheetArchive:
    """Header and charge sheets stored under ``root``, written without repartitioning.

    An index maps each shipment to the files that hold its current rows. The index is committed last, so a shipment's
    header and charges are replaced atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._headers = VersionedTable(spark, f"{root}/headers")
        self._charges = VersionedTable(spark, f"{root}/charges")
        self._index = KeyedTable(spark, f"{root}/index", ["js_pk"])

    def publish(
        self,
        tables: Tables,
        shipments: ShipmentSelector,
        country: str = DEFAULT_COUNTRY,
    ) -> None:
        """Publish both reports for the selected shipments, replacing all their existing rows."""
        reports = {
            self._headers: header_sheet(tables, shipments, country).withColumn(
                "js_pk", F.col("job_shipment_pk")
            ),
            self._charges: charge_sheet(tables, shipments),
        }
        staged_writes = run_concurrently(
            tables.spark,
            lambda table: _append_without_shuffle(table, reports[table]),
            reports,
        )
        headers, charges = (
            table.read_draft(staged_write)
            for table, staged_write in zip(reports, staged_writes)
        )
        index_entries = _entries(headers, "header").join(
            _entries(charges, "charge", *GRAND_TOTALS), "js_pk", "full"
        )
        if shipments is ALL_SHIPMENTS or not self._index.exists:
            self._index.replace(index_entries)
            for table, staged_write in zip(reports, staged_writes):
                table.commit(staged_write, replacing=table.manifest.folders)
        else:
            # If a shipment no longer has any rows, overwrite its index entry with an empty one (a tombstone).
            existing_keys = filter_by_shipments(
                self._index.current(), "js_pk", shipments
            ).select("js_pk")
            self._index.upsert(index_entries.join(existing_keys, "js_pk", "full"))

    def index(self) -> DataFrame:
        """Return one row per published shipment with its row counts, grand totals and which reports are present."""
        has_header = F.col("header_rows").isNotNull()
        has_charges = F.col("charge_rows").isNotNull()
        content = (
            F.when(~has_charges, "header_only")
            .when(~has_header, "charges_only")
            .otherwise("complete")
        )
        row_counts = alias_columns(
            header_rows=zero_if_null("header_rows"),
            charge_rows=zero_if_null("charge_rows"),
        )
        published = self._index.current().filter(has_header | has_charges)
        return published.select(
            "js_pk", *row_counts, *GRAND_TOTALS, content.alias("content")
        )

    def fetch(self, shipment: Key) -> tuple[DataFrame, DataFrame]:
        """Return a shipment's header rows and charge rows, reading only the files that contain them."""
        shipment_filter = matches_key("js_pk", shipment)
        entry = self._index.current().filter(shipment_filter).first()

        def read_report(table: VersionedTable, paths_column: str) -> DataFrame:
            paths = (
                entry[paths_column].split(_PATH_SEPARATOR)
                if entry and entry[paths_column]
                else []
            )
            return (
                table.read(paths)
                .filter(shipment_filter)
                .drop("js_pk", FILE_GROUP, VERSION)
            )

        return read_report(self._headers, "header_folder"), read_report(
            self._charges, "charge_folder"
        )


def _append_without_shuffle(table: VersionedTable, df: DataFrame) -> StagedWrite:
    """Append rows to the table without a shuffle. The report's joins have already co-located each job's rows."""
    staged_write = table.write_draft(df)
    table.commit(staged_write)
    return staged_write


def _entries(
    archived_rows: DataFrame, report_name: str, *constant_columns: str
) -> DataFrame:
    """Build an index entry per shipment: file paths, row count and the columns that are constant across its rows.

    Rows are aggregated by file first, so even the largest shipment collects each file name only once.
    """
    counts_by_file = archived_rows.groupBy(
        "js_pk", *constant_columns, VERSION, F.col("_metadata.file_name").alias("file")
    ).count()
    paths = F.array_join(
        F.collect_list(F.format_string(f"{VERSION}=%s/%s", VERSION, "file")),
        _PATH_SEPARATOR,
    )
    aggregates = {f"{report_name}_rows": F.sum("count"), f"{report_name}_folder": paths}
    # Repartition by the join key so the join of header and charge entries reuses this shuffle.
    return (
        counts_by_file.repartition("js_pk")
        .groupBy("js_pk", *constant_columns)
        .agg(*alias_columns(**aggregates))
    )


def shipment_sheet_archive(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Publish every shipment's header and charge sheet, and return the archive index."""
    archive = SheetArchive(spark, resolve_output_folder(spark, folder, "archive"))
    archive.publish(open_tables(spark, source), ALL_SHIPMENTS)
    return archive.index()
