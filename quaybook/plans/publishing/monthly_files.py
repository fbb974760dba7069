"""Export the ledger extracts as monthly import files for the bookkeeping system."""

from collections.abc import Collection
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quaybook.functions.dates import month_label
from quaybook.functions.keys import is_guid
from quaybook.functions.ledger import UNMAPPED_MARKER
from quaybook.functions.money import total
from quaybook.plans.ledger import extracts
from quaybook.plans.ledger.extracts import (
    DEFAULT_COMPANY,
    PAYABLES,
    RECEIVABLES,
    ROW_KEYS,
    LedgerConfig,
)
from quaybook.plans.selection import CodeOrKey
from quaybook.session import run_concurrently
from quaybook.sources import files
from quaybook.sources.formats import CSV, create_reader, create_writer
from quaybook.sources.scratch import (
    materialize,
    resolve_output_folder,
    release_materialized,
)
from quaybook.sources.tables import Source, Tables, open_tables
from quaybook.sources.versioned import parse_partition_value

SENT = "sent"
REJECTS = "rejects"

_PARTITION_COLUMNS = ("outcome", "invoice_month")


class ControlTotalError(RuntimeError):
    """Raised when the control totals of the written files do not match the extract."""


def control_totals(rows: DataFrame) -> DataFrame:
    """Return the row counts and amounts of sent and rejected rows per invoice month."""
    is_sent = F.col("outcome") == SENT
    return rows.groupBy("invoice_month").agg(
        F.count_if(is_sent).alias("sent_rows"),
        F.count_if(~is_sent).alias("held_rows"),
        total("local_amount", is_sent).alias("sent_amount"),
        total("local_amount", ~is_sent).alias("held_amount"),
        total("local_tax_amount", is_sent).alias("sent_tax"),
    )


class MonthlyExport:
    """CSV export of one company's ledger, stored in ``<root>/<company>/<ledger>/outcome=.../invoice_month=...``.

    ``root`` holds only current, validated files, so an importer can safely load anything it finds there. Staged and
    superseded files are kept in the sibling folder ``<root>.history``.
    """

    def __init__(
        self, spark: SparkSession, root: str, ledger: LedgerConfig, company: CodeOrKey
    ):
        self._spark = spark
        self._ledger = ledger
        self._company = company
        company_dir = quote(
            str(company).lower() if is_guid(company) else str(company), safe=""
        )
        self._published = f"{str(root).rstrip('/')}/{company_dir}/{ledger.code}"
        self._history = f"{str(root).rstrip('/')}.history/{company_dir}/{ledger.code}"

    def export(
        self, tables: Tables, months: Collection[str] | None = None
    ) -> DataFrame:
        """Export the given months (e.g. ``2024-07``; all by default) and return the rows of all published files.

        Other months are left untouched, and rows with an unmapped charge code go to the rejects partition. New files
        are published only after their control totals are read back and match the extract. An interruption during
        publishing can leave a month missing until it is re-exported, but never duplicated.
        """
        months = [months] if isinstance(months, str) else months
        documents = extracts.select_documents(tables, self._ledger, self._company)
        if months is not None:
            documents = documents.filter(month_label("ah_invoicedate").isin(*months))
        outcome = F.when(
            F.col(self._ledger.failure_column) == UNMAPPED_MARKER, REJECTS
        ).otherwise(SENT)
        rows = extracts.build_extract_rows(tables, self._ledger, documents).drop(
            *ROW_KEYS
        )
        rows = materialize(
            rows.withColumns(
                {"outcome": outcome, "invoice_month": month_label("invoice_date")}
            )
        )

        run_dir = f"{self._history}/{uuid4().hex}"
        _write_months(rows, f"{run_dir}/draft")
        combined_totals = control_totals(rows).union(
            control_totals(self._read(f"{run_dir}/draft", rows.schema))
        )
        mismatch = (
            combined_totals.groupBy(*combined_totals.columns)
            .count()
            .filter(F.col("count") != 2)
            .first()
        )
        release_materialized(rows)
        if mismatch is not None:
            raise ControlTotalError(
                f"{self._ledger.code} files of {mismatch['invoice_month']} differ from the extract"
            )
        for folder in self._month_folders(self._published):
            if (
                months is None
                or parse_partition_value(folder, "invoice_month") in months
            ):
                files.move(
                    self._spark,
                    f"{self._published}/{folder}",
                    f"{run_dir}/replaced/{folder}",
                )
        for folder in self._month_folders(f"{run_dir}/draft"):
            files.move(
                self._spark, f"{run_dir}/draft/{folder}", f"{self._published}/{folder}"
            )
        return self._read(self._published, rows.schema)

    def folders(self, outcome: str = SENT) -> dict[str, str]:
        """Map each month that has files with the given outcome to its partition folder."""
        return {
            parse_partition_value(
                folder, "invoice_month"
            ): f"{self._published}/{folder}"
            for folder in self._month_folders(self._published)
            if parse_partition_value(folder, "outcome") == outcome
        }

    def _month_folders(self, tree: str) -> list[str]:
        return files.glob_relative_paths(
            self._spark, tree, "/".join(f"{column}=*" for column in _PARTITION_COLUMNS)
        )

    def _read(self, tree: str, schema: StructType) -> DataFrame:
        folders = [
            files.literal(f"{tree}/{folder}") for folder in self._month_folders(tree)
        ]
        if not folders:
            return self._spark.createDataFrame([], schema)
        return (
            create_reader(self._spark, CSV)
            .schema(schema)
            .option("basePath", tree)
            .load(folders)
        )


def _write_months(rows: DataFrame, tree: str) -> None:
    """Write partitioned CSV files. Rebalancing gives a small month one file and splits a large one across many."""
    sorted_df = rows.hint("rebalance", *_PARTITION_COLUMNS).sortWithinPartitions(
        *_PARTITION_COLUMNS, "job_num"
    )
    create_writer(sorted_df, CSV).partitionBy(*_PARTITION_COLUMNS).save(tree)


def ledger_export_monthly_files(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    company: CodeOrKey = DEFAULT_COMPANY,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Write both extracts as monthly CSV files, rejecting unmapped rows, and return the files' control totals."""
    tables = open_tables(spark, source, company)
    folder = resolve_output_folder(spark, folder, "export")

    def export_ledger(ledger: LedgerConfig) -> DataFrame:
        exported_df = MonthlyExport(spark, folder, ledger, company).export(
            tables, months
        )
        return control_totals(exported_df).select(
            F.lit(ledger.code).alias("ledger"), "*"
        )

    return DataFrame.union(
        *run_concurrently(spark, export_ledger, (PAYABLES, RECEIVABLES))
    )
