"""Write all four reports for a source in a single run."""

from pyspark.sql import DataFrame, SparkSession

from quaybook.plans.ledger.extracts import (
    DEFAULT_COMPANY,
    ap_master_extract,
    ar_master_extract,
)
from quaybook.plans.publishing.summaries import Summarised, summarise
from quaybook.plans.selection import CodeOrKey
from quaybook.plans.sheets.charge_sheet import shipment_charge_sheet
from quaybook.plans.sheets.header import shipment_header_sheet
from quaybook.plans.shipments.consols import DEFAULT_COUNTRY
from quaybook.session import run_concurrently
from quaybook.sources.scratch import resolve_output_folder
from quaybook.sources.tables import Source, open_tables
from quaybook.sources.versioned import VersionedTable

# The summary covers columns derived from code tables and child tables, where two layouts of a source could disagree.
_EXTRACT_SUMMARY_SPEC = Summarised(
    "job_num", ["clean_customs_reg_no", "charge_mapped_code", "mapped_tax_code"]
)
_SUMMARY_SPECS = {
    "AP": _EXTRACT_SUMMARY_SPEC,
    "AR": _EXTRACT_SUMMARY_SPEC,
    "SHEET": Summarised(
        "shipment_no",
        ["charge_group", "shipment_direction", "sending_agent_code", "vessel"],
    ),
    "HEADER": Summarised(
        "shipment_id",
        "carrier consignor load_port orig_country_name container_summary".split(),
    ),
}


def four_report_set(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    company: CodeOrKey = DEFAULT_COMPANY,
    country: str | None = DEFAULT_COUNTRY,
) -> DataFrame:
    """Write one company's extracts and all shipments' sheets and headers, and summarise them per job or shipment.

    Each report is written to ``<folder>/<report>`` with all its columns. The summary is computed from those files.
    """
    tables, folder = open_tables(spark, source, company), resolve_output_folder(
        spark, folder, "reports"
    )
    builders = {
        "AP": lambda: ap_master_extract(spark, tables, company),
        "AR": lambda: ar_master_extract(spark, tables, company),
        "SHEET": lambda: shipment_charge_sheet(spark, tables),
        "HEADER": lambda: shipment_header_sheet(spark, tables, country=country),
    }

    def write_report(name: str) -> DataFrame:
        table = VersionedTable(spark, f"{folder}/{name}")
        table.replace(builders[name]())
        return table.read()

    return summarise(
        dict(zip(builders, run_concurrently(spark, write_report, builders))),
        _SUMMARY_SPECS,
    )
