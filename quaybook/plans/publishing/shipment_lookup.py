"""Write and query the shipment store, from which a shipment's header and charge sheet are computed on demand."""

from functools import reduce
from os import PathLike
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, alias_columns
from quaybook.functions.shipping import CONSIGNEE, CONSIGNOR, party_by_role
from quaybook.operators.joins import lookup_join, skew_join
from quaybook.operators.sizing import input_bytes
from quaybook.plans.selection import ALL_SHIPMENTS, CodeOrKey, Key, ShipmentSelector
from quaybook.plans.sheets.charge_sheet import charge_sheet
from quaybook.plans.sheets.charges import line_documents
from quaybook.plans.sheets.header import header_sheet
from quaybook.plans.sheets.totals import GRAND_TOTALS, SHEET_CURRENCY
from quaybook.plans.shipments.consols import DEFAULT_COUNTRY
from quaybook.plans.shipments.parties import (
    address_owners,
    code_owners,
    organisation_names,
)
from quaybook.session import run_concurrently
from quaybook.sources.hashed import HashedTable, Layout
from quaybook.sources.scratch import materialize, resolve_output_folder
from quaybook.sources.shipment_store import (
    SHIPMENT_KEY,
    REFERENCE_KINDS,
    REFERENCES,
    ShipmentStore,
)
from quaybook.sources.tables import (
    ORGANISATIONS_BY_ADDRESS,
    ORGANISATIONS_BY_CODE,
    LINE_DOCUMENTS,
    ORGANISATION_NAMES,
    Source,
    Tables,
    open_tables,
)

# Caps the number of entries per folder, even when a source's size is unknown and is therefore assumed to be huge.
_MAX_BUCKETS = 1 << 19

# Consol address columns whose organisations appear on the sheets.
_DISPLAYED_ADDRESS_COLUMNS = (
    "jk_oa_shippinglineaddress",
    "jk_oa_sendingforwarderaddress",
    "jk_oa_receivingforwarderaddress",
)

_COUNTED_TABLES = {
    "job_count": "job_header",
    "link_count": "job_con_ship_link",
    "field_count": "custom_addon_value",
    "charge_count": "job_charge",
    "rate_count": "job_ex_rate",
}


class ShipmentSheets(NamedTuple):
    """The header and charge sheet returned by one lookup, with all their columns."""

    header: DataFrame
    charges: DataFrame


def source_rows_by_shipment(tables: Tables) -> dict[str, DataFrame]:
    """Return the shipment-related source rows by table name, each tagged with its ``SHIPMENT_KEY``."""
    jobs = tables.jobs.select("jh_pk", "jh_parentid").dropna()
    links = tables.links.select(
        *alias_columns(**{SHIPMENT_KEY: "jn_js"}, jk_pk="jn_jk")
    ).distinct()
    return {
        "job_shipment": tables.shipments.withColumn(SHIPMENT_KEY, F.col("js_pk")),
        "job_header": tables.jobs.withColumn(SHIPMENT_KEY, F.col("jh_parentid")),
        "job_con_ship_link": tables.links.withColumn(SHIPMENT_KEY, F.col("jn_js")),
        "custom_addon_value": tables.custom_values.withColumn(
            SHIPMENT_KEY, F.col("xv_parentid")
        ),
        "job_charge": lookup_join(
            tables.charges, jobs.toDF("jr_jh", SHIPMENT_KEY), "jr_jh", "inner"
        ),
        "job_ex_rate": lookup_join(
            tables.job_rates, jobs.toDF("jf_jh", SHIPMENT_KEY), "jf_jh", "inner"
        ),
        "job_consol": lookup_join(links, tables.consols, "jk_pk", "inner"),
    }


def index_entries_by_shipment(
    tables: Tables, source_rows: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the entries of the four lookup indexes that each shipment's ``source_rows`` reference."""

    def explode_keys(table: str, *columns: ColumnOrName) -> DataFrame:
        return source_rows[table].select(SHIPMENT_KEY, F.explode(F.array(*columns)))

    def join_index(index: DataFrame, key: str, *key_dfs: DataFrame) -> DataFrame:
        return lookup_join(
            reduce(DataFrame.union, key_dfs)
            .toDF(SHIPMENT_KEY, key)
            .dropna()
            .distinct(),
            index,
            key,
            "inner",
        )

    line_keys = explode_keys("job_charge", "jr_al_apline", "jr_al_arline")
    org_keys = explode_keys(
        "job_charge", "jr_oh_costaccount", "jr_oh_sellaccount"
    ), explode_keys("job_ex_rate", "jf_oh_org")
    org_codes = explode_keys(
        "job_shipment",
        *(
            party_by_role(role, tables.key_order)["oh_code"]
            for role in (CONSIGNOR, CONSIGNEE)
        ),
    )
    return {
        LINE_DOCUMENTS: join_index(line_documents(tables), "al_pk", line_keys),
        ORGANISATION_NAMES: join_index(organisation_names(tables), "oh_pk", *org_keys),
        ORGANISATIONS_BY_CODE: join_index(code_owners(tables), "oh_code", org_codes),
        ORGANISATIONS_BY_ADDRESS: join_index(
            address_owners(tables),
            "address",
            explode_keys("job_consol", *_DISPLAYED_ADDRESS_COLUMNS),
        ),
    }


def reference_index_entries(stored: dict[str, DataFrame]) -> DataFrame:
    """Return the distinct reference numbers by which each existing shipment can be looked up."""
    reference_dfs = (
        stored[table].select(
            *alias_columns(reference=column, kind=F.lit(kind), js_pk=SHIPMENT_KEY)
        )
        for kind, (table, column) in REFERENCE_KINDS.items()
    )
    shipments = stored["job_shipment"].select("js_pk")
    # The join co-locates each shipment's references, so deduplicating afterwards needs no extra shuffle.
    return lookup_join(
        reduce(DataFrame.union, reference_dfs), shipments, "js_pk", "inner"
    ).distinct()


def write_shipment_store(
    tables: Tables, folder: str | PathLike, layout: Layout | None = None
) -> ShipmentStore:
    """Write the sheet inputs of all shipments to a new folder. By default, the source size determines the layout."""
    spark, folder = tables.spark, ShipmentStore.begin(tables.spark, folder)
    source_rows = source_rows_by_shipment(tables)
    if layout is None:
        estimated_layout = Layout.for_bytes(
            sum(input_bytes(tables[name]) for name in source_rows)
        )
        layout = Layout(min(estimated_layout.buckets, _MAX_BUCKETS))

    def write_tables(dfs: dict[str, DataFrame]) -> dict[str, DataFrame]:
        def write_table(name: str) -> DataFrame:
            bucket_key = "reference" if name == REFERENCES else SHIPMENT_KEY
            return HashedTable.write(
                dfs[name], f"{folder}/{name}", bucket_key, layout
            ).read()

        return dict(zip(dfs, run_concurrently(spark, write_table, dfs)))

    stored = write_tables(source_rows)
    stored |= write_tables(index_entries_by_shipment(tables, stored))
    write_tables({REFERENCES: reference_index_entries(stored)})
    ShipmentStore.seal(tables, folder)
    return ShipmentStore(spark, folder, tables.key_order)


def read_shipment_sheets(
    store: ShipmentStore,
    shipments: ShipmentSelector,
    country: str | None,
    company: CodeOrKey = None,
    home_currency: str = SHEET_CURRENCY,
) -> ShipmentSheets:
    """Build the selected shipments' header and charge sheet from the store alone, for all companies by default."""
    charges = charge_sheet(store, shipments, company, home_currency).drop("js_pk")
    return ShipmentSheets(
        header_sheet(store, shipments, country, home_currency), charges
    )


def summarize_store(store: ShipmentStore) -> DataFrame:
    """Return ``js_e_dep`` and the job, link, field, charge, rate and document counts for each ``js_pk``."""
    key_dfs = {
        count_col: store.owned(table).select(SHIPMENT_KEY)
        for count_col, table in _COUNTED_TABLES.items()
    }
    key_dfs["document_count"] = (
        store.owned(LINE_DOCUMENTS)
        .select(SHIPMENT_KEY, "ah_pk")
        .distinct()
        .select(SHIPMENT_KEY)
    )
    combined_df = store.owned("job_shipment").select(SHIPMENT_KEY, "js_pk", "js_e_dep")
    for count_col, key_df in key_dfs.items():
        combined_df = combined_df.unionByName(
            key_df.withColumn(count_col, F.lit(True)), allowMissingColumns=True
        )
    aggregations = alias_columns(
        js_pk=F.max("js_pk"),
        js_e_dep=F.max("js_e_dep"),
        **{count_col: F.count(count_col) for count_col in key_dfs},
    )
    return (
        combined_df.groupBy(SHIPMENT_KEY)
        .agg(*aggregations)
        .filter(F.isnotnull("js_pk"))
        .drop(SHIPMENT_KEY)
    )


def shipment_lookup_store(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Write a shipment store, summarise its contents per shipment, and smoke-test it with three demanding lookups.

    Among shipments that have charges, the lookups target those with the most charges, the most links and the latest
    departure. The report row counts and charge sheet grand totals are populated only for those shipments.
    """
    store = write_shipment_store(
        open_tables(spark, source),
        resolve_output_folder(spark, folder, "shipment-store"),
    )
    summary_df = materialize(summarize_store(store))
    tiebreaker = store.key_order("js_pk")

    def find_top_shipment(order: Column) -> list[Key]:
        return [
            row["js_pk"]
            for row in summary_df.filter("charge_count > 0")
            .orderBy(order, tiebreaker)
            .head(1)
        ]

    def run_lookup(key: Key) -> tuple:
        header, charges = read_shipment_sheets(store, key, country)
        return (
            key,
            header.count(),
            *charges.agg(F.count("*"), *map(F.max, GRAND_TOTALS)).first(),
        )

    sample_keys = {
        key
        for name in ("charge_count", "link_count", "js_e_dep")
        for key in find_top_shipment(F.desc_nulls_last(name))
    }
    metrics_ddl = "header_rows long, sheet_rows long, grand_total_sell string, grand_total_cost string"
    schema = f"js_pk {dict(summary_df.dtypes)['js_pk']}, {metrics_ddl}"
    lookup_results = spark.createDataFrame(
        run_concurrently(spark, run_lookup, sample_keys), schema
    )
    return skew_join(
        summary_df.drop("js_e_dep"), F.broadcast(lookup_results), "js_pk", "left"
    )


def shipment_reference_index(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write a shipment store and return its reference index of shipment, job, consol, bill and invoice numbers."""
    return write_shipment_store(
        open_tables(spark, source),
        resolve_output_folder(spark, folder, "shipment-store"),
    ).references()


def charge_sheet_from_store(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write a shipment store and validate it by building every shipment's charge sheet from the store alone."""
    store = write_shipment_store(
        open_tables(spark, source),
        resolve_output_folder(spark, folder, "shipment-store"),
    )
    return charge_sheet(store, ALL_SHIPMENTS).drop("js_pk")


def header_sheet_from_store(
    spark: SparkSession,
    source: Source,
    folder: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Write a shipment store and validate it by building every active shipment's header from the store alone."""
    store = write_shipment_store(
        open_tables(spark, source),
        resolve_output_folder(spark, folder, "shipment-store"),
    )
    return header_sheet(store, ALL_SHIPMENTS, country)
