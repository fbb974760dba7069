"""Large synthetic tables and helpers for inspecting scan and shuffle metrics."""

from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook import Tables
from quaybook.sources.schemas import KEY, TEXT, get_declared_schema
from quaybook.sources.tables import get_default_key_order


def scattered_key_sql(id_expr: str, guids: bool = False) -> str:
    """Return SQL that hashes a row ID into a key. Keys are unordered, so key ranges are of no use for pruning."""
    string_expr = f"string({id_expr})"
    if guids:
        return f"regexp_replace(md5({string_expr}), '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
    return f"xxhash64({string_expr})"


def generate_shipment_tables(
    spark: SparkSession, num_shipments: int, guids: bool = False, hot: bool = False
) -> Tables:
    """Generate source tables for shipments numbered from 0.

    Each shipment has one job, consol link and document, two rates and custom fields, and four charges and lines.
    Documents are dated in 2024 and split between two companies. If ``hot``, the data is skewed so that shipment 0
    has half of all charges and lines.
    """
    key_type = TEXT if guids else KEY

    def key_sql(id_expr: str) -> str:
        return scattered_key_sql(id_expr, guids)

    def build_table(name: str, rows_per_shipment: int, **exprs: str) -> DataFrame:
        schema = get_declared_schema(name, key_type)
        columns = [
            F.expr(exprs.get(field.name, "NULL")).cast(field.dataType).alias(field.name)
            for field in schema
        ]
        return spark.range(
            rows_per_shipment * num_shipments or 2, numPartitions=4
        ).select(*columns)

    pk = key_sql("id")
    consol_fk = key_sql("id div 3")
    parent_fk = key_sql(f"id % {num_shipments}")
    skewed_fk = (
        key_sql(f"if(id < {2 * num_shipments}, 0, id % {num_shipments})")
        if hot
        else parent_fk
    )
    active = dict(
        js_iscancelled="false",
        js_isforwardregistered="true",
        js_uniqueconsignref="concat('S', id)",
    )
    posted = dict(
        ah_ledger="if(id % 4 < 2, 'AP', 'AR')",
        ah_transactiontype="'INV'",
        ah_transactionnum="id",
    )
    posted["ah_invoicedate"] = "date_add(DATE '2024-01-01', int(id % 365))"
    table_specs = {
        "job_shipment": (
            1,
            dict(
                js_pk=pk,
                parties=f"array(struct({pk}, 'CRD', concat('O', id), 'Kim'))",
                **active,
            ),
        ),
        "job_header": (1, dict(jh_pk=pk, jh_parentid=pk, jh_jobnum="id")),
        "job_con_ship_link": (1, dict(jn_pk=pk, jn_js=pk, jn_jk=consol_fk)),
        "job_consol": (
            1,
            dict(
                jk_pk=pk,
                jk_uniqueconsignref="concat('C', id)",
                jk_oa_shippinglineaddress="id",
            ),
        ),
        "org_header": (
            1,
            dict(
                oh_pk=pk,
                oh_code="concat('O', id)",
                oh_fullname="id",
                addresses="array(id)",
            ),
        ),
        "custom_addon_value": (
            2,
            dict(xv_parentid=parent_fk, xv_name="'Remarks'", xv_data="md5(string(id))"),
        ),
        "job_ex_rate": (
            2,
            dict(
                jf_pk=pk,
                jf_jh=parent_fk,
                jf_oh_org=parent_fk,
                jf_rx_nkratecurrency="'USD'",
            ),
        ),
        "job_charge": (
            4,
            dict(
                jr_jh=skewed_fk,
                jr_al_apline=pk,
                jr_oh_costaccount=parent_fk,
                jr_desc="md5(string(id))",
            ),
        ),
        "acc_transaction_header": (
            1,
            dict(ah_pk=pk, ah_jh=pk, ah_oh=pk, ah_gc=key_sql("id % 2"), **posted),
        ),
        "acc_transaction_lines": (
            4,
            dict(
                al_pk=pk, al_ah=skewed_fk, al_lineamount="id", al_desc="md5(string(id))"
            ),
        ),
        "ref_code": (
            0,
            dict(ref_pk=pk, ref_kind="'COMPANY'", gc_code="concat('MY', id + 1)"),
        ),
        "ref_exchange_rate": (0, {}),
    }
    dfs = {
        name: build_table(name, rows_per_shipment, **exprs)
        for name, (rows_per_shipment, exprs) in table_specs.items()
    }
    return Tables(spark, dfs.__getitem__, key_order=get_default_key_order(key_type))


def get_scanned_files(*reports: DataFrame) -> set[Path]:
    """Return the input files of the given reports."""
    return {
        Path(unquote(urlparse(file).path))
        for report in reports
        for file in report.inputFiles()
    }


def total_size(paths) -> int:
    return sum(path.stat().st_size for path in paths)


def _walk_plan(node) -> Iterator:
    class_name = node.getClass().getSimpleName()
    if class_name == "AdaptiveSparkPlanExec":
        yield from _walk_plan(node.executedPlan())
    elif class_name.endswith("QueryStageExec"):
        yield from _walk_plan(node.plan())
    else:
        yield node
        for index in range(node.children().size()):
            yield from _walk_plan(node.children().apply(index))


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Execute the query and return the nodes of its final physical plan."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def get_max_scan_metrics(nodes: list, metric: str) -> dict[str, int]:
    """Return the maximum value of a metric across each table's file scans, keyed by table directory name."""
    max_by_table = {}
    for scan in (
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ):
        root_paths = scan.relation().location().rootPaths()
        if root_paths.nonEmpty():
            table = [
                part
                for part in root_paths.head().toString().split("/")
                if "=" not in part
            ][-1]
            max_by_table[table] = max(
                max_by_table.get(table, 0), scan.metrics().apply(metric).value()
            )
    return max_by_table


def get_shuffle_row_counts(df: DataFrame, column: str) -> list[int]:
    """Execute the query and return the row count of each shuffle whose schema includes the column."""
    shuffles = {
        node.id(): node
        for node in get_executed_plan_nodes(df)
        if node.getClass().getSimpleName() == "ShuffleExchangeExec"
    }
    matching_shuffles = (
        node for node in shuffles.values() if column in list(node.schema().fieldNames())
    )
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in matching_shuffles
    ]
