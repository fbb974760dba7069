"""User-defined shipment fields, stored as name-value pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.text import ascii_upper, has_digit
from quaybook.operators.joins import skew_join
from quaybook.sources.tables import Source, Tables, open_tables

# Names of the fields shown in the sheet header. Invoice field names have a numeric suffix.
REMARKS = "Remarks"
BURDEN_CODE = "Burden Code"
COMMERCIAL_INVOICE = "Shipper's Commercial Invoice "

INVOICE_SEPARATOR = ", "


def _is_invoice_field() -> Column:
    return F.col("xv_name").startswith(COMMERCIAL_INVOICE)


def min_field_value(field_name: str) -> Column:
    """Return an aggregate for the named field's value, taking the minimum if it occurs more than once."""
    return F.min(F.when(F.col("xv_name") == field_name, F.col("xv_data")))


def custom_fields(tables: Tables) -> DataFrame:
    """Return ``remarks``, ``burden_code`` and the invoice list ``transaction_num`` per ``js_pk``.

    Duplicate fields are pre-aggregated into counts, so only a shipment's distinct invoice fields are collected. The
    collected array therefore never has more entries than the output list.
    """
    is_header_field = _is_invoice_field() | F.col("xv_name").isin(REMARKS, BURDEN_CODE)
    fields = (
        tables.custom_values.filter(is_header_field & F.col("xv_data").isNotNull())
        .groupBy(
            "xv_parentid",
            "xv_name",
            F.when(_is_invoice_field(), F.col("xv_data")).alias("invoice"),
        )
        .agg(*alias_columns(xv_data=F.min("xv_data"), copies=F.count("*").cast("int")))
    )
    invoice_entry = F.when(
        _is_invoice_field(), F.struct("xv_name", "invoice", "copies")
    )
    sorted_entries = F.sort_array(F.collect_list(invoice_entry))
    invoices = F.flatten(
        F.transform(
            sorted_entries,
            lambda entry: F.array_repeat(entry["invoice"], entry["copies"]),
        )
    )
    return fields.groupBy(F.col("xv_parentid").alias("js_pk")).agg(
        min_field_value(REMARKS).alias("remarks"),
        min_field_value(BURDEN_CODE).alias("burden_code"),
        F.when(F.count("invoice") > 0, F.array_join(invoices, INVOICE_SEPARATOR)).alias(
            "transaction_num"
        ),
    )


def shipment_custom_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's remarks, burden code and list of commercial invoice numbers."""
    tables = open_tables(spark, source)
    shipments = tables.shipments.select("js_pk").join(
        custom_fields(tables), "js_pk", "left"
    )
    return shipments.withColumnRenamed("js_pk", "job_shipment_pk")


def commercial_invoice_reuse(spark: SparkSession, source: Source) -> DataFrame:
    """Find commercial invoice numbers used on more than one shipment, ignoring placeholders that contain no digits."""
    tables = open_tables(spark, source)
    invoice_refs = tables.custom_values.filter(
        _is_invoice_field() & has_digit("xv_data")
    ).select(
        *alias_columns(js_pk="xv_parentid", invoice_no=ascii_upper(F.trim("xv_data")))
    )
    departure_order = F.struct(F.col("js_e_dep").isNull(), "js_e_dep", "js_pk")
    return (
        skew_join(invoice_refs, tables.shipments, "js_pk")
        .groupBy("invoice_no")
        .agg(
            F.count_distinct("js_pk").alias("shipment_count"),
            F.count("*").alias("mention_count"),
            F.min(departure_order)["js_pk"].alias("first_js_pk"),
            F.min("js_e_dep").alias("first_departure"),
            F.max("js_e_dep").alias("last_departure"),
        )
        .filter(F.col("shipment_count") > 1)
    )
