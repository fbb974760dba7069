"""Enrich charges with their related jobs, accounts, documents and codes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.text import (
    extract_item_name,
    extract_unit_price,
    extract_quantity,
)
from quaybook.operators.compact import shuffle_with_compact_decimals
from quaybook.operators.joins import (
    TASK_ROWS,
    all_not_null,
    max_group_size,
    lookup_join,
    lookup_join_by_group,
    bloom_prefilter,
    skew_join,
)
from quaybook.operators.sizing import is_broadcastable
from quaybook.plans.ledger.documents import join_document_lines
from quaybook.plans.shipments.parties import organisation_names
from quaybook.sources.tables import LINE_DOCUMENTS, Source, Tables, open_tables

JOB_SALT = "job_slice"

_CHARGES_PER_SALT = 128
_SALT_HASH_COLUMNS = (
    "jr_al_apline",
    "jr_al_arline",
    "jr_oh_costaccount",
    "jr_oh_sellaccount",
    "jr_desc",
    "jr_localsellamt",
)

# Caps the broadcast list of jobs with multiple salts. Any job beyond the cap has too small a share to be a hot key.
_MAX_SALTED_JOBS = 1 << 16

CHARGE_COLUMNS = {
    "charge_desc": "jr_desc",
    "ap_transaction_num": "ap_transaction_num",
    "ar_transaction_num": "ar_transaction_num",
    "charge_code": "charge_code",
    "charge_group": "charge_group",
    "job_num": "jh_jobnum",
}
COST_COLUMNS = {
    "os_cost_amount": "jr_oscostamt",
    "os_cost_currency": "jr_rx_nkcostcurrency",
    "local_cost_currency": "gc_rx_nklocalcurrency",
    "local_cost_amount": "jr_localcostamt",
    "os_cost_tax_amount": "jr_oscostgstamt",
    "ap_posting_status": "jr_aplinepostingstatus",
    "creditor_code": "creditor_code",
    "creditor_name": "creditor_name",
    "cost_tax_code": "cost_tax_code",
}
# The sell side reports withholding tax, whereas the cost side reports the tax charged.
SELL_COLUMNS = {
    "os_sell_amount": "jr_ossellamt",
    "os_sell_currency": "jr_rx_nksellcurrency",
    "local_sell_currency": "gc_rx_nklocalcurrency",
    "local_sell_amount": "jr_localsellamt",
    "os_sell_tax_amount": "jr_ossellwhtamt",
    "ar_posting_status": "jr_arlinepostingstatus",
    "debtor_code": "debtor_code",
    "debtor_name": "debtor_name",
    "sell_tax_code": "sell_tax_code",
}


def description_columns() -> dict[str, Column]:
    """Return expressions that parse a charge description of the form ``name - quantity @ price/unit``."""
    return {
        "cost_desc": extract_item_name("jr_desc"),
        "quantity": extract_quantity("jr_desc"),
        "unit_price": extract_unit_price("jr_desc"),
    }


def keyed_jobs(tables: Tables) -> DataFrame:
    """Return the jobs with their keys renamed to join to charges on ``jr_jh`` and to shipments on ``js_pk``."""
    return tables.jobs.withColumnsRenamed({"jh_pk": "jr_jh", "jh_parentid": "js_pk"})


def join_shipment(
    tables: Tables, charges: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Inner join charges to their job on ``jr_jh``, and through the job to ``shipments``."""
    return lookup_join(
        charges,
        lookup_join(keyed_jobs(tables), shipments, "js_pk", "inner"),
        "jr_jh",
        "inner",
    )


def with_charge_code(tables: Tables, charges: DataFrame) -> DataFrame:
    """Add ``charge_code`` and ``charge_group``."""
    columns = alias_columns(
        jr_ac="ac_pk", charge_code="ac_code", charge_group="ac_chargegroup"
    )
    return lookup_join(charges, tables.charge_codes.select(*columns), "jr_ac")


def coded_charges(tables: Tables) -> DataFrame:
    """Return all charges with their ``charge_code`` and ``charge_group``."""
    return with_charge_code(tables, tables.charges)


def with_company(tables: Tables, charges: DataFrame, how: str = "left") -> DataFrame:
    """Add the columns of the company referenced by ``jr_gc``."""
    return lookup_join(
        charges, tables.companies.withColumnRenamed("gc_pk", "jr_gc"), "jr_gc", how
    )


def line_documents(tables: Tables) -> DataFrame:
    """Map each line key to its document key and number, using the source's index if available."""
    index = tables.index(LINE_DOCUMENTS)
    lines = join_document_lines(tables, tables.documents) if index is None else index
    return lines.select("al_pk", "ah_pk", "ah_transactionnum")


def document_numbers(tables: Tables) -> DataFrame:
    """Map each line key to its document number."""
    return line_documents(tables).drop("ah_pk")


def salt_by_job(tables: Tables) -> Tables:
    """Salt each job's charges into small groups so that building a sheet shuffles the charges only once.

    Charges without a job key are dropped, the rest get a ``JOB_SALT`` column, and each job is replicated once per salt.
    The tables are returned unchanged if the lookups can be broadcast, or if a single salted key or a single shipment's
    jobs and links would be too large for one task. In that case each sheet join handles its own skew.
    """
    if is_broadcastable(document_numbers(tables)) and is_broadcastable(
        organisation_names(tables)
    ):
        return tables
    charges = tables.charges.filter(all_not_null("jr_jh"))
    salt_counts = charges.groupBy("jr_jh").agg(
        F.ceil(F.count("*") / _CHARGES_PER_SALT).alias("slices")
    )
    large_jobs = F.broadcast(
        salt_counts.filter("slices > 1")
        .orderBy(F.desc("slices"), "jr_jh")
        .limit(_MAX_SALTED_JOBS)
    )
    num_salts = F.coalesce("slices", F.lit(1))
    charges = skew_join(charges, large_jobs, "jr_jh", "left").withColumn(
        JOB_SALT, F.pmod(F.xxhash64(*_SALT_HASH_COLUMNS), num_salts)
    )
    jobs = skew_join(
        tables.jobs, large_jobs.withColumnRenamed("jr_jh", "jh_pk"), "jh_pk", "left"
    )
    jobs = jobs.withColumn(JOB_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    max_shipment_rows = max_group_size(jobs, "jh_parentid") * max_group_size(
        tables.links, "jn_js"
    )
    if max(max_shipment_rows, max_group_size(charges, ["jr_jh", JOB_SALT])) > TASK_ROWS:
        return tables
    return tables.replace(
        job_charge=charges.drop("slices"), job_header=jobs.drop("slices")
    )


def is_salted(tables: Tables) -> bool:
    """Return whether the charges have been salted by :func:`salt_by_job`."""
    return JOB_SALT in tables.charges.columns


def job_join_keys(tables: Tables) -> list[str]:
    """Return the join keys between charges and :func:`keyed_jobs`."""
    return ["jr_jh", JOB_SALT] if is_salted(tables) else ["jr_jh"]


def restrict_to_multi_salt_shipments(tables: Tables) -> Tables:
    """Keep only the jobs of shipments that span multiple salted keys, and Bloom-filter out most other jobs' charges."""
    salted_key_count = F.count("*").over(Window.partitionBy("jh_parentid"))
    jobs = (
        tables.jobs.filter(all_not_null("jh_parentid"))
        .withColumn("slices", salted_key_count)
        .filter("slices > 1")
        .drop("slices")
    )
    charges = bloom_prefilter(
        tables.charges, jobs.withColumnRenamed("jh_pk", "jr_jh"), "jr_jh"
    )
    return tables.replace(job_header=jobs, job_charge=charges)


def repartition_charges_by_job(tables: Tables) -> DataFrame:
    """Repartition the salted charges by :func:`job_join_keys`."""
    return shuffle_with_compact_decimals(
        tables.charges,
        lambda charges: charges.repartition(*job_join_keys(tables)),
        "jr_desc",
    )


def charges_with_accounts(
    tables: Tables, doc_numbers: DataFrame, partitioned_charges: DataFrame | None = None
) -> DataFrame:
    """Return all charges with their creditor, debtor, and AP and AR numbers from :func:`document_numbers`.

    Salted charges are returned partitioned for a join on :func:`job_join_keys`. For those, ``partitioned_charges`` can
    supply the output of :func:`repartition_charges_by_job` with additional columns.
    """
    line_columns = [
        ("jr_al_apline", "ap_transaction_num"),
        ("jr_al_arline", "ar_transaction_num"),
    ]
    roles = {"jr_oh_costaccount": "creditor", "jr_oh_sellaccount": "debtor"}
    account_columns = [
        (account, f"{role}_code", f"{role}_name") for account, role in roles.items()
    ]
    charges = tables.charges
    lookups = [
        (doc_numbers, line_columns),
        (organisation_names(tables), account_columns),
    ]
    if is_salted(tables):
        partitioned_charges = (
            repartition_charges_by_job(tables)
            if partitioned_charges is None
            else partitioned_charges
        )
        return lookup_join_by_group(
            partitioned_charges, job_join_keys(tables), *lookups, keys=charges
        )
    for lookup_df, join_specs in lookups:
        for column_names in join_specs:
            charges = lookup_join(
                charges, lookup_df.toDF(*column_names), column_names[0]
            )
    return charges


def with_codes(tables: Tables, charges: DataFrame) -> DataFrame:
    """Add the charge code, both tax codes and the company. These joins need no shuffle, so they are best applied last."""
    return with_taxes_and_company(tables, with_charge_code(tables, charges))


def with_taxes_and_company(tables: Tables, charges: DataFrame) -> DataFrame:
    """Add the cost and sell tax codes and the company columns."""
    for tax_key, side in (("jr_at_costgstrate", "cost"), ("jr_at_sellgstrate", "sell")):
        charges = lookup_join(
            charges, tables.tax_codes.toDF(tax_key, f"{side}_tax_code"), tax_key
        )
    return with_company(tables, charges)


def charge_parties_and_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charge with its creditor, debtor, tax codes and the documents it was posted to."""
    tables = open_tables(spark, source)
    charges = charges_with_accounts(tables, document_numbers(tables))
    charges = with_codes(tables, lookup_join(charges, keyed_jobs(tables), "jr_jh"))
    return charges.select(
        "jr_jh", *alias_columns(**CHARGE_COLUMNS, **COST_COLUMNS, **SELL_COLUMNS)
    )


def charge_description_parts(spark: SparkSession, source: Source) -> DataFrame:
    """Split each charge description into name, quantity and unit price at the first occurrence of each delimiter."""
    charges = open_tables(spark, source).charges
    return charges.select(
        "jr_jh", *alias_columns(charge_desc="jr_desc", **description_columns())
    )
