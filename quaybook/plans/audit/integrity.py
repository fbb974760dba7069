"""Integrity checks for orphaned foreign keys and for rows that reports omit or double-count."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import is_true, alias_columns
from quaybook.functions.ledger import PAYABLE, RECEIVABLE, in_ledger
from quaybook.functions.money import zero_if_null, total
from quaybook.functions.shipping import is_active
from quaybook.operators.joins import lookup_join
from quaybook.plans.ledger.documents import keyed_lines
from quaybook.plans.ledger.extracts import is_extract_document
from quaybook.plans.sheets.charges import keyed_jobs
from quaybook.plans.shipments.consols import all_links
from quaybook.sources.schemas import find_table_by_column
from quaybook.sources.tables import Source, Tables, open_tables


def _foreign_keys(tables: Tables) -> list[tuple[DataFrame, tuple[str, ...]]]:
    """Return each parent table's primary keys with the foreign key columns that reference them."""
    organisation_fk_cols = (
        "ah_oh",
        "jr_oh_costaccount",
        "jr_oh_sellaccount",
        "jf_oh_org",
        "js_oh_importbroker",
    )
    return [
        (tables.shipments.select("js_pk"), ("jh_parentid", "jn_js", "xv_parentid")),
        (tables.jobs.select("jh_pk"), ("jr_jh", "jf_jh", "ah_jh")),
        (tables.consols.select("jk_pk"), ("jn_jk",)),
        (tables.documents.select("ah_pk"), ("al_ah",)),
        (tables.lines.select("al_pk"), ("jr_al_apline", "jr_al_arline")),
        (tables.organisations.select("oh_pk"), organisation_fk_cols),
        (tables.companies.select("gc_pk"), ("ah_gc", "jr_gc")),
        (tables.charge_codes.select("ac_pk"), ("al_ac", "jr_ac")),
        (
            tables.tax_codes.select("at_pk"),
            ("al_at", "jr_at_costgstrate", "jr_at_sellgstrate"),
        ),
    ]


def _audit_foreign_keys(
    tables: Tables, keys: DataFrame, fk_cols: tuple[str, ...]
) -> DataFrame:
    """Check all foreign keys to one parent table in a single aggregation over the union of keys and references."""
    references = [
        tables[find_table_by_column(column)].select(column, F.lit(index))
        for index, column in enumerate(fk_cols)
    ]
    combined_df = reduce(
        DataFrame.union, references, keys.toDF("key").withColumn("slot", F.lit(-1))
    )
    reference_counts = combined_df.groupBy("key").agg(
        F.bool_or(F.col("slot") == -1).alias("exists"),
        *(
            F.count_if(F.col("slot") == index).alias(column)
            for index, column in enumerate(fk_cols)
        ),
    )
    is_orphan = F.col("key").isNotNull() & ~F.col("exists")
    findings = [
        F.struct(
            F.lit(column).alias("column_name"),
            zero_if_null(F.sum(column)).alias("row_count"),
            zero_if_null(F.sum(F.when(F.col("key").isNull(), F.col(column)))).alias(
                "null_count"
            ),
            zero_if_null(F.sum(F.when(is_orphan, F.col(column)))).alias("orphan_count"),
            F.count_if(is_orphan & (F.col(column) > 0)).alias("orphan_keys"),
        )
        for column in fk_cols
    ]
    return reference_counts.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def orphan_reference_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned references in every foreign key column."""
    tables = open_tables(spark, source)
    return reduce(
        DataFrame.union,
        (
            _audit_foreign_keys(tables, keys, fk_cols)
            for keys, fk_cols in _foreign_keys(tables)
        ),
    )


def ledger_extract_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize all ledger lines by outcome: extractable, or the first exclusion reason that applies."""
    tables = open_tables(spark, source)
    jobs = tables.jobs.select(*alias_columns(ah_jh="jh_pk", has_job=F.lit(True)))
    documents = lookup_join(tables.documents, jobs, "ah_jh").withColumn(
        "outcome",
        F.when(~is_true(in_ledger(PAYABLE, RECEIVABLE)), "other_ledger")
        .when(~is_true(is_extract_document()), "not_invoice")
        .when(F.col("ah_gc").isNull(), "no_company")
        .when(F.col("has_job").isNull(), "no_job")
        .otherwise("extractable"),
    )
    return (
        keyed_lines(tables)
        .groupBy("ah_pk")
        .agg(*alias_columns(lines=F.count("*"), net=F.sum("al_lineamount")))
        .join(documents, "ah_pk", "left")
        .groupBy(
            "ah_gc",
            "ah_ledger",
            F.coalesce("outcome", F.lit("no_document")).alias("outcome"),
        )
        .agg(
            *alias_columns(
                line_count=F.sum("lines"),
                document_count=F.count("outcome"),
                net_amount=total("net"),
            )
        )
    )


def misleading_sheet_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return shipments whose sheet has totals inflated by consol link fan-out, or a duplicate or missing header."""
    tables = open_tables(spark, source)
    job_totals = tables.charges.groupBy("jr_jh").agg(
        *alias_columns(sell=total("jr_localsellamt"), cost=total("jr_localcostamt"))
    )
    shipment_totals = (
        keyed_jobs(tables)
        .join(job_totals, "jr_jh", "left")
        .groupBy("js_pk")
        .agg(
            *alias_columns(
                job_count=F.count("*"), true_sell=F.sum("sell"), true_cost=F.sum("cost")
            )
        )
        .filter(F.col("true_sell").isNotNull())
    )
    duplicate_count = F.greatest(F.col("link_count") - 1, F.lit(0))
    return (
        shipment_totals.join(
            tables.shipments.withColumn("has_header", is_true(is_active())), "js_pk"
        )
        .join(all_links(tables).groupBy("js_pk").count(), "js_pk", "left")
        .withColumn("link_count", zero_if_null("count"))
        .filter(
            (F.col("link_count") > 1) | (F.col("job_count") > 1) | ~F.col("has_header")
        )
        .select(
            "js_pk", "link_count", "job_count", "has_header", "true_sell", "true_cost"
        )
        .withColumns(
            {
                f"excess_{side}": F.col(f"true_{side}") * duplicate_count
                for side in ("sell", "cost")
            }
        )
    )
