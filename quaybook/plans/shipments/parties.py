"""Resolve shipment party roles and consol addresses to organisations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.shipping import CONSIGNEE, CONSIGNOR, party_by_role
from quaybook.operators.joins import first_per_key, lookup_join
from quaybook.plans.selection import prune_lookup_table
from quaybook.sources.tables import (
    ORGANISATIONS_BY_ADDRESS,
    ORGANISATIONS_BY_CODE,
    ORGANISATION_NAMES,
    Source,
    Tables,
    open_tables,
)


def organisation_names(tables: Tables) -> DataFrame:
    """Return each organisation's ``oh_pk``, ``oh_code`` and ``oh_fullname``."""
    index = tables.index(ORGANISATION_NAMES)
    return (tables.organisations if index is None else index).select(
        "oh_pk", "oh_code", "oh_fullname"
    )


def code_owners(tables: Tables, needed: DataFrame | None = None) -> DataFrame:
    """Map each ``oh_code`` to the organisation with the lowest key. The result may be pruned to the ``needed`` codes."""
    if (index := tables.index(ORGANISATIONS_BY_CODE)) is not None:
        return prune_lookup_table(tables, index, "oh_code", needed)
    candidates = prune_lookup_table(
        tables, organisation_names(tables), "oh_code", needed
    )
    return first_per_key(candidates, "oh_code", [tables.key_order("oh_pk")])


def address_owners(tables: Tables, needed: DataFrame | None = None) -> DataFrame:
    """Map each ``address`` to its lowest ``oh_pk`` and that ``oh_code``. The result may be pruned to the ``needed`` addresses."""
    if (index := tables.index(ORGANISATIONS_BY_ADDRESS)) is not None:
        return prune_lookup_table(tables, index, "address", needed)
    if (addresses := tables.index("addresses")) is None:
        candidates = tables.organisations.withColumn("address", F.explode("addresses"))
    else:
        candidates = lookup_join(
            addresses.toDF("oh_pk", "address"),
            organisation_names(tables),
            "oh_pk",
            "inner",
        )
    candidates = prune_lookup_table(
        tables, candidates.select("address", "oh_pk", "oh_code"), "address", needed
    )
    return first_per_key(candidates, "address", [tables.key_order("oh_pk")])


def with_party(
    tables: Tables, shipments: DataFrame, role: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>`` (the code), ``<prefix>_full_name`` and ``<prefix>_pk`` for the organisation with the given role.

    Only the first entry for the role is used. If several organisations share a code, the one with the lowest key is used.
    """
    party_code = party_by_role(role, tables.key_order)["oh_code"]
    organisations = code_owners(tables, tables.shipments.select(party_code)).select(
        *alias_columns(
            _party="oh_code",
            **{
                prefix: "oh_code",
                f"{prefix}_full_name": "oh_fullname",
                f"{prefix}_pk": "oh_pk",
            },
        )
    )
    return lookup_join(
        shipments.withColumn("_party", party_code), organisations, "_party"
    ).drop("_party")


def with_consignor(tables: Tables, shipments: DataFrame) -> DataFrame:
    """Add ``consignor``, ``consignor_full_name`` and ``consignor_pk``."""
    return with_party(tables, shipments, CONSIGNOR, "consignor")


def with_parties(tables: Tables, shipments: DataFrame) -> DataFrame:
    """Add the consignor and consignee columns, and the consignor's contact as ``shipment_booked_by``."""
    shipments = shipments.withColumn(
        "shipment_booked_by", party_by_role(CONSIGNOR, tables.key_order)["contact"]
    )
    return with_party(tables, with_consignor(tables, shipments), CONSIGNEE, "consignee")


def with_address_organisation(
    tables: Tables, df: DataFrame, address_column: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>`` (the code) and ``<prefix>_pk`` for the lowest-keyed organisation with the consol's address."""
    organisations = address_owners(tables, tables.consols.select(address_column)).toDF(
        address_column, f"{prefix}_pk", prefix
    )
    return lookup_join(df, organisations, address_column)


def with_carrier(tables: Tables, consols: DataFrame) -> DataFrame:
    """Add ``carrier`` and ``carrier_pk``."""
    return with_address_organisation(
        tables, consols, "jk_oa_shippinglineaddress", "carrier"
    )


def shipment_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shipment's consignor, consignee and booking contact."""
    tables = open_tables(spark, source)
    return with_parties(tables, tables.shipments).select(
        F.col("js_pk").alias("job_shipment_pk"),
        "shipment_booked_by",
        "consignee_full_name",
        "consignee",
        "consignee_pk",
        "consignor",
        "consignor_full_name",
        "consignor_pk",
    )
