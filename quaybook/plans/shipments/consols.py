"""Shipment consols with their agents, carriers and transport details."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns, yes_no
from quaybook.functions.shipping import CONSOL_LEG, itinerary, main_legs
from quaybook.operators.joins import join_children, lookup_join
from quaybook.plans.shipments.parties import with_address_organisation, with_carrier
from quaybook.sources.tables import Source, Tables, open_tables

DEFAULT_COUNTRY = "JP"

_LEG_FIELDS = {
    "load_port": "jw_rl_nkloadport",
    "discharge_port": "jw_rl_nkdiscport",
    "vessel": "jw_vessel",
    "voyage": "jw_voyageflight",
    "jw_etd": "jw_etd",
    "jw_eta": "jw_eta",
    "jw_atd": "jw_atd",
    "jw_ata": "jw_ata",
}

# Pairs of header fields that readers expect to come from the same leg.
_CORRELATED_LEG_FIELDS = {
    "mixed_ports": ("jw_rl_nkloadport", "jw_rl_nkdiscport"),
    "mixed_voyage": ("jw_vessel", "jw_voyageflight"),
    "mixed_dates": ("jw_etd", "jw_eta"),
    "mixed_actual_dates": ("jw_atd", "jw_ata"),
}


def all_links(tables: Tables) -> DataFrame:
    """Return all shipment-consol links as ``jn_pk``, ``js_pk`` and ``jk_pk``, including orphaned links."""
    return tables.links.select("jn_pk", *alias_columns(js_pk="jn_js", jk_pk="jn_jk"))


def first_links(tables: Tables) -> DataFrame:
    """Return the link with the lowest key for each shipment, even if it references no consol."""
    sort_key = tables.key_order("jn_pk")
    return (
        all_links(tables)
        .groupBy("js_pk")
        .agg(
            *alias_columns(
                jn_pk=F.min_by("jn_pk", sort_key), jk_pk=F.min_by("jk_pk", sort_key)
            )
        )
    )


def distinct_links(tables: Tables) -> DataFrame:
    """Return the distinct linked (``js_pk``, ``jk_pk``) pairs."""
    return all_links(tables).drop("jn_pk").distinct()


def first_leg_columns() -> dict[str, Column]:
    """Return expressions for the ``vessel`` and ``voyage`` of a consol's first leg."""
    first_leg = F.get(itinerary(), 0)
    return {"vessel": first_leg["jw_vessel"], "voyage": first_leg["jw_voyageflight"]}


def consol_routing(tables: Tables, first_legs: DataFrame | None = None) -> DataFrame:
    """Return each consol's reference numbers, modes, agents and first-leg vessel, keyed by ``jk_pk``.

    If given, ``first_legs`` is used instead of the consols' nested leg arrays.
    """
    if first_legs is None:
        consols = tables.consols.withColumns(first_leg_columns())
    else:
        consol_legs = first_legs.filter(F.col("parent_type") == CONSOL_LEG).select(
            "jk_pk", "vessel", "voyage"
        )
        consols = lookup_join(tables.consols, consol_legs, "jk_pk")
    consols = with_address_organisation(
        tables, consols, "jk_oa_receivingforwarderaddress", "receiving_agent"
    )
    consols = with_address_organisation(
        tables, consols, "jk_oa_sendingforwarderaddress", "sending_agent"
    )
    return consols.select(
        "jk_pk",
        *alias_columns(
            consol_no="jk_uniqueconsignref",
            consol_master_bill_num="jk_masterbillnum",
            consol_agent_type="jk_agenttype",
            consol_mode="jk_consolmode",
            consol_transport_mode="jk_transportmode",
            receiving_agent_code="receiving_agent",
            sending_agent_code="sending_agent",
        ),
        "vessel",
        "voyage",
    )


def min_leg_fields(legs_column: str) -> dict[str, Column]:
    """Return the header's transport columns, each the minimum of one field over an array of legs."""
    return {
        name: F.array_min(F.col(legs_column)[field])
        for name, field in _LEG_FIELDS.items()
    }


def main_transport(
    tables: Tables, country: str | None, legs: DataFrame | None = None
) -> DataFrame:
    """Return each consol's carrier and the minimum of each field over its main legs, keyed by ``job_consol_pk``.

    Fields are aggregated independently, so the vessel and the departure may come from different legs. If given, ``legs``
    supplies the main legs, one per row, instead of using the legs that cross the border of ``country``.
    """
    if legs is None:
        consols = tables.consols.withColumn("main", main_legs(country)).withColumns(
            min_leg_fields("main")
        )
    else:
        min_exprs = {name: F.min(field) for name, field in _LEG_FIELDS.items()}
        consols = lookup_join(
            tables.consols,
            legs.groupBy("jk_pk").agg(*alias_columns(**min_exprs)),
            "jk_pk",
        )
    return with_carrier(tables, consols).select(
        *alias_columns(
            job_consol_pk="jk_pk",
            consol_id="jk_uniqueconsignref",
            prepaid_collect="jk_prepaidcollect",
            cto_address="jk_oa_departurectoaddress",
            cfs_address="jk_oa_packdepotaddress",
            container_park_address="jk_oa_containeryardemptypickupaddress",
        ),
        "carrier",
        *_LEG_FIELDS,
        *alias_columns(
            consol_is_forwarding=yes_no("jk_isforwarding"),
            consol_is_cfs=yes_no("jk_iscfs"),
        ),
    )


def shipment_consol_routing(spark: SparkSession, source: Source) -> DataFrame:
    """Return every shipment with each linked consol, including the consol's agents and first vessel."""
    tables = open_tables(spark, source)
    shipment_links = join_children(
        tables.shipments.select("js_pk"), all_links(tables), "js_pk"
    )
    return lookup_join(
        shipment_links.select("js_pk", "jn_pk", "jk_pk"),
        consol_routing(tables),
        "jk_pk",
    ).drop("jk_pk")


def consol_main_transport(
    spark: SparkSession, source: Source, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return each consol's carrier and the transport details for crossing the border of ``country``."""
    return main_transport(open_tables(spark, source), country)


def mixed_transport_audit(
    spark: SparkSession, source: Source, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Find consols whose combination of header ports, vessel, voyage and dates matches no single leg.

    Each flag marks a field pair whose two values come from different legs. If no flag is set, every pair is internally
    consistent but the pairs come from different legs.
    """
    legs = F.col("main")

    def matches_no_leg(fields: tuple[str, ...]) -> Column:
        header_values = F.struct(
            *(F.array_min(legs[field]).alias(field) for field in fields)
        )
        leg_values = F.transform(
            legs, lambda leg: F.struct(*(leg[field].alias(field) for field in fields))
        )
        return ~F.array_contains(leg_values, header_values)

    mismatch_flags = {
        name: matches_no_leg(fields) for name, fields in _CORRELATED_LEG_FIELDS.items()
    }
    return (
        open_tables(spark, source)
        .consols.withColumn("main", main_legs(country))
        .filter((F.size(legs) > 1) & matches_no_leg(tuple(_LEG_FIELDS.values())))
        .select(
            "jk_pk",
            *alias_columns(
                consol_id="jk_uniqueconsignref",
                main_leg_count=F.size(legs),
                **mismatch_flags,
            ),
        )
    )
