"""Business rules for shipment status, parties and trade direction, and for consol legs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, as_column, is_true
from quaybook.functions.keys import KeyOrder, natural_order
from quaybook.functions.lists import first_entry, filter_and_sort_entries

CONSIGNOR = "CRD"
CONSIGNEE = "CED"

# Parent type of legs that belong to the consol rather than to its shipments.
CONSOL_LEG = "CON"

# Charge group for the freight itself.
FREIGHT_GROUP = "FRT"


def not_cancelled() -> Column:
    """Check whether a shipment's cancelled flag is explicitly false. A null flag yields null."""
    return F.col("js_iscancelled") == F.lit(False)


def is_active() -> Column:
    """Check whether a shipment qualifies for a header: not cancelled, and either registered or an open booking."""
    is_open_booking = F.col("js_isbooking") & ~F.col("js_isshipping")
    return not_cancelled() & (
        F.col("js_iscfsregistered") | F.col("js_isforwardregistered") | is_open_booking
    )


def party_by_role(role: str, key_order: KeyOrder = natural_order) -> Column:
    """Return a shipment's first party with the given role."""
    return first_entry(
        "parties", lambda entry: entry["role"] == role, "role_pk", key_order=key_order
    )


def port_country(port: ColumnOrName) -> Column:
    """Extract the two-letter country prefix from a port code."""
    return F.substring(port, 1, 2)


def trade_lane_columns() -> dict[str, Column]:
    """Return a shipment's origin and destination country expressions, keyed by column name."""
    return {
        "origin_country": port_country("js_rl_nkorigin"),
        "dest_country": port_country("js_rl_nkdestination"),
    }


def trade_direction(
    country: ColumnOrName, origin: ColumnOrName, destination: ColumnOrName
) -> Column:
    """Classify a route relative to a country as ``DOM``, ``EXP``, ``IMP``, or ``CROSS`` if neither port is in it."""
    is_origin = port_country(origin) == as_column(country)
    is_dest = port_country(destination) == as_column(country)
    return (
        F.when(is_origin & is_dest, "DOM")
        .when(is_origin, "EXP")
        .when(is_dest, "IMP")
        .otherwise("CROSS")
    )


def is_own_leg(leg: Column) -> Column:
    """Check whether a leg belongs to the consol itself."""
    return leg["parent_type"] == CONSOL_LEG


def itinerary() -> Column:
    """Return a consol's own legs in travel order."""
    return filter_and_sort_entries("legs", is_own_leg, "leg_order")


def crosses_border(leg: Column, country: str | Column | None) -> Column:
    """Check whether exactly one of a leg's load and discharge ports is in the country."""

    def in_country(port: Column) -> Column:
        return is_true(port.startswith(F.lit(country)))

    return in_country(leg["jw_rl_nkloadport"]) != in_country(leg["jw_rl_nkdiscport"])


def main_legs(country: str | Column | None) -> Column:
    """Return a consol's own legs that cross the country's border, falling back to all of its own legs."""
    own_legs = F.filter("legs", is_own_leg)
    cross_border_legs = F.filter(own_legs, lambda leg: crosses_border(leg, country))
    return F.when(F.size(cross_border_legs) > 0, cross_border_legs).otherwise(own_legs)
