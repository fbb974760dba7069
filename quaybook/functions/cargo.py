"""Column expressions for shipment weight, volume and containers in standard units."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quaybook.functions.columns import ColumnOrName, as_column
from quaybook.functions.money import zero_if_null

QUANTITY_TYPE = DecimalType(38, 3)

# Unit conversion factors. The imperial weight units LT and OT have no agreed factor here and convert to null.
KG_PER_UNIT = {
    "KG": "1",
    "G": "0.001",
    "T": "1000",
    "LB": "0.45359237",
    "OZ": "0.028349523125",
}
M3_PER_UNIT = {
    "M3": "1",
    "L": "0.001",
    "CF": "0.028316846592",
    "CY": "0.764554857984",
    "CI": "0.000016387064",
}

# Units that classify a shipment as imperial, and transport modes that are charged by volume.
IMPERIAL_WEIGHT_UNITS = ("LB", "OZ", "LT", "OT")
IMPERIAL_VOLUME_UNITS = ("CF", "CY", "CI")
MODES_CHARGED_BY_VOLUME = ("SEA", "FSA", "RAI")


def convert_measure(
    value: ColumnOrName, unit: ColumnOrName, factors: Mapping[str, str]
) -> Column:
    """Multiply the value by its unit's conversion factor and round to three decimals. Unknown units yield null."""
    unit = as_column(unit)
    factor = F.coalesce(
        *(
            F.when(unit == name, F.lit(Decimal(factor)))
            for name, factor in factors.items()
        )
    )
    return F.round(as_column(value) * factor, 3).cast(QUANTITY_TYPE)


def weight_kg() -> Column:
    """Return a shipment's actual weight in kilograms."""
    return convert_measure("js_actualweight", "js_unitofweight", KG_PER_UNIT)


def volume_m3() -> Column:
    """Return a shipment's actual volume in cubic metres."""
    return convert_measure("js_actualvolume", "js_unitofvolume", M3_PER_UNIT)


def chargeable_unit() -> Column:
    """Derive a shipment's chargeable unit from its transport mode and its weight and volume units."""
    is_imperial = F.col("js_unitofweight").isin(*IMPERIAL_WEIGHT_UNITS)
    is_imperial &= F.col("js_unitofvolume").isin(*IMPERIAL_VOLUME_UNITS)
    by_volume = F.col("js_transportmode").isin(*MODES_CHARGED_BY_VOLUME)
    return (
        F.when(by_volume & is_imperial, "CF")
        .when(by_volume, "M3")
        .when(is_imperial, "LB")
        .otherwise("KG")
    )


def total_quantity(quantity: ColumnOrName) -> Column:
    """Aggregate function: sum weights, volumes or TEU, returning 0 if there are no values."""
    return zero_if_null(F.sum(quantity)).cast(QUANTITY_TYPE)


def _array_sum(values: Column, result_type: DecimalType | str) -> Column:
    """Sum an array's non-null elements, returning null if there are none."""

    def add(acc: Column, value: Column) -> Column:
        return F.coalesce(acc + value, acc, value).cast(result_type)

    return F.aggregate(values, F.lit(None).cast(result_type), add)


def container_count() -> Column:
    """Return the number of containers in a shipment."""
    return _array_sum(F.col("containers.qty"), "bigint")


def container_teu() -> Column:
    """Return a shipment's container total in twenty-foot equivalent units (TEU)."""
    return _array_sum(
        F.transform("containers", lambda entry: entry["qty"] * entry["teu"]),
        QUANTITY_TYPE,
    )


def container_summary() -> Column:
    """Summarize a shipment's containers by type, e.g. ``2 x 20GP, 1 x 40HC``."""
    valid_entries = F.filter(
        "containers",
        lambda entry: entry["container_type"].isNotNull() & entry["qty"].isNotNull(),
    )

    def format_type_count(container_type: Column) -> Column:
        quantities = F.filter(
            "containers", lambda entry: entry["container_type"] == container_type
        )["qty"]
        return F.concat(
            _array_sum(quantities, "bigint").cast("string"),
            F.lit(" x "),
            container_type,
        )

    container_types = F.sort_array(F.array_distinct(valid_entries["container_type"]))
    return F.when(
        F.size(valid_entries) > 0,
        F.array_join(F.transform(container_types, format_type_count), ", "),
    )
