"""Optional precomputed tables from the source system, which the sheets use instead of deriving the same data."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaybook.functions.cargo import QUANTITY_TYPE
from quaybook.functions.columns import alias_columns
from quaybook.functions.shipping import (
    CONSIGNEE,
    CONSIGNOR,
    CONSOL_LEG,
    crosses_border,
    main_legs,
    party_by_role,
)
from quaybook.operators.joins import all_not_null, first_per_key, lookup_join, skew_join
from quaybook.plans.shipments.cargo import container_columns
from quaybook.plans.shipments.consols import first_leg_columns
from quaybook.plans.shipments.custom_fields import BURDEN_CODE, REMARKS, custom_fields
from quaybook.plans.shipments.parties import code_owners, with_party
from quaybook.sources.flat import POSITION
from quaybook.sources.tables import Tables

_ROLES = {"consignor": CONSIGNOR, "consignee": CONSIGNEE}
_CUSTOM_FIELDS = {"remarks": REMARKS, "burden_code": BURDEN_CODE}


@dataclass(frozen=True)
class PrecomputedTables:
    """Optional overrides for the tables that the sheets derive. Duplicate keys produce duplicate sheet rows.

    - ``containers``: ``js_pk``, ``container_count``, ``teu_sum``, ``container_summary``
    - ``parties``: ``js_pk``, ``role``, ``oh_code``, ``oh_fullname``, ``oh_pk``
    - ``contacts``: ``js_pk``, ``shipment_booked_by``
    - ``custom_fields``: ``js_pk``, ``name``, ``value``
    - ``main_legs``: ``jk_pk`` and the ``jw_`` fields of a leg, with any number of rows per consol
    - ``first_legs``: ``jk_pk``, ``parent_type``, ``vessel``, ``voyage``
    """

    containers: DataFrame | None = None
    parties: DataFrame | None = None
    contacts: DataFrame | None = None
    custom_fields: DataFrame | None = None
    main_legs: DataFrame | None = None
    first_legs: DataFrame | None = None


def derive_precomputed_tables(tables: Tables, country: str | None) -> PrecomputedTables:
    """Derive all six tables as the sheets would, for storage or for comparison with the source system's versions."""

    def get_parties_for_role(role: str) -> DataFrame:
        matched = with_party(tables, tables.shipments, role, "oh").filter(
            all_not_null("oh_pk")
        )
        return matched.select(
            "js_pk",
            *alias_columns(role=F.lit(role), oh_code="oh", oh_fullname="oh_full_name"),
            "oh_pk",
        )

    contact = party_by_role(CONSIGNOR, tables.key_order)["contact"]
    grouped_fields = tables.custom_values.groupBy(
        *alias_columns(js_pk="xv_parentid", name="xv_name")
    )
    return PrecomputedTables(
        containers=tables.shipments.select(
            "js_pk", *alias_columns(**container_columns())
        ),
        parties=get_parties_for_role(CONSIGNOR).union(get_parties_for_role(CONSIGNEE)),
        contacts=tables.shipments.select("js_pk", contact.alias("shipment_booked_by")),
        custom_fields=grouped_fields.agg(F.min("xv_data").alias("value")),
        main_legs=tables.consols.select("jk_pk", F.inline(main_legs(country))),
        first_legs=tables.consols.select(
            "jk_pk",
            *alias_columns(parent_type=F.lit(CONSOL_LEG), **first_leg_columns()),
        ),
    )


def _summarize_flat_containers(containers: DataFrame) -> dict[str, DataFrame]:
    """Summarize containers per shipment, pre-aggregating by type so that only one entry per type is collected."""
    type_totals = alias_columns(
        qty=F.sum("qty"), teu=F.sum(F.col("qty") * F.col("teu"))
    )
    entries = F.collect_list(
        F.when(all_not_null("container_type", "qty"), F.struct("container_type", "qty"))
    )
    labels = F.transform(
        F.sort_array(entries),
        lambda entry: F.concat_ws(" x ", entry["qty"], entry["container_type"]),
    )
    shipment_totals = alias_columns(
        container_count=F.sum("qty"),
        teu_sum=F.sum("teu").cast(QUANTITY_TYPE),
        container_summary=F.when(F.size(entries) > 0, F.array_join(labels, ", ")),
    )
    return {
        "containers": containers.groupBy("js_pk", "container_type")
        .agg(*type_totals)
        .groupBy("js_pk")
        .agg(*shipment_totals)
    }


def _summarize_flat_parties(tables: Tables, parties: DataFrame) -> dict[str, DataFrame]:
    order_by = [
        tables.key_order("role_pk").asc_nulls_last(),
        F.asc_nulls_last(POSITION),
        "oh_code",
        "contact",
    ]
    first_per_role = first_per_key(
        parties.filter(F.col("role").isin(*_ROLES.values())),
        ["js_pk", "role"],
        order_by,
    )
    return {
        "parties": lookup_join(
            first_per_role,
            code_owners(tables, parties.select("oh_code")),
            "oh_code",
            "inner",
        ),
        "contacts": first_per_role.filter(F.col("role") == CONSIGNOR).withColumnRenamed(
            "contact", "shipment_booked_by"
        ),
    }


def _summarize_flat_legs(legs: DataFrame, country: str | None) -> dict[str, DataFrame]:
    consol_legs = legs.filter(F.col("parent_type") == CONSOL_LEG)
    flagged_legs = consol_legs.withColumn(
        "crossing",
        crosses_border(F.struct("jw_rl_nkloadport", "jw_rl_nkdiscport"), country),
    )
    crossing_by_consol = flagged_legs.groupBy("jk_pk").agg(
        F.max("crossing").alias("crossing")
    )
    order_by = [
        F.asc_nulls_last("leg_order"),
        F.asc_nulls_last(POSITION),
        "vessel",
        "voyage",
    ]
    voyages = consol_legs.withColumnsRenamed(
        {"jw_vessel": "vessel", "jw_voyageflight": "voyage"}
    )
    return {
        "main_legs": skew_join(
            flagged_legs, crossing_by_consol, ["jk_pk", "crossing"], "left_semi"
        ),
        "first_legs": first_per_key(voyages, "jk_pk", order_by),
    }


def with_flat_details(
    tables: Tables, country: str | None, precomputed: PrecomputedTables
) -> PrecomputedTables:
    """Derive the tables missing from ``precomputed`` using the source's flat container, party and leg tables, if any."""
    derived = {}
    if (containers := tables.index("containers")) is not None:
        derived |= _summarize_flat_containers(containers)
    if (parties := tables.index("parties")) is not None:
        derived |= _summarize_flat_parties(tables, parties)
    if (legs := tables.index("legs")) is not None:
        derived |= _summarize_flat_legs(legs, country)
    return replace(
        precomputed,
        **{
            name: df
            for name, df in derived.items()
            if getattr(precomputed, name) is None
        },
    )


def _override_columns(shipments: DataFrame, overrides: DataFrame) -> DataFrame:
    return shipments.drop(*overrides.columns[1:]).join(overrides, "js_pk", "left")


def with_header_details(
    tables: Tables, shipments: DataFrame, precomputed: PrecomputedTables
) -> DataFrame:
    """Add the parties, contact, containers and custom fields shown in the sheet header."""
    contact = party_by_role(CONSIGNOR, tables.key_order)["contact"]
    df = shipments.withColumns({"shipment_booked_by": contact, **container_columns()})
    if precomputed.parties is None:
        # Run the lookups on a narrow projection so that the wide shipment rows are only shuffled by their own key.
        parties = shipments.select("js_pk", "parties")
        for name, role in _ROLES.items():
            parties = with_party(tables, parties, role, name)
        df = df.join(parties.drop("parties"), "js_pk")
    else:
        for name, role in _ROLES.items():
            columns = alias_columns(
                **{
                    name: "oh_code",
                    f"{name}_full_name": "oh_fullname",
                    f"{name}_pk": "oh_pk",
                }
            )
            df = _override_columns(
                df,
                precomputed.parties.filter(F.col("role") == role).select(
                    "js_pk", *columns
                ),
            )
    df = df.join(custom_fields(tables), "js_pk", "left")
    if precomputed.containers is not None:
        df = _override_columns(
            df, precomputed.containers.select("js_pk", *container_columns())
        )
    if precomputed.contacts is not None:
        df = _override_columns(
            df, precomputed.contacts.select("js_pk", "shipment_booked_by")
        )
    if precomputed.custom_fields is not None:
        for column, name in _CUSTOM_FIELDS.items():
            field_values = precomputed.custom_fields.filter(F.col("name") == name)
            df = _override_columns(
                df, field_values.select("js_pk", F.col("value").alias(column))
            )
    return df
