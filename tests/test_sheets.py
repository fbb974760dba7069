"""Tests for the charge sheet, its header and their components against hand-computed results."""

from datetime import datetime

import pytest
from quaybook.plans.shipments.consols import (
    consol_main_transport,
    shipment_consol_routing,
)
from quaybook.plans.shipments.custom_fields import shipment_custom_fields
from quaybook.plans.shipments.parties import shipment_parties
from tests.rows import COMPANY, charge, job, leg, link, shipment
from tests.support import make_tables, values


@pytest.fixture
def tables(spark):
    """Tables where shipment 1 has no consol, 2 has two consol links and two jobs, and 3 has a null status and no amounts."""
    amounts = [(1000, "JPY", 1000), (10, "USD", 1500), (7, None, 7)]
    return make_tables(
        spark,
        ref_code=[COMPANY],
        job_shipment=[
            shipment(1),
            shipment(2),
            shipment(3, js_iscancelled=None),
            shipment(4),
        ],
        job_header=[job(1, 1), job(2, 2), job(22, 2), job(3, 3), job(9, 99)],
        job_con_ship_link=[link(2, 2, 20), link(1, 2, None)],
        job_consol=[dict(jk_pk=20, jk_uniqueconsignref="C20", jk_iscfs=True)],
        job_charge=[
            *(charge(*amount, jr_jh=key) for key in (1, 2, 9) for amount in amounts),
            charge(100, jr_jh=22, jr_gc=None),
            charge(jr_jh=3),
        ],
    )


def test_main_transport_aggregates_across_legs_but_first_vessel_uses_one_leg(spark):
    legs = [
        leg(0, "JPTYO", "USLAX", jw_vessel="AAA", parent_type="SHP"),
        leg(None, "JPOSA", "JPTYO", jw_vessel="AAB"),
        leg(1, "JPTYO", None, jw_vessel="ZETA", jw_etd="2024-01-01"),
        leg(
            1,
            "SGSIN",
            "JPKOB",
            jw_vessel="ALPHA",
            jw_voyageflight="V2",
            jw_etd="2024-01-05",
        ),
        None,
    ]
    tables = make_tables(
        spark,
        job_shipment=[shipment(1)],
        job_con_ship_link=[link(1, 1, 1)],
        job_consol=[dict(jk_pk=1, legs=legs, jk_oa_shippinglineaddress="a")],
        org_header=[
            dict(oh_pk=key, oh_code=code, addresses=["a", "a"])
            for key, code in ((2, "LATER"), (1, "FIRST"))
        ],
    )
    columns = ("carrier", "vessel", "jw_etd")
    assert values(consol_main_transport(spark, tables), *columns) == [
        ("FIRST", "ALPHA", datetime(2024, 1, 1))
    ]
    assert values(consol_main_transport(spark, tables, country="DE"), "vessel") == [
        "AAB"
    ]
    assert values(shipment_consol_routing(spark, tables), "vessel", "voyage") == [
        ("ZETA", None)
    ]


def test_invoice_fields_are_concatenated_in_name_order_keeping_duplicates(spark):
    invoices = [("1", "B"), ("2", None), ("3", "A"), ("3", "A"), ("10", ""), ("3", "0")]
    fields = [
        (1, f"Shipper's Commercial Invoice {number}", data) for number, data in invoices
    ]
    fields += [
        (1, "Shipper’s Commercial Invoice 5", "curly"),
        (2, "Remarks", "z" * 20000),
        (2, "remarks", "a"),
    ]
    tables = make_tables(
        spark,
        job_shipment=[shipment(1), shipment(2)],
        custom_addon_value=[
            dict(xv_parentid=key, xv_name=name, xv_data=data)
            for key, name, data in fields
        ],
    )
    expected = [(1, None, None, "B, , 0, A, A"), (2, "z" * 20000, None, None)]
    assert values(shipment_custom_fields(spark, tables)) == expected


def test_unmatched_party_does_not_fall_back_to_another_party(spark):
    parties = [
        dict(role_pk=None, role="CRD", oh_code="KNOWN"),
        dict(role_pk=5, role="CRD", oh_code="UNKNOWN", contact="Booking desk"),
        dict(role_pk=5, role="CRD", oh_code="KNOWN"),
        dict(role_pk=None, role="CED", oh_code="KNOWN"),
    ]
    organisations = [dict(oh_pk=key, oh_code="KNOWN") for key in (8, 7)]
    tables = make_tables(
        spark, job_shipment=[shipment(1, parties=parties)], org_header=organisations
    )
    actual = values(
        shipment_parties(spark, tables),
        "shipment_booked_by",
        "consignor",
        "consignee_pk",
    )
    assert actual == [("Booking desk", None, 7)]
