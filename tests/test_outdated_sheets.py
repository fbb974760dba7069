"""Test shipment lookup by reference number and change detection against the shipment store."""

import copy

import pytest

from quaybook.plans.publishing.outdated_sheets import find_changed_shipments
from quaybook.plans.publishing.shipment_lookup import write_shipment_store
from quaybook.sources.hashed import Layout
from tests.rows import (
    COMPANY,
    charge,
    charge_code,
    document,
    job,
    job_rate,
    line,
    link,
    map_rule,
    shipment,
)
from tests.support import make_tables, values

KEYS = range(14)


def shipment_with_consignor(key):
    fields = dict(
        js_housebill=f"H{key}", js_bookingreference=f"B{key}", js_e_dep="2024-01-01"
    )
    return shipment(
        key, parties=[dict(role_pk=1, role="CRD", oh_code=f"O{key}")], **fields
    )


# Each shipment has its own row in every table, except that 12 and 13 share a document. Job 99 has no shipment.
ROWS = dict(
    ref_code=[COMPANY],
    job_shipment=[shipment_with_consignor(key) for key in KEYS],
    job_header=[job(key, key) | {"jh_jobnum": f"J{key}"} for key in (*KEYS, 99)],
    job_charge=[
        charge(5, jr_jh=key, jr_al_apline=key, jr_oh_costaccount=key) for key in KEYS
    ],
    job_ex_rate=[job_rate(key, "USD", 4, jf_jh=key) for key in KEYS],
    custom_addon_value=[dict(xv_parentid=key, xv_name="Remarks") for key in KEYS],
    job_con_ship_link=[link(key, key, key) for key in KEYS],
    job_consol=[
        dict(jk_pk=key, jk_masterbillnum=f"M{key}", jk_oa_shippinglineaddress=f"A{key}")
        for key in KEYS
    ],
    org_header=[
        dict(oh_pk=key, oh_code=f"O{key}", addresses=[f"A{key}"]) for key in KEYS
    ],
    acc_transaction_lines=[line(key, min(key, 12)) for key in KEYS],
    acc_transaction_header=[
        document(key, "AP", ah_transactionnum=f"I{key}") for key in KEYS
    ],
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_shipment_store(
        make_tables(spark, **ROWS), tmp_path_factory.mktemp("store"), Layout(2)
    )


@pytest.mark.parametrize(
    ("reference", "kind", "keys"),
    [
        ("H1", "house_bill", [1]),
        ("B2", "booking_no", [2]),
        ("J3", "job_no", [3]),
        ("M4", "master_bill", [4]),
        ("I12", "document_no", [12, 13]),
        ("I13", "document_no", []),
        ("J99", "job_no", []),
        ("J3", "house_bill", []),
        (None, "consol_no", []),
    ],
)
def test_finds_shipments_by_reference_number(store, reference, kind, keys):
    assert values(store.find(reference, kind), "js_pk") == keys


def test_rejects_unknown_reference_type(store):
    with pytest.raises(ValueError, match="document_no"):
        store.find("I1", "invoice")


def test_maps_source_changes_to_affected_shipments(spark, store):
    rows = copy.deepcopy(ROWS)
    rows["job_shipment"][1]["js_e_dep"] = "2024-01-01 00:00:00.000001"
    rows["job_charge"] += [rows["job_charge"][2]] * 2
    rows["job_ex_rate"][3]["jf_jh"] = 4
    rows["custom_addon_value"][5] = dict(xv_parentid=5, xv_data="Remarks")
    rows["job_consol"][6]["jk_masterbillnum"] = None
    rows["org_header"][7]["oh_fullname"] = "Renamed"
    rows["org_header"][8]["addresses"] = []
    rows["job_shipment"][9] = shipment_with_consignor(20)
    rows["job_header"].append(job(50, 10))
    rows["job_con_ship_link"].append(link(50, 11, 11))
    rows["acc_transaction_header"][12]["ah_transactionnum"] = "I12-A"
    assert values(find_changed_shipments(store, make_tables(spark, **rows))) == [
        (1, "changed", "job_shipment"),
        (2, "changed", "job_charge"),
        (3, "changed", "job_ex_rate"),
        (4, "changed", "job_ex_rate"),
        (5, "changed", "custom_addon_value"),
        (6, "changed", "job_consol"),
        (7, "changed", "code_owners, organisation_names"),
        (8, "changed", "address_owners"),
        (9, "removed", None),
        (10, "changed", "job_header"),
        (11, "changed", "job_con_ship_link"),
        (12, "changed", "line_documents"),
        (13, "changed", "line_documents"),
        (20, "added", None),
    ]


def test_ignores_changes_to_data_unused_by_sheets(spark, store):
    rows = {name: copy.deepcopy(table[::-1]) for name, table in ROWS.items()}
    rows["acc_transaction_lines"][0]["al_desc"] = "retyped"
    rows["job_charge"].append(charge(1, jr_jh=99))
    rows["org_header"].append(dict(oh_pk=50, oh_code="O1"))
    rows["ref_code"].append(map_rule(1, "FRT"))
    assert find_changed_shipments(store, make_tables(spark, **rows)).collect() == []


def test_ref_code_change_marks_all_shipments_changed(spark, store):
    tables = make_tables(spark, **ROWS | {"ref_code": [COMPANY, charge_code(1, "FRT")]})
    assert values(find_changed_shipments(store, tables)) == [
        (key, "changed", "ref_code") for key in KEYS
    ]
