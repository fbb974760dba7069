"""A synthetic shipment with a distinct value in every field, and its hand-calculated charge and header sheets."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quaybook.plans.ledger.documents import document_company_data
from quaybook.plans.sheets.charges import charge_parties_and_invoices
from tests.rows import (
    COMPANY,
    JOB,
    charge_code,
    document,
    job_rate,
    leg,
    line,
    link,
    shipment,
)
from tests.support import make_tables, values


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month)


def fields(prefix: str, **columns) -> dict:
    return {f"{prefix}_{name}": value for name, value in columns.items()}


def make_organisation(key: int, code: str, **columns) -> dict:
    return (
        dict(
            oh_pk=key, oh_code=code, oh_fullname=f"{code} Ltd", addresses=[code.lower()]
        )
        | columns
    )


SHIPMENT = (
    shipment(1, containers=[dict(container_type="40HC", qty=3, teu=2)])
    | dict(
        parties=[
            dict(role="CRD", oh_code="SHIPPER", contact="Desk"),
            dict(role="CED", oh_code="BUYER"),
        ]
    )
    | fields(
        "js",
        housebill="HB",
        bookingreference="BK",
        inco="FOB",
        transportmode="SEA",
        packingmode="FCL",
    )
    | fields(
        "js",
        rs_nkservicelevel="STD",
        rl_nkorigin="MYPKG",
        rl_nkdestination="JPTYO",
        e_dep=day(1),
        e_arv=day(2),
    )
    | fields(
        "js",
        oh_importbroker=77,
        goodsdescription="Tea",
        unitofweight="T",
        unitofvolume="L",
        outerpacks=12,
    )
    | fields(
        "js",
        actualweight=1,
        actualvolume=2,
        actualchargeable=3,
        f3_nkpacktype="CTN",
        shippedonboard="SHP",
    )
    | fields(
        "js",
        documentedweight=4,
        documentedvolume=5,
        documentedchargeable=6,
        housebillofladingtype="FIA",
    )
    | fields(
        "js",
        manifestedweight=7,
        manifestedvolume=8,
        manifestedchargeable=9,
        nooriginalbills=10,
        nocopybills=11,
    )
    | fields("js", housebillissuedate=day(3), shippedonboarddate=day(4), isbooking=True)
)
VOYAGE = fields(
    "jw",
    vessel="Heron",
    voyageflight="V7",
    etd=day(5),
    eta=day(6),
    atd=day(7),
    ata=day(8),
)
CONSOL = (
    dict(
        legs=[
            leg(2, "SGSIN", "JPTYO", **VOYAGE),
            leg(1, "MYPKG", "SGSIN", jw_vessel="Feeder", jw_voyageflight="F1"),
        ]
    )
    | fields(
        "jk",
        pk=20,
        uniqueconsignref="C20",
        masterbillnum="MB",
        agenttype="AGT",
        consolmode="GRP",
    )
    | fields("jk", transportmode="FSA", prepaidcollect="PPD", isforwarding=True)
    | fields(
        "jk_oa",
        shippinglineaddress="line",
        sendingforwarderaddress="from",
        receivingforwarderaddress="to",
    )
    | fields(
        "jk_oa",
        departurectoaddress="cto",
        packdepotaddress="cfs",
        containeryardemptypickupaddress="park",
    )
)
CHARGE = (
    fields("jr", jh=1, gc=100, ac=30, desc="FREIGHT - 2 CBM @ USD 600/CBM")
    | fields(
        "jr",
        rx_nkcostcurrency="USD",
        oscostamt=1200,
        localcostamt=5400,
        oscostgstamt=13,
        at_costgstrate=31,
    )
    | fields(
        "jr",
        oh_costaccount=53,
        al_apline=61,
        aplinepostingstatus="PST",
        arlinepostingstatus="WIP",
    )
    | fields(
        "jr",
        rx_nksellcurrency="JPY",
        ossellamt=210000,
        localsellamt=6300,
        ossellwhtamt=14,
        at_sellgstrate=32,
    )
    | fields("jr", oh_sellaccount=52, al_arline=62)
)


@pytest.fixture(scope="module")
def tables(spark):
    locations = [
        dict(
            ref_pk=41,
            ref_kind="PORT",
            rl_code="MYPKG",
            rl_portname="Port Klang",
            rl_rn_nkcountrycode="MY",
        ),
        dict(
            ref_pk=42,
            ref_kind="PORT",
            rl_code="JPTYO",
            rl_portname="Tokyo",
            rl_rn_nkcountrycode="JP",
        ),
        dict(ref_pk=43, ref_kind="COUNTRY", rn_code="MY", rn_desc="Malaysia"),
        dict(ref_pk=44, ref_kind="COUNTRY", rn_code="JP", rn_desc="Japan"),
    ]
    tax_codes = [
        dict(ref_pk=31, ref_kind="TAX", at_code="SVC"),
        dict(ref_pk=32, ref_kind="TAX", at_code="FREE"),
    ]
    organisations = [
        make_organisation(51, "SHIPPER"),
        make_organisation(52, "BUYER"),
        make_organisation(53, "LINE", company_data=[9, None, 8]),
    ]
    return make_tables(
        spark,
        ref_code=[COMPANY, charge_code(30, "OFR", "FRT"), *tax_codes, *locations],
        org_header=[
            *organisations,
            make_organisation(54, "FROM"),
            make_organisation(55, "TO"),
        ],
        job_shipment=[
            SHIPMENT,
            shipment(2, js_rl_nkorigin="XXXXX"),
            shipment(3, js_iscancelled=True),
        ],
        job_consol=[CONSOL],
        job_con_ship_link=[link(1, 1, 20)],
        job_header=[JOB],
        job_charge=[CHARGE],
        job_ex_rate=[
            job_rate(1, "USD", "151.255", jf_oh_org=53),
            job_rate(2, "EUR", 160, jf_oh_org=52),
        ],
        custom_addon_value=[
            fields("xv", parentid=1, name=name, data=data)
            for name, data in (
                ("Remarks", "Dry"),
                ("Burden Code", "B"),
                ("Shipper's Commercial Invoice 1", "CI9"),
            )
        ],
        acc_transaction_header=[
            document(71, "AP", ah_transactionnum="BILL", ah_oh=53),
            document(72, "AR", ah_transactionnum="SALE"),
            document(73, "AP", ah_oh=99),
        ],
        acc_transaction_lines=[
            line(61, 71, al_lineamount=-5400),
            line(62, 72, "EUR", al_lineamount=320),
        ],
    )


EXPECTED_CHARGE_ROW = (
    dict(
        charge_desc=CHARGE["jr_desc"],
        ap_transaction_num="BILL",
        ar_transaction_num="SALE",
        charge_code="OFR",
    )
    | dict(
        charge_group="FRT",
        job_num="J1",
        os_cost_amount="1,200.00",
        os_cost_currency="USD",
    )
    | dict(
        local_cost_currency="MYR",
        local_cost_amount="5,400.00",
        os_cost_tax_amount=13,
        ap_posting_status="PST",
    )
    | dict(
        creditor_code="LINE",
        creditor_name="LINE Ltd",
        cost_tax_code="SVC",
        total_os_cost_amount_jpy="0.00",
    )
    | dict(
        total_local_cost_amount_jpy="5,400.00",
        cost_sub_total="0.00",
        cost_desc="FREIGHT ",
        quantity="2 CBM",
    )
    | dict(
        unit_price="USD 600",
        os_sell_amount="210,000.00",
        os_sell_currency="JPY",
        local_sell_currency="MYR",
    )
    | dict(
        local_sell_amount="6,300.00",
        os_sell_tax_amount=14,
        ar_posting_status="WIP",
        debtor_code="BUYER",
    )
    | dict(
        debtor_name="BUYER Ltd",
        sell_tax_code="FREE",
        total_os_sell_amount_jpy="210,000.00",
    )
    | dict(total_sell_local_amount_jpy="0.00", sell_sub_total="6,300.00")
    | dict(grand_total_sell="6,300.00", grand_total_cost="5,400.00")
    | fields(
        "consol",
        no="C20",
        master_bill_num="MB",
        agent_type="AGT",
        mode="GRP",
        transport_mode="FSA",
    )
    | dict(
        receiving_agent_code="TO",
        sending_agent_code="FROM",
        shipment_direction="EXP",
        vessel="Feeder",
        voyage="F1",
    )
    | dict(shipment_no="S1", house_bill="HB")
    | fields("shipment", origin="MYPKG", destination="JPTYO", etd=day(1), eta=day(2))
    | fields("shipment", transport_mode="SEA", container_mode="FCL")
)
EXPECTED_HEADER_ROW = (
    dict(
        job_shipment_pk=1,
        shipment_id="S1",
        house_bill="HB",
        inco="FOB",
        booking_reference="BK",
        shipment_ref="S1",
    )
    | dict(remarks="Dry", burden_code="B", transaction_num="CI9")
    | {
        name: None
        for slot in range(3, 7)
        for name in (f"base_rate{slot}_display", f"curr_org{slot}")
    }
    | dict(base_rate1_display="EUR : JPY 160.00", curr_org1="BUYER Ltd")
    | dict(base_rate2_display="USD : JPY 151.26", curr_org2="LINE Ltd")
    | dict(
        job_consol_pk=20,
        consol_id="C20",
        prepaid_collect="PPD",
        cto_address="cto",
        cfs_address="cfs",
    )
    | dict(
        container_park_address="park",
        carrier="LINE",
        load_port="SGSIN",
        discharge_port="JPTYO",
    )
    | dict(
        vessel="Heron",
        voyage="V7",
        jw_etd=day(5),
        jw_eta=day(6),
        jw_atd=day(7),
        jw_ata=day(8),
    )
    | fields("orig_unloco", code="MYPKG", name="Port Klang", pk=41)
    | fields("dest_unloco", code="JPTYO", name="Tokyo", pk=42)
    | fields("orig_country", code="MY", name="Malaysia", pk=43)
    | fields("dest_country", code="JP", name="Japan", pk=44)
    | fields(
        "shipment",
        booked_by="Desk",
        transport_mode="SEA",
        origin="MYPKG",
        destination="JPTYO",
    )
    | dict(
        shipment_etd=day(1),
        shipment_eta=day(2),
        packing_mode="FCL",
        service_level="STD",
        import_broker_pk=77,
    )
    | dict(consignee_full_name="BUYER Ltd", consignee="BUYER", consignee_pk=52)
    | dict(consignor="SHIPPER", consignor_full_name="SHIPPER Ltd", consignor_pk=51)
    | fields("actual", weight=1, volume=2, chargeable=3, chargeable_units="M3")
    | fields(
        "equivalent",
        weight=1000,
        weight_units="KG",
        volume=Decimal("0.002"),
        volume_units="M3",
    )
    | dict(
        unit_of_weight="T",
        unit_of_volume="L",
        outer_packs=12,
        unit_of_outer_packs="CTN",
        goods_description="Tea",
    )
    | fields("documented", weight=4, volume=5, chargeable=6)
    | fields("manifested", weight=7, volume=8, chargeable=9)
    | dict(
        house_bill_of_lading_type="FIA",
        house_bill_issue_date=day(3),
        no_original_bills=10,
        no_copy_bills=11,
    )
    | dict(shipped_on_board_type="SHP", shipped_on_board_date=day(4))
    | dict(
        container_count=3,
        teu_sum=6,
        container_summary="3 x 40HC",
        consol_is_forwarding="Y",
        consol_is_cfs="N",
    )
    | fields("shipment_is", cfs_registered="N", forward_registered="Y", booking="Y")
)


def collect_as_dicts(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def test_invoice_numbers_are_null_for_unposted_charges(spark, tables):
    unposted_df = tables.charges.withColumns(
        {"jr_al_apline": F.lit(None), "jr_al_arline": F.lit(999)}
    )
    result_df = charge_parties_and_invoices(
        spark, tables.replace(job_charge=tables.charges.union(unposted_df))
    )
    assert values(
        result_df,
        "ap_transaction_num",
        "ar_transaction_num",
        "creditor_code",
        "debtor_code",
    ) == [
        (None, None, "LINE", "BUYER"),
        ("BILL", "SALE", "LINE", "BUYER"),
    ]


def test_document_company_data_selects_lowest_non_null_key(spark, tables):
    assert values(document_company_data(spark, tables)) == [
        (71, 53, 8, 2),
        (73, None, None, 0),
    ]
