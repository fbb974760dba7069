"""Declared schemas of the twelve source tables.

A column's two-letter prefix identifies its table: ``xx_pk`` is the primary key and ``xx_yy`` is a foreign key to the
table with prefix ``yy``. ``os`` amounts are in the currency of the charge or line; all other amounts are in the
company's local currency.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
TEXT = StringType()
INT = IntegerType()
FLAG = BooleanType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)
RATE = DecimalType(18, 9)
MEASURE = DecimalType(18, 3)


class SourceError(ValueError):
    """Raised when a source table does not match its declared columns, types or primary key."""


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


CONTAINER = _build_struct(container_type=TEXT, qty=INT, teu=MEASURE)
PARTY = _build_struct(role_pk=KEY, role=TEXT, oh_code=TEXT, contact=TEXT)
REGISTRATION = _build_struct(ok_pk=KEY, ok_codetype=TEXT, ok_customsregno=TEXT)
LEG = _build_struct(
    parent_type=TEXT,
    leg_order=INT,
    jw_rl_nkloadport=TEXT,
    jw_rl_nkdiscport=TEXT,
    jw_vessel=TEXT,
    jw_voyageflight=TEXT,
    jw_etd=TIME,
    jw_eta=TIME,
    jw_atd=TIME,
    jw_ata=TIME,
)

SCHEMAS = {
    "acc_transaction_lines": _build_struct(
        al_pk=KEY,
        al_ah=KEY,
        al_ac=KEY,
        al_at=KEY,
        al_rx_nktransactioncurrency=TEXT,
        al_desc=TEXT,
        al_lineamount=MONEY,
        al_osamount=MONEY,
        al_gstvat=MONEY,
    ),
    "acc_transaction_header": _build_struct(
        ah_pk=KEY,
        ah_jh=KEY,
        ah_oh=KEY,
        ah_gc=KEY,
        ah_ledger=TEXT,
        ah_transactiontype=TEXT,
        ah_transactionnum=TEXT,
        ah_invoiceterm=TEXT,
        ah_invoicetermdays=INT,
        ah_invoicedate=TIME,
        ah_postdate=TIME,
    ),
    "job_charge": _build_struct(
        jr_jh=KEY,
        jr_gc=KEY,
        jr_ac=KEY,
        jr_desc=TEXT,
        jr_rx_nkcostcurrency=TEXT,
        jr_oscostamt=MONEY,
        jr_localcostamt=MONEY,
        jr_oscostgstamt=MONEY,
        jr_at_costgstrate=KEY,
        jr_oh_costaccount=KEY,
        jr_al_apline=KEY,
        jr_aplinepostingstatus=TEXT,
        jr_rx_nksellcurrency=TEXT,
        jr_ossellamt=MONEY,
        jr_localsellamt=MONEY,
        jr_ossellwhtamt=MONEY,
        jr_at_sellgstrate=KEY,
        jr_oh_sellaccount=KEY,
        jr_al_arline=KEY,
        jr_arlinepostingstatus=TEXT,
    ),
    "job_header": _build_struct(
        jh_pk=KEY, jh_parentid=KEY, jh_jobnum=TEXT, jh_gs_nkrepsales=TEXT
    ),
    "job_ex_rate": _build_struct(
        jf_pk=KEY, jf_jh=KEY, jf_oh_org=KEY, jf_rx_nkratecurrency=TEXT, jf_baserate=RATE
    ),
    "job_shipment": _build_struct(
        js_pk=KEY,
        js_uniqueconsignref=TEXT,
        js_housebill=TEXT,
        js_bookingreference=TEXT,
        js_inco=TEXT,
        js_transportmode=TEXT,
        js_packingmode=TEXT,
        js_rs_nkservicelevel=TEXT,
        js_rl_nkorigin=TEXT,
        js_rl_nkdestination=TEXT,
        js_e_dep=TIME,
        js_e_arv=TIME,
        js_oh_importbroker=KEY,
        js_goodsdescription=TEXT,
        js_unitofweight=TEXT,
        js_unitofvolume=TEXT,
        js_actualweight=MEASURE,
        js_actualvolume=MEASURE,
        js_actualchargeable=MEASURE,
        js_documentedweight=MEASURE,
        js_documentedvolume=MEASURE,
        js_documentedchargeable=MEASURE,
        js_manifestedweight=MEASURE,
        js_manifestedvolume=MEASURE,
        js_manifestedchargeable=MEASURE,
        js_outerpacks=INT,
        js_f3_nkpacktype=TEXT,
        js_housebillofladingtype=TEXT,
        js_housebillissuedate=TIME,
        js_shippedonboard=TEXT,
        js_shippedonboarddate=TIME,
        js_nooriginalbills=INT,
        js_nocopybills=INT,
        js_iscancelled=FLAG,
        js_iscfsregistered=FLAG,
        js_isforwardregistered=FLAG,
        js_isshipping=FLAG,
        js_isbooking=FLAG,
        containers=ArrayType(CONTAINER),
        parties=ArrayType(PARTY),
    ),
    "custom_addon_value": _build_struct(xv_parentid=KEY, xv_name=TEXT, xv_data=TEXT),
    "job_consol": _build_struct(
        jk_pk=KEY,
        jk_uniqueconsignref=TEXT,
        jk_masterbillnum=TEXT,
        jk_agenttype=TEXT,
        jk_consolmode=TEXT,
        jk_transportmode=TEXT,
        jk_prepaidcollect=TEXT,
        jk_oa_shippinglineaddress=TEXT,
        jk_oa_sendingforwarderaddress=TEXT,
        jk_oa_receivingforwarderaddress=TEXT,
        jk_oa_departurectoaddress=TEXT,
        jk_oa_packdepotaddress=TEXT,
        jk_oa_containeryardemptypickupaddress=TEXT,
        jk_isforwarding=FLAG,
        jk_iscfs=FLAG,
        legs=ArrayType(LEG),
    ),
    "job_con_ship_link": _build_struct(jn_pk=KEY, jn_js=KEY, jn_jk=KEY),
    "org_header": _build_struct(
        oh_pk=KEY,
        oh_code=TEXT,
        oh_fullname=TEXT,
        addresses=ArrayType(TEXT),
        cus_codes=ArrayType(REGISTRATION),
        company_data=ArrayType(KEY),
    ),
    "ref_exchange_rate": _build_struct(
        re_rx_nkexcurrency=TEXT,
        re_exratetype=TEXT,
        re_startdate=TIME,
        re_expirydate=TIME,
        re_sellrate=RATE,
    ),
    "ref_code": _build_struct(
        ref_pk=KEY,
        ref_kind=TEXT,
        gc_code=TEXT,
        gc_rx_nklocalcurrency=TEXT,
        gc_rn_nkcountrycode=TEXT,
        at_code=TEXT,
        ac_code=TEXT,
        ac_chargegroup=TEXT,
        prefix=TEXT,
        ap_code=TEXT,
        ar_code=TEXT,
        rl_code=TEXT,
        rl_portname=TEXT,
        rl_rn_nkcountrycode=TEXT,
        rn_code=TEXT,
        rn_desc=TEXT,
    ),
}

# Maps each ref_kind in ref_code to its primary key alias, followed by its columns.
CODE_TABLES = {
    "COMPANY": ("gc_pk", "gc_code", "gc_rx_nklocalcurrency", "gc_rn_nkcountrycode"),
    "TAX": ("at_pk", "at_code"),
    "CHARGE": ("ac_pk", "ac_code", "ac_chargegroup"),
    "MAP": ("ref_pk", "prefix", "ap_code", "ar_code"),
    "PORT": ("rl_pk", "rl_code", "rl_portname", "rl_rn_nkcountrycode"),
    "COUNTRY": ("rn_pk", "rn_code", "rn_desc"),
}


def get_primary_key(table: str) -> str | None:
    """Return the table's primary key column (unique and non-null), or None if it has none."""
    first_column = SCHEMAS[table].names[0]
    return first_column if first_column.endswith("_pk") else None


def find_table_by_column(column: str) -> str:
    """Return the name of the table that contains ``column``. Column names are unique across tables."""
    return next(table for table, schema in SCHEMAS.items() if column in schema.names)


def _replace_key_type(data_type: DataType, key_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return _build_struct(
            **{
                field.name: _replace_key_type(field.dataType, key_type)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_key_type(data_type.elementType, key_type))
    return key_type if data_type == KEY else data_type


def get_declared_schema(table: str, key_type: DataType = KEY) -> StructType:
    """Return the table's schema with key columns of type ``key_type``, such as ``TEXT`` for UUIDs."""
    return _replace_key_type(SCHEMAS[table], key_type)


def conform_to_schema(df: DataFrame, table: str, key_type: DataType = KEY) -> DataFrame:
    """Select the declared columns of ``table`` in order. Raise ``SourceError`` on a missing column or type mismatch."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString().lower() for field in df.schema
    }
    for field in get_declared_schema(table, key_type):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SourceError(f"{table}.{field.name} is missing")
        if actual_types[field.name] != expected_type:
            raise SourceError(
                f"{table}.{field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    return df.select(*SCHEMAS[table].names)
