"""Row builders for test tables. By default, rows belong to the same company, job and shipment."""

COMPANY = dict(
    ref_pk=100,
    ref_kind="COMPANY",
    gc_code="MY1",
    gc_rx_nklocalcurrency="MYR",
    gc_rn_nkcountrycode="MY",
)
JOB = dict(jh_pk=1, jh_parentid=1, jh_jobnum="J1")


def charge_code(key, code, group=None):
    return dict(ref_pk=key, ref_kind="CHARGE", ac_code=code, ac_chargegroup=group)


def map_rule(key, prefix):
    return dict(
        ref_pk=key,
        ref_kind="MAP",
        prefix=prefix,
        ap_code=f"AP-{key}",
        ar_code=f"AR-{key}",
    )


def document(key, ledger, kind="INV", **overrides):
    return (
        dict(
            ah_pk=key,
            ah_jh=1,
            ah_gc=COMPANY["ref_pk"],
            ah_ledger=ledger,
            ah_transactiontype=kind,
        )
        | overrides
    )


def line(key, document_key, currency="MYR", **overrides):
    return (
        dict(al_pk=key, al_ah=document_key, al_rx_nktransactioncurrency=currency)
        | overrides
    )


def job(key, shipment_key):
    return dict(jh_pk=key, jh_parentid=shipment_key)


def job_rate(key, currency, rate, **overrides):
    return (
        dict(jf_pk=key, jf_jh=1, jf_rx_nkratecurrency=currency, jf_baserate=rate)
        | overrides
    )


def charge(amount=None, currency=None, local=None, **overrides):
    """Build a charge row with the same currency and amounts on the cost and sell sides."""
    local = amount if local is None else local
    cost = dict(
        jr_rx_nkcostcurrency=currency, jr_oscostamt=amount, jr_localcostamt=local
    )
    sell = dict(
        jr_rx_nksellcurrency=currency, jr_ossellamt=amount, jr_localsellamt=local
    )
    return dict(jr_jh=1, jr_gc=COMPANY["ref_pk"], **cost, **sell) | overrides


def shipment(key, **overrides):
    return (
        dict(
            js_pk=key,
            js_uniqueconsignref=f"S{key}",
            js_iscancelled=False,
            js_isforwardregistered=True,
        )
        | overrides
    )


def link(key, shipment_key, consol_key):
    return dict(jn_pk=key, jn_js=shipment_key, jn_jk=consol_key)


def leg(order, load_port=None, discharge_port=None, **overrides):
    return (
        dict(
            parent_type="CON",
            leg_order=order,
            jw_rl_nkloadport=load_port,
            jw_rl_nkdiscport=discharge_port,
        )
        | overrides
    )
