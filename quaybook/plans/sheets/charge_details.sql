-- Every charge with what it points at, after the keys that the sheet needs.
WITH posted AS (
    SELECT al_pk, ah_transactionnum FROM acc_transaction_lines JOIN acc_transaction_header ON ah_pk = al_ah
), tax AS (
    SELECT ref_pk, at_code FROM ref_code WHERE ref_kind = 'TAX'
)
SELECT jh_parentid AS js_pk, jr_gc, company.gc_code, company.gc_rn_nkcountrycode AS company_country,
       jr_jh, jr_desc AS charge_desc,
       (SELECT ah_transactionnum FROM posted WHERE al_pk = jr_al_apline) AS ap_transaction_num,
       (SELECT ah_transactionnum FROM posted WHERE al_pk = jr_al_arline) AS ar_transaction_num,
       code.ac_code AS charge_code, code.ac_chargegroup AS charge_group, jh_jobnum AS job_num,
       jr_oscostamt AS os_cost_amount, jr_rx_nkcostcurrency AS os_cost_currency,
       company.gc_rx_nklocalcurrency AS local_cost_currency, jr_localcostamt AS local_cost_amount,
       jr_oscostgstamt AS os_cost_tax_amount, jr_aplinepostingstatus AS ap_posting_status,
       (SELECT oh_code FROM org_header WHERE oh_pk = jr_oh_costaccount) AS creditor_code,
       (SELECT oh_fullname FROM org_header WHERE oh_pk = jr_oh_costaccount) AS creditor_name,
       (SELECT tax.at_code FROM tax WHERE tax.ref_pk = jr_at_costgstrate) AS cost_tax_code,
       jr_ossellamt AS os_sell_amount, jr_rx_nksellcurrency AS os_sell_currency,
       company.gc_rx_nklocalcurrency AS local_sell_currency, jr_localsellamt AS local_sell_amount,
       jr_ossellwhtamt AS os_sell_tax_amount, jr_arlinepostingstatus AS ar_posting_status,
       (SELECT oh_code FROM org_header WHERE oh_pk = jr_oh_sellaccount) AS debtor_code,
       (SELECT oh_fullname FROM org_header WHERE oh_pk = jr_oh_sellaccount) AS debtor_name,
       (SELECT tax.at_code FROM tax WHERE tax.ref_pk = jr_at_sellgstrate) AS sell_tax_code
FROM job_charge
LEFT JOIN job_header ON jh_pk = jr_jh
LEFT JOIN ref_code AS code ON code.ref_kind = 'CHARGE' AND code.ref_pk = jr_ac
LEFT JOIN ref_code AS company ON company.ref_kind = 'COMPANY' AND company.ref_pk = jr_gc
