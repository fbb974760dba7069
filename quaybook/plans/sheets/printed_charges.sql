-- Prints "sheet_row", which the enclosing statement defines: charge details joined to routing rows.
WITH summed AS (
    SELECT *,
           [format('{:,.2f}', round(amount, 2)) FOR amount IN [
               os_cost_amount, local_cost_amount,
               coalesce(sum(os_cost_amount) FILTER (os_cost_currency = 'JPY') OVER same_group, 0),
               coalesce(sum(local_cost_amount) FILTER (os_cost_currency <> 'JPY') OVER same_group, 0),
               sum(local_cost_amount) OVER same_shipment]] AS cost,
           [format('{:,.2f}', round(amount, 2)) FOR amount IN [
               os_sell_amount, local_sell_amount,
               coalesce(sum(os_sell_amount) FILTER (os_sell_currency = 'JPY') OVER same_group, 0),
               coalesce(sum(local_sell_amount) FILTER (os_sell_currency <> 'JPY') OVER same_group, 0),
               sum(local_sell_amount) OVER same_shipment,
               coalesce(sum(local_sell_amount) OVER same_group, 0)]] AS sell
    FROM sheet_row
    WINDOW same_group AS (PARTITION BY js_pk, charge_group), same_shipment AS (PARTITION BY js_pk)
), parts AS (
    SELECT DISTINCT * EXCLUDE (jr_jh) FROM ${charge_description_parts}
)
SELECT js_pk, charge_desc, ap_transaction_num, ar_transaction_num, charge_code, charge_group, job_num,
       cost[1] AS os_cost_amount, os_cost_currency, local_cost_currency, cost[2] AS local_cost_amount,
       os_cost_tax_amount, ap_posting_status, creditor_code, creditor_name, cost_tax_code,
       cost[3] AS total_os_cost_amount_jpy, cost[4] AS total_local_cost_amount_jpy, cost[3] AS cost_sub_total,
       cost_desc, quantity, unit_price,
       sell[1] AS os_sell_amount, os_sell_currency, local_sell_currency, sell[2] AS local_sell_amount,
       os_sell_tax_amount, ar_posting_status, debtor_code, debtor_name, sell_tax_code,
       sell[3] AS total_os_sell_amount_jpy, sell[4] AS total_sell_local_amount_jpy, sell[6] AS sell_sub_total,
       sell[5] AS grand_total_sell, cost[5] AS grand_total_cost,
       consol_no, consol_master_bill_num, consol_agent_type, consol_mode, consol_transport_mode,
       receiving_agent_code, sending_agent_code,
       ['CROSS', 'EXP', 'IMP', 'DOM'][
           1 + if(js_rl_nkorigin[:2] = company_country, 1, 0) + if(js_rl_nkdestination[:2] = company_country, 2, 0)
       ] AS shipment_direction,
       vessel, voyage, js_uniqueconsignref AS shipment_no, js_housebill AS house_bill,
       js_rl_nkorigin AS shipment_origin, js_rl_nkdestination AS shipment_destination,
       js_e_dep AS shipment_etd, js_e_arv AS shipment_eta,
       js_transportmode AS shipment_transport_mode, js_packingmode AS shipment_container_mode
FROM summed
JOIN job_shipment USING (js_pk)
LEFT JOIN parts USING (charge_desc)
