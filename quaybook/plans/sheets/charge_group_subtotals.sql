SELECT js_pk, charge_group,
       coalesce(sum(os_cost_amount) FILTER (os_cost_currency = 'JPY'), 0) AS total_os_cost_amount_jpy,
       coalesce(sum(local_cost_amount) FILTER (os_cost_currency <> 'JPY'), 0) AS total_local_cost_amount_jpy,
       total_os_cost_amount_jpy AS cost_sub_total,
       coalesce(sum(os_sell_amount) FILTER (os_sell_currency = 'JPY'), 0) AS total_os_sell_amount_jpy,
       coalesce(sum(local_sell_amount) FILTER (os_sell_currency <> 'JPY'), 0) AS total_sell_local_amount_jpy,
       coalesce(sum(local_sell_amount), 0) AS sell_sub_total,
       sum(sum(local_sell_amount)) OVER (PARTITION BY js_pk) AS grand_total_sell,
       sum(sum(local_cost_amount)) OVER (PARTITION BY js_pk) AS grand_total_cost
FROM ${charge_details}
JOIN job_shipment USING (js_pk)
GROUP BY js_pk, charge_group
