SELECT js_pk, coalesce(headers, 0) AS header_rows, coalesce(charges, 0) AS charge_rows,
       grand_total_sell, grand_total_cost,
       CASE WHEN charge_rows = 0 THEN 'header_only' WHEN header_rows = 0 THEN 'charges_only'
            ELSE 'complete' END AS content
FROM (SELECT job_shipment_pk AS js_pk, count(*) AS headers FROM ${shipment_header_sheet} GROUP BY ALL)
FULL JOIN (SELECT js_pk, grand_total_sell, grand_total_cost, count(*) AS charges
           FROM ${keyed_charge_sheet} GROUP BY ALL) USING (js_pk)
