SELECT js_pk AS job_shipment_pk,
       min(xv_data) FILTER (xv_name = 'Remarks') AS remarks,
       min(xv_data) FILTER (xv_name = 'Burden Code') AS burden_code,
       string_agg(xv_data, ', ' ORDER BY xv_name, xv_data)
           FILTER (starts_with(xv_name, 'Shipper''s Commercial Invoice ')) AS transaction_num
FROM job_shipment
LEFT JOIN custom_addon_value ON xv_parentid = js_pk
GROUP BY js_pk
