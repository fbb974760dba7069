SELECT translate(trim(xv_data, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS invoice_no,
       count(DISTINCT js_pk) AS shipment_count,
       count(*) AS mention_count,
       first(js_pk ORDER BY js_e_dep NULLS LAST, js_pk) AS first_js_pk,
       min(js_e_dep) AS first_departure,
       max(js_e_dep) AS last_departure
FROM custom_addon_value
JOIN job_shipment ON js_pk = xv_parentid
WHERE starts_with(xv_name, 'Shipper''s Commercial Invoice ') AND regexp_matches(xv_data, '[0-9]')
GROUP BY invoice_no
HAVING shipment_count > 1
