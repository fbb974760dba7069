WITH charged AS (
    SELECT js_pk,
           (SELECT count(*) FROM job_con_ship_link WHERE jn_js = js_pk) AS link_count,
           (SELECT count(*) FROM job_header WHERE jh_parentid = js_pk) AS job_count,
           js_pk IN (SELECT js_pk FROM ${active_shipments}) AS has_header,
           coalesce(sum(jr_localsellamt), 0) AS true_sell,
           coalesce(sum(jr_localcostamt), 0) AS true_cost
    FROM job_charge JOIN job_header ON jh_pk = jr_jh JOIN job_shipment ON js_pk = jh_parentid
    GROUP BY js_pk
)
SELECT *, true_sell * greatest(link_count - 1, 0) AS excess_sell, true_cost * greatest(link_count - 1, 0) AS excess_cost
FROM charged
WHERE link_count > 1 OR job_count > 1 OR NOT has_header
