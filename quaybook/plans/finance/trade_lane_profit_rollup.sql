WITH charge AS (
    SELECT *, js_rl_nkorigin[:2] AS origin, js_rl_nkdestination[:2] AS destination,
           ['CROSS', 'EXP', 'IMP', 'DOM'][
               1 + if(origin = gc_rn_nkcountrycode, 1, 0) + if(destination = gc_rn_nkcountrycode, 2, 0)] AS heading,
           unnest([1, 2, 3, 4]) AS depth
    FROM job_charge
    JOIN job_header ON jh_pk = jr_jh
    JOIN job_shipment ON js_pk = jh_parentid
    JOIN ref_code ON ref_kind = 'COMPANY' AND ref_pk = jr_gc
    WHERE NOT js_iscancelled
)
SELECT depth, jr_gc, if(depth > 1, heading, NULL) AS direction, if(depth > 2, js_transportmode, NULL) AS transport_mode,
       if(depth > 3, origin, NULL) AS origin_country, if(depth > 3, destination, NULL) AS dest_country,
       count(DISTINCT js_pk) AS shipment_count,
       coalesce(sum(jr_localsellamt), 0) AS revenue, coalesce(sum(jr_localcostamt), 0) AS cost, revenue - cost AS profit
FROM charge
GROUP BY depth, jr_gc, direction, transport_mode, origin_country, dest_country
