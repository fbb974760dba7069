SELECT js_pk, jr_gc, count(*) AS charge_count, sum(jr_localsellamt) AS total_sell, sum(jr_localcostamt) AS total_cost,
       coalesce(total_sell, 0) - coalesce(total_cost, 0) AS profit
FROM job_charge JOIN job_header ON jh_pk = jr_jh JOIN job_shipment ON js_pk = jh_parentid
GROUP BY js_pk, jr_gc
