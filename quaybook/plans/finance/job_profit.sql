SELECT jh_pk, jr_gc, jh_jobnum AS job_num, count(*) AS charge_count,
       coalesce(sum(jr_localsellamt), 0) AS revenue,
       coalesce(sum(jr_localcostamt), 0) AS cost,
       revenue - cost AS profit,
       coalesce(sum(jr_localsellamt) FILTER (jr_al_arline IS NULL), 0) AS unbilled_revenue,
       coalesce(sum(jr_localcostamt) FILTER (jr_al_apline IS NULL), 0) AS accrued_cost,
       if(revenue > 0, profit / revenue, NULL) AS margin
FROM job_charge JOIN job_header ON jh_pk = jr_jh
GROUP BY jh_pk, jr_gc, job_num
