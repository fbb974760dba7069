WITH accrual AS (
    SELECT jr_gc, jr_jh, side, amount, date_trunc('month', js_e_dep)::DATE AS since,
           date_trunc('month', ah_postdate)::DATE AS until
    FROM (
        SELECT jr_gc, jr_jh, unnest(['cost', 'sell']) AS side, unnest([jr_localcostamt, jr_localsellamt]) AS amount,
               unnest([jr_al_apline, jr_al_arline]) AS line_pk
        FROM job_charge
    )
    JOIN job_header ON jh_pk = jr_jh
    JOIN job_shipment ON js_pk = jh_parentid
    LEFT JOIN acc_transaction_lines ON al_pk = line_pk
    LEFT JOIN acc_transaction_header ON ah_pk = al_ah
    WHERE amount <> 0 AND since IS NOT NULL AND (until IS NULL OR until > since)
), months AS (
    SELECT DISTINCT jr_gc AS company, side, unnest([since, until]) AS month FROM accrual
)
SELECT jr_gc, accrual.side, month,
       coalesce(sum(amount) FILTER (since < month AND (until IS NULL OR until >= month)), 0) AS opening,
       coalesce(sum(amount) FILTER (since = month), 0) AS accrued,
       coalesce(sum(amount) FILTER (until = month), 0) AS released,
       coalesce(sum(amount) FILTER (until IS NULL OR until > month), 0) AS closing,
       count(DISTINCT jr_jh) FILTER (until IS NULL OR until > month) AS open_jobs
FROM accrual JOIN months ON company IS NOT DISTINCT FROM jr_gc AND months.side = accrual.side AND since <= month
GROUP BY ALL
