WITH charge_side AS (
    SELECT jr_jh, jr_gc, 'cost' AS side, jr_localcostamt AS amount, jr_al_apline AS line_pk FROM job_charge
    UNION ALL
    SELECT jr_jh, jr_gc, 'sell', jr_localsellamt, jr_al_arline FROM job_charge
), aged AS (
    SELECT charge_side.*, DATE '2024-12-31' - js_e_dep::DATE AS age
    FROM charge_side
    LEFT JOIN acc_transaction_lines ON al_pk = line_pk
    LEFT JOIN acc_transaction_header ON ah_pk = al_ah
    LEFT JOIN job_header ON jh_pk = jr_jh
    LEFT JOIN job_shipment ON js_pk = jh_parentid
    WHERE amount <> 0 AND (ah_postdate < TIMESTAMP '2025-01-01') IS NOT TRUE
)
SELECT jr_gc, side,
       CASE
           WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
           WHEN age <= 90 THEN '61-90' WHEN age > 90 THEN 'over 90' ELSE 'undated'
       END AS age_band,
       count(*) AS charge_count, count(DISTINCT jr_jh) AS job_count, sum(amount) AS open_amount
FROM aged
GROUP BY ALL
