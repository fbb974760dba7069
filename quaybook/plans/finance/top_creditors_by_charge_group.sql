WITH creditor AS (
    SELECT jr_gc, ac_chargegroup AS charge_group, oh_pk, oh_code,
           sum(jr_localcostamt) AS spend, count(*) AS charge_count
    FROM job_charge
    JOIN org_header ON oh_pk = jr_oh_costaccount
    LEFT JOIN ref_code ON ref_kind = 'CHARGE' AND ref_pk = jr_ac
    WHERE jr_gc IS NOT NULL
    GROUP BY ALL
    HAVING spend > 0
)
SELECT jr_gc, charge_group,
       (row_number() OVER (PARTITION BY jr_gc, charge_group ORDER BY spend DESC, oh_pk))::INT AS position,
       oh_pk, oh_code, spend, charge_count, spend / sum(spend) OVER (PARTITION BY jr_gc, charge_group) AS share
FROM creditor
QUALIFY position <= 5
