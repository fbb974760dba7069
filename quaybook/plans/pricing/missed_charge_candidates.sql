WITH shipment AS (
    SELECT js_pk, consignor_pk, js_transportmode,
           count(*) OVER (PARTITION BY consignor_pk, js_transportmode) AS peer_count
    FROM job_shipment JOIN ${shipment_parties} ON job_shipment_pk = js_pk
    WHERE NOT js_iscancelled
), billed AS (
    SELECT DISTINCT jh_parentid AS js_pk, ac_chargegroup AS charge_group
    FROM job_charge JOIN job_header ON jh_pk = jr_jh JOIN ref_code ON ref_kind = 'CHARGE' AND ref_pk = jr_ac
    WHERE jr_localsellamt > 0 AND ac_chargegroup IS NOT NULL
), habit AS (
    SELECT consignor_pk, js_transportmode, charge_group, count(*) AS billed_count
    FROM shipment JOIN billed USING (js_pk)
    GROUP BY ALL
)
SELECT js_pk, charge_group, consignor_pk, peer_count, billed_count
FROM shipment
JOIN habit USING (consignor_pk, js_transportmode)
ANTI JOIN billed USING (js_pk, charge_group)
WHERE peer_count >= 5 AND billed_count >= 0.8 * peer_count
