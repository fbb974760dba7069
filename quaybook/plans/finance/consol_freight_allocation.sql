WITH member AS (
    SELECT job_shipment_pk AS js_pk, jr_gc, jk_pk, greatest(equivalent_weight, 0) AS weight_kg,
           coalesce(sum(jr_localcostamt), 0) AS booked_cost
    FROM job_charge
    JOIN ref_code ON ref_kind = 'CHARGE' AND ref_pk = jr_ac
    JOIN job_header ON jh_pk = jr_jh
    JOIN ${shipment_cargo_measures} ON job_shipment_pk = jh_parentid
    JOIN (FROM job_con_ship_link QUALIFY jn_pk = min(jn_pk) OVER (PARTITION BY jn_js)) ON jn_js = jh_parentid
    JOIN job_consol ON jk_pk = jn_jk
    WHERE ac_chargegroup = 'FRT' AND jr_gc IS NOT NULL
    GROUP BY ALL
), shared AS (
    SELECT *, (sum(booked_cost) OVER pool * 10000)::HUGEINT AS pool_units,
           (sum(weight_kg) OVER pool * 1000)::HUGEINT AS pool_grams,
           if(pool_grams = 0, pool_units // (100 * count(*) OVER pool),
              pool_units * (weight_kg * 1000)::HUGEINT // (100 * pool_grams))::DECIMAL(34, 0) * 0.01 AS share
    FROM member
    WINDOW pool AS (PARTITION BY jk_pk, jr_gc)
)
SELECT js_pk, jr_gc, jk_pk, weight_kg, booked_cost,
       (share + if(row_number() OVER (PARTITION BY jk_pk, jr_gc ORDER BY weight_kg DESC, js_pk) = 1,
                   sum(booked_cost - share) OVER (PARTITION BY jk_pk, jr_gc), 0))::DECIMAL(38, 4) AS allocated_cost
FROM shared
