WITH arrival AS (
    SELECT owner_pk, owner_code, jw_eta, (epoch_us(jw_ata) - epoch_us(jw_eta)) // 60000000 AS delay
    FROM ${consol_legs}
    LEFT JOIN ${address_owners} ON address = jk_oa_shippinglineaddress
    WHERE delay IS NOT NULL
)
SELECT owner_pk AS carrier_pk, date_trunc('month', jw_eta)::DATE AS eta_month, owner_code AS carrier,
       count(*) AS leg_count,
       count(*) FILTER (delay <= 1440) / count(*) AS on_time_share,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay
FROM arrival
GROUP BY carrier_pk, eta_month, carrier
