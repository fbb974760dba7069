WITH observed AS (
    SELECT jr_oh_costaccount, jr_ac, jr_rx_nkcostcurrency AS currency, date_trunc('month', js_e_dep)::DATE AS month,
           price_value, count(*) AS times
    FROM job_charge
    JOIN ${described_numbers} USING (jr_desc)
    JOIN job_header ON jh_pk = jr_jh
    JOIN job_shipment ON js_pk = jh_parentid
    GROUP BY ALL
), monthly AS (
    SELECT jr_oh_costaccount, jr_ac, currency, month,
           first(price_value ORDER BY times DESC, price_value) AS price, sum(times) AS times
    FROM observed
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY jr_oh_costaccount, jr_ac, currency ORDER BY month)
            - row_number() OVER (PARTITION BY jr_oh_costaccount, jr_ac, currency, price ORDER BY month) AS run
    FROM monthly
)
SELECT jr_oh_costaccount, jr_ac, currency, min(month) AS valid_from,
       lead(valid_from) OVER (PARTITION BY jr_oh_costaccount, jr_ac, currency ORDER BY valid_from) AS valid_to,
       price, sum(times)::BIGINT AS charge_count
FROM numbered
GROUP BY jr_oh_costaccount, jr_ac, currency, price, run
