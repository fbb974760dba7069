-- Lines with their job's first rate. DuckDB divides decimals as doubles, so the quotient uses integers.
WITH first_rate AS (
    SELECT * FROM job_ex_rate
    QUALIFY row_number() OVER (PARTITION BY jf_jh, jf_rx_nkratecurrency ORDER BY jf_pk) = 1
), scaled AS (
    SELECT *,
           (abs(al_lineamount)::DECIMAL(38, 4) * 10000)::HUGEINT AS amount_units,
           (abs(nullif(jf_baserate, 0))::DECIMAL(38, 9) * 1000000000)::HUGEINT AS rate_units
    FROM acc_transaction_lines
    JOIN acc_transaction_header ON ah_pk = al_ah
    JOIN job_header ON jh_pk = ah_jh
    LEFT JOIN first_rate ON jf_jh = jh_pk AND jf_rx_nkratecurrency = al_rx_nktransactioncurrency
)
SELECT *,
       (sign(al_lineamount) * sign(jf_baserate)
           * ((2000000000 * amount_units + rate_units) // (2 * rate_units)))::DECIMAL(34, 0) * 0.0001 AS quotient
FROM scaled
