WITH pair AS (
    SELECT jh_pk, jf_rx_nkratecurrency AS currency,
           first(jf_baserate ORDER BY jf_pk) AS extract_rate,
           last(jf_baserate ORDER BY jf_pk) AS header_rate,
           count(*) AS rate_rows
    FROM job_ex_rate JOIN job_header ON jh_pk = jf_jh
    WHERE jf_rx_nkratecurrency IS NOT NULL
    GROUP BY ALL
)
SELECT pair.*, count(al_pk) AS line_count, coalesce(sum(abs(al_lineamount)), 0) AS gross_amount
FROM pair
LEFT JOIN acc_transaction_header ON ah_jh = jh_pk
LEFT JOIN acc_transaction_lines ON al_ah = ah_pk AND al_rx_nktransactioncurrency = currency
WHERE extract_rate IS DISTINCT FROM header_rate
GROUP BY ALL
