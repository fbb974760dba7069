SELECT jf_jh, jf_rx_nkratecurrency AS currency,
       min(jf_pk) AS first_jf_pk, first(jf_baserate ORDER BY jf_pk) AS first_rate,
       max(jf_pk) AS last_jf_pk, last(jf_baserate ORDER BY jf_pk) AS last_rate,
       count(*) AS rate_rows
FROM job_ex_rate
WHERE jf_jh IS NOT NULL
GROUP BY ALL
