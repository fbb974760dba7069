SELECT ah_pk, ah_gc, ah_oh, ah_postdate, net_amount + tax_amount AS amount,
       row_number() OVER statement AS position,
       sum(amount) OVER statement AS running_total,
       sum(amount) OVER (PARTITION BY ah_gc, ah_oh ORDER BY ah_postdate::DATE
                         RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS last_30_days
FROM ${documents_with_amounts}
WHERE ah_ledger = 'AR' AND ah_gc IS NOT NULL AND ah_oh IS NOT NULL AND ah_postdate IS NOT NULL
WINDOW statement AS (PARTITION BY ah_gc, ah_oh ORDER BY ah_postdate, ah_pk)
