WITH used AS (
    SELECT ah_gc, regexp_extract(ah_transactionnum, '^[A-Za-z]*') AS series,
           regexp_extract(ah_transactionnum, '[0-9]+')::BIGINT AS counter, count(*) AS uses
    FROM acc_transaction_header
    WHERE ah_ledger = 'AR' AND ah_gc IS NOT NULL AND regexp_full_match(ah_transactionnum, '[A-Za-z]*[0-9]{1,18}')
    GROUP BY ALL
)
SELECT ah_gc, series, 'gap' AS finding, counter + 1 AS first_number,
       lead(counter) OVER (PARTITION BY ah_gc, series ORDER BY counter) - 1 AS last_number,
       last_number - counter AS size
FROM used
QUALIFY size > 0
UNION ALL
SELECT ah_gc, series, 'reused', counter, counter, uses FROM used WHERE uses > 1
