WITH line AS (
    SELECT al_pk, ah_gc, abs(al_lineamount)::DECIMAL(38, 4) AS amount,
           sum(amount) OVER (PARTITION BY ah_gc ORDER BY al_pk) AS running_amount
    FROM acc_transaction_lines JOIN acc_transaction_header ON ah_pk = al_ah
    WHERE ah_ledger = 'AP' AND ah_gc IS NOT NULL AND al_lineamount <> 0
), point AS (
    SELECT ah_gc, total * unnest(range(1, 400, 2)) AS point_times_400
    FROM (SELECT ah_gc, sum(amount) AS total FROM line GROUP BY ah_gc)
)
SELECT line.*, count(*)::INT AS hits
FROM line JOIN point USING (ah_gc)
WHERE (running_amount - amount) * 400 < point_times_400 AND point_times_400 <= running_amount * 400
GROUP BY ALL
