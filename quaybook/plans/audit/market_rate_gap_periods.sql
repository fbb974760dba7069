WITH unrated AS (
    SELECT currency, al_ah, post_date::DATE AS day,
           day - (dense_rank() OVER (PARTITION BY currency ORDER BY day))::INT AS run
    FROM ${ledger_line_market_rate} JOIN acc_transaction_lines USING (al_pk)
    WHERE todays_rate IS NULL AND currency IS NOT NULL AND post_date IS NOT NULL
)
SELECT currency, min(day) AS first_day, max(day) AS last_day,
       count(*) AS line_count, count(DISTINCT al_ah) AS document_count
FROM unrated
GROUP BY currency, run
