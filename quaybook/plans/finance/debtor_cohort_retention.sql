WITH invoice AS (
    SELECT ah_oh, date_trunc('month', ah_invoicedate)::DATE AS month,
           min(month) OVER (PARTITION BY ah_oh) AS cohort_month
    FROM acc_transaction_header
    WHERE ah_ledger = 'AR' AND ah_transactiontype = 'INV' AND ah_oh IS NOT NULL AND ah_invoicedate IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(DISTINCT ah_oh) AS active_debtors, count(*) AS invoice_count,
       first_value(active_debtors) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_size,
       active_debtors / cohort_size AS retention
FROM invoice
GROUP BY cohort_month, months_since
