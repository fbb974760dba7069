WITH line AS (
    SELECT ah_gc, jh_gs_nkrepsales AS sales_rep, date_trunc('month', ah_invoicedate) AS month, ah_ledger, al_lineamount
    FROM acc_transaction_lines JOIN acc_transaction_header ON ah_pk = al_ah JOIN job_header ON jh_pk = ah_jh
    WHERE ah_ledger IN ('AP', 'AR') AND ah_invoicedate IS NOT NULL
), calendar AS (
    SELECT ah_gc, sales_rep, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM line
    GROUP BY ah_gc, sales_rep
)
SELECT ah_gc, sales_rep, month::DATE AS invoice_month,
       coalesce(sum(al_lineamount) FILTER (ah_ledger = 'AR'), 0) AS revenue,
       -coalesce(sum(al_lineamount) FILTER (ah_ledger = 'AP'), 0) AS cost,
       lag(revenue) OVER (PARTITION BY ah_gc, sales_rep ORDER BY month) AS prior_revenue,
       sum(revenue - cost) OVER (PARTITION BY ah_gc, sales_rep, year(month) ORDER BY month) AS ytd_profit
FROM (FROM line UNION ALL BY NAME FROM calendar)
GROUP BY ah_gc, sales_rep, month
