WITH document AS (
    SELECT *, date_trunc('month', ah_invoicedate)::DATE AS invoice_month,
           date_trunc('month', ah_postdate)::DATE AS post_month,
           cume_dist() OVER (PARTITION BY ah_gc, ah_ledger, invoice_month ORDER BY post_month) AS share_posted
    FROM ${documents_with_amounts}
    WHERE ah_ledger IN ('AP', 'AR') AND ah_invoicedate IS NOT NULL AND ah_postdate IS NOT NULL
)
SELECT ah_gc, ah_ledger, invoice_month, post_month, count(*) AS document_count, sum(net_amount) AS net_amount,
       max(ah_postdate::DATE - ah_invoicedate::DATE)::INT AS max_lag_days, share_posted
FROM document
GROUP BY ALL
