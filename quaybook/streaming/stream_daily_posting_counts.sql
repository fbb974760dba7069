SELECT ah_gc, ah_ledger, ah_invoicedate::DATE AS invoice_day,
       count(*) AS document_count,
       count(*) FILTER (ah_transactiontype = 'CRD') AS credit_notes,
       count(*) - count(ah_postdate) AS unposted,
       count(*) FILTER (ah_postdate::DATE - ah_invoicedate::DATE > 30) AS posted_late,
       max(ah_postdate) AS last_post_date
FROM acc_transaction_header
WHERE ah_invoicedate IS NOT NULL
GROUP BY ALL
