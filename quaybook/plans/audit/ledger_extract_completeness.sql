SELECT ah_gc, ah_ledger,
       CASE
           WHEN ah_pk IS NULL THEN 'no_document'
           WHEN ah_ledger IS NULL OR ah_ledger NOT IN ('AP', 'AR') THEN 'other_ledger'
           WHEN ah_ledger = 'AR' AND ah_transactiontype IS DISTINCT FROM 'INV' THEN 'not_invoice'
           WHEN ah_gc IS NULL THEN 'no_company'
           WHEN jh_pk IS NULL THEN 'no_job'
           ELSE 'extractable'
       END AS outcome,
       count(*) AS line_count, count(DISTINCT ah_pk) AS document_count, coalesce(sum(al_lineamount), 0) AS net_amount
FROM acc_transaction_lines
LEFT JOIN acc_transaction_header ON ah_pk = al_ah
LEFT JOIN job_header ON jh_pk = ah_jh
GROUP BY ALL
