SELECT ah_gc, al_rx_nktransactioncurrency AS currency,
       date_trunc('week', ah_invoicedate::DATE + CASE
           WHEN ah_invoiceterm = 'COD' THEN 0
           WHEN ah_invoiceterm = 'INV' AND ah_invoicetermdays BETWEEN 0 AND 999 THEN ah_invoicetermdays
       END)::DATE AS due_week,
       coalesce(sum(al_osamount) FILTER (ah_ledger = 'AR'), 0) AS receivable,
       -coalesce(sum(al_osamount) FILTER (ah_ledger = 'AP'), 0) AS payable,
       receivable - payable AS net_cash,
       count(DISTINCT ah_pk) AS document_count
FROM acc_transaction_lines JOIN acc_transaction_header ON ah_pk = al_ah
WHERE ah_ledger IN ('AP', 'AR')
GROUP BY ah_gc, currency, due_week
