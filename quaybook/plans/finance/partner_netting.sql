SELECT ah_gc, ah_oh, al_rx_nktransactioncurrency AS currency,
       date_trunc('month', ah_invoicedate)::DATE AS invoice_month, oh_code,
       coalesce(sum(al_osamount) FILTER (ah_ledger = 'AR'), 0) AS receivable,
       -coalesce(sum(al_osamount) FILTER (ah_ledger = 'AP'), 0) AS payable,
       greatest(least(receivable, payable), 0) AS offset_amount,
       receivable - payable AS balance
FROM acc_transaction_lines JOIN acc_transaction_header ON ah_pk = al_ah JOIN org_header ON oh_pk = ah_oh
WHERE ah_ledger IN ('AP', 'AR') AND ah_gc IS NOT NULL AND ah_invoicedate IS NOT NULL AND currency IS NOT NULL
GROUP BY ah_gc, ah_oh, currency, invoice_month, oh_code
HAVING count(DISTINCT ah_ledger) = 2
