SELECT ah_gc, date_trunc('month', ah_invoicedate)::DATE AS invoice_month, al_rx_nktransactioncurrency AS currency,
       count(*) AS line_count, count(*) FILTER (al_osamount > 0) AS credit_lines,
       sum(abs(al_osamount)) AS exported_amount, -sum(al_osamount) AS owed_amount,
       2 * sum(al_osamount) FILTER (al_osamount > 0) AS overstatement
FROM acc_transaction_lines JOIN acc_transaction_header ON ah_pk = al_ah JOIN job_header ON jh_pk = ah_jh
WHERE ah_ledger = 'AP' AND ah_gc IS NOT NULL
GROUP BY ALL
HAVING credit_lines > 0
