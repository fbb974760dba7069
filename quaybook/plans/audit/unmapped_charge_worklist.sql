SELECT ah_gc, ah_ledger, charge_code,
       count(*) AS line_count, count(DISTINCT ah_pk) AS document_count,
       coalesce(sum(abs(al_lineamount)), 0) AS gross_amount,
       min(ah_invoicedate) AS first_invoice_date, max(ah_invoicedate) AS last_invoice_date
FROM acc_transaction_lines
JOIN ${ledger_line_export_codes} USING (al_pk)
JOIN acc_transaction_header ON ah_pk = al_ah
JOIN job_header ON jh_pk = ah_jh
WHERE (ah_ledger = 'AP' AND ap_mapped_code = 'ERROR')
   OR (ah_ledger = 'AR' AND ah_transactiontype = 'INV' AND ar_error = 'ERROR')
GROUP BY ALL
