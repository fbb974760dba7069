-- What both extracts are cut from: company MY1's documents that have a job, line by line.
SELECT document.ah_pk, line.al_pk, ah_ledger, ah_transactiontype, ah_oh, ah_postdate,
       ah_invoicedate AS invoice_date,
       ah_transactionnum AS invoice_num,
       al_rx_nktransactioncurrency AS cost_curr,
       al_desc AS charge_desc,
       al_gstvat AS local_tax_amount,
       al_osamount AS line_total,
       at_code AS tax_code,
       jh_jobnum AS job_num,
       jh_gs_nkrepsales AS sales,
       coalesce(foreign_line.quotient, al_lineamount)::DECIMAL(38, 4) AS local_amount,
       coalesce(foreign_line.jf_baserate, 1)::DECIMAL(18, 9) AS base_rate,
       charge_code, ap_mapped_code, ar_mapped_code, ap_tax_code, ar_tax_code,
       payable_account, receivable_account, invoice_terms, todays_rate
FROM acc_transaction_header AS document
JOIN job_header ON jh_pk = ah_jh
JOIN ${document_accounts_and_terms} USING (ah_pk)
LEFT JOIN acc_transaction_lines AS line ON al_ah = document.ah_pk
LEFT JOIN (
    SELECT al_pk, quotient, jf_baserate FROM ${lines_at_job_rate} WHERE al_rx_nktransactioncurrency <> 'MYR'
) AS foreign_line USING (al_pk)
LEFT JOIN ${ledger_line_market_rate} USING (al_pk)
LEFT JOIN ${ledger_line_export_codes} USING (al_pk)
LEFT JOIN ${exported_tax_codes} ON at_pk = al_at
WHERE ah_gc IN (SELECT ref_pk FROM ref_code WHERE ref_kind = 'COMPANY' AND gc_code = 'MY1')
