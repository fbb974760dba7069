SELECT ah_pk, al_pk, invoice_date, invoice_num, cost_curr, charge_desc, local_tax_amount,
       line_total, tax_code, charge_code, job_num, sales,
       if(ar_mapped_code IS NULL, 'ERROR', NULL) AS charge_mapped_code_error,
       ar_mapped_code AS charge_mapped_code, local_amount, base_rate,
       receivable_account AS clean_customs_reg_no, invoice_terms, todays_rate,
       ar_tax_code AS mapped_tax_code
FROM ${company_ledger_rows}
WHERE ah_ledger = 'AR' AND ah_transactiontype = 'INV'
