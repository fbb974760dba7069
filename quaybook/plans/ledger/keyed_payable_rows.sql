SELECT ah_pk, al_pk, invoice_date, invoice_num, cost_curr, charge_desc, local_tax_amount,
       abs(line_total) AS line_total, tax_code, charge_code, job_num, sales,
       payable_account AS clean_customs_reg_no,
       coalesce(ap_mapped_code, 'ERROR') AS charge_mapped_code,
       abs(local_amount) AS local_amount, base_rate, invoice_terms, todays_rate,
       ap_tax_code AS mapped_tax_code
FROM ${company_ledger_rows}
WHERE ah_ledger = 'AP'
