SELECT * EXCLUDE (ah_pk, al_pk)
FROM ${keyed_payable_rows}
WHERE ah_pk IN (SELECT ah_pk FROM acc_transaction_header JOIN org_header ON oh_pk = ah_oh WHERE oh_code = 'CARRIER1')
  AND year(invoice_date) IN (2023, 2024)
ORDER BY job_num NULLS FIRST
