SELECT * EXCLUDE (ah_pk, al_pk)
FROM ${keyed_receivable_rows}
WHERE ah_pk IN (SELECT ah_pk FROM acc_transaction_header JOIN org_header ON oh_pk = ah_oh WHERE oh_code = 'KEYACCT')
  AND invoice_date >= TIMESTAMP '2023-04-01 00:00:00' AND invoice_date < TIMESTAMP '2024-10-01 10:00:00'
ORDER BY job_num NULLS FIRST
