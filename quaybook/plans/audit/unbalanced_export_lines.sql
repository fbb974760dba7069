-- Inside "gross", each line's net amount is shadowed by its net amount plus tax, and every company's books are in MYR.
WITH gross_lines AS (
    SELECT * REPLACE (coalesce(al_lineamount, 0) + coalesce(al_gstvat, 0) AS al_lineamount) FROM acc_transaction_lines
), exporting_companies AS (
    SELECT * REPLACE ('MYR' AS gc_rx_nklocalcurrency) FROM ref_code
), gross AS (
    WITH acc_transaction_lines AS (FROM gross_lines), ref_code AS (FROM exporting_companies)
    FROM ${ledger_line_conversion}
)
SELECT al_pk, ah_pk, ah_gc, al_rx_nktransactioncurrency AS currency, rate_status, base_rate,
       coalesce(al_osamount, 0) AS line_total, local_amount AS expected_total
FROM gross JOIN acc_transaction_lines USING (al_pk) JOIN acc_transaction_header USING (ah_pk)
WHERE (ah_ledger = 'AP' OR (ah_ledger = 'AR' AND ah_transactiontype = 'INV')) AND ah_gc IS NOT NULL
  AND abs(line_total - expected_total) > greatest(1, 0.01 * abs(expected_total))
