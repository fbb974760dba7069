WITH exported AS (
    SELECT 'AP' AS ledger, charge_mapped_code = 'ERROR' AS held, * FROM ${keyed_payable_rows}
    UNION ALL BY NAME
    SELECT 'AR' AS ledger, charge_mapped_code_error IS NOT NULL AS held, * FROM ${keyed_receivable_rows}
)
SELECT ledger, coalesce(strftime(invoice_date, '%Y-%m'), 'unknown') AS invoice_month,
       count(*) FILTER (NOT held) AS sent_rows,
       count(*) FILTER (held) AS held_rows,
       coalesce(sum(local_amount) FILTER (NOT held), 0) AS sent_amount,
       coalesce(sum(local_amount) FILTER (held), 0) AS held_amount,
       coalesce(sum(local_tax_amount) FILTER (NOT held), 0) AS sent_tax
FROM exported
GROUP BY ALL
