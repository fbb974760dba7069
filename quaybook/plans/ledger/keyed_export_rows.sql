SELECT 'AP' AS ledger, * FROM ${keyed_payable_rows}
UNION ALL BY NAME
SELECT 'AR' AS ledger, * FROM ${keyed_receivable_rows}
