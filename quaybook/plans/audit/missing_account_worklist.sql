WITH exported AS (
    SELECT *, if(ah_ledger = 'AP', payable_account, receivable_account) AS account,
           CASE
               WHEN oh_pk IS NULL THEN 'no_organisation'
               WHEN account IS NULL THEN 'no_account'
               WHEN account[:3] <> if(ah_ledger = 'AP', '400', '300') OR contains(account, '|') THEN 'malformed_account'
           END AS problem
    FROM acc_transaction_header
    JOIN job_header ON jh_pk = ah_jh
    JOIN ${document_accounts_and_terms} USING (ah_pk)
    LEFT JOIN org_header ON oh_pk = ah_oh
    WHERE (ah_ledger = 'AP' OR (ah_ledger = 'AR' AND ah_transactiontype = 'INV')) AND ah_gc IS NOT NULL
)
SELECT ah_ledger, ah_oh, count(*) AS document_count, max(ah_invoicedate) AS last_invoice_date, oh_code, account, problem
FROM exported
WHERE problem IS NOT NULL
GROUP BY ALL
