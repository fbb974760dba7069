WITH line AS (
    SELECT ah_gc, date_trunc('month', ah_postdate)::DATE AS post_month,
           coalesce(al_lineamount, 0)::DECIMAL(38, 4) AS net, coalesce(al_gstvat, 0)::DECIMAL(38, 4) AS tax,
           if(ah_ledger = 'AP', [ap_mapped_code, ap_tax_code, payable_account],
                                [ar_mapped_code, ar_tax_code, receivable_account]) AS accounts
    FROM acc_transaction_lines
    JOIN acc_transaction_header ON ah_pk = al_ah
    JOIN ${document_accounts_and_terms} USING (ah_pk)
    JOIN ${ledger_line_export_codes} USING (al_pk)
    LEFT JOIN ${exported_tax_codes} ON at_pk = al_at
    WHERE ah_ledger IN ('AP', 'AR') AND ah_gc IS NOT NULL AND ah_postdate IS NOT NULL
), entry AS (
    SELECT * REPLACE (if(account NOT IN ('', 'ERROR'), account, 'SUSPENSE') AS account)
    FROM (
        SELECT ah_gc, post_month AS booked, unnest(['charge', 'tax', 'party']) AS account_kind,
               unnest(accounts) AS account, unnest([-net, -tax, net + tax]) AS amount
        FROM line
    )
    WHERE amount <> 0
)
SELECT ah_gc, account_kind, account, post_month,
       coalesce(sum(amount) FILTER (booked < post_month), 0) AS opening,
       coalesce(sum(amount) FILTER (booked = post_month AND amount > 0), 0) AS debit,
       coalesce(sum(-amount) FILTER (booked = post_month AND amount < 0), 0) AS credit,
       sum(amount) AS closing
FROM entry JOIN (SELECT DISTINCT ah_gc, booked AS post_month FROM entry) USING (ah_gc)
WHERE booked <= post_month
GROUP BY ALL
