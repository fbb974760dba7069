WITH registration AS (
    SELECT oh_pk, entry.ok_pk, entry.ok_customsregno AS number
    FROM org_header, unnest(cus_codes) AS t(entry)
    WHERE entry.ok_codetype = 'LSC'
), chosen AS (
    SELECT oh_pk,
           first(number ORDER BY ok_pk NULLS LAST, number) FILTER (contains(number, '|400')) AS payable,
           first(number ORDER BY ok_pk NULLS LAST, number) FILTER (contains(number, '300')) AS receivable
    FROM registration
    GROUP BY oh_pk
)
SELECT ah_pk,
       array_to_string(string_split(payable, '|')[2:], '|') AS payable_account,
       string_split(receivable, '|')[1] AS receivable_account,
       CASE ah_invoiceterm
           WHEN 'COD' THEN 'CASH'
           WHEN 'INV' THEN coalesce(ah_invoicetermdays::VARCHAR, '') || ' DAYS'
       END AS invoice_terms
FROM acc_transaction_header
LEFT JOIN chosen ON oh_pk = ah_oh
