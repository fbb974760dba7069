SELECT ah_pk, oh_pk, list_min(company_data) AS ob_pk, coalesce(list_count(company_data), 0)::INT AS record_count
FROM acc_transaction_header
LEFT JOIN org_header ON oh_pk = ah_oh
WHERE ah_ledger = 'AP'
