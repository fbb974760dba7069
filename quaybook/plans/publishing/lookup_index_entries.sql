SELECT 'line_documents' AS index_name, al_pk::VARCHAR AS entry, ah_pk AS target_pk, ah_transactionnum AS target_code
FROM acc_transaction_lines JOIN acc_transaction_header ON ah_pk = al_ah
UNION ALL
SELECT 'organisation_names', oh_pk::VARCHAR, oh_pk, oh_code FROM org_header
UNION ALL
SELECT 'code_owners', oh_code, min(oh_pk), oh_code FROM org_header WHERE oh_code IS NOT NULL GROUP BY oh_code
UNION ALL
SELECT 'address_owners', address, owner_pk, owner_code FROM ${address_owners} WHERE address IS NOT NULL
