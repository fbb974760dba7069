SELECT ah_pk, ah_ledger, ah_transactionnum, line_count, net_amount, tax_amount
FROM ${documents_with_amounts}
WHERE line_count > 0
