WITH document AS ${documents_with_amounts}
SELECT note.ah_pk, note.net_amount AS credit_amount,
       invoice.ah_pk AS invoice_ah_pk, invoice.net_amount AS invoice_amount,
       CASE WHEN invoice.ah_pk IS NULL THEN 'none' WHEN invoice_amount = -credit_amount THEN 'reversal'
            ELSE 'latest' END AS match_kind
FROM document AS note
LEFT JOIN (FROM document WHERE ah_transactiontype = 'INV') AS invoice
       ON invoice.ah_ledger = note.ah_ledger AND invoice.ah_gc = note.ah_gc AND invoice.ah_jh = note.ah_jh
      AND invoice.ah_oh = note.ah_oh AND invoice.ah_invoicedate <= note.ah_invoicedate
WHERE note.ah_transactiontype = 'CRD' AND note.ah_ledger IN ('AP', 'AR')
QUALIFY row_number() OVER (
    PARTITION BY note.ah_pk ORDER BY match_kind = 'reversal' DESC, invoice.ah_invoicedate DESC, invoice.ah_pk) = 1
