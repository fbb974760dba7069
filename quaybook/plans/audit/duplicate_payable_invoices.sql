WITH invoice AS (
    SELECT *, upper(regexp_replace(ah_transactionnum, '[^A-Za-z0-9]', '', 'g')) AS number_key
    FROM ${documents_with_amounts}
    WHERE ah_ledger = 'AP' AND ah_transactiontype = 'INV' AND ah_gc IS NOT NULL AND ah_oh IS NOT NULL
      AND regexp_matches(number_key, '[0-9]')
)
SELECT ah_pk, first_value(ah_pk) OVER entries AS original_ah_pk, ah_gc, ah_oh, number_key,
       os_amount AS amount, first_value(os_amount) OVER entries AS original_amount,
       amount = original_amount AS same_amount
FROM invoice
WINDOW entries AS (PARTITION BY ah_gc, ah_oh, number_key ORDER BY ah_postdate NULLS LAST, ah_pk)
QUALIFY ah_pk <> original_ah_pk
