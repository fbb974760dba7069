SELECT * EXCLUDE (ah_pk) FROM ${keyed_receivable_rows} WHERE al_pk IS NOT NULL
