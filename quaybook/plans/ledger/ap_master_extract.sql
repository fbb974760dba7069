SELECT * EXCLUDE (ah_pk, al_pk) FROM ${keyed_payable_rows} ORDER BY job_num NULLS FIRST
