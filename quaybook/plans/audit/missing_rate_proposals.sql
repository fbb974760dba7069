WITH line AS (
    SELECT al_pk, al_rx_nktransactioncurrency AS currency, rate_status, base_rate, ah_gc, ah_postdate
    FROM ${ledger_line_conversion} JOIN acc_transaction_lines USING (al_pk) JOIN acc_transaction_header USING (ah_pk)
), donor AS (
    FROM line WHERE rate_status = 'converted' AND ah_gc IS NOT NULL AND ah_postdate IS NOT NULL
    QUALIFY al_pk = min(al_pk) OVER (PARTITION BY ah_gc, currency, ah_postdate)
)
SELECT line.al_pk, line.currency, line.rate_status,
       donor.al_pk AS donor_al_pk, donor.ah_postdate AS donor_post_date, donor.base_rate AS proposed_rate
FROM line
ASOF LEFT JOIN donor
  ON donor.ah_gc = line.ah_gc AND donor.currency = line.currency AND line.ah_postdate >= donor.ah_postdate
WHERE line.currency IS NOT NULL AND line.rate_status IN ('missing', 'null_rate', 'zero_rate')
