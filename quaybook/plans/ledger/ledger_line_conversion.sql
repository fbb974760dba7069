SELECT al_pk, ah_pk, jh_pk,
       CASE
           WHEN al_rx_nktransactioncurrency = gc_rx_nklocalcurrency THEN 'home'
           WHEN jf_pk IS NULL THEN 'missing'
           WHEN jf_baserate IS NULL THEN 'null_rate'
           WHEN jf_baserate = 0 THEN 'zero_rate'
           ELSE 'converted'
       END AS rate_status,
       if(rate_status = 'converted', quotient, al_lineamount)::DECIMAL(38, 4) AS local_amount,
       if(rate_status IN ('converted', 'zero_rate'), jf_baserate, 1)::DECIMAL(18, 9) AS base_rate
FROM ${lines_at_job_rate}
LEFT JOIN ref_code ON ref_kind = 'COMPANY' AND ref_pk = ah_gc
