WITH merged AS MATERIALIZED (
    SELECT document.* REPLACE (coalesce(survivor_pk, ah_oh) AS ah_oh)
    FROM acc_transaction_header AS document LEFT JOIN ${organisation_duplicate_clusters} ON oh_pk = ah_oh
), repeated AS MATERIALIZED (
    WITH acc_transaction_header AS (FROM merged)
    SELECT ah_pk FROM ${duplicate_payable_invoices} WHERE same_amount
), usable_rates AS MATERIALIZED (
    FROM job_ex_rate WHERE jf_baserate <> 0
), exported AS MATERIALIZED (
    FROM ${keyed_export_rows}
), restated AS MATERIALIZED (
    WITH acc_transaction_header AS (FROM merged ANTI JOIN repeated USING (ah_pk)), job_ex_rate AS (FROM usable_rates)
    FROM ${keyed_export_rows}
)
SELECT ledger, ah_pk, al_pk, action, invoice_date, invoice_num, job_num, clean_customs_reg_no, charge_mapped_code,
       base_rate, if(action = 'reverse', -local_amount, local_amount) AS local_amount
FROM (
    SELECT 'reverse' AS action, * FROM (FROM exported EXCEPT FROM restated)
    UNION ALL
    SELECT 'repost', * FROM (FROM restated EXCEPT FROM exported)
)
