WITH on_consol AS (
    FROM job_con_ship_link JOIN job_consol ON jk_pk = jn_jk
), posted AS (
    FROM (SELECT jr_jh, unnest([jr_al_apline, jr_al_arline]) AS al_pk FROM job_charge)
    JOIN job_header ON jh_pk = jr_jh
    JOIN acc_transaction_lines USING (al_pk)
    JOIN acc_transaction_header ON ah_pk = al_ah
), mention AS (
    SELECT 'shipment_no' AS kind, js_uniqueconsignref AS reference, js_pk FROM job_shipment
    UNION SELECT 'house_bill', js_housebill, js_pk FROM job_shipment
    UNION SELECT 'booking_no', js_bookingreference, js_pk FROM job_shipment
    UNION SELECT 'job_no', jh_jobnum, jh_parentid FROM job_header
    UNION SELECT 'consol_no', jk_uniqueconsignref, jn_js FROM on_consol
    UNION SELECT 'master_bill', jk_masterbillnum, jn_js FROM on_consol
    UNION SELECT 'document_no', ah_transactionnum, jh_parentid FROM posted
)
SELECT kind, reference, js_pk FROM mention JOIN job_shipment USING (js_pk) WHERE reference IS NOT NULL
