WITH expected(target, columns) AS (VALUES
    ('shipment', ['jh_parentid', 'jn_js', 'xv_parentid']),
    ('job', ['jr_jh', 'jf_jh', 'ah_jh']),
    ('consol', ['jn_jk']),
    ('document', ['al_ah']),
    ('line', ['jr_al_apline', 'jr_al_arline']),
    ('organisation', ['ah_oh', 'jr_oh_costaccount', 'jr_oh_sellaccount', 'jf_oh_org', 'js_oh_importbroker']),
    ('COMPANY', ['ah_gc', 'jr_gc']),
    ('CHARGE', ['al_ac', 'jr_ac']),
    ('TAX', ['al_at', 'jr_at_costgstrate', 'jr_at_sellgstrate'])
), known(target, known_key) AS (
    SELECT 'shipment', js_pk FROM job_shipment
    UNION ALL SELECT 'job', jh_pk FROM job_header
    UNION ALL SELECT 'consol', jk_pk FROM job_consol
    UNION ALL SELECT 'document', ah_pk FROM acc_transaction_header
    UNION ALL SELECT 'line', al_pk FROM acc_transaction_lines
    UNION ALL SELECT 'organisation', oh_pk FROM org_header
    UNION ALL SELECT ref_kind, ref_pk FROM ref_code
), used(name, key) AS (
    SELECT 'jh_parentid', jh_parentid FROM job_header
    UNION ALL SELECT 'xv_parentid', xv_parentid FROM custom_addon_value
    UNION ALL SELECT 'js_oh_importbroker', js_oh_importbroker FROM job_shipment
    UNION ALL SELECT name, key FROM job_con_ship_link UNPIVOT INCLUDE NULLS (key FOR name IN (jn_js, jn_jk))
    UNION ALL SELECT name, key FROM job_ex_rate UNPIVOT INCLUDE NULLS (key FOR name IN (jf_jh, jf_oh_org))
    UNION ALL SELECT name, key FROM acc_transaction_header UNPIVOT INCLUDE NULLS (key FOR name IN (ah_jh, ah_oh, ah_gc))
    UNION ALL SELECT name, key FROM acc_transaction_lines UNPIVOT INCLUDE NULLS (key FOR name IN (al_ah, al_ac, al_at))
    UNION ALL SELECT name, key FROM job_charge UNPIVOT INCLUDE NULLS (key FOR name IN (
        jr_jh, jr_gc, jr_ac, jr_al_apline, jr_al_arline, jr_oh_costaccount, jr_oh_sellaccount,
        jr_at_costgstrate, jr_at_sellgstrate))
)
SELECT column_name,
       count(name) AS row_count,
       count(name) - count(key) AS null_count,
       count(key) FILTER (known_key IS NULL) AS orphan_count,
       count(DISTINCT key) FILTER (known_key IS NULL) AS orphan_keys
FROM (SELECT target, unnest(columns) AS column_name FROM expected) AS checked
LEFT JOIN used ON name = column_name
LEFT JOIN known ON known.target = checked.target AND known_key = key
GROUP BY column_name
