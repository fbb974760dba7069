WITH charge AS (
    SELECT jh_parentid, jr_al_apline, jr_al_arline FROM job_charge JOIN job_header ON jh_pk = jr_jh
), posted AS (
    SELECT jh_parentid, ah_pk
    FROM (SELECT jh_parentid, unnest([jr_al_apline, jr_al_arline]) AS al_pk FROM charge)
    JOIN acc_transaction_lines USING (al_pk)
    JOIN acc_transaction_header ON ah_pk = al_ah
), counted AS MATERIALIZED (
    SELECT js_pk, js_e_dep,
           (SELECT count(*) FROM job_header WHERE jh_parentid = js_pk) AS job_count,
           (SELECT count(*) FROM job_con_ship_link WHERE jn_js = js_pk) AS link_count,
           (SELECT count(*) FROM custom_addon_value WHERE xv_parentid = js_pk) AS field_count,
           (SELECT count(*) FROM charge WHERE jh_parentid = js_pk) AS charge_count,
           (SELECT count(*) FROM job_ex_rate JOIN job_header ON jh_pk = jf_jh WHERE jh_parentid = js_pk) AS rate_count,
           (SELECT count(DISTINCT ah_pk) FROM posted WHERE jh_parentid = js_pk) AS document_count
    FROM job_shipment
), called AS (
    SELECT DISTINCT unnest([
        first(js_pk ORDER BY charge_count DESC, js_pk),
        first(js_pk ORDER BY link_count DESC, js_pk),
        first(js_pk ORDER BY js_e_dep DESC NULLS LAST, js_pk)
    ]) AS js_pk
    FROM counted WHERE charge_count > 0
), answered AS (
    SELECT js_pk, coalesce(header_rows, 0) AS header_rows, sheet_rows, grand_total_sell, grand_total_cost
    FROM called
    LEFT JOIN (
        SELECT job_shipment_pk AS js_pk, count(*) AS header_rows FROM ${shipment_header_sheet} GROUP BY ALL
    ) USING (js_pk)
    LEFT JOIN (
        SELECT js_pk, grand_total_sell, grand_total_cost, count(*) AS sheet_rows FROM ${keyed_charge_sheet} GROUP BY ALL
    ) USING (js_pk)
)
SELECT * EXCLUDE (js_e_dep) FROM counted LEFT JOIN answered USING (js_pk)
