WITH sheet_row AS (
    FROM ${charge_details} JOIN ${shipment_consol_routing} USING (js_pk)
    WHERE gc_code = 'JP1'
      AND js_pk IN (SELECT jn_js FROM job_con_ship_link JOIN job_consol ON jk_pk = jn_jk WHERE jk_transportmode = 'SEA')
)
SELECT * EXCLUDE (js_pk) FROM ${printed_charges}
