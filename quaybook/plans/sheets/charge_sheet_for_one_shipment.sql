WITH sheet_row AS (
    FROM ${charge_details} JOIN ${shipment_consol_routing} USING (js_pk)
    WHERE gc_code = 'MY1' AND js_pk = (SELECT min(js_pk) FROM job_shipment WHERE js_uniqueconsignref = 'S000000001')
)
SELECT * EXCLUDE (js_pk) FROM ${printed_charges}
