WITH sheet_row AS (FROM ${charge_details} JOIN ${shipment_consol_routing} USING (js_pk))
FROM ${printed_charges}
