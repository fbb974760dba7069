WITH first_link AS (
    FROM ${shipment_consol_routing} QUALIFY row_number() OVER (PARTITION BY js_pk ORDER BY jn_pk) = 1
), sheet_row AS (
    FROM ${charge_details} JOIN first_link USING (js_pk)
)
SELECT * EXCLUDE (js_pk) FROM ${printed_charges}
