WITH entry AS (
    SELECT js_pk, unnest(parties) AS party, generate_subscripts(parties, 1) AS position FROM job_shipment
), organisation AS (
    SELECT * FROM org_header QUALIFY oh_pk = min(oh_pk) OVER (PARTITION BY oh_code)
), chosen AS (
    SELECT js_pk, party.role AS role, party.contact AS contact, organisation.*
    FROM entry
    LEFT JOIN organisation ON organisation.oh_code = party.oh_code
    QUALIFY row_number() OVER (PARTITION BY js_pk, party.role ORDER BY party.role_pk NULLS LAST, position) = 1
)
SELECT shipment.js_pk AS job_shipment_pk, sender.contact AS shipment_booked_by,
       receiver.oh_fullname AS consignee_full_name, receiver.oh_code AS consignee, receiver.oh_pk AS consignee_pk,
       sender.oh_code AS consignor, sender.oh_fullname AS consignor_full_name, sender.oh_pk AS consignor_pk
FROM job_shipment AS shipment
LEFT JOIN chosen AS sender ON sender.js_pk = shipment.js_pk AND sender.role = 'CRD'
LEFT JOIN chosen AS receiver ON receiver.js_pk = shipment.js_pk AND receiver.role = 'CED'
