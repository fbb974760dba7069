SELECT * FROM job_shipment
WHERE NOT js_iscancelled AND true IN (js_iscfsregistered, js_isforwardregistered, js_isbooking AND NOT js_isshipping)
