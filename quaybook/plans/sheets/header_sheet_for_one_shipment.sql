FROM ${shipment_header_sheet}
WHERE job_shipment_pk = (SELECT min(js_pk) FROM job_shipment WHERE js_uniqueconsignref = 'S000000001')
