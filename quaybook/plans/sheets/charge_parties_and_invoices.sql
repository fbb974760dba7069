SELECT * EXCLUDE (js_pk, jr_gc, gc_code, company_country) FROM ${charge_details}
