SELECT * EXCLUDE (js_pk) FROM ${keyed_charge_sheet}
