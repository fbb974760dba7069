SELECT jr_jh, jr_desc AS charge_desc,
       regexp_extract(jr_desc, '^[^-]*') AS cost_desc,
       trim(nullif(regexp_extract(jr_desc, '^[^-@]*-([^@]+)@', 1), ''), ' ') AS quantity,
       trim(nullif(regexp_extract(jr_desc, '^[^@/]*@([^/]+)/', 1), ''), ' ') AS unit_price
FROM job_charge
