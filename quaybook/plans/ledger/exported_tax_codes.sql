-- The bookkeeping system's tax code for each of the forwarder's, per ledger.
SELECT ref_pk AS at_pk, at_code,
       coalesce(payable, at_code) AS ap_tax_code,
       coalesce(receivable, at_code) AS ar_tax_code
FROM ref_code
LEFT JOIN (VALUES
    ('SVC', 'PS-8', 'SV-8'),
    ('SVCLOW', 'PS-6', 'SV-6'),
    ('SVCEXT', '', 'ESV-6_1'),
    ('SVCNOTAPP', '', 'SV-0'),
    ('SVCREV', 'SV-8', 'SV-8'),
    ('SVCREVLOW', 'SV-6', 'SV-6'),
    ('SVCREVEXT', '', 'ESV-6_1'),
    ('FREESVC', 'SV-0', 'SV-0')
) AS exported(at_code, payable, receivable) USING (at_code)
WHERE ref_kind = 'TAX'
