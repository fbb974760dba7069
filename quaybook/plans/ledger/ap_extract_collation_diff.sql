-- Inside "folded", the source tables are shadowed by their folded copies.
WITH letters(small, capital) AS (VALUES ('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
codes AS (
    SELECT ref_code.* REPLACE (
        translate(rtrim(gc_code, ' '), small, capital) AS gc_code,
        translate(rtrim(at_code, ' '), small, capital) AS at_code,
        translate(rtrim(ac_code, ' '), small, capital) AS ac_code,
        translate(rtrim(prefix, ' '), small, capital) AS prefix)
    FROM ref_code, letters
), documents AS (
    SELECT acc_transaction_header.* REPLACE (
        translate(rtrim(ah_ledger, ' '), small, capital) AS ah_ledger,
        translate(rtrim(ah_invoiceterm, ' '), small, capital) AS ah_invoiceterm)
    FROM acc_transaction_header, letters
), lines AS (
    SELECT acc_transaction_lines.* REPLACE (
        translate(rtrim(al_rx_nktransactioncurrency, ' '), small, capital) AS al_rx_nktransactioncurrency)
    FROM acc_transaction_lines, letters
), job_rates AS (
    SELECT job_ex_rate.* REPLACE (
        translate(rtrim(jf_rx_nkratecurrency, ' '), small, capital) AS jf_rx_nkratecurrency)
    FROM job_ex_rate, letters
), market_rates AS (
    SELECT ref_exchange_rate.* REPLACE (
        translate(rtrim(re_rx_nkexcurrency, ' '), small, capital) AS re_rx_nkexcurrency,
        translate(rtrim(re_exratetype, ' '), small, capital) AS re_exratetype)
    FROM ref_exchange_rate, letters
), organisations AS (
    SELECT org_header.* REPLACE ([
        {ok_pk: entry.ok_pk,
         ok_codetype: translate(rtrim(entry.ok_codetype, ' '), small, capital),
         ok_customsregno: entry.ok_customsregno} FOR entry IN cus_codes] AS cus_codes)
    FROM org_header, letters
), folded AS (
    WITH ref_code AS (FROM codes), acc_transaction_header AS (FROM documents), acc_transaction_lines AS (FROM lines),
         job_ex_rate AS (FROM job_rates), ref_exchange_rate AS (FROM market_rates), org_header AS (FROM organisations)
    FROM ${keyed_payable_rows}
), compared AS (
    SELECT f.ah_pk, f.al_pk,
           if(s.ah_pk IS NULL, 'added', 'changed') AS change,
           if(s.ah_pk IS NULL, NULL, concat_ws(',',
               if(f.base_rate IS DISTINCT FROM s.base_rate, 'base_rate', NULL),
               if(f.charge_mapped_code IS DISTINCT FROM s.charge_mapped_code, 'charge_mapped_code', NULL),
               if(f.clean_customs_reg_no IS DISTINCT FROM s.clean_customs_reg_no, 'clean_customs_reg_no', NULL),
               if(f.invoice_terms IS DISTINCT FROM s.invoice_terms, 'invoice_terms', NULL),
               if(f.local_amount IS DISTINCT FROM s.local_amount, 'local_amount', NULL),
               if(f.mapped_tax_code IS DISTINCT FROM s.mapped_tax_code, 'mapped_tax_code', NULL),
               if(f.todays_rate IS DISTINCT FROM s.todays_rate, 'todays_rate', NULL))) AS changed_columns
    FROM folded AS f
    LEFT JOIN ${keyed_payable_rows} AS s ON s.ah_pk = f.ah_pk AND s.al_pk IS NOT DISTINCT FROM f.al_pk
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
