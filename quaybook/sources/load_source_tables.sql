WITH filled AS (
    SELECT 'acc_transaction_lines' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM acc_transaction_lines
    UNION ALL BY NAME
    SELECT 'acc_transaction_header' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM acc_transaction_header
    UNION ALL BY NAME
    SELECT 'job_charge' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM job_charge
    UNION ALL BY NAME
    SELECT 'job_header' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM job_header
    UNION ALL BY NAME
    SELECT 'job_ex_rate' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM job_ex_rate
    UNION ALL BY NAME
    SELECT 'job_shipment' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM job_shipment
    UNION ALL BY NAME
    SELECT 'custom_addon_value' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM custom_addon_value
    UNION ALL BY NAME
    SELECT 'job_consol' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM job_consol
    UNION ALL BY NAME
    SELECT 'job_con_ship_link' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM job_con_ship_link
    UNION ALL BY NAME
    SELECT 'org_header' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM org_header
    UNION ALL BY NAME
    SELECT 'ref_exchange_rate' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ref_exchange_rate
    UNION ALL BY NAME
    SELECT 'ref_code' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM ref_code
)
SELECT table_name, column_name, row_count, row_count - present AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
