-- The quantity and unit price that each distinct charge description states.
SELECT DISTINCT charge_desc AS jr_desc, numbers[1] AS quantity_value, numbers[2] AS price_value
FROM (
    SELECT charge_desc, [
        if(len(parts[1]) BETWEEN 1 AND 10 AND len(coalesce(parts[2], '')) <= 4,
           try_cast(array_to_string(parts, '.') AS DECIMAL(19, 4)), NULL)
        FOR parts IN [
            string_split(replace(regexp_extract(text, '[0-9][0-9,]*(\.[0-9]+)?'), ',', ''), '.')
            FOR text IN [quantity, unit_price]]
    ] AS numbers
    FROM ${charge_description_parts}
)
