-- Every rule against every charge code, consuming pattern and code one step at a time.
WITH RECURSIVE walk(rule_pk, ac_pk, pattern, rest) AS (
    SELECT rule.ref_pk, code.ref_pk, rule.prefix, code.ac_code
    FROM ref_code AS rule
    JOIN ref_code AS code ON rule.prefix[1] IN ('%', '_', '[', code.ac_code[1])
    WHERE rule.ref_kind = 'MAP' AND code.ref_kind = 'CHARGE' AND code.ac_code IS NOT NULL
    UNION
    SELECT rule_pk, ac_pk, step.pattern, step.rest
    FROM (
        SELECT rule_pk, ac_pk, unnest(
            CASE
                WHEN pattern[1] = '%' THEN [{pattern: pattern[2:], rest: rest}, {pattern: pattern, rest: rest[2:]}]
                WHEN rest = '' THEN []
                WHEN pattern[1] = '[' THEN if(
                    members <> '' AND negated <> list_bool_or([
                        rest[1] BETWEEN member[1] AND member[-1] FOR member IN regexp_extract_all(members, '(?s).-.|.')
                    ]),
                    [{pattern: pattern[closing + 1:], rest: rest[2:]}], [])
                WHEN pattern[1] IN ('_', rest[1]) THEN [{pattern: pattern[2:], rest: rest[2:]}]
            END) AS step
        FROM (
            SELECT *,
                   strpos(pattern, ']') AS closing,
                   pattern[2] = '^' AS negated,
                   if(closing > 0, pattern[2 + negated::INT:closing - 1], '') AS members
            FROM walk
            WHERE pattern <> ''
        )
    )
)
SELECT rule_pk, ac_pk, ap_code,
       row_number() OVER (PARTITION BY ac_pk ORDER BY length(prefix) DESC, prefix, ap_code NULLS LAST, rule_pk) = 1
           AS wins
FROM walk
JOIN ref_code ON ref_pk = rule_pk
WHERE pattern = '' AND rest = ''
