-- Level by level: a frequent set grows by a later code that enough of its jobs also hold.
WITH RECURSIVE item AS (
    SELECT DISTINCT jh_pk, ac_code
    FROM job_charge JOIN job_header ON jh_pk = jr_jh JOIN ref_code ON ref_kind = 'CHARGE' AND ref_pk = jr_ac
    WHERE jr_localsellamt > 0 AND ac_code IS NOT NULL
), single AS (
    SELECT ac_code, list(jh_pk) AS holders, (SELECT count(DISTINCT jh_pk) FROM item) AS baskets
    FROM item
    GROUP BY ac_code
), bundle(members, jobs, expected, baskets) AS (
    SELECT [ac_code], holders, len(holders) / baskets, baskets FROM single WHERE len(holders) >= 0.02 * baskets
    UNION ALL
    SELECT list_append(members, ac_code), list_intersect(jobs, holders) AS shared,
           expected * len(holders) / single.baskets, single.baskets
    FROM bundle JOIN single ON ac_code > members[-1] AND len(holders) >= 0.02 * single.baskets
    WHERE len(shared) >= greatest(10, 0.02 * single.baskets)
)
SELECT array_to_string(members, ' | ') AS codes, len(members)::INT AS size, len(jobs) AS job_count,
       job_count / baskets AS support, support / expected AS lift
FROM bundle
WHERE len(members) > 1
