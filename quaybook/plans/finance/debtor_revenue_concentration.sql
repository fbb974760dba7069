WITH debtor AS (
    SELECT ah_gc, ah_oh, sum(net_amount) AS revenue,
           row_number() OVER ranking AS position,
           sum(revenue) OVER ranking AS so_far,
           sum(revenue) OVER (PARTITION BY ah_gc) AS total
    FROM ${documents_with_amounts}
    WHERE ah_ledger = 'AR' AND ah_gc IS NOT NULL AND ah_oh IS NOT NULL
    GROUP BY ah_gc, ah_oh
    HAVING revenue > 0
    WINDOW ranking AS (PARTITION BY ah_gc ORDER BY revenue DESC, ah_oh)
)
SELECT ah_gc, ah_oh, oh_code, revenue, position, so_far / total AS cumulative_share,
       CASE WHEN so_far - revenue < 0.8 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM debtor
LEFT JOIN org_header ON oh_pk = ah_oh
