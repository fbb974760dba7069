WITH RECURSIVE sailed AS (
    SELECT jw_rl_nkloadport AS from_port, jw_rl_nkdiscport AS to_port,
           (epoch_us(jw_ata) - epoch_us(jw_atd)) // 60000000 AS duration
    FROM ${consol_legs}
    WHERE jk_transportmode = 'SEA' AND from_port <> to_port AND duration > 0
), direct AS (
    SELECT from_port, to_port, list(duration ORDER BY duration)[(count(*) + 1) // 2] AS direct_minutes
    FROM sailed
    GROUP BY from_port, to_port
), route(from_port, to_port, minutes, hops) USING KEY (from_port, to_port) AS (
    SELECT *, 1 FROM direct
    UNION ALL
    SELECT route.from_port, direct.to_port, min(route.minutes + direct_minutes), min(route.hops) + 1
    FROM route
    JOIN direct ON direct.from_port = route.to_port AND direct.to_port <> route.from_port
    LEFT JOIN recurring.route AS known ON known.from_port = route.from_port AND known.to_port = direct.to_port
    WHERE known.minutes IS NULL OR route.minutes + direct_minutes < known.minutes
    GROUP BY route.from_port, direct.to_port
)
FROM route LEFT JOIN direct USING (from_port, to_port)
