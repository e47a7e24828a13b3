SELECT attribute, n_rows,
       CASE WHEN code = 'RO' THEN 'read-only'
            WHEN code IN ('WO', 'WC', 'WS', 'WOC', 'WOS') THEN 'write-only'
            WHEN code IN ('W1', 'WO1') THEN 'writeOnce'
            WHEN code = 'RW' OR write_effect IS NOT NULL OR read_effect IS NOT NULL THEN 'read-write' END AS access,
       write_effect, read_effect
FROM (
    -- The access codes by their side effects.
    SELECT attribute, count(DISTINCT (workbook_id, sheet, row_idx)) AS n_rows, upper(attribute) AS code,
           CASE WHEN code IN ('WRC', 'W1C', 'WCRS', 'W1CRS') THEN 'oneToClear'
                WHEN code IN ('WRS', 'W1S', 'WSRC', 'W1SRC') THEN 'oneToSet'
                WHEN code = 'W1T' THEN 'oneToToggle'
                WHEN code IN ('W0C', 'W0CRS') THEN 'zeroToClear'
                WHEN code IN ('W0S', 'W0SRC') THEN 'zeroToSet'
                WHEN code = 'W0T' THEN 'zeroToToggle'
                WHEN code IN ('WC', 'WOC') THEN 'clear'
                WHEN code IN ('WS', 'WOS') THEN 'set' END AS write_effect,
           CASE WHEN code IN ('RC', 'WRC', 'WSRC', 'W1SRC', 'W0SRC') THEN 'clear'
                WHEN code IN ('RS', 'WRS', 'WCRS', 'W1CRS', 'W0CRS') THEN 'set' END AS read_effect
    FROM register_rows
    WHERE attribute IS NOT NULL
    GROUP BY attribute
)
