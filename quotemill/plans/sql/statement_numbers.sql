-- The dated statement cells, with their value as a number if it is a finite one.
SELECT *, CASE WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(value AS DOUBLE))
               THEN try_cast(value AS DOUBLE) END AS number
FROM silver_fundamentals
WHERE period_date IS NOT NULL
