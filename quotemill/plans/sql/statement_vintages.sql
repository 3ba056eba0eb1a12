-- The figures are worked out anew for every moment at which a file of the ticker arrived.
WITH statement_records AS (
    SELECT * FROM csv_records WHERE source = 'fundamental' AND NOT open_quote
), lines AS (
    SELECT file_id, line.cells, header.cells AS headings
    FROM statement_records AS line JOIN statement_records AS header USING (file_id)
    WHERE header.line_no = 0 AND line.line_no > 0
    QUALIFY max(len(line.cells)) OVER (PARTITION BY file_id) <= len(header.cells)
), numbers AS (
    SELECT file_id, cells[1] AS metric, try_cast(headings[position] AS DATE) AS period,
           CASE WHEN regexp_full_match(cells[position], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(cells[position] AS DOUBLE))
                THEN try_cast(cells[position] AS DOUBLE) END AS number
    FROM (SELECT *, unnest(range(2, len(headings) + 1)) AS position FROM lines)
    WHERE regexp_full_match(headings[position], '\d{4}-\d\d-\d\d') AND period IS NOT NULL
), moments AS (
    SELECT ticker, received_at AS moment, row_number() OVER in_time AS step, lead(received_at) OVER in_time AS until
    FROM (SELECT DISTINCT ticker, received_at FROM index_fundamental_files)
    WINDOW in_time AS (PARTITION BY ticker ORDER BY received_at)
), in_force AS (
    SELECT ticker, moment, step, until, file_id
    FROM moments JOIN index_fundamental_files USING (ticker)
    WHERE received_at <= moment
    QUALIFY row_number() OVER (
        PARTITION BY ticker, moment, report_type, freq, fiscal_date ORDER BY received_at DESC, file_id DESC
    ) = 1
), states AS (
    SELECT ticker, period, moment, step, until,
           {'revenue': max(number) FILTER (metric = 'TotalRevenue'),
            'net_income': max(number) FILTER (metric = 'NetIncome'),
            'total_assets': max(number) FILTER (metric = 'TotalAssets'),
            'total_liabilities': max(number) FILTER (metric = 'TotalLiabilitiesNetMinorityInterest'),
            'eps': max(number) FILTER (metric IN ('BasicEPS', 'DilutedEPS')),
            'book_value_per_share': max(number) FILTER (metric = 'BookValuePerShare')} AS figures
    FROM in_force JOIN numbers USING (file_id)
    GROUP BY ticker, period, moment, step, until
), stretches AS (
    SELECT ticker, period, figures, min(moment) AS known_from, last(until ORDER BY step) AS known_to
    FROM (SELECT *, step - row_number() OVER (PARTITION BY ticker, period, figures ORDER BY step) AS run FROM states)
    GROUP BY ticker, period, figures, run
)
SELECT ticker, period AS fiscal_date, known_from, known_to, figures.* FROM stretches
