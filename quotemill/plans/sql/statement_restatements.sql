WITH figures AS (
    SELECT ticker, report_type, freq, metric, period_date,
           first(number ORDER BY received_at, number DESC) AS original_value,
           last(number ORDER BY received_at, number) AS restated_value,
           (restated_value - original_value) / nullif(abs(original_value), 0) AS relative_change,
           min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM statement_numbers
    WHERE metric IS NOT NULL AND number IS NOT NULL
    GROUP BY ticker, report_type, freq, metric, period_date
)
SELECT * FROM figures WHERE original_value <> restated_value
