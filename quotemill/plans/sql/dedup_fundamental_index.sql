SELECT *
FROM index_fundamental_files
QUALIFY row_number() OVER (
    PARTITION BY ticker, report_type, freq, fiscal_date ORDER BY received_at DESC, file_id DESC
) = 1
