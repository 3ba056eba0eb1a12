SELECT source, path, count(*) AS deliveries, max(modified_at) AS last_modified_at
FROM delivery_verdicts ANTI JOIN queue_notices ON msg_type = source || '_file' AND filepath = path
GROUP BY source, path
