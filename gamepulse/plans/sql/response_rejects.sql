-- Captures that failed (HTTP status) or whose non-empty body is not valid JSON.
SELECT capture_id, endpoint, request_key, status,
       CASE WHEN status <> 200 THEN 'http_error' ELSE 'invalid_body' END AS reason
FROM api_captures
WHERE status <> 200 OR (body IS NOT NULL AND body <> '' AND NOT json_valid(body))
