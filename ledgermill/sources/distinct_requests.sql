-- The request log without its copies. seq is the order in which requests take effect.
SELECT *, row_number() OVER (ORDER BY received_at, request_id) AS seq FROM (SELECT DISTINCT * FROM api_requests)
