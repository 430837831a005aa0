-- Each distinct call with its parsed reply, whether that is good, and the entries of a good reply.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(reply_body) THEN reply_body::JSON END AS body
    FROM (SELECT DISTINCT * FROM connector_calls)
)
SELECT *,
       body ->> '$.code' AS reply_code,
       body ->> '$.msg' AS reply_message,
       coalesce(reply_code = '200', false) AS is_good,
       CASE WHEN is_good AND json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
            ELSE []::JSON[] END AS entries
FROM parsed
