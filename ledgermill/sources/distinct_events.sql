-- The event topic without its copies, with each valid payload parsed.
SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body FROM (SELECT DISTINCT * FROM topic_events)
