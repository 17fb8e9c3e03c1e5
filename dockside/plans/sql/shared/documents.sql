SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
FROM (SELECT DISTINCT * FROM feed_payloads)
