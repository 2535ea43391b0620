SELECT feed, body, count(*) AS copies, count(DISTINCT path) AS files,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM landing_lines WHERE length(body) > 0 GROUP BY 1, 2 HAVING count(DISTINCT path) >= 2
