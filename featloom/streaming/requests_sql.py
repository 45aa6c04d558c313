"""DuckDB reference query for the final output of the ``requests`` streaming job."""

DAILY_DRIFT = """
WITH requests AS (
    SELECT requested_at::DATE AS request_day, approved, coalesce(division::VARCHAR, 'null') AS division,
           coalesce(department::VARCHAR, 'null') AS department
    FROM access_requests
), baseline AS (
    SELECT * FROM requests WHERE request_day < '2015-09-21'
), days AS (
    SELECT request_day, count(*) AS n_requests, avg(approved) AS approval_rate,
           count(*) FILTER (department NOT IN (SELECT department FROM baseline)) AS n_unseen
    FROM requests WHERE request_day >= '2015-09-21' GROUP BY ALL
), distances AS (
    SELECT request_day,
           sum(abs(coalesce(today, 0) / n_requests - coalesce(earlier, 0) / (SELECT nullif(count(*), 0) FROM baseline)))
               / 2 AS division_distance
    FROM (SELECT *, unnest((SELECT list(DISTINCT division) FROM requests)) AS division FROM days)
    LEFT JOIN (SELECT request_day, division, count(*) AS today FROM requests GROUP BY ALL) USING (request_day, division)
    LEFT JOIN (SELECT division, count(*) AS earlier FROM baseline GROUP BY ALL) USING (division)
    GROUP BY request_day
)
SELECT request_day, n_requests, approval_rate, approval_rate - (SELECT avg(approved) FROM baseline) AS rate_change,
       division_distance, n_unseen
FROM days JOIN distances USING (request_day)
"""
