"""DuckDB SQL reference queries for the ``stations`` jobs."""

SERIES = """
series AS (
    SELECT station_id, (row_number() OVER (PARTITION BY station_id ORDER BY reading_date) - 1)::INT AS t,
           reading_date, avg(min_temp) AS y
    FROM station_readings WHERE min_temp IS NOT NULL GROUP BY station_id, reading_date
)"""

STATION_CALENDAR = f"""
WITH {SERIES}, calendar AS (
    SELECT station_id, last_date,
           unnest(generate_series(first_date, last_date + 5, INTERVAL 1 DAY))::DATE AS reading_date
    FROM (
        SELECT station_id, min(reading_date) AS first_date, max(reading_date) AS last_date
        FROM station_readings GROUP BY ALL
    )
)
SELECT station_id, reading_date, coalesce(n, 0) AS n_readings, y, t,
       CASE WHEN y IS NOT NULL THEN 'observed' WHEN reading_date > last_date THEN 'future' ELSE 'missing' END AS status
FROM calendar
LEFT JOIN (SELECT station_id, reading_date, count(*) AS n FROM station_readings GROUP BY ALL)
    USING (station_id, reading_date)
LEFT JOIN series USING (station_id, reading_date)
"""

SLIDING_WINDOWS = f"""
WITH {SERIES}, shifted AS (SELECT station_id, t + unnest(range(1, 21)) AS t, t AS source, y FROM series)
SELECT station_id, series.t, list(shifted.y ORDER BY source) AS window_values, series.y AS label,
       if(series.t < 1000, 'train', 'validation') AS split
FROM series JOIN shifted USING (station_id, t)
WHERE series.t >= 20
GROUP BY station_id, series.t, series.y
"""
