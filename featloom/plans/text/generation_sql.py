"""DuckDB SQL reference queries for the ``generation`` jobs."""

from featloom.plans.text.corpora_sql import POSTS, explode_words_sql

LIKELIEST_NEXT_WORDS = f"""
WITH {POSTS}, pairs AS (
    SELECT unnest([previous, earlier || ' ' || previous]) AS context, word AS next_word
    FROM (
        SELECT word, lag(word) OVER line AS previous, lag(word, 2) OVER line AS earlier
        FROM ({explode_words_sql("posts")}) WINDOW line AS (PARTITION BY id ORDER BY place)
    )
)
SELECT context, (row_number() OVER (PARTITION BY context ORDER BY count(*) DESC, next_word))::INT AS rank_no,
       next_word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY context) AS probability
FROM pairs WHERE context IS NOT NULL GROUP BY context, next_word QUALIFY rank_no <= 3
"""

CACHED_NEXT_WORDS = f"""
WITH {POSTS}, requests AS (
    SELECT posted_at < DATE '2015-04-01' AS is_history, unnest(words[:-2]) AS context, unnest(words[2:]) AS follower
    FROM posts
), pairs AS (
    SELECT context, follower, count(*) FILTER (is_history) AS history, count(*) FILTER (NOT is_history) AS later
    FROM requests GROUP BY ALL
), contexts AS (
    SELECT context, sum(history)::BIGINT AS history_requests, sum(later)::BIGINT AS later_requests,
           first(follower ORDER BY history DESC, follower) AS commonest
    FROM pairs GROUP BY context
), ranked AS (
    SELECT *, row_number() OVER demand AS place, sum(history_requests) OVER demand AS so_far,
           sum(history_requests) OVER () AS total, 5 * (so_far - history_requests) < 4 * total AS cached
    FROM contexts WINDOW demand AS (ORDER BY history_requests DESC, context)
)
SELECT context, history_requests, later_requests, CASE WHEN history_requests > 0 THEN place END AS rank_no,
       CASE WHEN history_requests > 0 THEN so_far / total END AS cumulative_share,
       cached, CASE WHEN cached THEN commonest END AS next_word,
       sum(later_requests * cached::INT) OVER () / nullif(sum(later_requests) OVER (), 0) AS hit_rate
FROM ranked
"""
