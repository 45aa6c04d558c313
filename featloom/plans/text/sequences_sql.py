"""DuckDB SQL reference queries for the ``sequences`` jobs."""

from featloom.plans.text.corpora_sql import (
    POSTS,
    STOP_WORDS,
    word_index_cte,
    whitespace_tokens_sql,
    explode_words_sql,
    words_sql,
)

_FILTERED_TOKENS = (
    f"list_filter({whitespace_tokens_sql('text')}, lambda p: p NOT IN {STOP_WORDS})"
)

ARTICLES_WITHOUT_STOP_WORDS = f"""
SELECT article_id, nullif(category, '') AS category, coalesce(array_to_string(kept, ' '), '') AS cleaned,
       len(kept)::INT AS n_kept, (len({whitespace_tokens_sql("text")}) - len(kept))::INT AS n_removed
FROM (SELECT *, {_FILTERED_TOKENS} AS kept FROM news_articles)
"""

POST_STEMS = rf"""
WITH prose AS (
    SELECT line_id,
           array_to_string([p FOR p IN {whitespace_tokens_sql("text")} IF NOT regexp_matches(p, '^(@|https?://|www\.)')], ' ')
               AS text
    FROM short_posts
)
SELECT line_id,
       [regexp_replace(word, '^(.{{3,}}?)(ing|ers|ed|er|es|s)$', '\1')
        FOR word IN {words_sql("text")} IF word NOT IN {STOP_WORDS}] AS stems
FROM prose
"""

ARTICLE_VOCABULARY = f"""
WITH articles AS (SELECT article_id AS id, {words_sql("text")} AS words FROM news_articles), {word_index_cte("articles", 2)}
SELECT word, word_id, freq FROM word_index UNION ALL SELECT '<OOV>', 1, 0
"""

NEWS_SEQUENCES = f"""
WITH articles AS (
    SELECT article_id AS id, lower(trim(category, ' ')) AS topic,
           if(row_number() OVER (ORDER BY article_id) <= count(*) OVER () * 4 // 5, 'train', 'validation') AS split,
           {words_sql(f"array_to_string({_FILTERED_TOKENS}, ' ')")} AS words
    FROM news_articles WHERE trim(category, ' ') <> ''
), train AS (SELECT * FROM articles WHERE split = 'train'), {word_index_cte("train", 2)}, topics AS (
    SELECT topic, (row_number() OVER (ORDER BY count(*) DESC, min(id)) - 1)::INT AS label_id
    FROM articles GROUP BY topic
), encoded AS (
    SELECT id, list(if(word_id < 1000, word_id, 1) ORDER BY place) AS every_id
    FROM ({explode_words_sql("articles")}) LEFT JOIN word_index USING (word) GROUP BY id
)
SELECT id AS article_id, split, label_id, list_resize(coalesce(every_id[-120:], []), 120, 0) AS ids
FROM articles JOIN topics USING (topic) LEFT JOIN encoded USING (id)
"""

DECODED_DOCUMENTS = f"""
WITH corpus AS (SELECT doc_id AS id, {words_sql("text")} AS words FROM documents), {word_index_cte("corpus", 2)}, encoded AS (
    SELECT id, list(if(word_id < 10000, word_id, 1) ORDER BY place DESC) AS backwards,
           string_agg(if(word_id < 10000, word, '<OOV>'), ' ' ORDER BY place) AS restored,
           count(*) FILTER (word_id >= 10000) AS unknown_words
    FROM ({explode_words_sql("corpus")}) JOIN word_index USING (word) WHERE place <= 120 GROUP BY id
)
SELECT id AS doc_id, list_reverse(list_resize(coalesce(backwards, []), 120, 0)) AS ids,
       coalesce(restored, '') AS decoded, coalesce(unknown_words, 0)::INT AS n_oov
FROM corpus LEFT JOIN encoded USING (id)
"""

POST_SEQUENCES = f"""
WITH {POSTS}, {word_index_cte("posts", 1)}, encoded AS (
    SELECT id, list(word_id ORDER BY place) AS known
    FROM ({explode_words_sql("posts")}) JOIN word_index USING (word) GROUP BY id
)
SELECT id AS line_id, coalesce(known, []) AS ids FROM posts LEFT JOIN encoded USING (id)
"""

PREFIX_EXAMPLES = f"""
SELECT line_id, prefix_length::INT AS prefix_length,
       list_resize([]::INT[], longest - prefix_length, 0) || ids[:prefix_length - 1] AS context,
       ids[prefix_length] AS label
FROM (
    SELECT *, unnest(range(2, len(ids) + 1)) AS prefix_length
    FROM (SELECT *, max(len(ids)) OVER () AS longest FROM ({POST_SEQUENCES}))
)
"""

BINARY_BAGS = f"""
WITH {POSTS}, {word_index_cte("posts", 0)}, bags AS (
    SELECT id, list_sort(list(DISTINCT arrival)) AS numbers
    FROM ({explode_words_sql("posts")}) JOIN word_index USING (word) GROUP BY id
)
SELECT id AS line_id, (SELECT count(*)::INT FROM word_index) AS width, coalesce(numbers, []) AS present
FROM posts LEFT JOIN bags USING (id)
"""

CLASS_FREQUENCY_FEATURES = f"""
WITH {POSTS}, counts AS (
    SELECT word, count(*) FILTER (polarity = '4') AS positive, count(*) FILTER (polarity = '0') AS negative
    FROM (SELECT polarity, unnest(words) AS word FROM posts) GROUP BY word
), sums AS (
    SELECT id, sum(positive) AS positive, sum(negative) AS negative
    FROM (SELECT DISTINCT id, unnest(words) AS word FROM posts) JOIN counts USING (word) GROUP BY id
)
SELECT id AS line_id, 1 AS bias, coalesce(positive, 0)::BIGINT AS pos_sum, coalesce(negative, 0)::BIGINT AS neg_sum
FROM posts LEFT JOIN sums USING (id)
"""
