"""DuckDB SQL reference queries for the ``vectors`` jobs."""

from featloom.plans.text.corpora_sql import POSTS, word_index_cte

_ZERO_VECTOR = "list_resize([]::FLOAT[], 100, 0)"

EMBEDDING_MATRIX = f"""
WITH {POSTS}, {word_index_cte("posts", 2)}
SELECT word_id, word, vector IS NOT NULL AS found, coalesce(vector, {_ZERO_VECTOR}) AS vector
FROM (SELECT word_id, word FROM word_index UNION ALL VALUES (0, NULL), (1, '<OOV>'))
LEFT JOIN word_vectors USING (word)
"""

POOLED_EMBEDDINGS = f"""
WITH {POSTS}, places AS (
    SELECT id, count(vector)::INT AS n_known, list(coalesce(vector, {_ZERO_VECTOR})::DOUBLE[]) AS vectors
    FROM (SELECT id, unnest(list_resize(words, 16)) AS word FROM posts) LEFT JOIN word_vectors USING (word)
    GROUP BY id
)
SELECT id AS line_id, n_known,
       [list_avg([vector[d] FOR vector IN vectors]) FOR d IN range(1, 101)] AS mean_vector,
       [list_max([vector[d] FOR vector IN vectors]) FOR d IN range(1, 101)] AS max_vector
FROM places
"""
