"""SQL fragments shared by the text reference queries."""

STOP_WORDS = "['a', 'and', 'are', 'at', 'for', 'has', 'is', 'on']"
PUNCTUATION = r"""!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~"""


def words_sql(text_expr: str) -> str:
    """Return a SQL expression that tokenizes text into a list of lowercase words."""
    return _split_sql(text_expr, rf" \t\n{PUNCTUATION}")


def whitespace_tokens_sql(text_expr: str) -> str:
    """Return a SQL expression that lowercases text and splits it on Unicode whitespace."""
    return _split_sql(text_expr, r"\t-\r\x85\pZ")


def _split_sql(text_expr: str, separators: str) -> str:
    return f"list_filter(regexp_split_to_array(lower(coalesce({text_expr}, '')), '[{separators}]'), lambda w: w <> '')"


def word_index_cte(corpus_table: str, first_id: int) -> str:
    """Return the ``word_index`` CTE for a corpus with ``id`` and ``words`` columns."""
    return f"""
word_index AS (
    SELECT word, (row_number() OVER (ORDER BY count(*) DESC, min([id, place])) + {first_id} - 1)::INT AS word_id,
           count(*) AS freq, (row_number() OVER (ORDER BY min([id, place])) - 1)::INT AS arrival
    FROM ({explode_words_sql(corpus_table)}) GROUP BY word
)"""


def explode_words_sql(corpus_table: str) -> str:
    """Return a query that explodes a corpus into one row per word, with its 1-based position in ``place``."""
    return f"SELECT id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM {corpus_table}"


POSTS = f"posts AS (SELECT line_id AS id, polarity, posted_at, {words_sql('text')} AS words FROM short_posts)"
