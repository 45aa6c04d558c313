"""DuckDB reference queries for ``encodings``."""

_CATEGORIES = [
    "resource_id",
    "manager_id",
    "division",
    "department",
    "job_title",
    "job_family",
]

_SPLIT_REQUESTS = """
requests AS (
    SELECT *, if(row_number() OVER (ORDER BY request_id) <= count(*) OVER () * 4 // 5, 'train', 'validation') AS split
    FROM access_requests
)"""

_RATES = ", ".join(
    f"coalesce(avg(label) OVER (PARTITION BY {name} ORDER BY split <> 'train', request_id"
    f" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), avg(label) OVER ()) AS enc_{name}"
    for name in _CATEGORIES
)

ORDERED_APPROVAL_RATES = f"""
WITH requests AS (
    SELECT *,
           CASE WHEN approved IS NULL THEN 'undecided'
                WHEN count(approved) OVER (ORDER BY request_id) <= count(approved) OVER () * 4 // 5 THEN 'train'
                ELSE 'validation' END AS split,
           CASE WHEN split = 'train' THEN approved END AS label
    FROM access_requests
)
SELECT request_id, split, {_RATES} FROM requests
"""

ONE_HOT_SLOTS = f"""
WITH {_SPLIT_REQUESTS}, observations AS (
    SELECT request_id, split, unnest(range(6)) AS feature, unnest([{", ".join(_CATEGORIES)}]) AS x FROM requests
), slots AS (
    SELECT feature, x, (row_number() OVER (ORDER BY feature, x) - 1)::INT AS slot
    FROM observations WHERE split = 'train' AND x IS NOT NULL GROUP BY feature, x
)
SELECT request_id, split, (SELECT count(*)::INT FROM slots) AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
FROM observations LEFT JOIN slots USING (feature, x) GROUP BY request_id, split
"""

TRAINING_SERVING_SKEW = f"""
WITH {_SPLIT_REQUESTS}, counts AS (
    SELECT feature, coalesce(x::VARCHAR, 'null') AS feature_value,
           count(*) FILTER (split = 'train') AS train_n, count(*) FILTER (split <> 'train') AS serve_n
    FROM (
        SELECT split, unnest({["approved", *_CATEGORIES]}) AS feature, unnest([approved, {", ".join(_CATEGORIES)}]) AS x
        FROM requests
    )
    GROUP BY ALL
), shares AS (
    SELECT *, train_n / nullif(sum(train_n) OVER same_feature, 0) AS train_share,
           serve_n / nullif(sum(serve_n) OVER same_feature, 0) AS serve_share, train_n = 0 AS unseen
    FROM counts WINDOW same_feature AS (PARTITION BY feature)
)
SELECT *, sum(abs(train_share - serve_share)) OVER (PARTITION BY feature) / 2 AS distance FROM shares
"""
