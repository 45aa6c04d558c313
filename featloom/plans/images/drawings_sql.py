"""DuckDB reference queries for ``drawings``."""

_DRAWINGS = """
drawings AS (
    SELECT row_id, source_set, label, [value / 255 FOR value IN pixels] AS scaled
    FROM pixel_rows
    WHERE len(pixels) = 784 AND len([value FOR value IN pixels IF value BETWEEN 0 AND 255]) = 784
)"""

NORMALIZED_DRAWINGS = f"""
WITH {_DRAWINGS}
SELECT row_id, source_set, label, 28 AS height, 28 AS width, 1 AS channels, scaled::FLOAT[] AS pixels FROM drawings
"""

_CLASS_PROBABILITIES = f"""
{_DRAWINGS}, centroids AS (
    SELECT label AS class_label, list(mean ORDER BY place) AS centre
    FROM (
        SELECT label, place, avg(value) AS mean
        FROM (SELECT label, unnest(scaled) AS value, unnest(range(784)) AS place
              FROM drawings WHERE source_set = 'train' AND label IS NOT NULL)
        GROUP BY ALL
    )
    GROUP BY label
), scores AS (
    SELECT row_id, label, class_label, -(list_distance(scaled, centre) ** 2) / 2 AS score
    FROM (SELECT *, unnest((SELECT list(class_label) FROM centroids)) AS class_label
          FROM drawings WHERE source_set = 'test')
    JOIN centroids USING (class_label)
), shares AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY row_id) AS probability,
           first(class_label) OVER (PARTITION BY row_id ORDER BY score DESC, class_label) AS predicted
    FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY row_id)) AS weight FROM scores)
)"""

CENTROID_DECISIONS = f"""
WITH {_CLASS_PROBABILITIES}
SELECT row_id, label, list(probability ORDER BY class_label) AS probabilities, predicted,
       max(probability) > 0.5 AS confident
FROM shares GROUP BY row_id, label, predicted
"""

CLASSIFICATION_METRICS = f"""
WITH {_CLASS_PROBABILITIES}, evaluated AS (
    SELECT *, label = class_label AS has_label, least(greatest(probability, 1e-7), 1 - 1e-7) AS p
    FROM shares WHERE label IN (SELECT class_label FROM centroids)
), own AS (SELECT * FROM evaluated WHERE has_label)
SELECT class_label, count(*) FILTER (has_label) AS support, avg(((p > 0.5) = has_label)::INT) AS binary_accuracy,
       avg(-ln(if(has_label, p, 1 - p))) AS binary_logloss, (SELECT count(*) FROM own) AS n,
       (SELECT avg((predicted = label)::INT) FROM own) AS accuracy, (SELECT avg(-ln(p)) FROM own) AS logloss
FROM centroids LEFT JOIN evaluated USING (class_label) GROUP BY class_label
"""
