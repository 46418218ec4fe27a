"""DuckDB SQL equivalents of the embedding jobs that can be expressed in SQL."""

_VECTORS = """(
    SELECT vec_id, embedding::DOUBLE[] AS v, label FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)"""

EMBEDDING_LABEL_MEANS = f"""
WITH entries AS (SELECT label, unnest(v) AS x, generate_subscripts(v, 1) AS i FROM {_VECTORS})
SELECT label, list(mean ORDER BY i) AS embedding
FROM (SELECT label, i, avg(x) AS mean FROM entries GROUP BY ALL) GROUP BY label
"""

KNN_VOTE = f"""
WITH vectors AS {_VECTORS},
nearest AS (
    SELECT a.vec_id, b.vec_id AS other, b.label, list_distance(a.v, b.v) AS distance
    FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id AND b.label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.vec_id ORDER BY distance, other) <= 5
)
SELECT vec_id, list(other ORDER BY distance, other) AS neighbor_ids,
       first(label ORDER BY tally DESC, label) AS predicted,
       max(tally)::INT AS votes, avg(distance) AS mean_distance
FROM (SELECT *, count(*) OVER (PARTITION BY vec_id, label) AS tally FROM nearest) GROUP BY vec_id
"""
