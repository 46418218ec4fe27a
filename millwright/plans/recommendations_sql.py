"""DuckDB SQL equivalents of the neighborhood-based recommenders, using all-pairs comparison."""

LATEST_RATINGS = """(
    SELECT user_id, product_id, last(score ORDER BY review_time, review_id) AS rating FROM reviews
    WHERE user_id IS NOT NULL AND score IS NOT NULL GROUP BY ALL
)"""

ITEM_SIMILARITY = f"""
WITH centred AS (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM {LATEST_RATINGS}),
pairs AS (
    SELECT a.product_id, b.product_id AS other_id,
           if(least(max(a.d) - min(a.d), max(b.d) - min(b.d)) < 1e-9, 0, round(corr(a.d, b.d), 6)) AS similarity,
           count(*) AS n_common
    FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT *, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_id DESC))::INT AS neighbor_rank
FROM pairs
"""

SIMILAR_MEMBERS = """
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS of_user, count(*) OVER (PARTITION BY product_id) AS of_product
    FROM (SELECT DISTINCT user_id, product_id FROM reviews WHERE user_id IS NOT NULL)
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n,
           (SELECT count(DISTINCT product_id) FROM counted WHERE of_product > 100) AS m
    FROM counted WHERE of_user > 5 AND of_product > 100
),
pairs AS (
    SELECT a.user_id, b.user_id AS other_id, count(*) AS shared,
           round((a.m * count(*) - a.n * b.n) / sqrt(a.n * (a.m - a.n) * b.n * (a.m - b.n)), 6) AS phi
    FROM kept a JOIN kept b ON a.product_id = b.product_id AND a.user_id <> b.user_id
    WHERE a.n < a.m AND b.n < b.m GROUP BY a.user_id, b.user_id, a.n, b.n, a.m
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY phi DESC, other_id))::INT AS position, other_id,
       shared, phi
FROM pairs QUALIFY position <= 5
"""

RECOMMEND_NEIGHBORS = f"""
WITH rated AS (SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY product_id)) AS norm FROM {LATEST_RATINGS}),
cosines AS (
    SELECT a.product_id, b.product_id AS other_id,
           round(sum(a.rating * b.rating) / max(a.norm * b.norm), 6) AS similarity
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
kept AS (
    SELECT * FROM cosines WHERE similarity > 0
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_id) <= 20
),
candidates AS (
    SELECT user_id, other_id AS product_id, round(sum(similarity * rating) / sum(similarity), 6) AS predicted
    FROM rated JOIN kept USING (product_id) GROUP BY 1, 2
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, product_id))::INT AS position,
       product_id, predicted
FROM candidates ANTI JOIN rated USING (user_id, product_id) QUALIFY position <= 5
"""

PREDICTIONS_BY_USERS = f"""(
    WITH rated AS (
        SELECT *, sqrt(sum(rating * rating) OVER (PARTITION BY user_id)) AS norm,
               sum(rating) OVER (PARTITION BY user_id) / count(DISTINCT product_id) OVER () AS mean
        FROM {LATEST_RATINGS}
    ),
    alike AS (
        SELECT a.user_id, b.user_id AS other, a.mean, b.mean AS other_mean,
               sum(a.rating * b.rating) / max(a.norm * b.norm) AS similarity
        FROM rated a JOIN rated b USING (product_id) GROUP BY ALL HAVING sum(a.rating * b.rating) <> 0
    ),
    users AS (
        SELECT user_id, mean, sum(similarity * other_mean) AS base, sum(abs(similarity)) AS weight
        FROM alike GROUP BY ALL
    ),
    sums AS (
        SELECT alike.user_id, product_id, sum(similarity * rating) AS votes
        FROM alike JOIN rated ON other = rated.user_id GROUP BY ALL
    )
    SELECT user_id, product_id, rating, round(users.mean + (votes - base) / weight, 6) AS predicted
    FROM sums JOIN users USING (user_id) LEFT JOIN rated USING (user_id, product_id)
)"""

RECOMMEND_BY_USERS = f"""
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY predicted DESC, product_id))::INT AS position,
       product_id, predicted
FROM {PREDICTIONS_BY_USERS} WHERE rating IS NULL QUALIFY position <= 5
"""
