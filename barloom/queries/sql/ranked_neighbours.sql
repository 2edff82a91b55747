-- By brute force, each row's 29 nearest other training rows, with the running count of rises among them.
-- with feature_vectors
SELECT
    *,
    sum(neighbour_rise) OVER (PARTITION BY ticker, date, is_test ORDER BY rank)::INTEGER AS up_votes,
    (2 * up_votes > rank)::INTEGER AS prediction
FROM (
    SELECT
        day.ticker,
        day.date,
        day.price_rise,
        day.is_test,
        other.date AS neighbour_date,
        other.price_rise AS neighbour_rise,
        list_distance(day.vector, other.vector) AS distance,
        row_number() OVER nearest_first::INTEGER AS rank
    FROM feature_vectors AS day
    JOIN feature_vectors AS other ON other.ticker = day.ticker AND other.date <> day.date AND NOT other.is_test
    WINDOW nearest_first AS (PARTITION BY day.ticker, day.date, day.is_test ORDER BY distance, other.date)
    QUALIFY rank <= 29
)
