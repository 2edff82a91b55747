-- The listed tickers' feature rows, split at random.
-- with listed_features as features
-- with shuffled_split
SELECT * FROM shuffled_split
