-- The watch list's feature rows, split at random.
-- with watchlist_features as features
-- with shuffled_split
SELECT * FROM shuffled_split
