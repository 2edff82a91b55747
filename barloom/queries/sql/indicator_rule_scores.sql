-- The scores of the indicator rules.
-- with rule_calls as calls
-- with call_scores
SELECT * FROM call_scores
