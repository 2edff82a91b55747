-- The confusion counts and four scores.
-- with call_results
SELECT model, ticker, tn, fp, fn, tp, accuracy, precision, recall, f1 FROM call_results
