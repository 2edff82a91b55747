-- Each indicator rule's next-day calls.
-- with gauge_states
-- with next_day_label
SELECT gauge AS rule, ticker, next_rise AS actual, is_on::INTEGER AS predicted
FROM next_day_label
JOIN gauge_states USING (ticker, date)
WHERE is_on IS NOT NULL AND gauge NOT LIKE '%band'
UNION ALL
SELECT 'always_up', ticker, next_rise, 1 FROM next_day_label
