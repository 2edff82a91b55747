-- The bars on which a gauge changes its state.
-- with gauge_states
SELECT ticker, date, gauge AS signal, is_on AS turned_on
FROM gauge_states
QUALIFY is_on <> lag(is_on) OVER (PARTITION BY ticker, gauge ORDER BY date)
