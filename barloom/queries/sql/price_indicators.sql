-- The scaled price x of "prices" (ticker, moment, price), with its return, label and thirteen indicators.
WITH scaled AS (
    SELECT
        ticker,
        moment,
        row_number() OVER (PARTITION BY ticker ORDER BY moment) AS n,
        (price - min(price) OVER own) / nullif(max(price) OVER own - min(price) OVER own, 0) AS x
    FROM prices
    WINDOW own AS (PARTITION BY ticker)
),
-- A value 700 bars back weighs less than 1e-23 of the newest.
exponential AS (
    SELECT
        bar.ticker,
        bar.n,
        weighted_avg(past.x, pow(4 / 6, bar.n - past.n)) AS mean_5,
        weighted_avg(past.x, pow(11 / 13, bar.n - past.n)) AS mean_12,
        weighted_avg(past.x, pow(25 / 27, bar.n - past.n)) AS mean_26
    FROM scaled AS bar
    JOIN scaled AS past ON past.ticker = bar.ticker AND past.n BETWEEN bar.n - 700 AND bar.n
    WHERE bar.x IS NOT NULL AND past.x IS NOT NULL
    GROUP BY bar.ticker, bar.n
),
first_pass AS (
    SELECT
        ticker,
        moment,
        n,
        x,
        last_value(x IGNORE NULLS) OVER bars AS filled,
        x - lag(x) OVER bars AS change,
        CASE WHEN count(x) OVER last_5 = 5 THEN avg(x) OVER last_5 END AS sma_5,
        CASE WHEN count(x) OVER last_20 = 20 THEN avg(x) OVER last_20 END AS sma_20,
        CASE WHEN count(x) OVER last_100 = 100 THEN avg(x) OVER last_100 END AS sma_100,
        last_value(mean_5 IGNORE NULLS) OVER bars AS ewm_5,
        last_value(mean_12 IGNORE NULLS) OVER bars AS ewm_12,
        last_value(mean_26 IGNORE NULLS) OVER bars AS ewm_26,
        CASE WHEN count(x) OVER last_21 = 21 THEN list(x) OVER last_21 END AS band_values,
        CASE WHEN count(x) OVER last_14 = 14
            THEN (x - min(x) OVER last_14) / nullif(max(x) OVER last_14 - min(x) OVER last_14, 0)
        END AS k_indicator
    FROM scaled
    LEFT JOIN exponential USING (ticker, n)
    WINDOW
        bars AS (PARTITION BY ticker ORDER BY n),
        last_5 AS (PARTITION BY ticker ORDER BY n ROWS 4 PRECEDING),
        last_14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING),
        last_20 AS (PARTITION BY ticker ORDER BY n ROWS 19 PRECEDING),
        last_21 AS (PARTITION BY ticker ORDER BY n ROWS 20 PRECEDING),
        last_100 AS (PARTITION BY ticker ORDER BY n ROWS 99 PRECEDING)
)
SELECT
    ticker,
    moment,
    x,
    filled,
    coalesce(filled > lag(filled) OVER bars, false)::INTEGER AS price_rise,
    filled / nullif(lag(filled) OVER bars, 0) - 1 AS pct_chg,
    sma_5,
    sma_20,
    sma_100,
    ewm_5,
    ewm_12,
    ewm_26,
    ewm_12 - ewm_26 AS macd,
    list_avg(band_values) - 1.96 * list_stddev_samp(band_values) AS bb_lower_band,
    list_avg(band_values) + 1.96 * list_stddev_samp(band_values) AS bb_upper_band,
    k_indicator,
    (k_indicator + lag(k_indicator) OVER bars + lag(k_indicator, 2) OVER bars) / 3 AS k_signal,
    k_indicator - k_signal AS k_crossover,
    CASE WHEN count(change) OVER last_14 = 14
        THEN sum(greatest(change, 0)) OVER last_14 / nullif(sum(abs(change)) OVER last_14, 0)
    END AS rsi
FROM first_pass
WINDOW bars AS (PARTITION BY ticker ORDER BY n), last_14 AS (PARTITION BY ticker ORDER BY n ROWS 13 PRECEDING)
