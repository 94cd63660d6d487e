"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each constant is a plain SQL statement over the input tables registered as
views under their table names; the tests run it in DuckDB and compare it with
the Spark job of the same name. The statements share a few building blocks
(dated observations, the calendar, the lifecycle, prepared rows), written
once below as CTE text.
"""

from __future__ import annotations

# Dated observations and the calendar of their distinct dates.
_OBSERVATIONS = """
obs AS (
  SELECT *, try_strptime(substr(snapshot_name, 10), '%d%m%Y')::DATE AS snapshot_date
  FROM listing_snapshots
  WHERE regexp_full_match(snapshot_name, 'listings_[0-9]{8}')
),
dated AS (SELECT * FROM obs WHERE snapshot_date IS NOT NULL),
seen AS (SELECT * FROM dated WHERE id IS NOT NULL),
cal AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS pd, lead(d) OVER (ORDER BY d) AS nd,
         row_number() OVER (ORDER BY d) AS di
  FROM (SELECT DISTINCT snapshot_date AS d FROM seen)
)"""

# Lifecycle: rows of each id's first date; sold on the calendar day after its last sighting.
_LIFECYCLE = (
    _OBSERVATIONS
    + """,
span AS (SELECT id, min(snapshot_date) AS fa, max(snapshot_date) AS la FROM seen GROUP BY id),
life0 AS (
  SELECT o.*, s.fa AS date_added, c.nd AS date_sold
  FROM seen o JOIN span s ON o.id = s.id AND o.snapshot_date = s.fa
  LEFT JOIN cal c ON c.d = s.la
),
life AS (
  SELECT *, row_number() OVER (
    ORDER BY date_added, id, name NULLS LAST, price NULLS LAST, additional_model_name NULLS LAST,
      custom_id NULLS LAST, deal_type NULLS LAST, manufacturing_date NULLS LAST,
      is_cebia_smart_code_url_verified NULLS LAST, tachometer NULLS LAST, category_data NULLS LAST,
      fuel_data NULLS LAST, gearbox_data NULLS LAST, locality_data NULLS LAST,
      manufacturer_data NULLS LAST, model_data NULLS LAST, premise_data NULLS LAST, user_data NULLS LAST
  ) AS internal_id
  FROM life0
)"""
)


def _json(col: str, key: str) -> str:
    """A top-level key of a strict JSON object, NULL otherwise."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    # Invalid text becomes NULL before any JSON function parses it.
    valid = f"(CASE WHEN json_valid({t}) THEN {t} END)"
    return (
        f"CASE WHEN json_type({valid}) = 'OBJECT' "
        f"THEN json_extract_string({valid}, '$.{key}') END"
    )


_YEAR = """CASE
  WHEN regexp_full_match(manufacturing_date, '[0-9]{4}') THEN CAST(manufacturing_date AS INT)
  WHEN regexp_full_match(manufacturing_date, '[0-9]{4}-[0-9]{2}')
    THEN year(try_cast(manufacturing_date || '-01' AS DATE))
  WHEN regexp_full_match(manufacturing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
    THEN year(try_cast(substr(manufacturing_date, 1, 10) AS DATE))
END"""

# Prepared rows for run_date = newest date + 1 (as_of = newest date).
_PREPARED = (
    _LIFECYCLE
    + f""",
dates AS (SELECT max(d) AS as_of, max(d) + 1 AS run_date FROM cal),
listing AS (
  SELECT id, internal_id, CAST(price AS DOUBLE) AS price, CAST(tachometer AS DOUBLE) AS mileage,
         {_json('manufacturer_data', 'name')} AS manufacturer,
         {_json('model_data', 'name')} AS model,
         {_json('fuel_data', 'name')} AS fuel,
         {_json('gearbox_data', 'name')} AS gearbox,
         {_json('locality_data', 'region')} AS locality,
         {_YEAR} AS model_year, date_added, date_sold
  FROM life
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY date_added DESC NULLS FIRST, internal_id DESC) AS rn
    FROM listing
  ) WHERE rn = 1
),
scoped AS (
  SELECT l.*, CASE WHEN l.date_sold <= dates.as_of THEN l.date_sold END AS date_sold_valid, dates.run_date
  FROM latest l, dates
  WHERE l.price BETWEEN 30000 AND 5000000 AND l.model_year BETWEEN 2015 AND 2024
    AND l.date_added <= dates.as_of
),
prepared AS (
  SELECT *,
    CASE WHEN date_sold_valid IS NOT NULL THEN CAST(date_sold_valid - date_added AS INT) END AS days_on_market,
    CASE WHEN date_sold_valid IS NULL THEN CAST(run_date - date_added AS INT) END AS days_on_sale_now,
    CASE WHEN mileage IS NULL THEN 'unknown' WHEN mileage < 10000 THEN 'to_10k'
         WHEN mileage < 50000 THEN '10k_50k' WHEN mileage < 100000 THEN '50k_100k'
         WHEN mileage < 150000 THEN '100k_150k' WHEN mileage < 200000 THEN '150k_200k'
         WHEN mileage < 300000 THEN '200k_300k' ELSE 'over_300k' END AS mileage_band
  FROM scoped
)"""
)

# All-pairs price events: lowest price per id and day against the previous calendar day.
_EVENTS = """,
dp AS (SELECT id, snapshot_date AS d, min(price) AS p FROM seen WHERE price IS NOT NULL GROUP BY 1, 2),
days AS (SELECT d, lag(d) OVER (ORDER BY d) AS pd FROM (SELECT DISTINCT snapshot_date AS d FROM dated)),
events AS (
  SELECT a.id, CAST(b.p AS DECIMAL(18,2)) AS old_price, CAST(a.p AS DECIMAL(18,2)) AS new_price,
         a.d AS change_date
  FROM dp a JOIN days c ON a.d = c.d JOIN dp b ON b.id = a.id AND b.d = c.pd
  WHERE a.p <> b.p AND abs(a.p - b.p) >= 1000
)"""

SNAPSHOT_SCAN = (
    "WITH"
    + _OBSERVATIONS
    + """
SELECT snapshot_date, snapshot_name, id, price, name, scraped_at FROM dated"""
)

SNAPSHOT_FLOW_COUNTS = (
    "WITH"
    + _OBSERVATIONS
    + """,
pres AS (SELECT id, snapshot_date AS d, count(*) AS n FROM seen GROUP BY 1, 2),
seq AS (
  SELECT p.*, lag(d) OVER (PARTITION BY id ORDER BY d) AS prev_seen,
         lead(d) OVER (PARTITION BY id ORDER BY d) AS next_seen
  FROM pres p
),
ev AS (SELECT s.*, c.pd, c.nd FROM seq s JOIN cal c ON s.d = c.d),
day AS (
  SELECT c.d AS snapshot_date,
    CAST(coalesce((SELECT sum(n) FROM ev WHERE ev.d = c.d AND prev_seen IS NULL), 0) AS BIGINT) AS added,
    CAST((SELECT count(*) FROM ev WHERE ev.nd = c.d AND (next_seen IS NULL OR next_seen <> ev.nd)) AS BIGINT) AS sold,
    CAST((SELECT count(*) FROM ev WHERE ev.d = c.d AND prev_seen IS NOT NULL
           AND (ev.pd IS NULL OR prev_seen <> ev.pd)) AS BIGINT) AS reactivated
  FROM cal c
)
SELECT * FROM day
UNION ALL
SELECT NULL, CAST(sum(added) AS BIGINT), CAST(sum(sold) AS BIGINT), CAST(sum(reactivated) AS BIGINT) FROM day"""
)

LISTING_EPISODES = (
    "WITH"
    + _OBSERVATIONS
    + """,
pres AS (SELECT DISTINCT s.id, c.d, c.di FROM seen s JOIN cal c ON s.snapshot_date = c.d),
isl AS (SELECT *, di - row_number() OVER (PARTITION BY id ORDER BY di) AS g FROM pres),
runs AS (SELECT id, g, min(d) AS first_date, max(d) AS last_date, count(*) AS n, max(di) AS last_di FROM isl GROUP BY id, g)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY first_date) AS INT) AS episode,
       first_date, last_date, CAST(n AS INT) AS dates_present,
       last_di < (SELECT max(di) FROM cal) AS ended
FROM runs"""
)

LIFECYCLE_BACKFILL = (
    "WITH"
    + _LIFECYCLE
    + """
SELECT internal_id, id, name, price, tachometer, manufacturing_date, manufacturer_data, model_data,
       fuel_data, gearbox_data, category_data, locality_data, premise_data, date_added, date_sold
FROM life"""
)

PRICE_HISTORY_ALL_PAIRS = "WITH" + _OBSERVATIONS + _EVENTS + "\nSELECT * FROM events"

UNRECORDED_PRICE_CHANGES = (
    "WITH"
    + _OBSERVATIONS
    + _EVENTS
    + """
SELECT e.* FROM events e
WHERE NOT EXISTS (SELECT 1 FROM price_log l WHERE l.id = e.id AND l.change_date = e.change_date)"""
)

PRICE_CHANGES = (
    "WITH"
    + _OBSERVATIONS
    + _EVENTS
    + """
SELECT * FROM events WHERE change_date = (SELECT max(d) FROM cal)"""
)

CHECK_PRICE_EVENTS = """
SELECT 'negative_price' AS "check", 'error' AS severity,
       CAST(count(*) FILTER (WHERE old_price < 0 OR new_price < 0) AS BIGINT) AS violations FROM price_log
UNION ALL
SELECT 'unchanged_price', 'warning', CAST(count(*) FILTER (WHERE old_price = new_price) AS BIGINT) FROM price_log
UNION ALL
SELECT 'below_threshold', 'warning',
       CAST(count(*) FILTER (WHERE abs(new_price - old_price) > 0 AND abs(new_price - old_price) < 1000) AS BIGINT)
FROM price_log"""

PRICE_HISTORY_PROFILE = """
SELECT min(change_date) AS first_date, max(change_date) AS last_date,
       CAST(count(DISTINCT change_date) AS BIGINT) AS distinct_days, CAST(count(*) AS BIGINT) AS events,
       avg(abs(CAST(new_price AS DOUBLE) - CAST(old_price AS DOUBLE))) AS avg_abs_change,
       avg(CASE WHEN old_price <> 0
           THEN (CAST(old_price AS DOUBLE) - CAST(new_price AS DOUBLE)) / CAST(old_price AS DOUBLE) * 100 END)
         AS avg_pct_change
FROM price_log"""

STATUS_COUNTS = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE date_sold IS NULL) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE date_sold IS NOT NULL) AS BIGINT) AS sold
FROM listing_state"""

CHECK_DUPLICATE_IDS = """
SELECT id, CAST(count(*) AS BIGINT) AS rows, 'error' AS severity
FROM listing_state GROUP BY id HAVING count(*) > 1"""

PENDING_SNAPSHOTS = """
WITH t AS (SELECT greatest(max(date_added), max(date_sold)) AS through FROM listing_state)
SELECT snapshot_name, snapshot_date, arrived_at,
       CAST(row_number() OVER (ORDER BY snapshot_date, snapshot_name) AS INT) AS ordinal
FROM snapshot_calendar, t
WHERE snapshot_date IS NOT NULL AND snapshot_date > t.through"""

SEGMENT_REPORT = (
    "WITH"
    + _PREPARED
    + _EVENTS
    + """,
history AS (
  SELECT id, CAST(old_price AS DOUBLE) AS old_price, CAST(new_price AS DOUBLE) AS new_price, change_date, 0 AS source
  FROM price_log
  UNION ALL
  SELECT id, CAST(old_price AS DOUBLE), CAST(new_price AS DOUBLE), change_date, 1 FROM events
),
sold_hist AS (
  SELECT h.* FROM history h WHERE h.id IN (SELECT id FROM prepared WHERE date_sold_valid IS NOT NULL)
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY change_date, source, old_price, new_price) AS fwd,
            row_number() OVER (PARTITION BY id ORDER BY change_date DESC, source DESC, old_price DESC,
                               new_price DESC) AS bwd
  FROM sold_hist
),
drops AS (
  SELECT id, max(CASE WHEN fwd = 1 THEN old_price END) AS s, max(CASE WHEN bwd = 1 THEN new_price END) AS e,
         count(*) AS n
  FROM ordered GROUP BY id
),
drops2 AS (
  SELECT id, n, CASE WHEN s <> 0 THEN s - e END AS dabs, CASE WHEN s <> 0 THEN (s - e) / s * 100 END AS dpct
  FROM drops
),
seg AS (
  SELECT manufacturer, model, model_year, fuel, gearbox, mileage_band,
         min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price, count(*) AS total_count
  FROM prepared GROUP BY ALL
),
lim AS (
  SELECT *, CAST(round_even(min_price + (max_price - min_price) / 3, 0) AS BIGINT) AS cat1_limit,
            CAST(round_even(min_price + 2 * (max_price - min_price) / 3, 0) AS BIGINT) AS cat2_limit
  FROM seg
),
tiered AS (
  SELECT p.*, d.n AS changes, d.dabs, d.dpct, l.cat1_limit, l.cat2_limit,
    CASE WHEN p.price <= l.cat1_limit THEN 1 WHEN p.price <= l.cat2_limit THEN 2 ELSE 3 END AS tier,
    p.date_sold_valid IS NOT NULL AS sold,
    p.date_added >= p.run_date - 30 AS cohort
  FROM prepared p
  JOIN lim l ON p.manufacturer IS NOT DISTINCT FROM l.manufacturer AND p.model IS NOT DISTINCT FROM l.model
    AND p.model_year IS NOT DISTINCT FROM l.model_year AND p.fuel IS NOT DISTINCT FROM l.fuel
    AND p.gearbox IS NOT DISTINCT FROM l.gearbox AND p.mileage_band IS NOT DISTINCT FROM l.mileage_band
  LEFT JOIN drops2 d ON d.id = p.id AND p.date_sold_valid IS NOT NULL
),
m AS (
  SELECT manufacturer, model, model_year, fuel, gearbox, mileage_band,
    min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price,
    CAST(count(*) AS BIGINT) AS total_count, any_value(cat1_limit) AS cat1_limit, any_value(cat2_limit) AS cat2_limit,
    CAST(count(*) FILTER (WHERE sold AND tier = 1) AS BIGINT) AS s1,
    CAST(count(*) FILTER (WHERE sold AND tier = 2) AS BIGINT) AS s2,
    CAST(count(*) FILTER (WHERE sold AND tier = 3) AS BIGINT) AS s3,
    CAST(count(*) FILTER (WHERE sold) AS BIGINT) AS total_sold,
    avg(mileage) AS avg_mileage, avg(days_on_market) AS avg_days_on_market,
    avg(days_on_sale_now) AS avg_days_on_sale_now,
    avg(price) FILTER (WHERE sold AND tier = 1) AS m1, avg(price) FILTER (WHERE sold AND tier = 2) AS m2,
    CAST(count(*) FILTER (WHERE cohort) AS BIGINT) AS total_count_30d,
    CAST(count(*) FILTER (WHERE cohort AND sold) AS BIGINT) AS sold_30d,
    avg(dabs) FILTER (WHERE sold AND changes IS NOT NULL) AS avg_price_drop_abs,
    avg(dpct) FILTER (WHERE sold AND changes IS NOT NULL) AS avg_price_drop_pct,
    avg(changes) FILTER (WHERE sold AND changes IS NOT NULL) AS avg_price_changes,
    CAST(count(*) FILTER (WHERE tier = 1) AS BIGINT) AS total_in_cat1,
    coalesce(avg(days_on_market) FILTER (WHERE sold AND tier = 1), 0) AS avg_days_in_cat1
  FROM tiered GROUP BY ALL
),
f AS (
  SELECT *,
    CASE WHEN s1 + s2 + s3 > 0 THEN round_even(s1 / (s1 + s2 + s3) * 100 * 100, 0) / 100 ELSE 0 END AS p1,
    CASE WHEN s1 + s2 + s3 > 0 THEN round_even(s2 / (s1 + s2 + s3) * 100 * 100, 0) / 100 ELSE 0 END AS p2,
    CASE WHEN s1 + s2 + s3 > 0 THEN round_even(s3 / (s1 + s2 + s3) * 100 * 100, 0) / 100 ELSE 0 END AS p3,
    coalesce(CASE WHEN s1 >= s2 AND s1 >= 5 THEN greatest(0.9 * m1 - 13000, 0)
                  WHEN s2 > s1 AND s2 >= 5 THEN greatest(0.9 * ((coalesce(m1, m2) + m2) / 2) - 13000, 0) END,
             0) AS reco,
    CASE WHEN s1 >= s2 AND s1 >= s3 AND s1 > 0 THEN (min_price + cat1_limit) / 2
         WHEN s2 >= s1 AND s2 >= s3 AND s2 > 0 THEN (cat1_limit + cat2_limit) / 2
         WHEN s3 > 0 THEN (cat2_limit + max_price) / 2 ELSE min_price END AS buy_base
  FROM m
),
r AS (
  SELECT *, least(greatest(100 - p1, 0), 100) AS risk_percent,
    CASE WHEN avg_days_in_cat1 > 60 THEN 30 WHEN avg_days_in_cat1 > 30 THEN 10 ELSE 0 END AS penalty,
    p1 > 50 AND avg_days_in_cat1 < 30 AS low_risk_flag
  FROM f
)
SELECT manufacturer, model, model_year, fuel, gearbox, mileage_band,
  CAST(min_price AS DOUBLE) AS min_price, CAST(avg_price AS DOUBLE) AS avg_price, CAST(max_price AS DOUBLE) AS max_price,
  total_count, cat1_limit, cat2_limit, s1 AS sold_in_cat1, s2 AS sold_in_cat2, s3 AS sold_in_cat3,
  CAST(p1 AS DOUBLE) AS percent_sold_in_cat1, CAST(p2 AS DOUBLE) AS percent_sold_in_cat2,
  CAST(p3 AS DOUBLE) AS percent_sold_in_cat3, total_sold,
  CAST(avg_mileage AS DOUBLE) AS avg_mileage, CAST(avg_days_on_market AS DOUBLE) AS avg_days_on_market,
  CAST(avg_days_on_sale_now AS DOUBLE) AS avg_days_on_sale_now, CAST(reco AS DOUBLE) AS recommended_price,
  total_count_30d, sold_30d, total_count_30d - sold_30d AS active_30d,
  CASE WHEN total_count_30d > 0 THEN sold_30d / total_count_30d END AS sell_ratio_30d,
  CAST(avg_price_drop_abs AS DOUBLE) AS avg_price_drop_abs, CAST(avg_price_drop_pct AS DOUBLE) AS avg_price_drop_pct,
  CAST(avg_price_changes AS DOUBLE) AS avg_price_changes,
  CAST(round_even(buy_base * 0.9, 0) AS DOUBLE) AS max_buy_price,
  total_in_cat1, s1 AS sold_in_cat1_detail, CAST(avg_days_in_cat1 AS DOUBLE) AS avg_days_in_cat1,
  CAST(risk_percent AS DOUBLE) AS risk_percent, CAST(least(100, risk_percent + penalty) AS DOUBLE) AS risk_score,
  low_risk_flag, CASE WHEN low_risk_flag THEN 'low' ELSE 'high' END AS risk_level,
  (SELECT as_of FROM dates) AS snapshot_date
FROM r"""
)

# Sold ids as of the newest date, and the stored log plus span events.
_HISTORY = """,
history AS (
  SELECT id, CAST(old_price AS DOUBLE) AS old_price, CAST(new_price AS DOUBLE) AS new_price, change_date, 0 AS source
  FROM price_log
  UNION ALL
  SELECT id, CAST(old_price AS DOUBLE), CAST(new_price AS DOUBLE), change_date, 1 FROM events
)"""

LISTING_PRICE_DROP = (
    "WITH"
    + _LIFECYCLE
    + _EVENTS
    + _HISTORY
    + """,
sold AS (SELECT DISTINCT id FROM life WHERE date_sold <= (SELECT max(d) FROM cal)),
ordered AS (
  SELECT h.*, row_number() OVER (PARTITION BY id ORDER BY change_date, source, old_price, new_price) AS fwd,
         row_number() OVER (PARTITION BY id ORDER BY change_date DESC, source DESC, old_price DESC, new_price DESC) AS bwd
  FROM history h WHERE id IN (SELECT id FROM sold)
),
agg AS (
  SELECT id, max(CASE WHEN fwd = 1 THEN old_price END) AS start_price,
         max(CASE WHEN bwd = 1 THEN new_price END) AS end_price, CAST(count(*) AS BIGINT) AS price_changes
  FROM ordered GROUP BY id
)
SELECT id, start_price, end_price,
       CASE WHEN start_price <> 0 THEN start_price - end_price END AS price_drop_abs,
       CASE WHEN start_price <> 0 THEN (start_price - end_price) / start_price * 100 END AS price_drop_pct,
       price_changes
FROM agg"""
)

DAYS_TO_SALE_AFTER_CUT = (
    "WITH"
    + _LIFECYCLE
    + _EVENTS
    + """,
sold AS (SELECT id, max(date_sold) AS date_sold FROM life WHERE date_sold <= (SELECT max(d) FROM cal) GROUP BY id),
cuts AS (SELECT e.id, e.change_date, s.date_sold FROM events e JOIN sold s ON e.id = s.id
         WHERE e.new_price < e.old_price AND e.change_date <= s.date_sold)
SELECT id, max(change_date) AS last_cut_date, any_value(date_sold) AS date_sold, CAST(count(*) AS BIGINT) AS cuts,
       CAST(any_value(date_sold) - max(change_date) AS INT) AS days_to_sale
FROM cuts GROUP BY id"""
)

_FIRST_ROWS = """,
first_rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY internal_id) AS rk FROM life) WHERE rk = 1),
sellers AS (
  SELECT *, CASE WHEN json_type(premise_json) = 'OBJECT' AND json_type(premise_json, '$.id') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(premise_json, '$.id') AS BIGINT) END AS premise_id
  FROM (
    SELECT *, CASE WHEN json_valid(regexp_replace(premise_data, '^\\s+|\\s+$', '', 'g'))
                   THEN regexp_replace(premise_data, '^\\s+|\\s+$', '', 'g') END AS premise_json
    FROM first_rows
  )
)"""

DEALER_INVENTORY_REPORT = (
    "WITH"
    + _LIFECYCLE
    + _FIRST_ROWS
    + """,
per AS (
  SELECT premise_id, count(*) AS listings, count(*) FILTER (WHERE date_sold IS NULL) AS active,
         count(*) FILTER (WHERE date_sold IS NOT NULL) AS sold,
         avg(date_sold - date_added) AS avg_days_to_sell, avg(CAST(price AS DOUBLE)) AS avg_first_price
  FROM sellers WHERE premise_id IS NOT NULL GROUP BY premise_id
)
SELECT p.premise_id, p.name, CAST(coalesce(listings, 0) AS BIGINT) AS listings,
       CAST(coalesce(active, 0) AS BIGINT) AS active, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CAST(avg_days_to_sell AS DOUBLE) AS avg_days_to_sell, avg_first_price
FROM premises p LEFT JOIN per ON per.premise_id = p.premise_id"""
)

SELLER_PRICE_CUT_SHARE = (
    "WITH"
    + _LIFECYCLE
    + _EVENTS
    + _FIRST_ROWS
    + """,
cuts AS (SELECT id, count(*) AS n, sum((CAST(old_price AS DOUBLE) - CAST(new_price AS DOUBLE)) / CAST(old_price AS DOUBLE) * 100) AS pct
         FROM events WHERE new_price < old_price GROUP BY id),
per AS (
  SELECT s.premise_id, count(*) AS listings, count(c.id) AS cut_listings, sum(c.pct) / sum(c.n) AS avg_cut_pct
  FROM sellers s LEFT JOIN cuts c ON c.id = s.id WHERE s.premise_id IS NOT NULL GROUP BY s.premise_id
)
SELECT p.premise_id, CAST(coalesce(listings, 0) AS BIGINT) AS listings, CAST(coalesce(cut_listings, 0) AS BIGINT) AS cut_listings,
       CASE WHEN listings > 0 THEN cut_listings / listings END AS cut_share, avg_cut_pct
FROM premises p LEFT JOIN per ON per.premise_id = p.premise_id"""
)

RELISTED_VEHICLES = (
    "WITH"
    + _LIFECYCLE
    + _FIRST_ROWS
    + """
SELECT o.id AS old_id, n.id AS new_id, o.premise_id, o.custom_id, o.date_sold, n.date_added AS new_date_added,
       CAST(n.date_added - o.date_sold AS INT) AS gap_days
FROM sellers o JOIN sellers n
  ON o.premise_id = n.premise_id AND o.custom_id = n.custom_id AND o.id <> n.id
WHERE o.date_sold IS NOT NULL AND n.date_added >= o.date_sold AND n.date_added <= o.date_sold + 14"""
)

DAILY_MARKET_SUMMARY = (
    "WITH"
    + _OBSERVATIONS
    + """,
per_id AS (SELECT snapshot_date, id, min(price) AS price FROM seen GROUP BY 1, 2),
pres AS (SELECT id, snapshot_date AS d, count(*) AS n FROM seen GROUP BY 1, 2),
seq AS (SELECT p.*, lag(d) OVER (PARTITION BY id ORDER BY d) AS prev_seen, lead(d) OVER (PARTITION BY id ORDER BY d) AS next_seen FROM pres p),
ev AS (SELECT s.*, c.nd FROM seq s JOIN cal c ON s.d = c.d),
added AS (SELECT d, sum(n) AS n FROM ev WHERE prev_seen IS NULL GROUP BY d),
sold AS (SELECT nd AS d, count(*) AS n FROM ev WHERE nd IS NOT NULL AND (next_seen IS NULL OR next_seen <> nd) GROUP BY nd)
SELECT p.snapshot_date, CAST(count(*) AS BIGINT) AS online,
       CAST(coalesce(any_value(a.n), 0) AS BIGINT) AS new, CAST(coalesce(any_value(s.n), 0) AS BIGINT) AS sold,
       avg(CAST(price AS DOUBLE)) AS mean_price, median(CAST(price AS DOUBLE)) AS median_price
FROM per_id p LEFT JOIN added a ON a.d = p.snapshot_date LEFT JOIN sold s ON s.d = p.snapshot_date
GROUP BY p.snapshot_date"""
)

WEEKLY_MAKE_PRICE_TREND = (
    "WITH"
    + _OBSERVATIONS
    + f""",
low AS (
  SELECT snapshot_date, id, price, {_json('manufacturer_data', 'name')} AS manufacturer,
         row_number() OVER (PARTITION BY snapshot_date, id ORDER BY price, {_json('manufacturer_data', 'name')} NULLS FIRST) AS rk
  FROM seen WHERE price IS NOT NULL
)
SELECT manufacturer, CAST(date_trunc('week', snapshot_date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS observations,
       CAST(count(DISTINCT id) AS BIGINT) AS listings, avg(CAST(price AS DOUBLE)) AS mean_price
FROM low WHERE rk = 1 AND price BETWEEN 30000 AND 5000000
GROUP BY ALL"""
)

REGION_LIQUIDITY_30D = (
    "WITH"
    + _PREPARED
    + """
SELECT locality, CAST(count(*) FILTER (WHERE date_added >= run_date - 30) AS BIGINT) AS total_count_30d,
       CAST(count(*) FILTER (WHERE date_added >= run_date - 30 AND date_sold_valid IS NOT NULL) AS BIGINT) AS sold_30d,
       CASE WHEN count(*) FILTER (WHERE date_added >= run_date - 30) > 0
            THEN count(*) FILTER (WHERE date_added >= run_date - 30 AND date_sold_valid IS NOT NULL)
                 / count(*) FILTER (WHERE date_added >= run_date - 30) END AS sell_ratio_30d
FROM prepared GROUP BY locality"""
)

TIME_ON_MARKET_SURVIVAL = (
    "WITH"
    + _LIFECYCLE
    + f""",
first_rows AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY internal_id) AS rk FROM life) WHERE rk = 1),
dur AS (
  SELECT {_json('manufacturer_data', 'name')} AS manufacturer, date_sold IS NOT NULL AS sold,
         CAST(CASE WHEN date_sold IS NOT NULL THEN date_sold - date_added
                   ELSE (SELECT max(d) FROM cal) + 1 - date_added END AS INT) AS days
  FROM first_rows
),
cells AS (SELECT manufacturer, days, count(*) AS n, count(*) FILTER (WHERE sold) AS s FROM dur GROUP BY ALL),
risk AS (SELECT *, sum(n) OVER (PARTITION BY manufacturer ORDER BY days DESC) AS at_risk FROM cells),
ev AS (SELECT * FROM risk WHERE s > 0)
SELECT manufacturer, days, CAST(at_risk AS BIGINT) AS at_risk, CAST(s AS BIGINT) AS sold,
       product(1 - s / at_risk) OVER (PARTITION BY manufacturer ORDER BY days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM ev"""
)

JSON_ATTRIBUTES = (
    "WITH"
    + _LIFECYCLE
    + f"""
SELECT internal_id, {_json('category_data', 'name')} AS category, {_json('category_data', 'seo_name')} AS body,
       {_json('fuel_data', 'name')} AS fuel, {_json('gearbox_data', 'name')} AS gearbox,
       {_json('locality_data', 'region')} AS locality, {_json('manufacturer_data', 'name')} AS manufacturer,
       {_json('model_data', 'name')} AS model, {_json('premise_data', 'name')} AS seller
FROM life"""
)

MILEAGE_BANDS = (
    "WITH"
    + _PREPARED
    + """
SELECT id, mileage, mileage_band, manufacturer, model, model_year, fuel, gearbox, price, date_added,
       date_sold_valid, days_on_market, days_on_sale_now
FROM prepared"""
)

DEDUPE_LATEST = (
    "WITH"
    + _PREPARED
    + """
SELECT id, internal_id, price, date_added, date_sold FROM latest"""
)

SEGMENT_PRICE_STATS = (
    "WITH"
    + _PREPARED
    + """
SELECT manufacturer, model, model_year, fuel, gearbox, mileage_band, min(price) AS min_price, avg(price) AS avg_price,
       max(price) AS max_price, CAST(count(*) AS BIGINT) AS total_count,
       CAST(round_even(min(price) + (max(price) - min(price)) / 3, 0) AS BIGINT) AS cat1_limit,
       CAST(round_even(min(price) + 2 * (max(price) - min(price)) / 3, 0) AS BIGINT) AS cat2_limit
FROM prepared GROUP BY ALL"""
)


# Sold listings cut in price (a cut dated on or before the sale) against uncut ones.
PRICE_CUT_EFFECT = (
    "WITH"
    + _PREPARED
    + _EVENTS
    + _HISTORY
    + """,
first_cut AS (SELECT id, min(change_date) AS fc FROM history WHERE new_price < old_price GROUP BY id),
sold AS (
  SELECT p.*, coalesce(f.fc <= p.date_sold_valid, false) AS cut
  FROM prepared p LEFT JOIN first_cut f ON f.id = p.id
  WHERE p.date_sold_valid IS NOT NULL
)
SELECT manufacturer, model, model_year, fuel, gearbox, mileage_band,
       CAST(count(*) FILTER (WHERE cut) AS BIGINT) AS sold_cut,
       CAST(count(*) FILTER (WHERE NOT cut) AS BIGINT) AS sold_uncut,
       avg(days_on_market) FILTER (WHERE cut) AS avg_days_cut,
       avg(days_on_market) FILTER (WHERE NOT cut) AS avg_days_uncut,
       avg(days_on_market) FILTER (WHERE NOT cut) - avg(days_on_market) FILTER (WHERE cut) AS days_saved
FROM sold GROUP BY ALL"""
)

# Active asking prices over their segment's mean price, per seller (lower median).
DEALER_PRICING_POSITION = (
    "WITH"
    + _PREPARED
    + _FIRST_ROWS
    + """,
means AS (
  SELECT manufacturer, model, model_year, fuel, gearbox, mileage_band, avg(price) AS segment_mean
  FROM prepared GROUP BY ALL
),
ratios AS (
  SELECT s.premise_id, p.price / m.segment_mean AS ratio
  FROM prepared p
  JOIN means m
    ON p.manufacturer IS NOT DISTINCT FROM m.manufacturer AND p.model IS NOT DISTINCT FROM m.model
   AND p.model_year IS NOT DISTINCT FROM m.model_year AND p.fuel IS NOT DISTINCT FROM m.fuel
   AND p.gearbox IS NOT DISTINCT FROM m.gearbox AND p.mileage_band IS NOT DISTINCT FROM m.mileage_band
  JOIN sellers s ON s.id = p.id
  WHERE p.date_sold_valid IS NULL AND s.premise_id IS NOT NULL AND m.segment_mean > 0
)
SELECT premise_id, CAST(count(*) AS BIGINT) AS active_listings, quantile_disc(ratio, 0.5) AS median_price_ratio,
       avg(ratio) AS mean_price_ratio, avg(CASE WHEN ratio > 1 THEN 1.0 ELSE 0.0 END) AS share_above_segment_mean
FROM ratios GROUP BY premise_id"""
)


# Active stock per segment by days on sale so far.
STOCK_AGE_PROFILE = (
    "WITH"
    + _PREPARED
    + """
SELECT manufacturer, model, model_year, fuel, gearbox, mileage_band,
       CAST(count(*) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE days_on_sale_now <= 7) AS BIGINT) AS age_to_7d,
       CAST(count(*) FILTER (WHERE days_on_sale_now > 7 AND days_on_sale_now <= 30) AS BIGINT) AS age_8_30d,
       CAST(count(*) FILTER (WHERE days_on_sale_now > 30 AND days_on_sale_now <= 90) AS BIGINT) AS age_31_90d,
       CAST(count(*) FILTER (WHERE days_on_sale_now > 90) AS BIGINT) AS age_over_90d,
       avg(days_on_sale_now) AS avg_days_on_sale,
       count(*) FILTER (WHERE days_on_sale_now > 90) / count(*) AS stale_share
FROM prepared WHERE date_sold_valid IS NULL GROUP BY ALL"""
)

# Mean price per make, model and year against the year one newer.
MODEL_YEAR_DEPRECIATION = (
    "WITH"
    + _PREPARED
    + """,
cells AS (
  SELECT manufacturer, model, model_year, CAST(count(*) AS BIGINT) AS listings, avg(price) AS mean_price
  FROM prepared GROUP BY ALL
)
SELECT c.*, n.mean_price AS newer_year_mean_price,
       CASE WHEN n.mean_price <> 0 THEN (n.mean_price - c.mean_price) / n.mean_price * 100 END AS depreciation_pct
FROM cells c LEFT JOIN cells n
  ON n.manufacturer IS NOT DISTINCT FROM c.manufacturer AND n.model IS NOT DISTINCT FROM c.model
 AND n.model_year = c.model_year + 1"""
)


# Regional mean price per segment as a percentage of the segment's national mean.
REGION_PRICE_INDEX = (
    "WITH"
    + _PREPARED
    + """,
national AS (
  SELECT manufacturer, model, model_year, fuel, gearbox, mileage_band, avg(price) AS national_mean
  FROM prepared GROUP BY ALL
),
regional AS (
  SELECT locality, manufacturer, model, model_year, fuel, gearbox, mileage_band,
         CAST(count(*) AS BIGINT) AS listings, avg(price) AS regional_mean
  FROM prepared GROUP BY ALL
)
SELECT r.locality, r.manufacturer, r.model, r.model_year, r.fuel, r.gearbox, r.mileage_band, r.listings,
       r.regional_mean AS regional_mean_price, n.national_mean AS national_mean_price,
       r.regional_mean / n.national_mean * 100 AS price_index
FROM regional r JOIN national n
  ON r.manufacturer IS NOT DISTINCT FROM n.manufacturer AND r.model IS NOT DISTINCT FROM n.model
 AND r.model_year IS NOT DISTINCT FROM n.model_year AND r.fuel IS NOT DISTINCT FROM n.fuel
 AND r.gearbox IS NOT DISTINCT FROM n.gearbox AND r.mileage_band IS NOT DISTINCT FROM n.mileage_band
WHERE n.national_mean > 0"""
)

# Every car on sale against every sale of the same make, model, fuel and gearbox.
COMPARABLE_SALES = (
    "WITH"
    + _PREPARED
    + """,
cars AS (SELECT * FROM prepared WHERE mileage IS NOT NULL AND mileage NOT IN (-1, 9999999)),
ranked AS (
  SELECT u.id, s.id AS sold_id, s.date_sold_valid AS date_sold, s.mileage - u.mileage AS mileage_diff,
         row_number() OVER (
           PARTITION BY u.id ORDER BY abs(s.mileage - u.mileage), s.date_sold_valid DESC, s.id
         ) AS rank
  FROM cars u JOIN cars s
    ON u.manufacturer = s.manufacturer AND u.model = s.model AND u.fuel = s.fuel AND u.gearbox = s.gearbox
   AND abs(u.model_year - s.model_year) <= 1
  WHERE u.date_sold_valid IS NULL AND s.date_sold_valid IS NOT NULL
),
day_price AS (SELECT id, snapshot_date, min(price) AS price FROM seen WHERE price IS NOT NULL GROUP BY ALL),
last_price AS (SELECT id, arg_max(price, snapshot_date)::DOUBLE AS last_price FROM day_price GROUP BY id)
SELECT r.id, r.rank, r.sold_id, r.date_sold, r.mileage_diff, p.last_price
FROM ranked r LEFT JOIN last_price p ON p.id = r.sold_id
WHERE r.rank <= 5"""
)

REFERENCE_SQL: dict[str, str] = {
    "snapshot_scan": SNAPSHOT_SCAN,
    "pending_snapshots": PENDING_SNAPSHOTS,
    "snapshot_flow_counts": SNAPSHOT_FLOW_COUNTS,
    "listing_episodes": LISTING_EPISODES,
    "lifecycle_backfill": LIFECYCLE_BACKFILL,
    "price_changes": PRICE_CHANGES,
    "price_history_all_pairs": PRICE_HISTORY_ALL_PAIRS,
    "unrecorded_price_changes": UNRECORDED_PRICE_CHANGES,
    "check_price_events": CHECK_PRICE_EVENTS,
    "price_history_profile": PRICE_HISTORY_PROFILE,
    "status_counts": STATUS_COUNTS,
    "check_duplicate_ids": CHECK_DUPLICATE_IDS,
    "segment_report": SEGMENT_REPORT,
    "listing_price_drop": LISTING_PRICE_DROP,
    "days_to_sale_after_cut": DAYS_TO_SALE_AFTER_CUT,
    "dealer_inventory_report": DEALER_INVENTORY_REPORT,
    "seller_price_cut_share": SELLER_PRICE_CUT_SHARE,
    "relisted_vehicles": RELISTED_VEHICLES,
    "daily_market_summary": DAILY_MARKET_SUMMARY,
    "weekly_make_price_trend": WEEKLY_MAKE_PRICE_TREND,
    "region_liquidity_30d": REGION_LIQUIDITY_30D,
    "time_on_market_survival": TIME_ON_MARKET_SURVIVAL,
    "json_attributes": JSON_ATTRIBUTES,
    "mileage_bands": MILEAGE_BANDS,
    "dedupe_latest": DEDUPE_LATEST,
    "segment_price_stats": SEGMENT_PRICE_STATS,
    "price_cut_effect": PRICE_CUT_EFFECT,
    "dealer_pricing_position": DEALER_PRICING_POSITION,
    "stock_age_profile": STOCK_AGE_PROFILE,
    "model_year_depreciation": MODEL_YEAR_DEPRECIATION,
    "region_price_index": REGION_PRICE_INDEX,
    "comparable_sales": COMPARABLE_SALES,
}
