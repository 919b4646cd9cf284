"""Reference SQL for the feature jobs, written independently of the DataFrame code.

Each constant is one DuckDB statement over views named after the tables (``accounts``,
``subscriptions``, ...). The tests run both and compare: the SQL states what each job returns in
plain relational terms (row-number modes, dense ranks), without the count-table and broadcast
shortcuts the Spark plans take.
"""

# Shared steps: null tokens, parsed numbers and dates, the three imputation steps, the code
# vocabularies and the cleaned rows.
_BASE = r"""
WITH tok(t) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('<NA>'), ('#NA'), ('#N/A'), ('#N/A N/A'),
    ('NULL'), ('null'), ('None'), ('NaN'), ('nan'), ('-NaN'), ('-nan'), ('1.#IND'), ('-1.#IND'),
    ('1.#QNAN'), ('-1.#QNAN')),
a AS (
  SELECT account_id,
    CASE WHEN amount_donated_2013 IN (SELECT t FROM tok) THEN NULL ELSE amount_donated_2013 END AS d13,
    CASE WHEN amount_donated_lifetime IN (SELECT t FROM tok) THEN NULL ELSE amount_donated_lifetime END AS dlt,
    CASE WHEN no_donations_lifetime IN (SELECT t FROM tok) THEN NULL ELSE no_donations_lifetime END AS ndl,
    CASE WHEN first_donated IN (SELECT t FROM tok) THEN NULL ELSE first_donated END AS fd
  FROM accounts
),
pa AS (
  SELECT account_id,
    CASE WHEN regexp_full_match(d13, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(d13 AS DOUBLE) END AS d13,
    CASE WHEN regexp_full_match(dlt, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(dlt AS DOUBLE) END AS dlt,
    CASE WHEN regexp_full_match(ndl, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(ndl AS DOUBLE) END AS ndl,
    fd,
    CASE WHEN regexp_full_match(fd, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN CAST(try_strptime(fd, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS fd_at
  FROM a
),
ca AS (
  SELECT account_id,
    coalesce(d13, 0.0) AS amount_donated_2013,
    coalesce(dlt, 0.0) AS amount_donated_lifetime,
    coalesce(ndl, 0.0) AS no_donations_lifetime,
    CAST(fd IS NOT NULL AS BIGINT) AS has_donated,
    CAST(coalesce(2015 - year(fd_at), 0) AS BIGINT) AS years_since_first_donation
  FROM pa
),
s AS (
  SELECT
    CASE WHEN account_id IN (SELECT t FROM tok) THEN NULL ELSE account_id END AS account_id,
    season,
    CASE WHEN package IN (SELECT t FROM tok) THEN NULL ELSE package END AS package,
    CASE WHEN no_seats IN (SELECT t FROM tok) THEN NULL ELSE no_seats END AS no_seats,
    CASE WHEN location IN (SELECT t FROM tok) THEN NULL ELSE location END AS location,
    CASE WHEN section IN (SELECT t FROM tok) THEN NULL ELSE section END AS section,
    CASE WHEN price_level IN (SELECT t FROM tok) THEN NULL ELSE price_level END AS price_level,
    CASE WHEN subscription_tier IN (SELECT t FROM tok) THEN NULL ELSE subscription_tier END AS subscription_tier,
    CASE WHEN multiple_subs IN (SELECT t FROM tok) THEN NULL ELSE multiple_subs END AS multiple_subs,
    recorded_at
  FROM subscriptions
),
gm AS (
  SELECT
    (SELECT package FROM s WHERE package IS NOT NULL GROUP BY package ORDER BY count(*) DESC, package LIMIT 1) AS package_mode,
    (SELECT count(*) FROM s WHERE package IS NOT NULL GROUP BY package ORDER BY count(*) DESC, package LIMIT 1) AS package_n,
    (SELECT location FROM s WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC, location LIMIT 1) AS location_mode,
    (SELECT count(*) FROM s WHERE location IS NOT NULL GROUP BY location ORDER BY count(*) DESC, location LIMIT 1) AS location_n,
    (SELECT section FROM s WHERE section IS NOT NULL GROUP BY section ORDER BY count(*) DESC, section LIMIT 1) AS section_mode,
    (SELECT count(*) FROM s WHERE section IS NOT NULL GROUP BY section ORDER BY count(*) DESC, section LIMIT 1) AS section_n,
    (SELECT price_level FROM s WHERE price_level IS NOT NULL GROUP BY price_level ORDER BY count(*) DESC, price_level LIMIT 1) AS price_mode,
    (SELECT count(*) FROM s WHERE price_level IS NOT NULL GROUP BY price_level ORDER BY count(*) DESC, price_level LIMIT 1) AS price_n
),
s1 AS (
  SELECT s.*, coalesce(package, package_mode) AS ipackage, coalesce(location, location_mode) AS ilocation,
    section_mode, price_mode
  FROM s CROSS JOIN gm
),
sgc AS (SELECT price_level, ilocation, section, count(*) AS c FROM s1 WHERE price_level IS NOT NULL GROUP BY ALL),
sgroups AS (SELECT price_level, ilocation, sum(c) AS row_count FROM sgc GROUP BY ALL),
smode AS (
  SELECT price_level, ilocation, section AS gmode FROM (
    SELECT *, row_number() OVER (PARTITION BY price_level, ilocation ORDER BY c DESC, section) AS rn
    FROM sgc WHERE section IS NOT NULL) WHERE rn = 1
),
sm AS (SELECT g.price_level, g.ilocation, g.row_count, m.gmode FROM sgroups g LEFT JOIN smode m USING (price_level, ilocation)),
s2 AS (
  SELECT s1.*, (sm.row_count IS NOT NULL) AS matched,
    CASE WHEN s1.section IS NOT NULL THEN s1.section
         WHEN sm.row_count IS NOT NULL THEN sm.gmode
         ELSE s1.section_mode END AS isection
  FROM s1 LEFT JOIN sm ON s1.price_level = sm.price_level AND s1.ilocation = sm.ilocation
),
pgc AS (SELECT isection, ilocation, price_level, count(*) AS c FROM s2 WHERE isection IS NOT NULL GROUP BY ALL),
pgroups AS (SELECT isection, ilocation, sum(c) AS row_count FROM pgc GROUP BY ALL),
pmode AS (
  SELECT isection, ilocation, price_level AS gmode FROM (
    SELECT *, row_number() OVER (PARTITION BY isection, ilocation ORDER BY c DESC, price_level) AS rn
    FROM pgc WHERE price_level IS NOT NULL) WHERE rn = 1
),
pm AS (SELECT g.isection, g.ilocation, g.row_count, m.gmode FROM pgroups g LEFT JOIN pmode m USING (isection, ilocation)),
s3 AS (
  SELECT s2.*,
    CASE WHEN s2.price_level IS NOT NULL THEN s2.price_level
         WHEN pm.row_count IS NOT NULL THEN pm.gmode
         ELSE s2.price_mode END AS iprice
  FROM s2 LEFT JOIN pm ON s2.isection = pm.isection AND s2.ilocation = pm.ilocation
),
pv AS (SELECT v, CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT ipackage AS v FROM s3)),
sv AS (SELECT v, CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS BIGINT) AS code FROM (SELECT DISTINCT isection AS v FROM s3)),
clean AS (
  SELECT s3.account_id, s3.season, ipackage AS package, ilocation AS location, isection AS section,
    coalesce(CASE WHEN regexp_full_match(iprice, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(iprice AS DOUBLE) END, 0.0) AS price_level,
    coalesce(CASE WHEN regexp_full_match(no_seats, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(no_seats AS DOUBLE) END, 0.0) AS no_seats,
    coalesce(CASE WHEN regexp_full_match(subscription_tier, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(subscription_tier AS DOUBLE) END, 0.0) AS subscription_tier,
    CAST(split_part(s3.season, '-', 1) AS BIGINT) AS season_start,
    CAST(split_part(s3.season, '-', 2) AS BIGINT) AS season_end,
    2015 - CAST(split_part(s3.season, '-', 2) AS BIGINT) AS years_since_subscription,
    CAST(CASE WHEN multiple_subs = 'yes' THEN 1 WHEN multiple_subs = 'no' THEN 0 END AS BIGINT) AS multiple_subs_binary,
    pv.code AS package_encoded, sv.code AS section_encoded, recorded_at
  FROM s3 LEFT JOIN pv ON s3.ipackage IS NOT DISTINCT FROM pv.v LEFT JOIN sv ON s3.isection IS NOT DISTINCT FROM sv.v
),
pkm AS (
  SELECT account_id, package_encoded FROM (
    SELECT account_id, package_encoded, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, package_encoded) AS rn
    FROM clean WHERE account_id IS NOT NULL GROUP BY account_id, package_encoded) WHERE rn = 1
),
scm AS (
  SELECT account_id, section_encoded FROM (
    SELECT account_id, section_encoded, row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, section_encoded) AS rn
    FROM clean WHERE account_id IS NOT NULL GROUP BY account_id, section_encoded) WHERE rn = 1
),
hist AS (
  SELECT h.account_id, no_seats, price_level, subscription_tier, years_since_subscription, multiple_subs_binary,
    subscription_count, no_seats AS subscription_total_seats, price_level AS subscription_avg_price_level,
    pkm.package_encoded, scm.section_encoded
  FROM (
    SELECT account_id, sum(no_seats) AS no_seats, avg(price_level) AS price_level,
      avg(subscription_tier) AS subscription_tier, avg(years_since_subscription) AS years_since_subscription,
      CAST(coalesce(sum(multiple_subs_binary), 0) AS BIGINT) AS multiple_subs_binary,
      CAST(count(*) AS BIGINT) AS subscription_count
    FROM clean WHERE account_id IS NOT NULL GROUP BY account_id
  ) h JOIN pkm USING (account_id) JOIN scm USING (account_id)
),
joined AS (
  SELECT ca.*, hist.* EXCLUDE (account_id) FROM ca LEFT JOIN hist USING (account_id)
),
features AS (
  SELECT account_id, amount_donated_2013, amount_donated_lifetime, no_donations_lifetime, has_donated,
    years_since_first_donation,
    coalesce(no_seats, 0.0) AS no_seats, coalesce(price_level, 0.0) AS price_level,
    coalesce(subscription_tier, 0.0) AS subscription_tier,
    coalesce(years_since_subscription, 0.0) AS years_since_subscription,
    coalesce(multiple_subs_binary, 0) AS multiple_subs_binary, coalesce(subscription_count, 0) AS subscription_count,
    coalesce(subscription_total_seats, 0.0) AS subscription_total_seats,
    coalesce(subscription_avg_price_level, 0.0) AS subscription_avg_price_level,
    coalesce(package_encoded, 0) AS package_encoded, coalesce(section_encoded, 0) AS section_encoded
  FROM joined
)
"""

# The shared steps on their own, for statements that build on the feature table.
FEATURE_STEPS_SQL = _BASE

CLEAN_ACCOUNTS_SQL = _BASE + "SELECT * FROM ca"

DONATION_PRESENCE_SQL = _BASE + "SELECT account_id, has_donated FROM ca"

DONATION_AMOUNTS_SQL = _BASE + """
SELECT account_id, d13 AS amount_donated_2013, dlt AS amount_donated_lifetime, ndl AS no_donations_lifetime FROM pa"""

FIRST_DONATION_SQL = _BASE + """
SELECT account_id, fd_at AS first_donated_at, CAST(year(fd_at) AS BIGINT) AS first_donated_year,
  CAST(2015 - year(fd_at) AS BIGINT) AS years_since FROM pa"""

DROP_ACCOUNT_COLUMNS_SQL = """
SELECT account_id, billing_zip_code, billing_city, amount_donated_2013, amount_donated_lifetime,
  no_donations_lifetime, first_donated FROM accounts"""

SPLIT_SEASON_SQL = """
SELECT account_id, season, CAST(split_part(season, '-', 1) AS BIGINT) AS season_start,
  CAST(split_part(season, '-', 2) AS BIGINT) AS season_end,
  2015 - CAST(split_part(season, '-', 2) AS BIGINT) AS years_since_subscription
FROM subscriptions"""

MULTIPLE_SUBS_SQL = """
SELECT account_id, multiple_subs,
  CAST(CASE WHEN multiple_subs = 'yes' THEN 1 WHEN multiple_subs = 'no' THEN 0 END AS BIGINT) AS multiple_subs_binary
FROM subscriptions"""

NUMERIC_ZERO_SQL = _BASE + "SELECT account_id, season, no_seats, subscription_tier FROM clean"

GLOBAL_MODES_SQL = _BASE + """
SELECT 'package' AS column_name, package_mode AS mode_value, CAST(coalesce(package_n, 0) AS BIGINT) AS mode_row_count FROM gm
UNION ALL SELECT 'location', location_mode, CAST(coalesce(location_n, 0) AS BIGINT) FROM gm
UNION ALL SELECT 'section', section_mode, CAST(coalesce(section_n, 0) AS BIGINT) FROM gm
UNION ALL SELECT 'price_level', price_mode, CAST(coalesce(price_n, 0) AS BIGINT) FROM gm"""

GROUP_MODES_SQL = _BASE + """
SELECT price_level, ilocation AS location, CAST(row_count AS BIGINT) AS row_count, gmode AS section_mode FROM sm"""

FILL_GLOBAL_MODE_SQL = _BASE + "SELECT account_id, season, ipackage AS package, ilocation AS location FROM s1"

FILL_SECTION_SQL = _BASE + """
SELECT account_id, season, ilocation AS location, price_level, isection AS section FROM s2"""

FILL_PRICE_SQL = _BASE + """
SELECT account_id, season, ilocation AS location, isection AS section, iprice AS price_level FROM s3"""

LOOKUP_WITH_DEFAULT_SQL = _BASE + """
SELECT account_id, season, price_level, ilocation AS location, matched, isection AS section
FROM s2 WHERE section IS NULL"""

VOCABULARY_SQL = _BASE + """
SELECT 'package' AS column_name, v AS value, code FROM pv
UNION ALL SELECT 'section', v, code FROM sv"""

CLEAN_SUBSCRIPTIONS_SQL = _BASE + "SELECT * FROM clean"

ENTITY_MODES_SQL = _BASE + "SELECT account_id, package_encoded, section_encoded FROM hist"

SUBSCRIPTION_FEATURES_SQL = _BASE + "SELECT * FROM hist"

SEATS_SUM_SQL = _BASE + "SELECT account_id, no_seats, multiple_subs_binary FROM hist"

MEANS_SQL = _BASE + "SELECT account_id, price_level, subscription_tier, years_since_subscription FROM hist"

SUBSCRIPTION_COUNTS_SQL = _BASE + "SELECT account_id, subscription_count FROM hist"

ATTACH_HISTORY_SQL = _BASE + "SELECT * FROM joined"

ACCOUNT_FEATURES_SQL = _BASE + "SELECT * FROM features"
