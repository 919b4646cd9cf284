"""Reference SQL for the sales jobs, over views named after the tables."""

from encore.plans.features_sql import FEATURE_STEPS_SQL

SALES_PACE_SQL = FEATURE_STEPS_SQL + """,
placed AS (
  SELECT season, season_start, no_seats,
    CAST(floor(date_diff('day', make_date(season_start, 9, 1), CAST(recorded_at AS DATE)) / 7) AS INTEGER) AS week
  FROM clean
),
weeks AS (SELECT season, season_start, unnest(generate_series(min(week), max(week))) AS week FROM placed GROUP BY season, season_start),
own AS (
  SELECT w.season, w.season_start, w.week, count(*) FILTER (p.week = w.week) AS subscriptions,
    coalesce(sum(no_seats) FILTER (p.week = w.week), 0) AS seats, count(*) AS total_subscriptions, sum(no_seats) AS total_seats
  FROM weeks w JOIN placed p ON p.season = w.season AND p.week <= w.week GROUP BY ALL
),
earlier AS (
  SELECT w.season, w.week, count(*) FILTER (p.week <= w.week) AS previous_subscriptions,
    coalesce(sum(no_seats) FILTER (p.week <= w.week), 0) AS previous_seats
  FROM weeks w JOIN placed p ON p.season_start = w.season_start - 1 GROUP BY ALL
)
SELECT season, week, subscriptions, seats, total_subscriptions, total_seats, previous_subscriptions, previous_seats
FROM own LEFT JOIN earlier USING (season, week)"""
