"""Reference SQL (DuckDB dialect) for core reports, used to test the Spark jobs.

Each constant is one query over the stored tables registered as views under
their names (``raw_activities``, ``api_batches``).  DuckDB divides decimals
into doubles, so every rounded ratio is computed in integers instead:
for A >= 0 and B > 0 scaled to whole units of 1e-8, the hundredths of A / B
rounded half away from zero are (200 * A + B) // (2 * B).
"""

from __future__ import annotations

from paceline.operators.warehouse import FACT_COLUMNS
from paceline.schemas import API_FIELDS, RAW_COLUMNS


def _scaled(x: str) -> str:
    return f"CAST(CAST(({x}) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)"


def r2_ratio(num: str, den: str) -> str:
    """SQL for num / den rounded half away from zero to 2 places (num >= 0, den > 0)."""
    a, b = _scaled(num), _scaled(den)
    return (f"(CASE WHEN ({den}) > 0 AND ({num}) IS NOT NULL "
            f"THEN CAST((200 * {a} + {b}) // (2 * {b}) AS DOUBLE) / 100 END)")


def r0_ratio(num: str, den: str) -> str:
    a, b = _scaled(num), _scaled(den)
    return (f"(CASE WHEN ({den}) > 0 AND ({num}) IS NOT NULL "
            f"THEN CAST((2 * {a} + {b}) // (2 * {b}) AS DOUBLE) END)")


def scaled(x: str) -> str:
    """SQL for a decimal value in whole units of 1e-8, as an integer."""
    return _scaled(x)


def r2_int_ratio(a: str, b: str) -> str:
    """SQL for a / b of integer expressions rounded half away from zero to 2 places (b > 0)."""
    return (f"(CASE WHEN ({b}) > 0 AND ({a}) IS NOT NULL "
            f"THEN sign({a}) * CAST((200 * abs({a}) + ({b})) // (2 * ({b})) AS DOUBLE) / 100 END)")


#: Staged activities: parsed start, exact measures, type flags, row pace.
STAGED = f"""
stg AS (
  SELECT activity_id, athlete_id, activity_type, activity_gear,
         strptime(trim(regexp_replace(activity_date, ' +', ' ', 'g')), '%b %d, %Y, %I:%M:%S %p') AS ts,
         CAST(ts AS DATE) AS d,
         distance_km,
         CAST(distance_km AS DECIMAL(20,8)) AS km,
         CAST(round_even(moving_time, 0) AS BIGINT) AS secs,
         CAST(elevation_gain AS DECIMAL(20,8)) AS gain,
         CAST(calories AS DECIMAL(20,8)) AS cal,
         CAST(round_even(relative_effort, 0) AS BIGINT) AS effort,
         CAST(average_heart_rate AS DECIMAL(20,8)) AS hr,
         commute AS is_commute, activity_name, activity_description,
         CAST(round_even(elapsed_time, 0) AS BIGINT) AS elapsed_secs,
         distance_m, elevation_gain, calories, average_heart_rate, max_heart_rate,
         average_speed * 3.6 AS speed_kmh,
         activity_type = 'Run' AS is_run,
         activity_type = 'Walk' AS is_walk,
         activity_type IN ('Weight Training', 'Workout') AS is_strength,
         CASE WHEN distance_km > 0 THEN {r2_ratio('CAST(round_even(moving_time, 0) AS BIGINT)',
                                                  'CAST(distance_km AS DECIMAL(20,8)) * 60')} END AS pace
  FROM raw_activities
)"""

RUN_KPIS = f"""
WITH {STAGED}
SELECT athlete_id,
       count(*) FILTER (WHERE is_run) AS total_runs,
       CAST(round(sum(km) FILTER (WHERE is_run), 2) AS DOUBLE) AS total_distance_km,
       CAST(round(sum(gain) FILTER (WHERE is_run), 0) AS DOUBLE) AS total_elevation_gain_m,
       {r2_ratio('sum(secs) FILTER (WHERE is_run)', '3600')} AS total_moving_time_hours,
       CAST(round(sum(cal) FILTER (WHERE is_run), 0) AS DOUBLE) AS total_calories,
       {r2_ratio('sum(secs) FILTER (WHERE is_run)', '60 * sum(km) FILTER (WHERE is_run)')} AS avg_pace_min_per_km,
       CAST(round(max(km) FILTER (WHERE is_run), 2) AS DOUBLE) AS longest_run_km
FROM stg GROUP BY athlete_id
"""

MONTHLY_SUMMARY = f"""
WITH {STAGED}
SELECT athlete_id,
       CAST(strftime(date_trunc('month', d), '%Y%m%d') AS INTEGER) AS month_start_date_key,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       CAST(last_day(date_trunc('month', d)) AS DATE) AS month_end_date,
       count(*) AS activity_count,
       count(*) FILTER (WHERE is_run) AS run_count,
       count(*) FILTER (WHERE is_walk) AS walk_count,
       count(*) FILTER (WHERE is_strength) AS strength_count,
       CAST(round(sum(km), 2) AS DOUBLE) AS total_distance_km,
       CAST(round(sum(km) FILTER (WHERE is_run), 2) AS DOUBLE) AS run_distance_km,
       CAST(round(sum(km) FILTER (WHERE is_walk), 2) AS DOUBLE) AS walk_distance_km,
       CAST(round(sum(gain), 2) AS DOUBLE) AS total_elevation_gain_m,
       {r2_ratio('sum(secs)', '3600')} AS total_moving_time_hours,
       CAST(round(sum(cal), 0) AS DOUBLE) AS total_calories,
       {r2_ratio('sum(CAST(pace AS DECIMAL(20,8))) FILTER (WHERE is_run)',
                 'count(pace) FILTER (WHERE is_run)')} AS avg_run_pace_min_per_km,
       {r0_ratio('sum(hr) FILTER (WHERE is_run)', 'count(hr) FILTER (WHERE is_run)')} AS avg_run_heart_rate
FROM stg GROUP BY athlete_id, date_trunc('month', d)
"""

WEEKLY_TRAINING = f"""
WITH {STAGED},
bounds AS (SELECT athlete_id, min(d) AS lo, max(d) AS hi FROM stg WHERE d IS NOT NULL GROUP BY athlete_id),
weeks AS (SELECT athlete_id, CAST(w AS DATE) AS week_start_date
          FROM bounds, generate_series(CAST(date_trunc('week', lo) AS TIMESTAMP),
                                       CAST(date_trunc('week', hi) AS TIMESTAMP), INTERVAL 7 DAY) AS t(w)),
runs AS (SELECT athlete_id, CAST(date_trunc('week', d) AS DATE) AS week_start_date, count(*) AS n,
                sum(km) AS km, sum(secs) AS secs, sum(gain) AS gain, sum(cal) AS cal,
                sum(CAST(pace AS DECIMAL(20,8))) AS pace_sum, count(pace) AS pace_n,
                sum(hr) AS hr_sum, count(hr) AS hr_n, max(km) AS longest, max(gain) AS climb
         FROM stg WHERE is_run GROUP BY ALL),
j AS (SELECT w.athlete_id, w.week_start_date, r.*, coalesce(r.km, 0) AS km0
      FROM weeks w LEFT JOIN runs r USING (athlete_id, week_start_date))
SELECT athlete_id,
       CAST(strftime(week_start_date, '%Y%m%d') AS INTEGER) AS week_start_date_key,
       week_start_date,
       CAST(week_start_date + INTERVAL 6 DAY AS DATE) AS week_end_date,
       coalesce(n, 0) AS run_count,
       CAST(round(km0, 2) AS DOUBLE) AS total_distance_km,
       coalesce({r2_ratio('secs', '3600')}, 0) AS total_moving_time_hours,
       CAST(round(coalesce(gain, 0), 2) AS DOUBLE) AS total_elevation_gain_m,
       {r2_ratio('gain', 'km')} AS elevation_gain_per_km,
       CAST(round(coalesce(cal, 0), 0) AS DOUBLE) AS total_calories,
       {r2_ratio('pace_sum', 'pace_n')} AS avg_pace_min_per_km,
       {r0_ratio('hr_sum', 'hr_n')} AS avg_heart_rate,
       CAST(round(longest, 2) AS DOUBLE) AS longest_run_km,
       CAST(round(climb, 2) AS DOUBLE) AS biggest_climb_m,
       {r2_ratio('sum(km0) OVER (PARTITION BY athlete_id ORDER BY week_start_date ROWS 3 PRECEDING)',
                 'count(*) OVER (PARTITION BY athlete_id ORDER BY week_start_date ROWS 3 PRECEDING)')}
         AS rolling_4wk_distance_km,
       {r2_ratio('sum(km0) OVER (PARTITION BY athlete_id ORDER BY week_start_date ROWS 7 PRECEDING)',
                 'count(*) OVER (PARTITION BY athlete_id ORDER BY week_start_date ROWS 7 PRECEDING)')}
         AS rolling_8wk_distance_km
FROM j
"""

ACTIVITY_HEATMAP = f"""
WITH {STAGED},
bounds AS (SELECT athlete_id, min(d) AS lo, max(d) AS hi FROM stg WHERE d IS NOT NULL GROUP BY athlete_id),
days AS (SELECT athlete_id, CAST(t.day AS DATE) AS activity_date
         FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(day)),
daily AS (SELECT athlete_id, d AS activity_date, activity_type, count(*) AS n, sum(km) AS km,
                 sum(secs) AS secs, sum(gain) AS gain, sum(cal) AS cal, sum(coalesce(effort, 0)) AS eff
          FROM stg WHERE activity_type IN ('Run', 'Walk') GROUP BY ALL),
j AS (SELECT * FROM days LEFT JOIN daily USING (athlete_id, activity_date))
SELECT athlete_id, activity_date,
       CAST(year(activity_date) AS INTEGER) AS activity_year,
       CAST(month(activity_date) AS INTEGER) AS activity_month_number,
       CAST(weekofyear(activity_date) AS INTEGER) AS activity_week_number,
       CAST(isodow(activity_date) AS INTEGER) AS activity_day_of_week_number,
       dayname(activity_date) AS activity_day_name,
       coalesce(activity_type, 'No Activity') AS activity_type,
       coalesce(n, 0) AS activity_count,
       CAST(round(coalesce(km, 0), 2) AS DOUBLE) AS total_distance_km,
       coalesce({r2_ratio('secs', '3600')}, 0) AS total_moving_time_hours,
       CAST(round(coalesce(gain, 0), 0) AS DOUBLE) AS total_elevation_gain_m,
       CAST(round(coalesce(cal, 0), 0) AS DOUBLE) AS total_calories,
       CAST(coalesce(eff, 0) AS BIGINT) AS total_relative_effort,
       CAST(date_trunc('week', activity_date) AS DATE) AS week_start_date,
       CAST(year(activity_date) AS VARCHAR) || '-' || lpad(CAST(weekofyear(activity_date) AS VARCHAR), 2, '0')
         AS year_week,
       CASE WHEN coalesce(eff, 0) = 0 THEN 0 WHEN eff <= 10 THEN 1 WHEN eff <= 40 THEN 2
            WHEN eff <= 90 THEN 3 WHEN eff <= 150 THEN 4 ELSE 5 END AS effort_bucket
FROM j
"""

DUPLICATE_ACTIVITY_IDS = """
WITH versions AS (SELECT activity_id, athlete_id, count(*) AS n FROM raw_activities
                  WHERE activity_id IS NOT NULL GROUP BY ALL),
rows AS (SELECT activity_id, count(*) AS occurrences FROM raw_activities
         WHERE activity_id IS NOT NULL GROUP BY activity_id HAVING count(*) > 1),
distinct_rows AS (SELECT activity_id, count(*) AS versions
                  FROM (SELECT DISTINCT * FROM raw_activities) WHERE activity_id IS NOT NULL GROUP BY activity_id)
SELECT r.activity_id, r.occurrences, d.versions,
       (SELECT count(DISTINCT athlete_id) FROM raw_activities x WHERE x.activity_id = r.activity_id) AS athlete_ids
FROM rows r JOIN distinct_rows d USING (activity_id)
"""

API_FILE_VALIDATION = """
WITH files AS (SELECT file_name, any_value(athlete_id) AS athlete_id, any_value(fetched_at) AS fetched_at,
                      any_value(body) AS body
               FROM api_batches GROUP BY file_name),
typed AS (SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array
          FROM files)
SELECT file_name, athlete_id, fetched_at,
       CASE WHEN NOT is_array THEN 'malformed'
            WHEN json_array_length(CASE WHEN is_array THEN body ELSE '[]' END) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN is_array THEN CAST(json_array_length(CASE WHEN is_array THEN body ELSE '[]' END) AS BIGINT)
       END AS element_count
FROM typed
"""

ACTIVITY_STREAKS = f"""
WITH {STAGED},
days AS (SELECT DISTINCT athlete_id, d FROM stg WHERE d IS NOT NULL),
isl AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY d) AS INTEGER) AS g FROM days)
SELECT athlete_id, min(d) AS streak_start, max(d) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM isl GROUP BY athlete_id, g
"""

DISTANCE_HISTOGRAM = """
SELECT activity_type, CAST(floor(distance_km) AS INTEGER) AS bin_start_km, count(*) AS activity_count,
       count(DISTINCT athlete_id) AS athletes
FROM raw_activities WHERE distance_km > 0 GROUP BY ALL
"""

KPIS_BY_ACTIVITY_TYPE = f"""
WITH {STAGED},
pos AS (SELECT * FROM stg WHERE distance_km > 0),
types AS (SELECT DISTINCT athlete_id, activity_type FROM pos),
agg AS (SELECT athlete_id, activity_type, count(*) AS n, sum(km) AS km, sum(secs) AS secs,
               sum(gain) AS gain, sum(cal) AS cal, max(km) AS longest
        FROM pos WHERE activity_type IS NOT NULL GROUP BY ALL)
SELECT t.athlete_id, t.activity_type, coalesce(a.n, 0) AS activity_count,
       coalesce(CAST(round(a.km, 2) AS DOUBLE), 0) AS total_distance_km,
       coalesce(CAST(round(a.gain, 0) AS DOUBLE), 0) AS total_elevation_gain_m,
       coalesce({r2_ratio('a.secs', '3600')}, 0) AS total_moving_time_hours,
       coalesce(CAST(round(a.cal, 0) AS DOUBLE), 0) AS total_calories,
       {r2_ratio('a.secs', '60 * a.km')} AS avg_pace_min_per_km,
       CAST(round(a.longest, 2) AS DOUBLE) AS longest_activity_km
FROM types t LEFT JOIN agg a ON t.athlete_id = a.athlete_id AND t.activity_type = a.activity_type
"""

SHOE_USAGE = f"""
WITH {STAGED}
SELECT athlete_id, coalesce(activity_gear, 'Unknown') AS activity_gear, count(*) AS run_count,
       min(d) AS first_run_date, max(d) AS latest_run_date,
       CAST(round(sum(km), 2) AS DOUBLE) AS total_distance_km,
       CAST(round(sum(gain), 2) AS DOUBLE) AS total_elevation_gain_m,
       {r2_ratio('sum(secs)', '3600')} AS total_moving_time_hours,
       {r2_ratio('sum(CAST(pace AS DECIMAL(20,8)))', 'count(pace)')} AS avg_pace_min_per_km,
       {r0_ratio('sum(hr)', 'count(hr)')} AS avg_heart_rate,
       CAST(round(max(km), 2) AS DOUBLE) AS longest_run_km
FROM stg WHERE is_run GROUP BY athlete_id, coalesce(activity_gear, 'Unknown')
"""

START_TIME_PUNCHCARD = f"""
WITH {STAGED}
SELECT athlete_id, CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS activity_count, {r2_ratio('sum(secs)', '3600')} AS total_moving_time_hours
FROM stg WHERE ts IS NOT NULL GROUP BY ALL
"""

COMMUTE_SUMMARY = f"""
WITH {STAGED}
SELECT athlete_id, CAST(date_trunc('month', d) AS DATE) AS month_start_date, count(*) AS activity_count,
       count(*) FILTER (WHERE is_commute) AS commute_count,
       CAST(round(coalesce(sum(km) FILTER (WHERE is_commute), 0), 2) AS DOUBLE) AS commute_distance_km,
       {r2_ratio('100 * count(*) FILTER (WHERE is_commute)', 'count(*)')} AS commute_share_pct
FROM stg WHERE d IS NOT NULL GROUP BY ALL
"""

MONTHLY_ACTIVE_ATHLETES = f"""
WITH {STAGED}
SELECT CAST(date_trunc('month', d) AS DATE) AS month_start_date,
       count(DISTINCT athlete_id) AS active_athletes, count(*) AS activity_count,
       count(DISTINCT athlete_id) FILTER (WHERE is_run) AS runners
FROM stg WHERE d IS NOT NULL GROUP BY 1
"""

WEEKLY_RUN_STREAKS = f"""
WITH {STAGED},
weeks AS (SELECT DISTINCT athlete_id, CAST(date_trunc('week', d) AS DATE) AS w
          FROM stg WHERE is_run AND d IS NOT NULL),
isl AS (SELECT *, w - 7 * CAST(row_number() OVER (PARTITION BY athlete_id ORDER BY w) AS INTEGER) AS g
        FROM weeks)
SELECT athlete_id, min(w) AS first_week, max(w) AS last_week, CAST(count(*) AS INTEGER) AS weeks
FROM isl GROUP BY athlete_id, g
"""

BEST_WEEKS = f"""
WITH {STAGED},
wk AS (SELECT athlete_id, CAST(date_trunc('week', d) AS DATE) AS week_start_date,
              sum(coalesce(km, 0)) AS km, count(*) AS n
       FROM stg WHERE is_run AND d IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY km DESC, week_start_date) AS rk FROM wk)
SELECT athlete_id, CAST(rk AS INTEGER) AS rank, week_start_date,
       CAST(round(km, 2) AS DOUBLE) AS total_distance_km, n AS run_count
FROM r WHERE rk <= 3
"""

MONTHLY_DISTANCE_LEADERBOARD = f"""
WITH {STAGED},
per AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start_date, athlete_id, sum(km) AS km,
               count(*) AS n
        FROM stg WHERE is_run AND d IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month_start_date ORDER BY km DESC, athlete_id) AS rk
      FROM per WHERE km > 0)
SELECT month_start_date, CAST(rk AS INTEGER) AS rank, athlete_id,
       CAST(round(km, 2) AS DOUBLE) AS run_distance_km, n AS run_count
FROM r WHERE rk <= 10
"""

MONTHLY_KPIS = f"""
WITH {STAGED}
SELECT athlete_id, CAST(year(d) AS INTEGER) AS activity_year,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date, activity_type,
       count(*) AS activity_count, CAST(round(sum(km), 2) AS DOUBLE) AS total_distance_km,
       CAST(round(sum(gain), 0) AS DOUBLE) AS total_elevation_gain_m,
       {r2_ratio('sum(secs)', '3600')} AS total_moving_time_hours,
       CAST(round(sum(cal), 0) AS DOUBLE) AS total_calories,
       {r2_ratio('sum(secs)', '60 * sum(km)')} AS avg_pace_min_per_km,
       CAST(round(max(km), 2) AS DOUBLE) AS longest_activity_km
FROM stg WHERE distance_km > 0 GROUP BY ALL
"""

CLUB_RUN_KPIS = f"""
WITH {STAGED}, runs AS (SELECT * FROM stg WHERE is_run)
SELECT count(*) AS total_runs, CAST(round(sum(km), 2) AS DOUBLE) AS total_distance_km,
       CAST(round(sum(gain), 0) AS DOUBLE) AS total_elevation_gain_m,
       {r2_ratio('sum(secs)', '3600')} AS total_moving_time_hours,
       CAST(round(sum(cal), 0) AS DOUBLE) AS total_calories,
       {r2_ratio('sum(secs)', '60 * sum(km)')} AS avg_pace_min_per_km,
       CAST(round(max(km), 2) AS DOUBLE) AS longest_run_km
FROM runs
"""

ACTIVITY_MIX = f"""
WITH {STAGED}
SELECT athlete_id, CAST(strftime(date_trunc('month', d), '%Y%m%d') AS INTEGER) AS month_start_date_key,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date, activity_type,
       count(*) AS activity_count, CAST(round(sum(km), 2) AS DOUBLE) AS total_distance_km,
       {r2_ratio('sum(secs)', '3600')} AS total_moving_time_hours,
       CAST(round(sum(cal), 0) AS DOUBLE) AS total_calories
FROM stg GROUP BY ALL
"""

#: Each athlete's calendar: first to last dated activity.
BOUNDS = "bounds AS (SELECT athlete_id, min(d) AS lo, max(d) AS hi FROM stg WHERE d IS NOT NULL GROUP BY athlete_id)"

YEAR_TO_DATE_DISTANCE = f"""
WITH {STAGED}, {BOUNDS},
days AS (SELECT athlete_id, CAST(t.day AS DATE) AS date_day
         FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(day)),
daily AS (SELECT athlete_id, d AS date_day, sum(coalesce(km, 0)) AS km, count(*) AS n
          FROM stg WHERE is_run AND d IS NOT NULL GROUP BY ALL),
j AS (SELECT athlete_id, date_day, coalesce(daily.km, 0) AS km, coalesce(daily.n, 0) AS n
      FROM days LEFT JOIN daily USING (athlete_id, date_day))
SELECT athlete_id, date_day, CAST(year(date_day) AS INTEGER) AS year,
       CAST(round(sum(km) OVER w, 2) AS DOUBLE) AS ytd_run_distance_km,
       CAST(sum(n) OVER w AS BIGINT) AS ytd_run_count
FROM j WINDOW w AS (PARTITION BY athlete_id, year(date_day) ORDER BY date_day ROWS UNBOUNDED PRECEDING)
"""

YEAR_OVER_YEAR_MONTHLY = f"""
WITH {STAGED}, {BOUNDS},
months AS (SELECT athlete_id, CAST(t.m AS DATE) AS m
           FROM bounds, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                        CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)),
mr AS (SELECT athlete_id, CAST(date_trunc('month', d) AS DATE) AS m, sum(km) AS km, count(*) AS n
       FROM stg WHERE is_run AND d IS NOT NULL GROUP BY ALL),
j AS (SELECT athlete_id, m, coalesce(mr.km, 0) AS km, coalesce(mr.n, 0) AS n
      FROM months LEFT JOIN mr USING (athlete_id, m))
SELECT a.athlete_id, CAST(year(a.m) AS INTEGER) AS activity_year,
       CAST(month(a.m) AS INTEGER) AS activity_month_number, a.n AS run_count,
       CAST(round(a.km, 2) AS DOUBLE) AS run_distance_km,
       CAST(round(p.km, 2) AS DOUBLE) AS prior_year_run_distance_km,
       CASE WHEN p.km > 0 THEN sign(a.km - p.km) * {r2_ratio('100 * abs(a.km - p.km)', 'p.km')} END AS change_pct
FROM j a LEFT JOIN j p ON a.athlete_id = p.athlete_id AND p.m = CAST(a.m - INTERVAL 12 MONTH AS DATE)
"""

PERSONAL_RECORDS = f"""
WITH {STAGED},
runs AS (SELECT * FROM stg WHERE is_run),
cand AS (
  SELECT athlete_id, 'longest_run' AS record, distance_km AS value, -1 AS dir, activity_id, d, ts FROM runs
  UNION ALL SELECT athlete_id, 'biggest_climb', CAST(gain AS DOUBLE), -1, activity_id, d, ts FROM runs
  UNION ALL SELECT athlete_id, 'fastest_5k', pace, 1, activity_id, d, ts FROM runs WHERE distance_km >= 5
  UNION ALL SELECT athlete_id, 'fastest_10k', pace, 1, activity_id, d, ts FROM runs WHERE distance_km >= 10
  UNION ALL SELECT athlete_id, 'fastest_half', pace, 1, activity_id, d, ts FROM runs WHERE distance_km >= 21.0975
  UNION ALL SELECT athlete_id, 'fastest_marathon', pace, 1, activity_id, d, ts FROM runs WHERE distance_km >= 42.195),
ranked AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, record
                                        ORDER BY dir * value, ts NULLS FIRST, activity_id NULLS FIRST) AS rk
           FROM cand WHERE value IS NOT NULL)
SELECT athlete_id, record, value, activity_id, d AS activity_date FROM ranked WHERE rk = 1
"""

INACTIVE_ATHLETES = f"""
WITH {STAGED},
last AS (SELECT athlete_id, max(d) AS last_activity_date FROM stg WHERE d IS NOT NULL GROUP BY athlete_id),
ref AS (SELECT max(d) AS reference_date FROM stg)
SELECT athlete_id, last_activity_date, CAST(reference_date - last_activity_date AS INTEGER) AS days_inactive
FROM last, ref WHERE reference_date - last_activity_date > 60
"""

COHORT_RETENTION = f"""
WITH {STAGED},
active AS (SELECT DISTINCT athlete_id, CAST(date_trunc('month', d) AS DATE) AS m FROM stg WHERE d IS NOT NULL),
cohorts AS (SELECT athlete_id, min(m) AS c FROM active GROUP BY athlete_id),
sizes AS (SELECT c, count(*) AS size FROM cohorts GROUP BY c),
latest AS (SELECT max(m) AS lm FROM active),
grid AS (SELECT c, size, t.k FROM sizes, latest, range(0, datediff('month', c, lm) + 1) AS t(k)),
hits AS (SELECT co.c, datediff('month', co.c, a.m) AS k, count(*) AS n
         FROM active a JOIN cohorts co USING (athlete_id) GROUP BY ALL)
SELECT grid.c AS cohort_month, CAST(grid.k AS INTEGER) AS months_since, size AS cohort_size,
       coalesce(n, 0) AS active_athletes, {r2_ratio('100 * coalesce(n, 0)', 'size')} AS retention_pct
FROM grid LEFT JOIN hits ON grid.c = hits.c AND grid.k = hits.k
"""

#: The athlete's types: distinct activity_type values (NULL included) on rows with distance.
POSITIVE_TYPES = """pos AS (SELECT * FROM stg WHERE distance_km > 0),
types AS (SELECT DISTINCT athlete_id, activity_type FROM pos)"""

WEEKLY_ACTIVITY = f"""
WITH {STAGED}, {BOUNDS}, {POSITIVE_TYPES},
weeks AS (SELECT athlete_id, CAST(t.w AS DATE) AS week_start_date
          FROM bounds, generate_series(CAST(date_trunc('week', lo) AS TIMESTAMP),
                                       CAST(date_trunc('week', hi) AS TIMESTAMP), INTERVAL 7 DAY) AS t(w)),
agg AS (SELECT athlete_id, CAST(date_trunc('week', d) AS DATE) AS week_start_date, activity_type,
               count(*) AS n, sum(km) AS km, sum(gain) AS gain, sum(secs) AS secs, sum(cal) AS cal
        FROM pos WHERE d IS NOT NULL GROUP BY ALL),
grid AS (SELECT w.athlete_id, w.week_start_date, t.activity_type FROM weeks w JOIN types t USING (athlete_id))
SELECT g.athlete_id, CAST(strftime(g.week_start_date, '%Y%m%d') AS INTEGER) AS week_start_date_key,
       g.week_start_date, CAST(g.week_start_date + INTERVAL 6 DAY AS DATE) AS week_end_date, g.activity_type,
       coalesce(a.n, 0) AS activity_count,
       coalesce(CAST(round(a.km, 2) AS DOUBLE), 0) AS total_distance_km,
       coalesce(CAST(round(a.gain, 2) AS DOUBLE), 0) AS total_elevation_gain_m,
       coalesce({r2_ratio('a.secs', '3600')}, 0) AS total_moving_time_hours,
       coalesce(CAST(round(a.cal, 0) AS DOUBLE), 0) AS total_calories,
       {r2_ratio('a.secs', '60 * a.km')} AS avg_pace_min_per_km
FROM grid g LEFT JOIN agg a ON g.athlete_id = a.athlete_id AND g.week_start_date = a.week_start_date
                            AND g.activity_type = a.activity_type
"""

MONTHLY_ACTIVITY = f"""
WITH {STAGED}, {BOUNDS}, {POSITIVE_TYPES},
months AS (SELECT athlete_id, CAST(t.m AS DATE) AS month_start_date
           FROM bounds, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                                        CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)),
agg AS (SELECT athlete_id, CAST(date_trunc('month', d) AS DATE) AS month_start_date, activity_type,
               count(*) AS n, sum(km) AS km, sum(gain) AS gain, sum(secs) AS secs, sum(cal) AS cal,
               sum(coalesce(effort, 0)) AS eff
        FROM pos WHERE d IS NOT NULL GROUP BY ALL),
grid AS (SELECT m.athlete_id, m.month_start_date, t.activity_type FROM months m JOIN types t USING (athlete_id))
SELECT g.athlete_id, CAST(strftime(g.month_start_date, '%Y%m%d') AS INTEGER) AS month_start_date_key,
       g.month_start_date, CAST(last_day(g.month_start_date) AS DATE) AS month_end_date, g.activity_type,
       coalesce(a.n, 0) AS activity_count,
       coalesce(CAST(round(a.km, 2) AS DOUBLE), 0) AS total_distance_km,
       coalesce(CAST(round(a.gain, 2) AS DOUBLE), 0) AS total_elevation_gain_m,
       coalesce({r2_ratio('a.secs', '3600')}, 0) AS total_moving_time_hours,
       coalesce(CAST(round(a.cal, 0) AS DOUBLE), 0) AS total_calories,
       CAST(coalesce(a.eff, 0) AS BIGINT) AS total_relative_effort,
       {r2_ratio('a.secs', '60 * a.km')} AS avg_pace_min_per_km
FROM grid g LEFT JOIN agg a ON g.athlete_id = a.athlete_id AND g.month_start_date = a.month_start_date
                            AND g.activity_type = a.activity_type
"""

NULL_REQUIRED_FIELDS = f"""
WITH {STAGED}
SELECT activity_id, athlete_id, 'activity_id' AS column_name FROM stg WHERE activity_id IS NULL
UNION ALL SELECT activity_id, athlete_id, 'activity_datetime' FROM stg WHERE ts IS NULL
UNION ALL SELECT activity_id, athlete_id, 'activity_date' FROM stg WHERE d IS NULL
UNION ALL SELECT activity_id, athlete_id, 'activity_type' FROM stg WHERE activity_type IS NULL
"""

ACTIVITY_TYPE_SPELLINGS = r"""
WITH t AS (SELECT activity_type, lower(regexp_replace(activity_type, '[\s_-]', '', 'g')) AS normalized_type,
                  count(*) AS rows, count(DISTINCT athlete_id) AS athletes
           FROM raw_activities WHERE activity_type IS NOT NULL GROUP BY activity_type)
SELECT activity_type, normalized_type, rows, athletes,
       count(*) OVER (PARTITION BY normalized_type) AS variants
FROM t
"""

#: Every calendar day of each athlete with its daily load (relative effort, NULL as 0).
DAILY_LOADS = f"""{BOUNDS},
days AS (SELECT athlete_id, CAST(t.day AS DATE) AS date_day
         FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(day)),
daily AS (SELECT athlete_id, d AS date_day, sum(coalesce(effort, 0)) AS load
          FROM stg WHERE d IS NOT NULL GROUP BY ALL),
loads AS (SELECT athlete_id, date_day, CAST(coalesce(daily.load, 0) AS BIGINT) AS daily_load
          FROM days LEFT JOIN daily USING (athlete_id, date_day))"""

ACUTE_CHRONIC_LOAD = f"""
WITH {STAGED}, {DAILY_LOADS},
w AS (SELECT *, sum(daily_load) OVER (PARTITION BY athlete_id ORDER BY date_day ROWS 6 PRECEDING) AS acute,
             sum(daily_load) OVER (PARTITION BY athlete_id ORDER BY date_day ROWS 27 PRECEDING) AS c28
      FROM loads)
SELECT athlete_id, date_day, daily_load, CAST(acute AS BIGINT) AS acute_load,
       CAST(c28 AS DOUBLE) / 4 AS chronic_load,
       CASE WHEN c28 > 0 THEN {r2_ratio('4 * acute', 'c28')} END AS acwr
FROM w
"""

TRAINING_MONOTONY_STRAIN = f"""
WITH {STAGED}, {DAILY_LOADS},
weeks AS (SELECT DISTINCT athlete_id, CAST(date_trunc('week', date_day) AS DATE) AS week_start_date FROM loads),
grid AS (SELECT athlete_id, week_start_date, CAST(week_start_date + t.k * INTERVAL 1 DAY AS DATE) AS date_day
         FROM weeks, range(0, 7) AS t(k)),
week_days AS (SELECT g.athlete_id, g.week_start_date, coalesce(l.daily_load, 0) AS load
              FROM grid g LEFT JOIN loads l USING (athlete_id, date_day)),
s AS (SELECT athlete_id, week_start_date, sum(load) AS wl, avg(load) AS m, stddev_pop(load) AS sd
      FROM week_days GROUP BY ALL)
SELECT athlete_id, week_start_date, CAST(wl AS BIGINT) AS weekly_load,
       CASE WHEN sd > 0 THEN m / sd END AS monotony, CASE WHEN sd > 0 THEN wl * (m / sd) END AS strain
FROM s
"""

WEEKLY_RAMP_FLAGS = f"""
WITH {STAGED}, {BOUNDS},
weeks AS (SELECT athlete_id, CAST(t.w AS DATE) AS week_start_date
          FROM bounds, generate_series(CAST(date_trunc('week', lo) AS TIMESTAMP),
                                       CAST(date_trunc('week', hi) AS TIMESTAMP), INTERVAL 7 DAY) AS t(w)),
runs AS (SELECT athlete_id, CAST(date_trunc('week', d) AS DATE) AS week_start_date, sum(km) AS km
         FROM stg WHERE is_run AND d IS NOT NULL GROUP BY ALL),
j AS (SELECT athlete_id, week_start_date, coalesce(runs.km, 0) AS km
      FROM weeks LEFT JOIN runs USING (athlete_id, week_start_date)),
w AS (SELECT *, sum(km) OVER p4 AS s4, count(*) OVER p4 AS n4 FROM j
      WINDOW p4 AS (PARTITION BY athlete_id ORDER BY week_start_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)),
r AS (SELECT athlete_id, week_start_date, CAST(round(km, 2) AS DOUBLE) AS total_distance_km,
             CASE WHEN n4 > 0 THEN {r2_ratio('s4', 'n4')} END AS prior_4wk_mean_km,
             CASE WHEN s4 > 0 THEN sign(km * n4 - s4) * {r2_ratio('100 * abs(km * n4 - s4)', 's4')} END AS ramp_pct
      FROM w)
SELECT *, coalesce(ramp_pct > 10, false) AS is_ramp_over_10pct FROM r
"""

PACE_TREND_SLOPE = f"""
WITH {STAGED},
runs AS (SELECT athlete_id, CAST(year(d) AS INTEGER) AS activity_year,
                CAST(d - CAST(date_trunc('year', d) AS DATE) AS DOUBLE) AS x, pace AS y
         FROM stg WHERE is_run AND pace IS NOT NULL AND d IS NOT NULL)
SELECT athlete_id, activity_year, count(*) AS run_count,
       CASE WHEN max(x) > min(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN max(x) > min(x) THEN regr_intercept(y, x) END AS intercept
FROM runs GROUP BY ALL
"""

RACE_TIME_PREDICTIONS = f"""
WITH {STAGED},
last AS (SELECT athlete_id, max(d) AS hi FROM stg WHERE d IS NOT NULL GROUP BY athlete_id),
runs AS (SELECT s.* FROM stg s JOIN last USING (athlete_id)
         WHERE is_run AND distance_km >= 3 AND d > hi - 365 AND d <= hi AND secs IS NOT NULL),
targets AS (SELECT CAST(v AS DOUBLE) AS target_km FROM (VALUES (5.0), (10.0), (21.0975), (42.195)) AS t(v)),
pred AS (SELECT athlete_id, target_km, CAST(secs AS DOUBLE) * pow(target_km / distance_km, 1.06) AS p,
                activity_id, ts
         FROM runs, targets),
ranked AS (SELECT *, row_number() OVER (PARTITION BY athlete_id, target_km
                                        ORDER BY p, ts NULLS FIRST, activity_id) AS rk FROM pred)
SELECT athlete_id, target_km, p AS predicted_seconds, activity_id AS source_activity_id FROM ranked WHERE rk = 1
"""

DATE_DIMENSION = f"""
WITH {STAGED}, {BOUNDS},
days AS (SELECT athlete_id, CAST(t.day AS DATE) AS date_day
         FROM bounds, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS t(day))
SELECT athlete_id, CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_key, date_day,
       CAST(year(date_day) AS INTEGER) AS year, CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(month(date_day) AS INTEGER) AS month_number, rpad(monthname(date_day), 9, ' ') AS month_name,
       strftime(date_day, '%b') AS month_short, CAST(weekofyear(date_day) AS INTEGER) AS week_number,
       CAST(day(date_day) AS INTEGER) AS day_of_month, CAST(isodow(date_day) AS INTEGER) AS day_of_week_number,
       rpad(dayname(date_day), 9, ' ') AS day_name, isodow(date_day) IN (6, 7) AS is_weekend,
       strftime(date_day, '%b %Y') AS month_year
FROM days
"""

MONTHLY_HEATMAP = f"""
SELECT athlete_id, CAST(year(activity_date) AS INTEGER) AS activity_year,
       CAST(month(activity_date) AS INTEGER) AS activity_month_number,
       CAST(date_trunc('month', activity_date) AS DATE) AS month_start_date,
       monthname(activity_date) AS month_label, sum(activity_count) AS activity_count,
       round(sum(total_distance_km), 2) AS total_distance_km,
       CAST(sum(total_relative_effort) AS BIGINT) AS total_relative_effort,
       CASE WHEN sum(total_relative_effort) = 0 THEN 0 WHEN sum(total_relative_effort) <= 100 THEN 1
            WHEN sum(total_relative_effort) <= 300 THEN 2 WHEN sum(total_relative_effort) <= 600 THEN 3
            WHEN sum(total_relative_effort) <= 1000 THEN 4 ELSE 5 END AS effort_bucket
FROM ({ACTIVITY_HEATMAP}) AS hm GROUP BY ALL
"""

GEAR_MILEAGE_MILESTONES = f"""
WITH {STAGED},
g AS (SELECT athlete_id, activity_gear, activity_id, d, sum(coalesce(km, 0)) OVER w AS run_km,
             row_number() OVER w AS pos
      FROM stg WHERE activity_gear IS NOT NULL AND ts IS NOT NULL
      WINDOW w AS (PARTITION BY athlete_id, activity_gear ORDER BY ts, activity_id NULLS FIRST
                   ROWS UNBOUNDED PRECEDING)),
hit AS (SELECT g.*, m.milestone_km,
               row_number() OVER (PARTITION BY athlete_id, activity_gear, m.milestone_km ORDER BY pos) AS rk
        FROM g, (VALUES (500), (800)) AS m(milestone_km) WHERE run_km >= m.milestone_km)
SELECT athlete_id, activity_gear, CAST(milestone_km AS INTEGER) AS milestone_km, d AS reached_date,
       activity_id, pos AS activities_to_reach
FROM hit WHERE rk = 1
"""

WEEKLY_ACTIVITY_DASHBOARD = f"""
SELECT *, CAST(year(week_start_date) AS INTEGER) AS activity_year,
       CAST(month(week_start_date) AS INTEGER) AS activity_month_number
FROM ({WEEKLY_ACTIVITY}) AS w
"""

MONTHLY_ACTIVITY_DASHBOARD = f"""
SELECT athlete_id, month_start_date_key, month_start_date, month_end_date, activity_type, activity_count,
       total_distance_km, total_elevation_gain_m, total_moving_time_hours, total_calories,
       avg_pace_min_per_km, CAST(year(month_start_date) AS INTEGER) AS activity_year,
       CAST(month(month_start_date) AS INTEGER) AS activity_month_number,
       strftime(month_start_date, '%b %Y') AS month_label, total_relative_effort
FROM ({MONTHLY_ACTIVITY}) AS m
"""

IMPLAUSIBLE_VALUES = f"""
WITH {STAGED}
SELECT activity_id, athlete_id, 'moving_exceeds_elapsed' AS rule FROM stg WHERE secs > elapsed_secs
UNION ALL SELECT activity_id, athlete_id, 'negative_measure' FROM stg
  WHERE distance_m < 0 OR elevation_gain < 0 OR calories < 0 OR effort < 0
UNION ALL SELECT activity_id, athlete_id, 'heart_rate_out_of_range' FROM stg
  WHERE average_heart_rate < 30 OR average_heart_rate > 230 OR max_heart_rate < 30 OR max_heart_rate > 230
UNION ALL SELECT activity_id, athlete_id, 'run_too_fast' FROM stg WHERE is_run AND speed_kmh > 25
UNION ALL SELECT activity_id, athlete_id, 'date_before_2000' FROM stg WHERE d < DATE '2000-01-01'
"""

#: Start and end of each activity with a start and an elapsed time, in epoch seconds.
INTERVALS = """iv AS (SELECT athlete_id, activity_id, activity_type, distance_m,
                    CAST(epoch(ts) AS BIGINT) AS s, CAST(epoch(ts) AS BIGINT) + elapsed_secs AS e
             FROM stg WHERE ts IS NOT NULL)"""

OVERLAPPING_ACTIVITIES = f"""
WITH {STAGED}, {INTERVALS}
SELECT a.athlete_id, a.activity_id AS activity_id_a, b.activity_id AS activity_id_b,
       CAST(max(least(a.e, b.e) - greatest(a.s, b.s)) AS BIGINT) AS overlap_seconds
FROM iv a JOIN iv b ON a.athlete_id = b.athlete_id AND a.activity_id < b.activity_id
                    AND a.s < b.e AND b.s < a.e
WHERE a.e IS NOT NULL AND b.e IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_UPLOADS = f"""
WITH {STAGED}, {INTERVALS}
SELECT a.athlete_id, a.activity_id AS activity_id_a, b.activity_id AS activity_id_b,
       CAST(min(abs(a.s - b.s)) AS BIGINT) AS start_gap_seconds
FROM iv a JOIN iv b ON a.athlete_id = b.athlete_id AND a.activity_type = b.activity_type
                    AND a.activity_id < b.activity_id AND abs(a.s - b.s) <= 60
                    AND abs(a.distance_m - b.distance_m) <= 0.01 * greatest(a.distance_m, b.distance_m)
GROUP BY ALL
"""

COLUMN_NULL_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS null_count, """
    f"""count("{c}") AS non_null_count, count(DISTINCT "{c}") AS distinct_count FROM raw_activities"""
    for c in RAW_COLUMNS)

RUN_PROGRESSION = f"""
WITH {STAGED},
wk AS (SELECT athlete_id, CAST(date_trunc('week', d) AS DATE) AS week_start_date, count(*) AS run_count,
              sum(km) AS km, sum(secs) AS secs, sum(gain) AS gain, sum(cal) AS cal,
              sum(CAST(pace AS DECIMAL(20,8))) AS pace_sum, count(pace) AS pace_n,
              sum(hr) AS hr_sum, count(hr) AS hr_n, max(km) AS longest, max(gain) AS climb_max
       FROM stg WHERE is_run GROUP BY ALL),
m AS (SELECT *, {scaled('pace_sum')} AS P, {scaled('hr_sum')} AS H, {scaled('km')} AS K, {scaled('gain')} AS G,
             {r2_ratio('pace_sum', 'pace_n')} AS pace2, {r0_ratio('hr_sum', 'hr_n')} AS hr0
      FROM wk),
t AS (SELECT *, CASE WHEN K > 0 THEN 100 * K * P + G * pace_n * 100000000 END AS T_num,
             CASE WHEN K > 0 THEN 100 * K * pace_n * 100000000 END AS T_den
      FROM m),
v AS (SELECT *, {r2_int_ratio('T_num', 'T_den')} AS tp2,
             CASE WHEN hr_n > 0 THEN {r2_int_ratio('H * pace_n', 'hr_n * P')} END AS hp2,
             CASE WHEN hr_n > 0 THEN {r2_int_ratio('H * 100 * K * pace_n', 'hr_n * T_num')} END AS htp2
      FROM t),
w AS (SELECT *,
        {r2_ratio('sum(CAST(pace2 AS DECIMAL(20,2))) OVER w4', 'count(pace2) OVER w4')} AS rp4,
        {r2_ratio('sum(CAST(pace2 AS DECIMAL(20,2))) OVER w8', 'count(pace2) OVER w8')} AS rp8,
        {r0_ratio('sum(hr0) OVER w4', 'count(hr0) OVER w4')} AS rh4,
        {r0_ratio('sum(hr0) OVER w8', 'count(hr0) OVER w8')} AS rh8,
        {r2_ratio('sum(CAST(hp2 AS DECIMAL(20,2))) OVER w4', 'count(hp2) OVER w4')} AS rhp4,
        {r2_ratio('sum(CAST(hp2 AS DECIMAL(20,2))) OVER w8', 'count(hp2) OVER w8')} AS rhp8,
        {r2_ratio('sum(CAST(htp2 AS DECIMAL(20,2))) OVER w4', 'count(htp2) OVER w4')} AS rhtp4,
        {r2_ratio('sum(CAST(htp2 AS DECIMAL(20,2))) OVER w8', 'count(htp2) OVER w8')} AS rhtp8,
        pace2 - lag(pace2) OVER o AS pace_change, hr0 - lag(hr0) OVER o AS hr_change
      FROM v
      WINDOW o AS (PARTITION BY athlete_id ORDER BY week_start_date NULLS LAST),
             w4 AS (PARTITION BY athlete_id ORDER BY week_start_date NULLS LAST ROWS 3 PRECEDING),
             w8 AS (PARTITION BY athlete_id ORDER BY week_start_date NULLS LAST ROWS 7 PRECEDING))
SELECT athlete_id, CAST(strftime(week_start_date, '%Y%m%d') AS INTEGER) AS week_start_date_key,
       week_start_date, CAST(week_start_date + INTERVAL 6 DAY AS DATE) AS week_end_date, run_count,
       CAST(round(km, 2) AS DOUBLE) AS total_distance_km, {r2_ratio('secs', '3600')} AS total_moving_time_hours,
       CAST(round(gain, 2) AS DOUBLE) AS total_elevation_gain_m, CAST(round(cal, 0) AS DOUBLE) AS total_calories,
       pace2 AS avg_pace_min_per_km, hr0 AS avg_heart_rate, CAST(round(longest, 2) AS DOUBLE) AS longest_run_km,
       CAST(round(climb_max, 2) AS DOUBLE) AS biggest_climb_m, {r2_ratio('gain', 'km')} AS elevation_gain_per_km,
       tp2 AS terrain_adjusted_pace, rp4 AS rolling_4wk_avg_pace_min_per_km,
       rp8 AS rolling_8wk_avg_pace_min_per_km, rh4 AS rolling_4wk_avg_heart_rate, rh8 AS rolling_8wk_avg_heart_rate,
       hp2 AS heart_rate_to_pace_ratio, htp2 AS terrain_adjusted_hr_pace_ratio,
       rhp4 AS rolling_4wk_heart_rate_to_pace_ratio, rhp8 AS rolling_8wk_heart_rate_to_pace_ratio,
       rhtp4 AS rolling_4wk_terrain_adjusted_hr_pace_ratio, rhtp8 AS rolling_8wk_terrain_adjusted_hr_pace_ratio,
       pace_change AS pace_change_vs_previous_week, hr_change AS heart_rate_change_vs_previous_week
FROM w
"""

ACTIVITY_SESSIONS = f"""
WITH {STAGED},
iv AS (SELECT athlete_id, activity_id, activity_type, km, ts, CAST(epoch(ts) AS BIGINT) AS s,
              CAST(epoch(ts) AS BIGINT) + elapsed_secs AS e
       FROM stg WHERE ts IS NOT NULL AND elapsed_secs IS NOT NULL),
keys AS (SELECT athlete_id, s, activity_id, max(e) AS e FROM iv GROUP BY ALL),
o AS (SELECT *, max(e) OVER (PARTITION BY athlete_id ORDER BY s, activity_id NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM keys),
g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end + 1800 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY athlete_id ORDER BY s, activity_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS sid
      FROM o),
r AS (SELECT iv.*, g.sid FROM iv JOIN g ON iv.athlete_id = g.athlete_id AND iv.s = g.s
                                        AND iv.activity_id IS NOT DISTINCT FROM g.activity_id)
SELECT athlete_id, min(ts) AS session_start, min(ts) + to_seconds(max(e) - min(s)) AS session_end,
       count(DISTINCT activity_id) AS activity_count,
       coalesce(list_sort(list(DISTINCT activity_type) FILTER (WHERE activity_type IS NOT NULL)), []) AS activity_types,
       CAST(round(sum(km), 2) AS DOUBLE) AS total_distance_km
FROM r GROUP BY athlete_id, sid HAVING count(DISTINCT activity_id) >= 2
"""

WEEKLY_ANALYSIS = f"""
WITH {STAGED},
x AS (SELECT *, CAST(date_trunc('week', d) AS DATE) AS wk FROM stg)
SELECT athlete_id, activity_id, activity_name, activity_type, activity_description, d AS activity_date,
       ts AS activity_datetime, CAST(date_trunc('year', d) AS DATE) AS year_start_date,
       CAST(date_trunc('month', d) AS DATE) AS month_start_date, wk AS week_start_date,
       CAST(wk + INTERVAL 6 DAY AS DATE) AS week_end_date,
       dense_rank() OVER (PARTITION BY athlete_id, year(d), month(d) ORDER BY wk) AS week_of_month,
       strftime(wk, '%b %d') AS week_label, CAST(year(d) AS INTEGER) AS activity_year,
       CAST(month(d) AS INTEGER) AS activity_month_number, CAST(weekofyear(d) AS INTEGER) AS activity_week_number,
       CAST(isodow(d) AS INTEGER) AS activity_day_of_week_number, dayname(d) AS day_name,
       strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter, isodow(d) IN (6, 7) AS is_weekend,
       distance_km, CAST(secs AS INTEGER) AS moving_time_seconds, secs / 3600 AS moving_time_hours,
       elevation_gain AS elevation_gain_m, pace AS pace_min_per_km, CAST(effort AS INTEGER) AS relative_effort,
       calories, average_heart_rate, max_heart_rate, activity_gear, is_run, is_walk, is_strength
FROM x
"""

ATHLETE_DISTANCE_PERCENTILES = f"""
WITH {STAGED},
per AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start_date, athlete_id,
               sum(coalesce(km, 0)) AS km
        FROM stg WHERE is_run AND d IS NOT NULL GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY month_start_date ORDER BY km) - 1 AS smaller,
             count(*) OVER (PARTITION BY month_start_date) AS n
      FROM per)
SELECT month_start_date, athlete_id, CAST(round(km, 2) AS DOUBLE) AS run_distance_km,
       CASE WHEN n <= 1 THEN 0.0 ELSE {r2_ratio('100 * smaller', 'n - 1')} END AS percent_rank
FROM r
"""

ACTIVITY_ROLLUP = f"""
WITH {STAGED}, dated AS (SELECT *, CAST(year(d) AS INTEGER) AS y, CAST(month(d) AS INTEGER) AS mo
                         FROM stg WHERE d IS NOT NULL)
SELECT CAST(grouping(athlete_id) + grouping(y) + grouping(mo) + grouping(activity_type) AS INTEGER)
         AS grouping_level,
       athlete_id, y AS activity_year, mo AS activity_month_number, activity_type,
       count(*) AS activity_count, CAST(round(sum(km), 2) AS DOUBLE) AS total_distance_km,
       {r2_ratio('sum(secs)', '3600')} AS total_moving_time_hours
FROM dated GROUP BY ROLLUP (athlete_id, y, mo, activity_type)
"""

HIGH_WATER_MARKS = f"""
WITH {STAGED}
SELECT athlete_id, max(ts) AS latest_start_local, CAST(epoch(max(ts)) AS BIGINT) AS latest_epoch
FROM stg WHERE ts IS NOT NULL GROUP BY athlete_id
"""

def _api_field(name: str, type_name: str) -> str:
    value = f"json_extract(e, '$.{name}')"
    if name == "id":
        return f"CAST(CAST({value} AS DECIMAL(38,6)) AS BIGINT) AS id"
    if type_name == "string":
        return f"json_extract_string(e, '$.{name}') AS {name}"
    if type_name == "boolean":
        return f"CAST({value} AS BOOLEAN) AS {name}"
    return f"CAST({value} AS DOUBLE) AS {name}"


#: Distinct API files whose body is a JSON array, and each element with its position.
API_ELEMENTS = """files AS (SELECT file_name, any_value(athlete_id) AS athlete_id, any_value(fetched_at) AS fetched_at,
                      any_value(body) AS body
               FROM api_batches GROUP BY file_name),
arrays AS (SELECT * FROM files WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
el AS (SELECT file_name, athlete_id, fetched_at, t.i AS position, json_extract(body, '$[' || t.i || ']') AS e
       FROM arrays, range(CAST(json_array_length(body) AS BIGINT)) AS t(i))"""

API_ACTIVITY_ROWS = f"""
WITH {API_ELEMENTS}
SELECT file_name, CAST(position AS INTEGER) AS position, athlete_id, fetched_at,
       {", ".join(_api_field(n, t.typeName()) for n, t in API_FIELDS)}
FROM el
"""

API_UNKNOWN_KEYS = f"""
WITH {API_ELEMENTS},
keys AS (SELECT file_name, unnest(json_keys(e)) AS key_name FROM el WHERE json_type(e) = 'OBJECT')
SELECT key_name, key_name IN ({", ".join(f"'{n}'" for n, _ in API_FIELDS)}) AS is_read,
       count(*) AS object_count, count(DISTINCT file_name) AS file_count
FROM keys GROUP BY key_name
"""

#: Latest start per athlete in the raw table.
MARKS = """marks AS (SELECT athlete_id, max(strptime(trim(regexp_replace(activity_date, ' +', ' ', 'g')),
                                               '%b %d, %Y, %I:%M:%S %p')) AS mark
          FROM raw_activities GROUP BY athlete_id)"""

ACTIVITIES_AFTER_MARK = f"""
WITH {API_ELEMENTS}, {MARKS},
rows AS (SELECT file_name, CAST(position AS INTEGER) AS position, athlete_id,
                CAST(CAST(json_extract(e, '$.id') AS DECIMAL(38,6)) AS BIGINT) AS id,
                TRY_CAST(regexp_replace(trim(json_extract_string(e, '$.start_date_local')),
                                        '(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)$', '') AS TIMESTAMP) AS start_local
         FROM el)
SELECT file_name, position, rows.athlete_id, id, start_local
FROM rows LEFT JOIN marks ON rows.athlete_id = marks.athlete_id
WHERE start_local IS NOT NULL AND (mark IS NULL OR start_local > mark)
"""

API_LOAD_COUNTS = f"""
WITH {API_ELEMENTS},
rows AS (SELECT file_name, fetched_at, position, CAST(CAST(json_extract(e, '$.id') AS DECIMAL(38,6)) AS BIGINT) AS id
         FROM el),
known AS (SELECT DISTINCT activity_id FROM raw_activities WHERE activity_id IS NOT NULL),
ranked AS (SELECT rows.*, row_number() OVER (PARTITION BY id ORDER BY fetched_at, file_name, position) AS rk,
                  known.activity_id IS NOT NULL AS is_known
           FROM rows LEFT JOIN known ON rows.id = known.activity_id),
flags AS (SELECT file_name, id IS NOT NULL AND rk = 1 AND NOT is_known AS ins FROM ranked)
SELECT a.file_name, a.athlete_id, count(*) FILTER (WHERE f.ins) AS inserted,
       count(*) FILTER (WHERE NOT f.ins) AS skipped
FROM arrays a LEFT JOIN flags f USING (file_name) GROUP BY ALL
"""

API_RAW_MAPPING = f"""
WITH {API_ELEMENTS},
rows AS (SELECT file_name, CAST(position AS INTEGER) AS position, athlete_id,
                {", ".join(_api_field(n, t.typeName()) for n, t in API_FIELDS)}
         FROM el),
m AS (SELECT *, TRY_CAST(regexp_replace(trim(start_date_local), '(Z|z|[+-]\\d{{2}}(:?\\d{{2}})?)$', '')
                         AS TIMESTAMP) AS start_local
      FROM rows)
SELECT file_name, position, id AS activity_id, strftime(start_local, '%b %-d, %Y, %-I:%M:%S %p') AS activity_date,
       name AS activity_name, type AS activity_type, CAST(NULL AS VARCHAR) AS activity_description,
       CAST(round(CAST(printf('%.25f', distance / 1000) AS DECIMAL(38,25)), 2) AS DOUBLE) AS distance_km, distance AS distance_m,
       elapsed_time, moving_time, total_elevation_gain AS elevation_gain, CAST(NULL AS DOUBLE) AS elevation_loss,
       CAST(NULL AS DOUBLE) AS elevation_low, CAST(NULL AS DOUBLE) AS elevation_high,
       CASE WHEN distance <> 0 AND moving_time <> 0 THEN distance / moving_time END AS average_speed,
       max_speed, average_heartrate AS average_heart_rate, max_heartrate AS max_heart_rate,
       suffer_score AS relative_effort, calories, gear_id AS activity_gear, 'api_feed' AS filename, commute,
       CAST(CASE WHEN flagged THEN 1 ELSE 0 END AS DOUBLE) AS flagged,
       CAST(CASE WHEN manual THEN 1 ELSE 0 END AS DOUBLE) AS from_upload,
       average_grade, max_grade, CAST(NULL AS DOUBLE) AS grade_adjusted_distance,
       CAST(NULL AS DOUBLE) AS average_grade_adjusted_pace,
       CASE WHEN distance <> 0 AND elapsed_time <> 0 THEN distance / elapsed_time END AS average_elapsed_speed,
       CAST(NULL AS DOUBLE) AS dirt_distance, CAST(NULL AS DOUBLE) AS total_steps,
       CAST(NULL AS DOUBLE) AS carbon_saved, CAST(NULL AS VARCHAR) AS competition,
       CAST(NULL AS VARCHAR) AS long_run, athlete_id
FROM m
"""

#: Raw columns an API row maps to, in table order.
MAPPED_COLUMNS = ", ".join(c for c in RAW_COLUMNS)

API_TAKEN = f"""mapped AS (SELECT m.*, f.fetched_at FROM ({API_RAW_MAPPING}) AS m JOIN
                          (SELECT file_name, any_value(fetched_at) AS fetched_at FROM api_batches GROUP BY file_name)
                          AS f USING (file_name)),
known AS (SELECT DISTINCT activity_id FROM raw_activities WHERE activity_id IS NOT NULL),
ranked AS (SELECT mapped.*, row_number() OVER (PARTITION BY mapped.activity_id
                                               ORDER BY fetched_at, file_name, position) AS rk,
                  known.activity_id IS NOT NULL AS is_known
           FROM mapped LEFT JOIN known ON mapped.activity_id = known.activity_id),
taken AS (SELECT * FROM ranked WHERE activity_id IS NOT NULL AND rk = 1 AND NOT is_known)"""

API_INGEST = f"""
WITH {API_TAKEN}
SELECT {MAPPED_COLUMNS} FROM taken
"""

API_BATCH_LANDING = f"""
WITH {API_ELEMENTS}
SELECT file_name, CAST(position AS INTEGER) AS position,
       {", ".join(_api_field(n, t.typeName()) for n, t in API_FIELDS
                  if n in ("id", "start_date_local", "distance", "moving_time"))}
FROM el
"""

SKIPPED_EDITS = f"""
WITH m AS ({API_RAW_MAPPING}),
versions AS (SELECT activity_id, count(*) AS raw_versions
             FROM (SELECT DISTINCT * FROM raw_activities) WHERE activity_id IS NOT NULL GROUP BY activity_id)
SELECT m.file_name, m.position, m.activity_id, m.athlete_id, m.activity_name AS api_name, v.raw_versions
FROM m JOIN versions v USING (activity_id)
WHERE NOT EXISTS (SELECT 1 FROM raw_activities r
                  WHERE r.activity_id = m.activity_id
                    AND r.activity_name IS NOT DISTINCT FROM m.activity_name
                    AND r.activity_type IS NOT DISTINCT FROM m.activity_type
                    AND r.distance_m IS NOT DISTINCT FROM m.distance_m
                    AND r.moving_time IS NOT DISTINCT FROM m.moving_time
                    AND r.elapsed_time IS NOT DISTINCT FROM m.elapsed_time)
"""

LOOKBACK_MISSES = f"""
WITH {API_TAKEN}, {STAGED},
cutoffs AS (SELECT athlete_id, CAST(max(d) - INTERVAL 3 DAY AS DATE) AS cutoff_date
            FROM stg WHERE d IS NOT NULL GROUP BY athlete_id),
t AS (SELECT activity_id, athlete_id,
             CAST(strptime(trim(regexp_replace(activity_date, ' +', ' ', 'g')), '%b %d, %Y, %I:%M:%S %p') AS DATE)
               AS activity_date
      FROM taken)
SELECT t.activity_id, t.athlete_id, t.activity_date, c.cutoff_date,
       CAST(c.cutoff_date - t.activity_date AS INTEGER) AS days_before_cutoff
FROM t JOIN cutoffs c USING (athlete_id)
WHERE t.activity_date IS NULL OR t.activity_date <= c.cutoff_date
"""

def _unique_check(model: str, sub: str, column: str, per_athlete: bool) -> str:
    keys = f"athlete_id, {column}" if per_athlete else column
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, 'unique' AS test, "
            f"(SELECT count(*) FROM (SELECT {keys} FROM ({sub}) WHERE {column} IS NOT NULL "
            f"GROUP BY {keys} HAVING count(*) > 1)) AS failures")


def _not_null_check(model: str, sub: str, column: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS test, "
            f"(SELECT count(*) FROM ({sub}) WHERE {column} IS NULL) AS failures")


_STAGE_CHECKED = f"""WITH {STAGED} SELECT activity_id, athlete_id, ts AS activity_datetime, d AS activity_date,
activity_type FROM stg"""
_FACT_CHECKED = f"""WITH {STAGED} SELECT activity_id, athlete_id,
CAST(strftime(d, '%Y%m%d') AS INTEGER) AS activity_date_key, d AS activity_date FROM stg"""

DATA_TESTS = "\nUNION ALL\n".join([
    _unique_check("stage_activities", _STAGE_CHECKED, "activity_id", False),
    _not_null_check("stage_activities", _STAGE_CHECKED, "activity_id"),
    *[_not_null_check("stage_activities", _STAGE_CHECKED, c)
      for c in ("activity_datetime", "activity_date", "activity_type")],
    *[f(c) for c in ("date_key", "date_day")
      for f in (lambda c: _unique_check("date_dimension", DATE_DIMENSION, c, True),
                lambda c: _not_null_check("date_dimension", DATE_DIMENSION, c))],
    _unique_check("activity_fact", _FACT_CHECKED, "activity_id", False),
    _not_null_check("activity_fact", _FACT_CHECKED, "activity_id"),
    *[_not_null_check("activity_fact", _FACT_CHECKED, c) for c in ("activity_date_key", "activity_date")],
    _unique_check("run_progression", RUN_PROGRESSION, "week_start_date_key", True),
    _not_null_check("run_progression", RUN_PROGRESSION, "week_start_date_key"),
    *[_not_null_check("run_progression", RUN_PROGRESSION, c)
      for c in ("week_start_date", "week_end_date", "run_count")],
    _unique_check("weekly_training", WEEKLY_TRAINING, "week_start_date_key", True),
    _not_null_check("weekly_training", WEEKLY_TRAINING, "week_start_date_key"),
    *[_not_null_check("weekly_training", WEEKLY_TRAINING, c) for c in ("week_start_date", "week_end_date")],
])

DUPLICATE_UPLOAD_GROUPS = f"""
WITH RECURSIVE pairs AS ({DUPLICATE_UPLOADS}),
edges AS (SELECT athlete_id, activity_id_a AS src, activity_id_b AS dst FROM pairs
          UNION SELECT athlete_id, activity_id_b, activity_id_a FROM pairs),
reach(athlete_id, src, dst) AS (
  SELECT athlete_id, src, src FROM edges
  UNION SELECT r.athlete_id, r.src, e.dst FROM reach r JOIN edges e ON r.athlete_id = e.athlete_id AND r.dst = e.src)
SELECT athlete_id, src AS activity_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY athlete_id, src
"""

FITNESS_FATIGUE_FORM = f"""
WITH RECURSIVE {STAGED}, {DAILY_LOADS},
l AS (SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY date_day) AS rn FROM loads),
rec(athlete_id, rn, date_day, daily_load, fitness, fatigue, form) AS (
  SELECT athlete_id, rn, date_day, daily_load, CAST(daily_load AS DOUBLE) / 42, CAST(daily_load AS DOUBLE) / 7,
         CAST(0 AS DOUBLE)
  FROM l WHERE rn = 1
  UNION ALL
  SELECT l.athlete_id, l.rn, l.date_day, l.daily_load, r.fitness + (l.daily_load - r.fitness) / 42,
         r.fatigue + (l.daily_load - r.fatigue) / 7, r.fitness - r.fatigue
  FROM rec r JOIN l ON l.athlete_id = r.athlete_id AND l.rn = r.rn + 1)
SELECT athlete_id, date_day, daily_load, fitness, fatigue, form FROM rec
"""

def stage_sql(source: str) -> str:
    """SQL staging every row of ``source`` (a relation with the raw columns)."""
    return f"""
WITH r AS (SELECT *, strptime(trim(regexp_replace(activity_date, ' +', ' ', 'g')), '%b %d, %Y, %I:%M:%S %p') AS ts,
             CAST(round_even(elapsed_time, 0) AS INTEGER) AS elapsed_s, CAST(round_even(moving_time, 0) AS INTEGER) AS moving_s
      FROM {source}),
x AS (SELECT *, CAST(ts AS DATE) AS d FROM r)
SELECT CAST(activity_id AS BIGINT) AS activity_id, ts AS activity_datetime, activity_name, activity_type,
       activity_description, distance_km, distance_m, elapsed_s AS elapsed_time_seconds,
       moving_s AS moving_time_seconds, elevation_gain AS elevation_gain_m, elevation_loss AS elevation_loss_m,
       elevation_low AS elevation_low_m, elevation_high AS elevation_high_m, average_speed AS average_speed_mps,
       average_speed * 3.6 AS average_speed_kmh, max_speed AS max_speed_mps, max_speed * 3.6 AS max_speed_kmh,
       average_heart_rate, max_heart_rate, CAST(round_even(relative_effort, 0) AS INTEGER) AS relative_effort,
       calories, activity_gear, filename AS source_filename, commute AS is_commute, flagged = 1 AS is_flagged,
       from_upload = 1 AS is_from_upload, average_grade, max_grade,
       grade_adjusted_distance AS grade_adjusted_distance_m, average_grade_adjusted_pace,
       average_elapsed_speed AS average_elapsed_speed_mps, average_elapsed_speed * 3.6 AS average_elapsed_speed_kmh,
       dirt_distance AS dirt_distance_m, total_steps, carbon_saved, competition, long_run,
       d AS activity_date, CAST(date_trunc('week', d) AS DATE) AS activity_week,
       CAST(date_trunc('month', d) AS DATE) AS activity_month, CAST(year(d) AS INTEGER) AS activity_year,
       CAST(month(d) AS INTEGER) AS activity_month_number, CAST(dayofweek(d) AS INTEGER) AS activity_day_of_week_number,
       rpad(dayname(d), 9, ' ') AS day_name, strftime(d, '%b') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       isodow(d) IN (6, 7) AS is_weekend,
       CASE WHEN distance_km > 0 THEN {r2_ratio('moving_s', 'CAST(distance_km AS DECIMAL(20,8)) * 60')} END
         AS pace_min_per_km,
       moving_s / 3600 AS moving_time_hours, elapsed_s / 3600 AS elapsed_time_hours,
       CASE WHEN distance_km > 0 THEN sign(elevation_gain) * {r2_ratio('abs(CAST(elevation_gain AS DECIMAL(20,8)))',
                                                                      'CAST(distance_km AS DECIMAL(20,8))')} END
         AS elevation_gain_per_km,
       activity_type = 'Run' AS is_run, activity_type = 'Walk' AS is_walk,
       activity_type IN ('Weight Training', 'Workout') AS is_strength, athlete_id
FROM x
"""


STAGE_ACTIVITIES = stage_sql("raw_activities")


def fact_sql(source: str) -> str:
    """SQL for the fact rows of ``source`` (a relation with the raw columns)."""
    cols = ", ".join("CAST(strftime(activity_date, '%Y%m%d') AS INTEGER) AS activity_date_key"
                     if c == "activity_date_key" else c for c in FACT_COLUMNS)
    return f"SELECT {cols} FROM ({stage_sql(source)}) AS staged"


ACTIVITY_FACT = fact_sql("raw_activities")

FACT_INCREMENTAL_MERGE = f"""
WITH {API_TAKEN},
all_raw AS (SELECT {MAPPED_COLUMNS} FROM raw_activities UNION ALL SELECT {MAPPED_COLUMNS} FROM taken),
tgt AS ({fact_sql('raw_activities')}),
src AS ({fact_sql('all_raw')}),
cutoffs AS (SELECT athlete_id, CAST(max(activity_date) - INTERVAL 3 DAY AS DATE) AS cutoff
            FROM tgt WHERE activity_date IS NOT NULL GROUP BY athlete_id),
delta AS (SELECT DISTINCT src.* FROM src LEFT JOIN cutoffs c ON src.athlete_id = c.athlete_id
          WHERE c.cutoff IS NULL OR src.activity_date > c.cutoff),
conflicting AS (SELECT activity_id FROM delta GROUP BY activity_id HAVING count(*) > 1),
accepted AS (SELECT * FROM delta d WHERE NOT EXISTS (SELECT 1 FROM conflicting c WHERE c.activity_id = d.activity_id))
SELECT * FROM tgt t WHERE NOT EXISTS (SELECT 1 FROM accepted a WHERE a.activity_id = t.activity_id)
UNION ALL SELECT * FROM accepted
"""

#: Query name -> reference SQL.
REFERENCE_SQL = {
    "run_kpis": RUN_KPIS,
    "monthly_summary": MONTHLY_SUMMARY,
    "weekly_training": WEEKLY_TRAINING,
    "activity_heatmap": ACTIVITY_HEATMAP,
    "duplicate_activity_ids": DUPLICATE_ACTIVITY_IDS,
    "api_file_validation": API_FILE_VALIDATION,
    "activity_streaks": ACTIVITY_STREAKS,
    "distance_histogram": DISTANCE_HISTOGRAM,
    "kpis_by_activity_type": KPIS_BY_ACTIVITY_TYPE,
    "shoe_usage": SHOE_USAGE,
    "start_time_punchcard": START_TIME_PUNCHCARD,
    "commute_summary": COMMUTE_SUMMARY,
    "monthly_active_athletes": MONTHLY_ACTIVE_ATHLETES,
    "weekly_run_streaks": WEEKLY_RUN_STREAKS,
    "best_weeks": BEST_WEEKS,
    "monthly_distance_leaderboard": MONTHLY_DISTANCE_LEADERBOARD,
    "monthly_kpis": MONTHLY_KPIS,
    "club_run_kpis": CLUB_RUN_KPIS,
    "activity_mix": ACTIVITY_MIX,
    "year_to_date_distance": YEAR_TO_DATE_DISTANCE,
    "year_over_year_monthly": YEAR_OVER_YEAR_MONTHLY,
    "personal_records": PERSONAL_RECORDS,
    "inactive_athletes": INACTIVE_ATHLETES,
    "cohort_retention": COHORT_RETENTION,
    "weekly_activity": WEEKLY_ACTIVITY,
    "monthly_activity": MONTHLY_ACTIVITY,
    "null_required_fields": NULL_REQUIRED_FIELDS,
    "activity_type_spellings": ACTIVITY_TYPE_SPELLINGS,
    "acute_chronic_load": ACUTE_CHRONIC_LOAD,
    "training_monotony_strain": TRAINING_MONOTONY_STRAIN,
    "weekly_ramp_flags": WEEKLY_RAMP_FLAGS,
    "pace_trend_slope": PACE_TREND_SLOPE,
    "race_time_predictions": RACE_TIME_PREDICTIONS,
    "date_dimension": DATE_DIMENSION,
    "monthly_heatmap": MONTHLY_HEATMAP,
    "gear_mileage_milestones": GEAR_MILEAGE_MILESTONES,
    "weekly_activity_dashboard": WEEKLY_ACTIVITY_DASHBOARD,
    "monthly_activity_dashboard": MONTHLY_ACTIVITY_DASHBOARD,
    "implausible_values": IMPLAUSIBLE_VALUES,
    "overlapping_activities": OVERLAPPING_ACTIVITIES,
    "duplicate_uploads": DUPLICATE_UPLOADS,
    "column_null_profile": COLUMN_NULL_PROFILE,
    "run_progression": RUN_PROGRESSION,
    "activity_sessions": ACTIVITY_SESSIONS,
    "weekly_analysis": WEEKLY_ANALYSIS,
    "athlete_distance_percentiles": ATHLETE_DISTANCE_PERCENTILES,
    "activity_rollup": ACTIVITY_ROLLUP,
    "high_water_marks": HIGH_WATER_MARKS,
    "api_activity_rows": API_ACTIVITY_ROWS,
    "api_unknown_keys": API_UNKNOWN_KEYS,
    "activities_after_mark": ACTIVITIES_AFTER_MARK,
    "api_load_counts": API_LOAD_COUNTS,
    "api_raw_mapping": API_RAW_MAPPING,
    "api_ingest": API_INGEST,
    "api_batch_landing": API_BATCH_LANDING,
    "skipped_edits": SKIPPED_EDITS,
    "lookback_misses": LOOKBACK_MISSES,
    "data_tests": DATA_TESTS,
    "duplicate_upload_groups": DUPLICATE_UPLOAD_GROUPS,
    "fitness_fatigue_form": FITNESS_FATIGUE_FORM,
    "stage_activities": STAGE_ACTIVITIES,
    "activity_fact": ACTIVITY_FACT,
    "warehouse_build": ACTIVITY_FACT,
    "fact_incremental_merge": FACT_INCREMENTAL_MERGE,
}
