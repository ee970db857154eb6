-- Terms that several statements use.
WITH
issues AS (
    SELECT 'original' AS issue, * FROM notifications
    UNION ALL
    SELECT 'republished', * FROM republished_notifications
),
-- Every date text that is a real day.
real_days AS (
    SELECT written, day
    FROM (
        SELECT written, CAST(try_strptime(replace(written, '-', ''), '%Y%m%d') AS DATE) AS day
        FROM (SELECT dt_notific AS written FROM issues UNION SELECT dt_digita FROM issues)
        WHERE regexp_full_match(written, '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}')
    )
    WHERE year(day) BETWEEN 1678 AND 2261
),
parsed_issues AS (
    SELECT
        i.*,
        m.health_region,
        notified.day AS notified_on,
        CAST(date_trunc('week', notified.day) AS DATE) + 6 AS week_end,
        entered.day AS entered_on
    FROM (
        SELECT *, regexp_replace(id_mn_resi, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS municipality
        FROM issues
    ) AS i
    LEFT JOIN municipalities AS m USING (municipality)
    LEFT JOIN real_days AS notified ON notified.written = i.dt_notific
    LEFT JOIN real_days AS entered ON entered.written = i.dt_digita
),
parsed AS (SELECT * FROM parsed_issues WHERE issue = 'original'),
monitored AS (SELECT * FROM parsed WHERE health_region IS NOT NULL),
case_rows AS (SELECT * FROM monitored WHERE notified_on IS NOT NULL),
replacements AS (SELECT * FROM parsed_issues WHERE issue = 'republished' AND health_region IS NOT NULL),
after_republishing AS (
    SELECT * FROM replacements
    UNION ALL
    SELECT * FROM monitored WHERE source_year NOT IN (SELECT source_year FROM replacements)
),

-- Gap-free weekly series, for each choice of extracts and for both kinds of place.
selections AS (
    SELECT 'all' AS extracts, * FROM case_rows
    UNION ALL
    SELECT 'history', * FROM case_rows WHERE source_year BETWEEN 2019 AND 2023
    UNION ALL
    SELECT 'actual', * FROM case_rows WHERE source_year = 2024
    UNION ALL
    SELECT 'revised', * FROM after_republishing
    WHERE source_year BETWEEN 2019 AND 2023 AND notified_on IS NOT NULL
),
counts AS (
    SELECT extracts, 'region' AS grain, health_region AS place, week_end, count(*) AS cases
    FROM selections GROUP BY ALL
    UNION ALL
    SELECT extracts, 'municipality', municipality, week_end, count(*) FROM selections GROUP BY ALL
),
series AS (
    SELECT extracts, grain, place, week_end, coalesce(cases, 0) AS cases
    FROM (
        SELECT extracts, grain, place,
            CAST(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS DATE) AS week_end
        FROM (
            SELECT extracts, grain, place, min(week_end) AS first_week, max(week_end) AS last_week
            FROM counts GROUP BY ALL
        )
    )
    LEFT JOIN counts USING (extracts, grain, place, week_end)
),
history AS (
    SELECT place AS health_region, week_end, cases FROM series WHERE extracts = 'history' AND grain = 'region'
),
actual AS (
    SELECT place AS health_region, week_end, cases FROM series WHERE extracts = 'actual' AND grain = 'region'
),
feature_rows AS (
    SELECT
        extracts,
        place AS health_region,
        week_end,
        cases,
        CAST(weekofyear(week_end) AS INTEGER) AS iso_week,
        CAST(month(week_end) AS INTEGER) AS month,
        sin(2 * pi() * weekofyear(week_end) / 53) AS week_sin,
        cos(2 * pi() * weekofyear(week_end) / 53) AS week_cos,
        CAST(lag(cases, 1) OVER w AS DOUBLE) AS cases_lag_1,
        CAST(lag(cases, 2) OVER w AS DOUBLE) AS cases_lag_2,
        CAST(lag(cases, 3) OVER w AS DOUBLE) AS cases_lag_3,
        CAST(lag(cases, 4) OVER w AS DOUBLE) AS cases_lag_4,
        CAST(lag(cases, 8) OVER w AS DOUBLE) AS cases_lag_8,
        avg(cases) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS cases_mean_4,
        avg(cases) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS cases_mean_8
    FROM series
    WHERE grain = 'region'
    WINDOW w AS (PARTITION BY extracts, place ORDER BY week_end)
    QUALIFY row_number() OVER w > 8
),
history_rows AS (SELECT * EXCLUDE (extracts) FROM feature_rows WHERE extracts = 'history'),

-- Weather.
stored_weather AS (
    SELECT
        municipality,
        obs_date,
        if(isnan(temp_max), NULL, temp_max) AS temp_max,
        if(isnan(temp_min), NULL, temp_min) AS temp_min,
        if(isnan(temp_mean), NULL, temp_mean) AS temp_mean,
        if(isnan(rain_mm), NULL, rain_mm) AS rain_mm,
        if(isnan(humidity), NULL, humidity) AS humidity
    FROM weather_daily
),
readings AS (SELECT w.*, m.health_region FROM stored_weather AS w JOIN municipalities AS m USING (municipality)),
weather_days AS (
    SELECT
        grain, place, obs_date,
        avg(temp_max) AS temp_max, avg(temp_min) AS temp_min, avg(temp_mean) AS temp_mean,
        avg(rain_mm) AS rain_mm, avg(humidity) AS humidity, count(*) AS readings
    FROM (
        SELECT 'region' AS grain, health_region AS place, * FROM readings
        UNION ALL
        SELECT 'municipality', municipality, * FROM readings
    )
    GROUP BY ALL
),
weather_weeks AS (
    SELECT
        grain, place, CAST(date_trunc('week', obs_date) AS DATE) + 6 AS week_end,
        max(temp_max) AS temp_max, min(temp_min) AS temp_min, avg(temp_mean) AS temp_mean,
        sum(rain_mm) AS rain_mm, avg(humidity) AS humidity, CAST(count(*) AS INTEGER) AS day_count
    FROM weather_days
    GROUP BY ALL
),
weather_series AS (
    SELECT grain, place, week_end, temp_max, temp_min, temp_mean, coalesce(rain_mm, 0) AS rain_mm, humidity
    FROM (
        SELECT grain, place, CAST(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS DATE) AS week_end
        FROM (
            SELECT grain, place, min(week_end) AS first_week, max(week_end) AS last_week
            FROM weather_weeks GROUP BY ALL
        )
    )
    LEFT JOIN weather_weeks USING (grain, place, week_end)
),
joined_weeks AS (
    SELECT grain, place, week_end, temp_max, temp_min, temp_mean, rain_mm, humidity, coalesce(cases, 0) AS cases
    FROM weather_series
    FULL JOIN (SELECT * FROM series WHERE extracts = 'history') USING (grain, place, week_end)
    WHERE year(week_end) BETWEEN 2019 AND 2024
),
climate_rows AS (
    SELECT * FROM (
        SELECT
            *,
            CAST(weekofyear(week_end) AS INTEGER) AS iso_week,
            sin(2 * pi() * weekofyear(week_end) / 53) AS week_sin,
            cos(2 * pi() * weekofyear(week_end) / 53) AS week_cos,
            CAST(max(cases) OVER back_1 AS DOUBLE) AS cases_lag_1,
            CAST(max(cases) OVER back_2 AS DOUBLE) AS cases_lag_2,
            CAST(max(cases) OVER back_4 AS DOUBLE) AS cases_lag_4,
            CAST(max(cases) OVER back_8 AS DOUBLE) AS cases_lag_8,
            max(rain_mm) OVER back_2 AS rain_mm_lag_2,
            max(temp_mean) OVER back_2 AS temp_mean_lag_2,
            max(humidity) OVER back_2 AS humidity_lag_2,
            max(rain_mm) OVER back_3 AS rain_mm_lag_3,
            max(temp_mean) OVER back_3 AS temp_mean_lag_3,
            max(humidity) OVER back_3 AS humidity_lag_3,
            max(rain_mm) OVER back_4 AS rain_mm_lag_4,
            max(temp_mean) OVER back_4 AS temp_mean_lag_4,
            max(humidity) OVER back_4 AS humidity_lag_4,
            max(rain_mm) OVER back_8 AS rain_mm_lag_8,
            max(temp_mean) OVER back_8 AS temp_mean_lag_8,
            max(humidity) OVER back_8 AS humidity_lag_8
        FROM joined_weeks
        WINDOW
            w AS (PARTITION BY grain, place ORDER BY week_end),
            back_1 AS (w RANGE BETWEEN INTERVAL 1 WEEK PRECEDING AND INTERVAL 1 WEEK PRECEDING),
            back_2 AS (w RANGE BETWEEN INTERVAL 2 WEEK PRECEDING AND INTERVAL 2 WEEK PRECEDING),
            back_3 AS (w RANGE BETWEEN INTERVAL 3 WEEK PRECEDING AND INTERVAL 3 WEEK PRECEDING),
            back_4 AS (w RANGE BETWEEN INTERVAL 4 WEEK PRECEDING AND INTERVAL 4 WEEK PRECEDING),
            back_8 AS (w RANGE BETWEEN INTERVAL 8 WEEK PRECEDING AND INTERVAL 8 WEEK PRECEDING)
    )
    WHERE COLUMNS(*) IS NOT NULL
),
regional_climate_rows AS (
    SELECT place AS health_region, * EXCLUDE (grain, place) FROM climate_rows WHERE grain = 'region'
),
fetched_days AS (
    SELECT
        response_id,
        fetched_at,
        municipality,
        municipality_name,
        DATE '1970-01-01' + CAST(floor(start_epoch / 86400) + i - 1 AS INTEGER) AS obs_date,
        if(isnan(temp_max[i]), NULL, temp_max[i]) AS temp_max,
        if(isnan(temp_min[i]), NULL, temp_min[i]) AS temp_min,
        if(isnan(temp_mean[i]), NULL, temp_mean[i]) AS temp_mean,
        if(isnan(rain_mm[i]), NULL, rain_mm[i]) AS rain_mm,
        if(isnan(humidity[i]), NULL, humidity[i]) AS humidity
    FROM (
        SELECT *, unnest(generate_series(1, days)) AS i
        FROM (SELECT *, CAST(ceil((end_epoch - start_epoch) / 86400) AS BIGINT) AS days FROM weather_responses)
        JOIN municipalities USING (municipality)
        WHERE step_seconds = 86400 AND days > 0
            AND len(temp_max) = days AND len(temp_min) = days AND len(temp_mean) = days
            AND len(rain_mm) = days AND len(humidity) = days
    )
),
latest_fetches AS (
    SELECT * FROM fetched_days
    QUALIFY row_number() OVER (PARTITION BY municipality, obs_date ORDER BY fetched_at DESC, response_id DESC) = 1
)
