WITH scoped AS (
    SELECT health_region, unnest([municipality, 'ALL']) AS scope, week_end
    FROM monitored WHERE source_year BETWEEN 2019 AND 2023
),
totals AS (SELECT health_region, scope, count(*) AS total, count(week_end) AS dated FROM scoped GROUP BY ALL),
weeks AS (
    SELECT
        health_region,
        scope,
        (max(week_end) - min(week_end)) // 7 + 1 AS week_count,
        max(cases) AS peak_cases,
        first(week_end ORDER BY cases DESC, week_end) AS peak_week
    FROM (SELECT *, count(*) AS cases FROM scoped WHERE week_end IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
divided AS (
    SELECT *, dated * 10 // week_count AS whole_tenths, dated * 10 % week_count AS rest
    FROM totals JOIN weeks USING (health_region, scope)
),
rounded AS (
    SELECT *, whole_tenths + CAST(2 * rest + whole_tenths % 2 > week_count AS INTEGER) AS tenths FROM divided
)
SELECT
    health_region, scope, total, week_count, dated / week_count AS mean_cases, peak_cases, peak_week,
    replace(format('{:,}', total), ',', '.') AS total_text,
    strftime(peak_week, '%d/%m/%Y') AS peak_text,
    (tenths // 10) || '.' || (tenths % 10) AS mean_text
FROM rounded
