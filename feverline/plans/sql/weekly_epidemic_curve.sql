SELECT *, avg(cases) OVER (PARTITION BY health_region) AS period_mean FROM history
