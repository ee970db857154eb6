SELECT municipality, health_region, source_year, dt_notific FROM monitored
