"""The columns that each job returns, with their types."""

COLUMNS = {
    "approx_active_stations_per_day": "day date, active_stations bigint, trips bigint",
    "approx_duration_quantiles": "user_type string, q double, duration_seconds int, n bigint",
    "approx_heavy_hitter_stations": "start_station_id string, estimated_trips bigint",
    "archive_month_ingest": "year_month string, file_name string, member string, line_no int, line string",
    "avg_duration_by_user_type": "user_type string, avg_minutes double, trips bigint",
    "bike_relocation_log": "ride_id string, bike_id bigint, from_station_id string, to_station_id string, left_at timestamp, found_at timestamp",
    "bikes_dim": "bike_id string, bike_type string, manufacturer string, purchase_date date",
    "bulk_append_load": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string",
    "clean_trips": "ride_id string, rideable_type string, started_at timestamp, ended_at timestamp, start_station_name string, start_station_id string, end_station_name string, end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, user_type string, trip_duration_seconds int, start_year int, start_month int, start_day int, start_hour int, end_year int, end_month int, end_day int, end_hour int, trip_distance_km double",
    "clustered_fact_write": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string",
    "csv_line_validation": "file_name string, member string, line_no int, reason string, column_name string, line string",
    "duplicate_ride_report": "ride_id string, n_rows bigint, n_versions bigint, n_files bigint, conflicting boolean",
    "fact_upsert_merge": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string",
    "foreign_key_audit": "table_name string, column_name string, orphans bigint",
    "implausible_trip_report": "trip_id string, reasons array<string>, trip_duration_seconds int, trip_distance_km double",
    "incremental_trip_ingest": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string",
    "late_row_report": "file_name string, rows bigint, early_rows bigint, late_rows bigint, no_start bigint",
    "loaded_fact_repair": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string, copies bigint, conflict boolean",
    "monthly_refresh": "table_name string, rows_offered bigint, status string",
    "monthly_rider_summary": "month string, user_type string, rideable_type string, trips bigint, avg_duration_minutes double, total_distance_km double",
    "monthly_top_stations": "month string, rank int, start_station_id string, trips bigint, share double",
    "raw_null_profile": "file_name string, column_name string, rows bigint, nulls bigint, blanks bigint, nans bigint",
    "raw_schema_validation": "column_name string, rule string, violations bigint",
    "ride_dedup": "ride_id string, rideable_type string, started_at timestamp, ended_at timestamp, start_station_name string, start_station_id string, end_station_name string, end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, member_casual string",
    "rider_retention_cohorts": "cohort string, month string, cohort_riders bigint, active_riders bigint, share double",
    "rider_type_classifier": "ride_id string, p_casual double",
    "star_join": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string, start_station_name string, start_latitude double, start_longitude double, end_station_name string, end_latitude double, end_longitude double, start_year int, start_month int, start_day int, start_hour int, start_day_of_week int, start_is_weekend boolean, end_day_of_week int, end_hour int, temperature_c double, precipitation_mm double, weather_condition string",
    "star_key_audit": "table_name string, null_keys bigint, duplicate_keys bigint",
    "star_schema_transform": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string",
    "star_tables_setup": "table_name string, position int, column_name string, data_type string",
    "station_conflict_report": "station_id string, n_names bigint, n_positions bigint, n_rows bigint",
    "station_connected_components": "station_id string, component string, size bigint",
    "station_daily_net_flow": "station_id string, day date, departures bigint, arrivals bigint, net bigint",
    "station_dim_repair": "station_id string, station_name string, latitude double, longitude double, n_variants bigint",
    "station_dwell_times": "station_id string, hour int, stands bigint, avg_minutes double, median_minutes double",
    "station_flow_pagerank": "station_id string, rank double",
    "station_pair_flows": "start_station_id string, end_station_id string, trips bigint, avg_duration_seconds double, avg_distance_km double, round_trip boolean",
    "stations_dim": "station_id string, station_name string, latitude double, longitude double",
    "time_dim": "time_id timestamp, year int, month int, day int, hour int, day_of_week int, is_weekend boolean",
    "top_busiest_stations": "start_station_id string, trips bigint, rank int",
    "trip_csv_scan": "ride_id string, rideable_type string, started_at timestamp, ended_at timestamp, start_station_name string, start_station_id string, end_station_name string, end_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, member_casual string, file_name string, member string",
    "trip_duration_model": "ride_id string, predicted_seconds double",
    "trip_sample_by_user_type": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string",
    "trip_time_series": "year int, month int, day int, hour int, trips bigint, avg_duration_minutes double, total_distance_km double",
    "trips_fact": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string",
    "trips_per_station": "start_station_id string, trips bigint",
    "users_dim": "user_id string, birth_year int, gender string",
    "warehouse_key_audit": "check string, table_name string, column_name string, n bigint",
    "warehouse_star_load": "table_name string, rows_offered bigint, status string",
    "weather_condition_usage": "weather_condition string, trips bigint, avg_duration_minutes double, avg_temperature_c double",
    "weather_dim": "time_id timestamp, temperature_c double, precipitation_mm double, weather_condition string, latitude double, longitude double",
    "weather_lookup": "latitude double, longitude double, dt bigint, status int, temperature_c double, precipitation_mm double, weather_condition string",
    "weather_response_parse": "lookup_id bigint, latitude double, longitude double, dt bigint, ok boolean, temperature_c double, precipitation_mm double, weather_condition string",
    "tracked_star_build": "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string, birth_year int, gender string, bike_type string",
    "warehouse_reconciliation": "month string, outcome string, trips bigint, warehouse_rows bigint",
    "weather_backfill": "latitude double, longitude double, dt bigint, asked boolean, status int, temperature_c double, precipitation_mm double, weather_condition string",
    "weather_sensitivity": "station_id string, rainy_departures bigint, expected_departures double, ratio double",
    "weekday_hour_profile": "user_type string, day_of_week int, hour int, trips bigint, avg_duration_minutes double",
}
