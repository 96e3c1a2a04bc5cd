"""Named jobs over a folder of recorded tables.

Each function takes ``(spark, tables_dir)``: the session and the folder that
holds the Parquet tables (``ride_log``, ``weather_responses``,
``trip_archives``, ``loaded_trips``, ``loaded_stations``, ``tracked_rides``,
``city_weather``).  It returns the
job's result as a lazy DataFrame; jobs that write datasets or tables do so
below the cluster's shared folder (``spark.checkpoint.dir``) and return what
they read back.  Run one from the command line with
``python -m velostar <job> <tables_dir>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators import analytics, approx, bike_histories, graph, joins, models, quality, repair, star, weather, weather_effect
from velostar.operators.cleaning import clean_trips as _clean
from velostar.operators.dedup import dedup_rides
from velostar.plans import ingest as ingest_plan
from velostar.plans import reconciliation, star_transform, tracked_star
from velostar.plans.warehouse import Warehouse
from velostar.session import ensure_utc, run_folder, shared_root
from velostar.sources.archives import expand_archives
from velostar.sources.tables import read_table
from velostar.streaming.trips import ahead_of_file


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "ride_log")


def _tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "tracked_rides")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(_raw(spark, tables_dir))


def _checkpointed(df: DataFrame) -> DataFrame:
    # Written once to the shared checkpoint folder and read back.
    shared_root(df.sparkSession)
    return df.checkpoint()


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.trips_fact(_cleaned(spark, tables_dir))


def ride_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raw row per ride id, the first copy by the survivor order."""
    return dedup_rides(_raw(spark, tables_dir))


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated and enriched trips (23 columns)."""
    return _cleaned(spark, tables_dir)


def trips_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip fact table."""
    return _fact(spark, tables_dir)


def stations_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station dimension."""
    return star.stations_dim(_cleaned(spark, tables_dir))


def users_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placeholder user dimension."""
    return star.users_dim(_cleaned(spark, tables_dir))


def time_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time dimension of start instants."""
    return star.time_dim(_cleaned(spark, tables_dir))


def bikes_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The placeholder bike dimension."""
    return star.bikes_dim(_cleaned(spark, tables_dir))


def trips_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips per start station."""
    return analytics.trips_per_station(_fact(spark, tables_dir))


def top_busiest_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest start stations with their rank."""
    return analytics.top_busiest_stations(_fact(spark, tables_dir))


def avg_duration_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip minutes per user type."""
    return analytics.avg_duration_by_user_type(_fact(spark, tables_dir))


def trip_time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trips, mean minutes and kilometres by start calendar parts.

    The time dimension built from these trips holds every fact start time
    with attributes that are a function of it, so they are computed in place
    and the trips are cleaned once.
    """
    return analytics.trip_time_series(_fact(spark, tables_dir))


def station_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix of the fact."""
    return analytics.station_pair_flows(_fact(spark, tables_dir))


def station_daily_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily departures, arrivals and net inflow per station."""
    return analytics.station_daily_net_flow(_fact(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips by user type, ISO weekday and hour of start."""
    return analytics.weekday_hour_profile(_fact(spark, tables_dir))


def monthly_rider_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals by user type and bike type."""
    return analytics.monthly_rider_summary(_cleaned(spark, tables_dir))


def monthly_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest start stations of each month."""
    return analytics.monthly_top_stations(_fact(spark, tables_dir))


def rider_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed by user type, bike type and start hour, with implausible speeds counted."""
    return analytics.rider_speed_profile(_cleaned(spark, tables_dir))


def station_rebalancing_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes each station needs at midnight so that no hour of the day runs empty."""
    return analytics.station_rebalancing_need(_fact(spark, tables_dir))


def implausible_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips with impossible durations or distances."""
    return analytics.implausible_trip_report(_fact(spark, tables_dir))



def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "weather_responses")


# -- weather -------------------------------------------------------------


def weather_response_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded weather answer parsed, with the fixed fallback for failures."""
    return weather.parse_responses(_responses(spark, tables_dir))


def weather_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather at each trip start instant and position, from recorded answers."""
    return weather.weather_dim(_cleaned(spark, tables_dir), _responses(spark, tables_dir))


def weather_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One call of the offline provider per distinct trip start key.

    Raw answers are stored below the shared folder before they are parsed.
    """
    keys = weather.lookup_keys(_cleaned(spark, tables_dir))
    stored = f"{run_folder(spark, 'weather_lookup')}/answers"
    weather.call_provider(keys).write.parquet(stored)
    return weather.parse_answers(spark.read.parquet(stored))


def weather_backfill(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Weather of every trip start; the provider is asked only where no usable answer is stored.

    ``store`` is the lasting folder of new answers; without one, the run
    starts with the recorded answers alone.
    """
    store = store or f"{run_folder(spark, 'weather_answers')}/answers"
    return weather.backfill_weather(_cleaned(spark, tables_dir), _responses(spark, tables_dir), store)


# -- star schema ---------------------------------------------------------


def _star_root(spark: SparkSession, tables_dir: str) -> str:
    root = run_folder(spark, "star")
    star_transform.star_schema_transform(_raw(spark, tables_dir), _responses(spark, tables_dir), root)
    return root


def star_schema_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the six star datasets and return the fact read back."""
    root = _star_root(spark, tables_dir)
    return star_transform.read_star(spark, root)["trips_fact"]


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact trip with station, calendar and weather attributes."""
    root = _star_root(spark, tables_dir)
    tables = star_transform.read_star(spark, root)
    clean = star_transform.staged_clean(spark, root)
    return joins.denormalize(clean, tables["stations_dim"], tables["weather_dim"])


def weather_condition_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean minutes and temperature per start weather condition."""
    return analytics.weather_condition_usage(star_join(spark, tables_dir))


def star_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated primary keys of the six star tables."""
    return quality.star_key_audit(star_transform.read_star(spark, _star_root(spark, tables_dir)))


def foreign_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphans of the seven declared foreign keys of the star tables."""
    return quality.foreign_key_audit(star_transform.read_star(spark, _star_root(spark, tables_dir)))


def clustered_fact_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact written range-partitioned and sorted by start time, read back.

    Range partitioning samples its input before the write; the fact is
    checkpointed first so that sampling and writing read the same copy
    instead of cleaning the trips twice.
    """
    path = f"{run_folder(spark, 'clustered_fact')}/trips_fact"
    return star_transform.clustered_fact_write(_checkpointed(_fact(spark, tables_dir)), path)


# -- raw-data quality ----------------------------------------------------


def station_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids seen with several names or positions."""
    return quality.station_conflict_report(_raw(spark, tables_dir))


def duplicate_ride_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride ids with several raw rows and whether the copies agree."""
    return quality.duplicate_ride_report(_raw(spark, tables_dir))


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, rides started outside the file's month."""
    return quality.late_row_report(_raw(spark, tables_dir))


def raw_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column, missing values."""
    return quality.raw_null_profile(_raw(spark, tables_dir))


def raw_schema_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows breaking the trip table's contract, per column and rule."""
    return quality.raw_schema_validation(_raw(spark, tables_dir))


# -- approximate ---------------------------------------------------------


def approx_active_stations_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct start stations and exact trips per UTC day."""
    return approx.active_stations_per_day(_fact(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate duration percentiles per user type."""
    return approx.duration_quantiles(_fact(spark, tables_dir))


def approx_heavy_hitter_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start stations with at least one percent of trips, in one pass."""
    return approx.heavy_hitters(_fact(spark, tables_dir), "start_station_id")


# Sampling fractions per user type and the default seed.
SAMPLE_FRACTIONS = {"Subscriber": 0.01, "Customer": 0.05}
SAMPLE_SEED = 42


def trip_sample_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable stratified sample of fact trips by user type."""
    return approx.stratified_sample(_fact(spark, tables_dir), "user_type", SAMPLE_FRACTIONS, "trip_id", SAMPLE_SEED)


# -- warehouse -----------------------------------------------------------


def _loaded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "loaded_trips"), read_table(spark, tables_dir, "loaded_stations")


def _seeded_warehouse(spark: SparkSession, tables_dir: str, root: str) -> Warehouse:
    trips, stations = _loaded(spark, tables_dir)
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.create()
    wh.seed({"trips_fact": trips, "stations_dim": stations})
    return wh


def warehouse_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, repeated rows and orphan stations of the loaded warehouse tables."""
    trips, stations = _loaded(spark, tables_dir)
    return quality.warehouse_key_audit(trips, stations)


def loaded_fact_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loaded fact rows with copies and conflicts; the fact is rewritten without repeats."""
    root = run_folder(spark, "fact_repair")
    wh = _seeded_warehouse(spark, tables_dir, root)
    report = f"{root}/report"
    repair.fact_copies(wh.read("trips_fact")).write.parquet(report)
    result = spark.read.parquet(report)
    wh.replace("trips_fact", result.select(*[c for c in result.columns if c not in ("copies", "conflict")]))
    return result


def station_dim_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One loaded station row per id, with every fact station present."""
    trips, stations = _loaded(spark, tables_dir)
    return repair.one_station_row(stations, trips)


def fact_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse fact after merging the new trip fact by trip id."""
    root = run_folder(spark, "fact_merge")
    wh = _seeded_warehouse(spark, tables_dir, root)
    wh.replace("trips_fact", repair.merge_fact(wh.read("trips_fact"), _fact(spark, tables_dir)))
    return wh.read("trips_fact")


def star_tables_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declare the six star tables (twice: the second run changes nothing)."""
    root = run_folder(spark, "setup")
    wh = _seeded_warehouse(spark, tables_dir, root)
    return wh.create()


def bulk_append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse fact after one plain append of the new trip fact."""
    root = run_folder(spark, "bulk_append")
    wh = _seeded_warehouse(spark, tables_dir, root)
    wh.append("trips_fact", _fact(spark, tables_dir))
    return wh.read("trips_fact")


def warehouse_star_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the six star datasets all-or-nothing; one report row per table."""
    root = _star_root(spark, tables_dir)
    wh = _seeded_warehouse(spark, tables_dir, root)
    return wh.load(star_transform.read_star(spark, root), "star-load")


def warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that the warehouse lacks, has in excess or shows otherwise than the raw files, by month."""
    trips, _ = _loaded(spark, tables_dir)
    return reconciliation.reconcile(_fact(spark, tables_dir), trips, run_folder(spark, "reconciliation"))


def incremental_trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after ingesting the trip files in three runs (the last finds nothing new)."""
    root = run_folder(spark, "incremental")
    wh = _seeded_warehouse(spark, tables_dir, root)
    raw = _raw(spark, tables_dir)
    files = ingest_plan.FileLog(spark, f"{root}/files")
    names = sorted(r["file_name"] for r in raw.select("file_name").distinct().collect())
    cut = names[len(names) // 2] if names else ""
    for i, upto in enumerate([cut, None, None]):
        arrived = raw if upto is None else raw.filter(F.col("file_name") < upto)
        ingest_plan.ingest_new_files(arrived, wh, files, f"run-{i}", f"{root}/staged")
    return wh.read("trips_fact")


# -- archives ------------------------------------------------------------


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "trip_archives")


def archive_month_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the data lines of every month's archives in the raw zone."""
    root = f"{run_folder(spark, 'raw_zone')}/lines"
    return ingest_plan.archive_month_ingest(_archives(spark, tables_dir), root)


def trip_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived CSV data line parsed with the trip schema."""
    return ingest_plan.trips_from_lines(expand_archives(_archives(spark, tables_dir)))


def csv_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived lines that break the trip schema; valid lines are passed on."""
    root = run_folder(spark, "line_validation")
    checked = quality.line_violations(expand_archives(_archives(spark, tables_dir)))
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")
    sorted_out = checked.withColumn("outcome", outcome)
    sorted_out.write.partitionBy("outcome").parquet(f"{root}/lines")
    written = spark.read.schema(sorted_out.schema).parquet(f"{root}/lines")
    return written.filter("outcome = 'quarantine'").select("file_name", "member", "line_no", "reason", "column_name", "line")


def monthly_refresh(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Ingest one month's archives, build its star schema and load it all-or-nothing.

    Without ``month`` the latest month with an archive is refreshed.
    """
    archives = _archives(spark, tables_dir)
    if month is None:
        month = archives.agg(F.max("year_month")).first()[0]
    root = run_folder(spark, f"monthly-{month}")
    return ingest_plan.monthly_refresh(archives, _responses(spark, tables_dir), _seeded_warehouse(spark, tables_dir, root), root, month)


# -- bikes, riders and the weather ----------------------------------------


def tracked_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the star schema of rides that name bike and rider; return the fact with their attributes."""
    return tracked_star.build_tracked_star(_tracked(spark, tables_dir), run_folder(spark, "tracked_star"))


def station_dwell_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long bikes stand at each station, by hour of arrival."""
    return bike_histories.station_dwell_times(_tracked(spark, tables_dir))


def bike_relocation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where bikes were moved between two rides."""
    return bike_histories.bike_relocation_log(_tracked(spark, tables_dir))


def rider_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many riders of each first month still ride in later months."""
    return bike_histories.rider_retention_cohorts(_tracked(spark, tables_dir))


def weather_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much rain changes each station's departures."""
    return weather_effect.weather_sensitivity(_fact(spark, tables_dir), read_table(spark, tables_dir, "city_weather"))


# -- networks and models -------------------------------------------------


def station_flow_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of stations in the trip-flow network."""
    return graph.pagerank(graph.station_edges(_fact(spark, tables_dir)))


def station_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations grouped into the networks that trips connect."""
    return graph.connected_components(graph.station_edges(_fact(spark, tables_dir)))


def station_zone_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones of stations by position and by where their trips lead, and how self-contained they are.

    The cleaned trips feed two branches, so they are checkpointed once
    rather than deduplicated twice.
    """
    clean = _checkpointed(_cleaned(spark, tables_dir))
    return graph.zone_clusters(clean, star.trips_fact(clean))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted durations of trips after the training cut-off."""
    return models.trip_duration_model(_checkpointed(_cleaned(spark, tables_dir)))


def rider_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each later ride is by a casual rider."""
    return models.rider_type_classifier(_checkpointed(dedup_rides(_raw(spark, tables_dir))))


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per station forecast for the 24 hours after the history.

    Rides dated after the month of their file, as a wrong clock dates them,
    are left out; one of them would move the end of the history.
    """
    clean = _checkpointed(_clean(_raw(spark, tables_dir).filter(~ahead_of_file())))
    w = weather.weather_dim(clean, _responses(spark, tables_dir))
    return models.station_demand_forecast(star.trips_fact(clean), w)
