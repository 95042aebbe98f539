"""CLI command implementations. Each command's parameters after the first define its options."""

from __future__ import annotations

import inspect
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.labels import (
    BASE_MODELS,
    DEFAULT_MODEL,
    HORIZONS,
    STANDARD_BUCKETS,
)
from tickloom.models import lengths, recurrent
from tickloom.models.grid import pending_runs
from tickloom.models.training import Training
from tickloom.operators.archive import (
    RETENTION_DAYS,
    summarise_archive_retention,
    list_archive,
    with_retention_status,
)
from tickloom.operators.common import filter_pairs
from tickloom.operators.health import RECENT_DAYS, model_freshness, show_forecasts
from tickloom.operators.series import load_series
from tickloom.plans import end_to_end, forecasting, history, loading
from tickloom.plans.audit import audit_bars
from tickloom.plans.catalog import catalog_counts, register_catalog
from tickloom.plans.collection import collect_daily_quotes
from tickloom.plans.health_report import check_health
from tickloom.plans.maintenance import compact_since, daily_maintenance
from tickloom.plans.replay import replay_quarantine
from tickloom.queries import all_queries
from tickloom.sources.inputs import read_archive_objects, read_quote_files
from tickloom.sources.shared_table import SharedTable
from tickloom.sources.topics import Topic
from tickloom.sources.warehouse import CORE_TABLES, Warehouse
from tickloom.streaming import bars
from tickloom.streaming.chain import start_rates_and_bars_stream
from tickloom.streaming.clean import start_clean_ticks_stream, read_clean_ticks_stream
from tickloom.streaming.forecasts import start_forecasts_stream
from tickloom.streaming.ingest import ingest_ticks, keep_daily_closes

Results = Mapping[str, DataFrame]


def load(
    warehouse: Warehouse, data: str, tables: Sequence[str] = tuple(CORE_TABLES)
) -> None:
    """Upsert existing Parquet tables into the warehouse."""
    loading.load_tables(warehouse, data, tables)


def ingest(
    warehouse: Warehouse,
    topic: Topic,
    checkpoint: str | None = None,
    every: str | None = None,
    by_instant: bool = False,
    free_form: bool = False,
    json: bool = False,
    publish: bool = False,
) -> None:
    """Stream ticks into the rate table and quarantine invalid records. Use a separate checkpoint for each topic."""
    rates, name = _get_rate_table(warehouse, by_instant)
    if publish:
        rates.start_following()
    name += "_json" * json
    lines = topic.open(warehouse.spark)
    checkpoint_dir = checkpoint or warehouse.checkpoint(name)
    ingest_ticks(
        lines,
        rates,
        warehouse.quarantine(name),
        checkpoint_dir,
        every,
        free_form,
        json=json,
    ).awaitTermination()


def replay(warehouse: Warehouse, by_instant: bool = False) -> Results:
    """Reprocess quarantined lines with free-form timestamps, skipping those superseded by a later tick."""
    rates, name = _get_rate_table(warehouse, by_instant)
    lines = warehouse.report(
        "replayed_lines", replay_quarantine(rates, warehouse.quarantine(name))
    )
    return {
        "quarantined lines": lines.groupBy("outcome", "reason")
        .count()
        .orderBy("outcome", "reason")
    }


def deliveries(warehouse: Warehouse, by_instant: bool = False) -> Results:
    """Show the rate table's write history, newest first, with each writer and its changes."""
    return {
        "deliveries": _get_rate_table(warehouse, by_instant)[0]
        .deliveries()
        .orderBy("turn", ascending=False)
    }


def closes(
    warehouse: Warehouse,
    topic: Topic,
    every: str | None = None,
    free_form: bool = False,
) -> None:
    """Update the daily closes and the model input series from a stream of tick lines."""
    lines = topic.open(warehouse.spark)
    checkpoint_dir = warehouse.checkpoint("daily_closes")
    keep_daily_closes(
        lines, warehouse.daily_closes(), checkpoint_dir, every, free_form
    ).awaitTermination()


def clean(warehouse: Warehouse, topic: Topic, every: str | None = None) -> None:
    """Split a stream of JSON ticks into clean ticks and rejected messages."""
    messages = topic.open(warehouse.spark)
    checkpoint_dir = warehouse.checkpoint("json_ticks")
    start_clean_ticks_stream(
        messages, warehouse.path("json_ticks"), checkpoint_dir, every
    ).awaitTermination()


def publish(
    warehouse: Warehouse,
    topic: Topic,
    checkpoint: str | None = None,
    every: str | None = None,
) -> None:
    """Stream the output of `clean` into the rate table and daily closes, and publish the affected bars."""
    ticks = read_clean_ticks_stream(warehouse.spark, topic)
    checkpoint_dir = checkpoint or warehouse.checkpoint("published_bars")
    start_rates_and_bars_stream(
        ticks, warehouse, checkpoint_dir, every
    ).awaitTermination()


def audit(
    warehouse: Warehouse, since: date | None = None, repair: bool = False
) -> Results:
    """Check published bars and closes against the rate table and report stale or missing rows."""
    findings = audit_bars(warehouse, since, repair).groupBy("width", "problem").count()
    return {"repaired" if repair else "found": findings.orderBy("width", "problem")}


def live_bars(
    warehouse: Warehouse,
    topic: Topic,
    cleaned: bool = False,
    width: str = "1m",
    every: str | None = None,
) -> None:
    """Update bars from a stream of JSON ticks, accepting arbitrarily late data."""
    messages = _open_json_stream(warehouse, topic, cleaned)
    checkpoint_dir = warehouse.checkpoint(f"bars_{width}")
    bars.start_live_bars_stream(
        messages, warehouse.live_bars(width), checkpoint_dir, width, every
    ).awaitTermination()


def closed_bars(
    warehouse: Warehouse,
    topic: Topic,
    cleaned: bool = False,
    width: str = "5m",
    lateness: str = "10 minutes",
    every: str | None = None,
) -> None:
    """Aggregate a stream of JSON ticks into bars, emitting each bar once after the allowed lateness."""
    name = f"closed_bars_{width}"
    messages = _open_json_stream(warehouse, topic, cleaned)
    checkpoint_dir = warehouse.checkpoint(name)
    bars.start_closed_bars_stream(
        messages, warehouse.path(name), checkpoint_dir, width, lateness, every
    ).awaitTermination()


def aggregate(
    warehouse: Warehouse,
    topic: Topic,
    cleaned: bool = False,
    widths: Sequence[str] = ("1m", "1d"),
    every: str | None = None,
) -> None:
    """Update closes and averages from a stream of JSON ticks, applying corrections."""
    messages = _open_json_stream(warehouse, topic, cleaned)
    checkpoint_dir = warehouse.checkpoint("aggregates")
    tables = {width: warehouse.aggregates(width) for width in widths}
    bars.start_aggregates_stream(
        messages, warehouse.rates("aggregated_ticks"), tables, checkpoint_dir, every
    ).awaitTermination()


def save_results(warehouse: Warehouse, topic: Topic, every: str | None = None) -> None:
    """Upsert trainer results into the forecast table as their files arrive."""
    batches = topic.open(warehouse.spark, schemas.FORECAST_BATCHES)
    start_forecasts_stream(
        batches, warehouse.forecasts(), warehouse.checkpoint("forecasts"), every=every
    ).awaitTermination()


def collect(
    warehouse: Warehouse,
    downloads: str,
    run_id: int,
    run_ts: datetime,
    pairs: Sequence[str] | None = None,
    archive: bool = True,
    zone: str | None = None,
) -> Results:
    """Load the files downloaded by a collector run into the rate table."""
    run, quote_files = _load_collector_run(
        warehouse.spark, downloads, run_id, run_ts, pairs
    )
    collection = collect_daily_quotes(warehouse, run, quote_files, archive, zone)
    return {
        "quotes": collection.quotes.orderBy("idx").select(
            "pair", "provider", "ts", "price"
        )
    }


def restore(
    warehouse: Warehouse,
    as_of: date,
    days: int = RETENTION_DAYS,
    objects: str | None = None,
) -> Results:
    """Restore missing rates from archived quotes within the retention period."""
    lines = history.restore_rates(warehouse, as_of, _existing(warehouse, objects), days)
    return {"archived rates": lines.groupBy("outcome").count().orderBy("outcome")}


def compact(warehouse: Warehouse, as_of: date) -> None:
    """Compact the small files left by a day of streaming writes to the rate table and published bars."""
    compact_since(warehouse, as_of)


def refresh(warehouse: Warehouse, since: date | None = None) -> Results:
    """Refresh the daily model input series from the rate table."""
    rates = warehouse.rates_since(since) if since else warehouse.rates().read()
    refreshed = loading.refresh_daily_series(warehouse.daily_series(), rates)
    return {"daily series": refreshed.groupBy("outcome").count().orderBy("outcome")}


def forecast(
    warehouse: Warehouse,
    run_ts: datetime,
    training: Training,
    pairs: Sequence[str] | None = None,
    models: Sequence[str] = BASE_MODELS,
    horizons: Sequence[int] = HORIZONS,
    archive: bool = True,
) -> Results:
    """Run the daily forecast batch for every model and horizon."""
    daily = warehouse.daily_series().read()
    run = forecasting.forecast_all_horizons(
        warehouse, daily, run_ts, pairs, models, horizons, training, archive
    )
    return _forecast_results(run)


def resume(
    warehouse: Warehouse,
    run_ts: datetime,
    training: Training,
    pairs: Sequence[str] | None = None,
    archive: bool = True,
) -> Results:
    """Resume an interrupted daily batch, training only the runs that have not written results."""
    daily = warehouse.daily_series().read()
    return _forecast_results(
        forecasting.resume_batch(warehouse, daily, run_ts, pairs, training, archive)
    )


def forecast_legacy(
    warehouse: Warehouse,
    run_ts: datetime,
    training: Training,
    pairs: Sequence[str] | None = None,
    models: Sequence[str] = forecasting.LEGACY_MODELS,
    horizons: Sequence[int] = HORIZONS,
    archive: bool = True,
) -> Results:
    """Run the legacy batch, which uses labels without a horizon suffix and clears stored bounds."""
    daily = warehouse.daily_series().read()
    run = forecasting.legacy_forecast_job(
        warehouse, daily, run_ts, pairs, models, horizons, training, archive
    )
    return _forecast_results(run)


def train(
    warehouse: Warehouse,
    run_ts: datetime,
    training: Training,
    model: str = DEFAULT_MODEL,
    pair: str | None = None,
    horizon: int = 1,
    archive: bool = True,
) -> Results:
    """Run a single forecast request. A suffixed label such as gruh7 also sets the horizon."""
    request_row = (1, pair, model, horizon, training.ctx, training.epochs, training.lr)
    request = warehouse.spark.createDataFrame([request_row], schemas.FORECAST_REQUESTS)
    daily = warehouse.daily_series().read()
    return _forecast_results(
        forecasting.run_forecast_requests(
            warehouse, daily, request, run_ts, archive, training.seed
        )
    )


def train_direct(
    warehouse: Warehouse,
    run_ts: datetime,
    training: Training,
    pairs: Sequence[str] | None = None,
    horizon: int = 1,
    archive: bool = True,
) -> Results:
    """Run only the direct linear model and report its holdout errors."""
    daily = warehouse.daily_series().read()
    return _forecast_results(
        forecasting.direct_linear_job(
            warehouse, daily, run_ts, pairs, horizon, training, archive
        )
    )


def train_fallback(
    warehouse: Warehouse,
    run_ts: datetime,
    training: Training,
    pairs: Sequence[str] | None = None,
    model: str = DEFAULT_MODEL,
    horizon: int = 1,
    archive: bool = True,
) -> Results:
    """Run the fallback trainer, which defaults to a naive last-price forecast."""
    daily = warehouse.daily_series().read()
    run = forecasting.baseline_forecast_job(
        warehouse, daily, run_ts, pairs, model, horizon, training, archive
    )
    return _forecast_results(run)


def run_all(
    warehouse: Warehouse, topic: Topic, run_ts: datetime, training: Training
) -> Results:
    """Ingest all available tick lines, forecast every pair and show the dashboard."""
    dashboard = end_to_end.ticks_to_dashboard(
        warehouse, topic.open(warehouse.spark), run_ts, training
    )
    return {"dashboard": dashboard.orderBy("bucket", "pair", "kst_date")}


def cycle(
    warehouse: Warehouse,
    topic: Topic,
    downloads: str,
    run_id: int,
    run_ts: datetime,
    training: Training,
    pairs: Sequence[str] | None = None,
    database: str = "tickloom",
) -> Results:
    """Run the daily pipeline: collect quotes for `pairs`, ingest available ticks, forecast every pair and publish."""
    spark = warehouse.spark
    run, quote_files = _load_collector_run(spark, downloads, run_id, run_ts, pairs)
    end_to_end.daily_cycle(
        warehouse, run, quote_files, topic.open(spark), run_ts, database, training
    )
    return {
        "one-day forecasts": spark.table(f"{database}.forecast_with_spot").orderBy(
            "kst_date", ascending=False
        )
    }


def backfill(
    warehouse: Warehouse,
    as_of: date,
    run_ts: datetime,
    training: Training,
    days: int = RECENT_DAYS,
    pairs: Sequence[str] | None = None,
) -> Results:
    """Backfill missing one-day forecasts for recent days using point-in-time prices."""
    daily = warehouse.daily_series().read()
    gaps = forecasting.backfill_forecasts(
        warehouse, daily, as_of, run_ts, days, pairs, training
    )
    return {"gaps": gaps.orderBy("pair", "model", "kst_date")}


def curves(
    warehouse: Warehouse, training: Training, pairs: Sequence[str] | None = None
) -> Results:
    """Show LSTM and GRU training and holdout errors by epoch."""
    daily = filter_pairs(warehouse.daily_series().read(), pairs)
    curve = warehouse.report(
        "training_curves",
        recurrent.training_curve(load_series(daily), training=training),
    )
    min_lengths = {
        (cell, 1): lengths.min_training_length(training.ctx)
        for cell in recurrent.CELL_TYPES
    }
    errors = curve.drop("z_pred").orderBy("pair", "model", "epoch")
    return {"errors": errors, "skipped": lengths.too_short(daily, min_lengths)}


def score(warehouse: Warehouse, objects: str | None = None) -> Results:
    """Score all archived forecasts by model and lead time in days."""
    scores = history.score_archive(
        warehouse, warehouse.daily_series().read(), _existing(warehouse, objects)
    )
    return {"accuracy by lead": scores.orderBy("model", "lead_days")}


def health(
    warehouse: Warehouse,
    as_of: date,
    pair: str | None = None,
    objects: str | None = None,
) -> Results:
    """Run the seven-section health check."""
    listing = history.list_objects(
        warehouse, _existing(warehouse, objects, as_of), as_of, pair
    )
    report = check_health(warehouse, warehouse.forecasts().read(), listing, as_of, pair)
    sections = {**report.sections, "summary": report.summary}
    return {name: df.orderBy(*df.columns) for name, df in sections.items()}


def freshness(warehouse: Warehouse, as_of: date, pair: str | None = None) -> Results:
    """Show each model's last write time and the pending runs in the day's batch."""
    forecasts = filter_pairs(warehouse.forecasts().read(), pair)
    daily = filter_pairs(warehouse.daily_series().read(), pair)
    return {
        "last runs": model_freshness(forecasts, as_of).orderBy("pair", "row_no"),
        "pending runs": pending_runs(daily, forecasts, as_of).orderBy(
            "pair", "h", "model"
        ),
    }


def show(
    warehouse: Warehouse,
    buckets: Sequence[str] = STANDARD_BUCKETS,
    pair: str | None = None,
    limit: int = 50,
) -> Results:
    """Show the stored forecasts with the latest target dates."""
    forecasts = show_forecasts(warehouse.forecasts().read(), buckets, pair, limit)
    return {"forecasts": forecasts.orderBy("bucket", "pair", "row_no")}


def maintain(
    warehouse: Warehouse,
    as_of: date,
    days: int = RETENTION_DAYS,
    pair: str | None = None,
    objects: str | None = None,
) -> Results:
    """Publish and export the daily closes, and list retained and expired archive objects."""
    listing = history.list_objects(warehouse, _existing(warehouse, objects))
    return {
        "maintenance": daily_maintenance(
            warehouse, warehouse.rates().read(), listing, as_of, days, pair
        )
    }


def adopt(warehouse: Warehouse, objects: str) -> None:
    """Register an existing archive's files in the inventory, so later reports need not list or open them."""
    warehouse.inventory().adopt(_existing(warehouse, objects))


def reconcile(warehouse: Warehouse, objects: str) -> Results:
    """Sync the inventory with files added, modified or deleted in the registered archive."""
    changes = warehouse.report(
        "archive_changes",
        warehouse.inventory().reconcile(_existing(warehouse, objects)),
    )
    return {"archive changes": changes.groupBy("change").count().orderBy("change")}


def files(
    warehouse: Warehouse,
    as_of: date,
    pair: str | None = None,
    objects: str | None = None,
) -> Results:
    """List one day's forecast files without opening them."""
    listing = history.list_objects(
        warehouse, _existing(warehouse, objects, as_of), as_of, pair
    )
    return {"forecast files": list_archive(listing, as_of, pair).orderBy("object_key")}


def retention(warehouse: Warehouse, as_of: date, days: int = RETENTION_DAYS) -> Results:
    """Summarise the archive inventory by day and list expired objects."""
    entries = warehouse.inventory().read()
    expired = warehouse.report(
        "expired_objects",
        with_retention_status(entries, as_of, days).filter("status = 'expired'"),
    )
    return {
        "days": summarise_archive_retention(entries, as_of, days).orderBy("run_date"),
        "expired objects": expired.orderBy("object_key"),
    }


def catalog(warehouse: Warehouse, database: str = "tickloom") -> Results:
    """Register the tables and reporting views in the SQL catalog."""
    register_catalog(warehouse, database)
    return {database: catalog_counts(warehouse.spark, database)}


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    as_of: date | None = None,
    run_ts: datetime | None = None,
) -> Results | None:
    """Run a named query over a directory of tables. The as-of date defaults to the snapshot date."""
    query_fn = all_queries()[name]
    time_options = {"as_of": as_of, "run_ts": run_ts}
    query_params = inspect.signature(query_fn).parameters
    result = query_fn(
        spark,
        data,
        **{
            option: value
            for option, value in time_options.items()
            if value and option in query_params
        },
    )
    if output is None:
        return {name: result}
    result.write.parquet(output)
    return None


def _forecast_results(run: forecasting.ForecastRun) -> Results:
    return {
        "forecasts": run.forecasts.drop("weights").orderBy(
            "pair", "bucket", "model", "kst_date"
        ),
        **run.reports,
    }


def _open_json_stream(warehouse: Warehouse, topic: Topic, cleaned: bool) -> DataFrame:
    return (
        read_clean_ticks_stream(warehouse.spark, topic)
        if cleaned
        else topic.open(warehouse.spark)
    )


def _load_collector_run(
    spark: SparkSession,
    downloads: str,
    run_id: int,
    run_ts: datetime,
    pairs: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    run = spark.createDataFrame(
        [(run_id, run_ts, ",".join(pairs) if pairs else None)], schemas.COLLECTOR_RUNS
    )
    quote_files = read_quote_files(spark, downloads)
    return run, quote_files.filter(quote_files["run_id"] == run_id)


def _get_rate_table(warehouse: Warehouse, by_instant: bool) -> tuple[SharedTable, str]:
    name, key_columns = (
        ("rates_by_instant", ["ts"]) if by_instant else ("rates", schemas.RATE_KEY)
    )
    return warehouse.rates(name, key_columns), name


def _existing(
    warehouse: Warehouse, archive_dir: str | None, day: date | None = None
) -> DataFrame | None:
    return (
        read_archive_objects(warehouse.spark, archive_dir, day) if archive_dir else None
    )


COMMANDS = (
    load,
    ingest,
    replay,
    deliveries,
    closes,
    clean,
    publish,
    audit,
    live_bars,
    closed_bars,
    aggregate,
    save_results,
    collect,
    restore,
    compact,
    refresh,
    forecast,
    resume,
    forecast_legacy,
    train,
    train_direct,
    train_fallback,
    run_all,
    cycle,
    backfill,
    curves,
    score,
    health,
    freshness,
    show,
    maintain,
    adopt,
    reconcile,
    files,
    retention,
    catalog,
    query,
)
