"""Registries of the jobs, reports and plans that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from shopstream import schemas
from shopstream.learning import anomalies
from shopstream.operators import (
    behaviour,
    blocking,
    detection,
    lookalikes,
    networks,
    popularity,
    quality,
    ratings,
    sketches,
    spam,
)


def _collect_public_functions(package: str, *module_names: str) -> dict[str, Callable]:
    """Return the public functions defined in the given modules of a `shopstream` subpackage, keyed by name."""
    return {
        name: function
        for module in (
            import_module(f"shopstream.{package}.{name}") for name in module_names
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


PLANS = _collect_public_functions(
    "plans",
    "events",
    "fraud",
    "items",
    "statistics",
    "reviews",
    "streams",
    "estimates",
    "models",
)


def run_plan(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined plan on the shop tables in `data_dir`."""
    if name not in PLANS:
        raise ValueError(f"unknown plan {name!r}; choose one of {', '.join(PLANS)}")
    return PLANS[name](spark, data_dir)


JOBS = {
    "run_plan": run_plan,
    **_collect_public_functions(
        "jobs", "landing", "fraud", "curation", "statistics", "from_logs"
    ),
    **_collect_public_functions("jobs", "items", "exports", "models", "upkeep"),
    **_collect_public_functions(
        "streaming", "ingest", "fraud", "reviews", "dashboards", "unviewed"
    ),
}

# Reports are operators with analyst-facing output. Their input tables are identified by parameter name.
REPORTS = _index_by_name(
    detection.crowded_hours,
    detection.fast_while_active,
    detection.fast_over_span,
    detection.sliding_bursts,
    detection.subnet_bursts,
    detection.compare_rules,
    detection.sweep_thresholds,
    detection.detection_delays,
    blocking.audit_blocklist,
    blocking.harmless_ips,
    blocking.backtest_expiry,
    behaviour.sessions,
    behaviour.activity_profiles,
    behaviour.steady_ips,
    behaviour.views_before_reviews,
    networks.lockstep_pairs,
    networks.lockstep_rings,
    networks.posting_rings,
    networks.suspicion_scores,
    popularity.device_shares,
    popularity.top_items_per_category,
    popularity.rank_shifts,
    popularity.retired_items,
    popularity.trending_items,
    popularity.category_device_cube,
    anomalies.traffic_anomalies,
    ratings.accepted_ratings,
    ratings.best_rated,
    ratings.star_distribution,
    ratings.exclusion_funnel,
    ratings.spam_effect,
    ratings.verified_ratings,
    ratings.scorecards,
    ratings.bombing_days,
    ratings.trusted_ratings,
    spam.campaigns,
    spam.spam_posters,
    spam.rule_accuracy,
    spam.telling_phrases,
    lookalikes.spam_lookalikes,
    quality.field_quality,
    quality.delay_profile,
    sketches.item_audience,
    sketches.heavy_hitters,
    sketches.rate_percentiles,
)
REPORT_TABLES = {
    "views": schemas.VIEWS,
    "reviews": schemas.REVIEWS,
    "blocked": schemas.IPS,
    "items": schemas.ITEMS,
    "former_items": schemas.ITEMS,
    "verdicts": schemas.SPAM_LABELS,
    "ratings": schemas.RATINGS,
}
