"""An incremental marketplace data warehouse on PySpark: ingestion, star schema, data tests and reports."""

from martwright.models.star import open_star
from martwright.plans.refresh import refresh
from martwright.reports.catalog import REPORTS, register_views
from martwright.reports.semantic import MEASURES, evaluate
from martwright.session import build_session, job_scratch
from martwright.sources.feeds import Feeds
from martwright.sources.warehouse import Warehouse

__version__ = "0.1.0"

__all__ = [
    "MEASURES",
    "REPORTS",
    "Feeds",
    "Warehouse",
    "build_session",
    "evaluate",
    "job_scratch",
    "open_star",
    "refresh",
    "register_views",
]
