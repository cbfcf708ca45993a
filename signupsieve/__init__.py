"""Fraud scoring of account sign-ups on Apache Spark."""

from signupsieve.scoring.run import ScoringRun
from signupsieve.session import build_session
from signupsieve.settings import Settings
from signupsieve.sources.store import Store
from signupsieve.sources.warehouse import Warehouse

__all__ = ["ScoringRun", "Settings", "Store", "Warehouse", "build_session"]
