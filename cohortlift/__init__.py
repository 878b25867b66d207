"""Cohort conversion curves, engagement and lift for marketing experiments, on Apache Spark."""

from cohortlift.operators.metrics import Metric, Rule
from cohortlift.sources.tables import Tables
from cohortlift.study import Study

__all__ = ["Metric", "Rule", "Study", "Tables"]
__version__ = "0.1.0"
