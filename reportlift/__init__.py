"""Load advertising reports with PySpark and detect the A/B tests in them."""

from reportlift.config import ExperimentSettings, IngestSettings

__all__ = ["ExperimentSettings", "IngestSettings"]
