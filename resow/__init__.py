"""Seasonal customer retention analytics on Spark."""

from resow.config import DEFAULTS, Boosting, Settings

__all__ = ["DEFAULTS", "Boosting", "Settings"]
