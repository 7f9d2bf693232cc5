"""Quality control, review workflow and consumer inventory for used-vehicle listings, on PySpark."""

from forecourt.plans.datasets import Datasets
from forecourt.rules import DEFAULT_RULES, STRICT_RULES, Rules

__all__ = ["DEFAULT_RULES", "STRICT_RULES", "Datasets", "Rules"]
