"""chamberflow: cohort-scale processing of whole-room indirect calorimetry studies on Spark.

Every public function is a DataFrame transform (or a job that reads tables and returns a
DataFrame). Nothing collects data to the driver; writing is always a separate call.
"""

from chamberflow.schema import MEASURES, COMPARED_MEASURES, PROTOCOL_LABELS

__all__ = ["MEASURES", "COMPARED_MEASURES", "PROTOCOL_LABELS"]
