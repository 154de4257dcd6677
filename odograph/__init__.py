"""Fleet GPS telemetry on Spark: validation, idempotent loads, reports, streaming and models."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
