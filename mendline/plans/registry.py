"""Registry for looking up predefined plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mendline.plans import (
    accounting,
    crm,
    intake,
    predictions,
    reconciliation,
    storage,
    streams,
)
