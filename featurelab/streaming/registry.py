"""The current registry kept up to date from the change log arriving as files.

The stream adds every event to the event table once, whatever batch or restart delivers it. The registry is the replay of
that table in version order, so a late event lands in its place in the history rather than on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import session
from ..operators import registry as R

CURRENT_SCHEMA = "kind string, name string, meta map<string,string>, path string, version long, n_events long"
QUARANTINE_SCHEMA = ("event_id long, kind string, name string, act string, meta string, path string, version long, "
                     "reason string")
