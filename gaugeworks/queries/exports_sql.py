"""DuckDB reference queries for :mod:`gaugeworks.queries.exports`."""

from gaugeworks.plans.training.matrix import INPUTS, TARGETS
from gaugeworks.queries.measurements_sql import (
    FEATURE,
    IS_COMPOUND,
    MACHINE,
    WRITTEN_AT,
)
from gaugeworks.queries.training_sql import COMPLETE_ROWS

MACHINE_FEATURES = f"""
SELECT row_order, file_name, {MACHINE} AS machine, {FEATURE} AS feature, value
FROM measurements WHERE NOT {IS_COMPOUND}"""

MEASUREMENTS_BY_MONTH = f"""
SELECT *, coalesce(strftime({WRITTEN_AT}, '%Y-%m'), 'unknown') AS month FROM measurements"""

EXPORTED_TRAINING_ROWS = rf"""
WITH {COMPLETE_ROWS}
SELECT row_id, nullif(string_split(path, '\')[-1], '') AS path, {", ".join([*INPUTS, *TARGETS])}
FROM complete"""
