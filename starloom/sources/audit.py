"""Audit log with one row for every step started by a load run.

During a run, its rows are kept in warehouse metadata, which is committed with each step's tables and needs no
Spark job. When the run ends, the rows are flushed to `run_log` and the step metrics to `step_figures`.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starloom.functions.rows import create_literal_df
from starloom.schema import RUN_LOG, STRING, columns
from starloom.sources.parquet import MetricValues
from starloom.sources.warehouse import Warehouse

OK, FAILED = "OK", "FAILED"

_OPEN_RUN = "open_run"
_OPEN_RUN_SCHEMA = StructType([*RUN_LOG, *columns(figures=STRING)])


@dataclass(frozen=True)
class StepResult:
    """Status, timing and metrics of a started step."""

    run_id: int
    mart: str
    step_name: str
    status: str
    started_at: datetime
    elapsed_s: float = 0.0
    error_text: str | None = None
    figures: MetricValues = field(default_factory=dict)


def record_run_progress(warehouse: Warehouse, results: Iterable[StepResult]) -> None:
    """Save the open run's step results to the warehouse metadata."""
    rows = [
        vars(result)
        | {
            "started_at": result.started_at.isoformat(),
            "figures": json.dumps(result.figures),
        }
        for result in results
    ]
    warehouse.set_note(_OPEN_RUN, rows)


def close_run(warehouse: Warehouse) -> DataFrame | None:
    """Flush the open run's rows to the audit tables and return them, or return None if no run is open."""
    if not warehouse.note(_OPEN_RUN):
        return None
    written = warehouse.write("run_log", _read_open_run(warehouse))
    with warehouse.transaction():
        warehouse.append("run_log", written.select(RUN_LOG.names))
        warehouse.append(
            "step_figures", written.select(["run_id", "step_name", "figures"])
        )
        warehouse.set_note(_OPEN_RUN, [])
    return written.read(warehouse.spark)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Return all audit rows, including those of a run that was killed before flushing them."""
    run_log = warehouse.read("run_log")
    return (
        run_log.unionByName(_read_open_run(warehouse).drop("figures"))
        if warehouse.note(_OPEN_RUN)
        else run_log
    )


def _read_open_run(warehouse: Warehouse) -> DataFrame:
    return create_literal_df(
        warehouse.spark, warehouse.note(_OPEN_RUN), _OPEN_RUN_SCHEMA
    )
