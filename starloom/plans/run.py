"""Audited, resumable warehouse load. Runs twelve steps in dependency order and stops at the first failure."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.plans.extract import LANDING_TABLE, extract, get_landing_date
from starloom.plans.facts import load_facts
from starloom.plans.rollback import begin_load
from starloom.plans.rules import DEFAULT_RULES, LoadRules
from starloom.plans.versioning import load_dimension
from starloom.quality.runs import summarize_runs
from starloom.schema import RUN_LOG, START
from starloom.sources.audit import (
    FAILED,
    OK,
    StepResult,
    close_run,
    record_run_progress,
)
from starloom.sources.parquet import MetricValues
from starloom.sources.warehouse import Warehouse
from starloom.star import (
    DIMENSIONS,
    LEAF_DIMENSIONS,
    SHIP_MODE,
    Dimension,
    create_star_schema,
    read_facts_with_dimensions,
)

log = logging.getLogger(__name__)

STEP_NAMES = ("extract", *(dimension.name for dimension in DIMENSIONS), "sales")
Steps = Mapping[str, Callable[[], MetricValues]]

UNFINISHED_STEP_MESSAGE = "The step has not finished. Unless it is still running, its application was stopped."


class LoadFailed(RuntimeError):
    """Raised when a load step fails. Earlier steps stay committed; the failed step commits nothing."""

    def __init__(self, results: list[StepResult]):
        self.results = results
        self.resume_from = step = results[-1].step_name
        super().__init__(
            f"Step {step} failed: {results[-1].error_text}\nFix the cause and resume from {step}."
        )


def build_load_steps(
    warehouse: Warehouse,
    load_date: date,
    stage: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
    landing_table: str = LANDING_TABLE,
) -> Steps:
    """Build the steps of one load in execution order. Each step sees the writes of the previous steps."""

    def dimension_step(dimension: Dimension) -> MetricValues:
        create_star_schema(warehouse)
        if dimension == DIMENSIONS[0]:
            begin_load(warehouse, load_date)
        return load_dimension(
            warehouse, warehouse.read(landing_table), dimension, load_date, rules
        )

    def fact_step() -> MetricValues:
        create_star_schema(warehouse)
        return load_facts(warehouse, warehouse.read(landing_table), load_date, rules)

    dimension_steps = {
        dimension.name: partial(dimension_step, dimension) for dimension in DIMENSIONS
    }
    extract_step = partial(extract, warehouse, stage, landing_table, load_date, rules)
    return {"extract": extract_step, **dimension_steps, "sales": fact_step}


def run_steps(
    warehouse: Warehouse,
    steps: Steps,
    start_from: str | None = None,
    mart: str = "main",
) -> list[StepResult]:
    """Run the steps starting at `start_from`, raising `LoadFailed` on the first failure.

    A step is recorded as unfinished until its tables are committed, so the audit log identifies the step to
    resume from even if the application is killed. Run totals are appended to `run_totals`.
    """
    names = list(steps)
    if start_from is not None and start_from not in names:
        raise ValueError(
            f"Unknown step {start_from!r}. The steps are: {', '.join(names)}."
        )
    _finalize_open_run(warehouse)
    run_id, results = time.time_ns() // 1000, []
    for name in names[names.index(start_from or names[0]) :]:
        pending_result = StepResult(
            run_id,
            mart,
            name,
            FAILED,
            datetime.now(UTC),
            error_text=UNFINISHED_STEP_MESSAGE,
        )
        record_run_progress(warehouse, [*results, pending_result])
        try:
            with warehouse.transaction():
                result = _build_step_result(
                    pending_result, status=OK, error_text=None, figures=steps[name]()
                )
                record_run_progress(warehouse, [*results, result])
        except Exception as error:
            results.append(_build_step_result(pending_result, error_text=str(error)))
            record_run_progress(warehouse, results)
            _finalize_open_run(warehouse)
            raise LoadFailed(results) from error
        results.append(result)
    _finalize_open_run(warehouse)
    return results


def _build_step_result(pending: StepResult, **overrides: object) -> StepResult:
    result = replace(
        pending,
        elapsed_s=(datetime.now(UTC) - pending.started_at).total_seconds(),
        **overrides,
    )
    log.info("%-6s %-12s %.1f s", result.status, result.step_name, result.elapsed_s)
    return result


def _finalize_open_run(warehouse: Warehouse) -> None:
    """Write the audit rows and totals for the run that just ended, or for an earlier run that was killed."""
    with warehouse.transaction():
        warehouse.create("run_log", RUN_LOG)
        if (audit_rows := close_run(warehouse)) is not None:
            metrics = {
                name: F.max(name)
                for name in ("run_id", "steps", "passed", "failed", "elapsed_s")
            }
            log.info(
                "run: %s",
                warehouse.append("run_totals", summarize_runs(audit_rows), metrics),
            )


def run_warehouse_load(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    stage: str | None = None,
    load_date: date | None = None,
    start_from: str | None = None,
) -> DataFrame:
    """Load the staged files into the landing, dimension and fact tables, and return the denormalized facts."""
    warehouse = Warehouse.branch(spark, root, target)
    run_steps(
        warehouse,
        build_load_steps(
            warehouse, load_date or get_default_load_date(warehouse, start_from), stage
        ),
        start_from,
    )
    return denormalize_facts(warehouse)


def get_default_load_date(
    warehouse: Warehouse, first_step: str | None, landing_table: str = LANDING_TABLE
) -> date:
    """Return the landing table's load date when resuming after the extract step, falling back to today."""
    is_resumed = first_step not in (None, STEP_NAMES[0])
    return (is_resumed and get_landing_date(warehouse, landing_table)) or date.today()


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Return each fact with the ids, names and effective start dates of the dimension versions it references."""
    facts = read_facts_with_dimensions(warehouse, SHIP_MODE)
    dimension_columns = []
    for dimension in LEAF_DIMENSIONS:
        columns = (
            dimension.id_column,
            dimension.name_column,
            f"{dimension.name}_since",
        )
        versions = dimension.versions(warehouse).withColumnRenamed(START, columns[-1])
        facts = lookup(facts, versions.select(dimension.key, *columns), dimension.key)
        dimension_columns += columns
    fact_columns = (
        "row_id",
        "order_id",
        "order_date_key",
        "ship_date_key",
        "quantity",
        "revenue",
        "profit",
    )
    return facts.select(
        *fact_columns, *dimension_columns, F.col("ship_mode_name").alias("ship_mode")
    )
