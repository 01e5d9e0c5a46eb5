"""Run the pipeline end to end: staged files, landing table, star schema, audits, reports and exports."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from platemart.audits.membership import AUDIT_FINDINGS, all_findings
from platemart.functions.timestamps import load_timestamp
from platemart.model import LISTINGS
from platemart.operators.ranking import asc_nulls_last
from platemart.plans import exports
from platemart.plans.ingest import replace_landing_table
from platemart.plans.star import rebuild_star
from platemart.reports.combined import REPORT_ROWS, StandardReports, standard_reports
from platemart.session import run_concurrently
from platemart.sources.files import Folder
from platemart.sources.scratch import scratch_scope
from platemart.sources.warehouse import Change, Warehouse

log = logging.getLogger(__name__)

_UNFINISHED_RUN = "unfinished_full_run"


def run_warehouse(
    spark: SparkSession,
    stage_dir: str,
    output_dir: str,
    as_of: datetime | None = None,
    *,
    skip_markers: bool = False,
) -> DataFrame:
    """Rebuild the warehouse in ``output_dir`` from the files under ``stage_dir``. Returns the combined report.

    Facts are loaded once in lenient mode, and every restaurant gets ``as_of`` (now, if None) as its load timestamp.
    Each step overwrites its output and staged files are never modified, so reruns create no duplicates. Calling again
    with the same arguments resumes an interrupted run, skipping committed steps and reusing the original timestamp.
    """
    warehouse = Warehouse(spark, output_dir)
    stage = Folder(spark, stage_dir)
    if stage.encloses(warehouse.root) or Folder(
        spark, warehouse.root.child("exports")
    ).encloses(stage):
        raise ValueError(
            "The staging folder and the run's output must not lie inside one another."
        )
    run_key = f"{stage.uri} as of {as_of or 'its start'}"
    last_checkpoint = warehouse.snapshot().progress.get(_UNFINISHED_RUN, {})
    completed_steps, as_of = 0, as_of or datetime.now(timezone.utc)
    if last_checkpoint.get("run") == run_key:
        completed_steps, as_of = last_checkpoint["steps"], datetime.fromisoformat(
            last_checkpoint["as_of"]
        )
    steps = {
        "landing table": lambda change: replace_landing_table(
            change, stage_dir, skip_markers=skip_markers
        ),
        "star schema": lambda change: _build_star_schema(change, as_of),
        "audits, reports and exports": lambda change: _audit_report_and_export(
            change, as_of
        ),
    }
    for step_no, (name, step) in enumerate(steps.items(), start=1):
        if step_no > completed_steps:
            log.info("Step %d of %d: %s", step_no, len(steps), name)
            with scratch_scope(), warehouse.change() as change:
                step(change)
                checkpoint = {
                    "run": run_key,
                    "as_of": as_of.isoformat(),
                    "steps": step_no,
                }
                change.progress[_UNFINISHED_RUN] = (
                    checkpoint if step_no < len(steps) else {}
                )
    return warehouse.read(REPORT_ROWS)


def _build_star_schema(change: Change, as_of: datetime) -> None:
    rebuild_star(
        change, change.read(LISTINGS), lenient=True, created_at=load_timestamp(as_of)
    )


def _audit_report_and_export(change: Change, as_of: datetime) -> None:
    """Run audits, reports and exports concurrently; none of them modifies the landing table or the star schema."""
    jobs = [
        lambda: change.replace(AUDIT_FINDINGS, all_findings(change)),
        lambda: exports.export_datasets(
            change.spark, exports.get_bundle_tables(change), change.root.uri
        ),
        lambda: _publish_reports(change, standard_reports(change), as_of),
    ]
    run_concurrently(change.spark, jobs)


def _publish_reports(change: Change, reports: StandardReports, as_of: datetime) -> None:
    """Export the combined report, the bundle reports and both rankings, reusing the same computed reports."""
    budget_ranking_df = reports.budget_cuisines.orderBy(asc_nulls_last("avg_cost"))
    jobs = [
        lambda: exports.write_report(change, change, reports, as_of),
        lambda: exports.export_datasets(
            change.spark, exports.get_bundle_reports(reports), change.root.uri
        ),
        lambda: exports.export_below(
            reports.top_rated_restaurants, change.root.uri, exports.TOP_RATED_FOLDER
        ),
        lambda: exports.export_below(
            budget_ranking_df, change.root.uri, exports.BUDGET_CUISINES_FOLDER
        ),
    ]
    run_concurrently(change.spark, jobs)
