"""Job results and logging of diagnostic findings."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame

from feverline.sources.parquet import write_table
from feverline.sources.workspace import new_scratch_path

if TYPE_CHECKING:
    from feverline.models.model import TreeModel

log = logging.getLogger("feverline")

# DataFrame findings are written in full. The log line shows the row count, the path and a preview of this many rows.
PREVIEW_ROWS = 20


@dataclass(frozen=True)
class JobResult:
    """A job's output table, named findings and trained model, if any.

    Findings that scale with the input are DataFrames, so the caller can write them out in full.
    """

    table: DataFrame
    report: Mapping[str, Any]
    model: TreeModel | None = None


def finish_job(
    job_name: str, table: DataFrame, model: TreeModel | None = None, **report: Any
) -> JobResult:
    """Log a job's findings at INFO level and return them with its output table as a ``JobResult``."""
    if log.isEnabledFor(logging.INFO):
        for name, finding in report.items():
            log.info(
                "%s: %s: %s",
                job_name,
                name.replace("_", " "),
                format_finding(finding) or "none",
            )
    return JobResult(table, report, model)


def warn_if_any(message: str, finding: DataFrame | list) -> None:
    """Log a warning about skipped input if ``finding`` is not empty."""
    if text := format_finding(finding):
        log.warning("%s: %s", message, text)


def format_finding(finding: Any) -> str:
    """Format a finding as a log line, blank for an empty finding. DataFrames are written to shared scratch storage."""
    if isinstance(finding, list):
        return ", ".join(map(str, finding))
    if not isinstance(finding, DataFrame):
        return str(finding)
    path = new_scratch_path(finding.sparkSession, "finding")
    written_df = write_table(finding, path)
    if not (preview := written_df.take(PREVIEW_ROWS)):
        return ""
    formatted_rows = (
        " ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in preview
    )
    return f"{written_df.count()} in all, listed in {path} and starting with {'; '.join(formatted_rows)}"
