"""Dry runs and estimates for planning a job."""

from pyspark.sql import DataFrame, SparkSession

from docferry.jobs.quarantine import write_report
from docferry.plans import dry_runs, field_choice, key_summary, load_estimates
from docferry.queries.workspace import Workspace


def import_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the effect of an import on each split of ``user_docs``."""
    workspace = Workspace(spark, data_dir)
    return dry_runs.import_preview(
        workspace.texts("import_lines"),
        workspace.rows("user_docs"),
        workspace.layout("user_docs"),
    )


def copy_request_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schemaless documents matching each copy request, in total and per field path."""
    workspace = Workspace(spark, data_dir)
    return dry_runs.request_preview(
        workspace.texts("loose_docs"), workspace.rows("copy_requests")
    )


def key_field_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would be rejected or overwritten for each of five candidate keys."""
    candidates = ["_id", "field0", "field1", "profile.email", "tenant_id"]
    lines = Workspace(spark, data_dir).texts("import_lines")
    return field_choice.key_field_report(lines, candidates)


def sort_field_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how evenly three candidate sort fields spread 16 export files across the splits."""
    workspace = Workspace(spark, data_dir)
    candidates = ["field1", "tenant_id", "updated_at"]
    return field_choice.sort_field_report(
        workspace.rows("user_docs"),
        workspace.layout("user_docs"),
        candidates,
        slices=16,
    )


def estimate_distinct_import_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct import keys per feed, overall and combined with the existing keys."""
    workspace = Workspace(spark, data_dir)
    return load_estimates.estimate_distinct_keys(
        workspace.texts("import_lines"), workspace.rows("user_docs")
    )


def estimate_hot_import_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that appear in more than 0.5% of the valid lines."""
    return load_estimates.hot_keys(
        Workspace(spark, data_dir).texts("import_lines"), 0.005
    )


def estimate_document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 line sizes per feed."""
    lines = Workspace(spark, data_dir).rows("import_lines")
    return load_estimates.estimate_line_size_percentiles(lines, [50, 90, 99])


def estimate_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a ``user_docs`` key summary and estimate rows per copy request from it alone."""
    workspace = Workspace(spark, data_dir)
    summary = write_report(
        key_summary.summarize_keys(workspace.rows("user_docs")),
        workspace.output("keys"),
    )
    estimates = key_summary.estimate_range_counts(
        summary, workspace.rows("copy_requests")
    )
    return estimates.select("request_id", "low_key", "high_key", "est_docs")
