"""Schema inference and profiling queries for schemaless documents and raw lines."""

from pyspark.sql import DataFrame, SparkSession

from docferry.jobs.conversion import convert_to_typed
from docferry.jobs.quarantine import write_report
from docferry.operators.schema_profile import detect_schema_drift, profile_paths
from docferry.operators.shapes import cluster_shapes
from docferry.queries.display import format_for_display
from docferry.queries.inputs import declared_schema
from docferry.queries.workspace import Workspace


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every path in the schemaless documents with its types, counts and type conflicts."""
    return profile_paths(Workspace(spark, data_dir).texts("loose_docs"))


def import_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's fields, their types and when they were first and last sent."""
    lines = Workspace(spark, data_dir).texts("import_lines")
    return detect_schema_drift(lines, declared_schema("user_docs").names)


def convert_schemaless_to_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the schemaless documents with an inferred schema and return the typed table."""
    workspace = Workspace(spark, data_dir)
    return format_for_display(
        convert_to_typed(
            spark, workspace.table("loose_docs"), workspace.output("typed")
        ).read()
    )


def cluster_document_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the schemaless documents into six clusters by shape and write each centroid."""
    workspace = Workspace(spark, data_dir)
    clusters = cluster_shapes(workspace.texts("loose_docs"), families=6)
    write_report(clusters.mean_shapes, workspace.output("mean_shapes"))
    return clusters.members
