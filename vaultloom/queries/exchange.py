"""Ingestion and export: raw API responses, Markdown trees and encrypted tables."""

from pyspark.sql import DataFrame, SparkSession

from vaultloom import schemas
from vaultloom.operators import sealing
from vaultloom.operators.ingest import flatten_tasks
from vaultloom.plans import exchange as jobs
from vaultloom.plans import tasks as task_jobs
from vaultloom.plans import tree
from vaultloom.queries import start
from vaultloom.reports import feed
from vaultloom.sources.scratch import new_scratch_path

# Placeholder passphrases for trying out the jobs. They are not secure; pass your own.
EXAMPLE_PASSWORD = "example-passphrase"
EXAMPLE_NEW_PASSWORD = "example-new-passphrase"


def scan_completions(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Parse raw completion pages into an event table, quarantining malformed pages."""
    run = start(spark, data_dir, **settings)
    return task_jobs.scan_completion_pages(run).read(schemas.FETCHED_COMPLETIONS)


def scan_tasks(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Parse raw task listings into flat, typed rows, quarantining malformed pages."""
    run = start(spark, data_dir, **settings)
    return task_jobs.scan_task_pages(run).read(schemas.FETCHED_TASKS)


def response_audit(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count responses that were malformed, empty or at the page limit, per day and endpoint."""
    run = start(spark, data_dir, **settings)
    return feed.response_audit(run.read(schemas.API_RESPONSES), run.rules)


def track_response_fields(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Track schema drift in the raw API responses.

    Return each field and JSON type, when it was seen, and whether it is in the expected schema.
    Values of unknown fields are saved to the ``unknown_values`` state table.
    """
    run = start(spark, data_dir, **settings)
    return task_jobs.track_response_fields(run).read(schemas.FIELD_DRIFT)


def upsert_task_records(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Upsert fetched tasks into the stored records; return each record with its merge action."""
    run = start(spark, data_dir, **settings)
    merged = task_jobs.upsert_task_records(run).read(schemas.TASK_RECORDS)
    return flatten_tasks(merged, run.rules).select(
        "id",
        "parent_id",
        "content",
        "created_at",
        "labels",
        "url",
        "due_date",
        "action",
    )


def scan_notes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Import the Markdown tree in ``data_dir`` into the state directory and return its notes."""
    run = start(spark, data_dir, **settings)
    return tree.import_vault(run, data_dir).read(schemas.NOTE_FILES)


def reimport_vault_tree(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Incrementally reimport the tree in ``data_dir``, reading only new or changed notes.

    Return each note in the current or previous import with its ``change``: ``added``,
    ``removed``, ``unchanged``, or ``changed`` if its size or modification time differs.
    Removed notes have a null text and modification time.
    """
    state = tree.reimport_vault(start(spark, data_dir, **settings), data_dir)
    notes = state.read(schemas.NOTE_FILES).drop("ctime")
    return state.read(schemas.TREE_CHANGES).join(notes, "path", "left")


def export_markdown(
    spark: SparkSession, data_dir: str, root: str | None = None, **settings
) -> DataFrame:
    """Export each note as a file under ``root`` or a new scratch path; return the manifest."""
    run = start(spark, data_dir, **settings)
    return tree.export_vault(run, root or new_scratch_path(spark))


def encrypt_columns(
    spark: SparkSession, data_dir: str, password: str = EXAMPLE_PASSWORD, **settings
) -> DataFrame:
    """Publish and return the task records with their titles and URLs encrypted."""
    run = start(spark, data_dir, **settings)
    return jobs.seal_tasks(run, password).read(schemas.ENCRYPTED_TASKS)


def decrypt_columns(
    spark: SparkSession, data_dir: str, password: str = EXAMPLE_PASSWORD, **settings
) -> DataFrame:
    """Decrypt the connection profiles; a corrupt value or wrong password yields null."""
    run = start(spark, data_dir, **settings)
    encrypted = run.read(schemas.ENCRYPTED_SETTINGS).drop("changed")
    decrypted = sealing.decrypt_columns(
        encrypted, jobs.ENCRYPTED_SETTING_COLUMNS, password
    )
    return decrypted.withColumn(
        "unlocked", sealing.all_not_null(jobs.ENCRYPTED_SETTING_COLUMNS)
    )


def change_password(
    spark: SparkSession,
    data_dir: str,
    password: str = EXAMPLE_PASSWORD,
    new_password: str = EXAMPLE_NEW_PASSWORD,
    **settings,
) -> DataFrame:
    """Re-encrypt connection profiles that ``password`` decrypts; publish and return all rows."""
    run = start(spark, data_dir, **settings)
    return jobs.reseal_settings(run, password, new_password).read(
        schemas.ENCRYPTED_SETTINGS
    )
