"""Jobs that export data as encrypted tables."""

from vaultloom import schemas
from vaultloom.operators import sealing
from vaultloom.plans.running import Run, job

ENCRYPTED_TASK_COLUMNS = ("content", "url")
ENCRYPTED_SETTING_COLUMNS = ("api", "vault")


@job
def seal_tasks(run: Run, password: str) -> None:
    """Write a copy of the task records with their titles and URLs encrypted."""
    tasks = run.read(schemas.TASK_DETAILS).select(schemas.ENCRYPTED_TASKS.schema.names)
    run.state.replace(
        schemas.ENCRYPTED_TASKS,
        sealing.encrypt_columns(tasks, ENCRYPTED_TASK_COLUMNS, password),
    )


@job
def reseal_settings(run: Run, password: str, new_password: str) -> None:
    """Re-encrypt the connection profiles that ``password`` can decrypt, using ``new_password``."""
    settings = run.read(schemas.ENCRYPTED_SETTINGS).drop("changed")
    run.state.replace(
        schemas.ENCRYPTED_SETTINGS,
        sealing.change_password(
            settings, ENCRYPTED_SETTING_COLUMNS, password, new_password
        ),
    )
