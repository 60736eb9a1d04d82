"""Vault settings: time zone offset, label routing and retention period."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Labels whose notes are filed under another folder name.
LABEL_ALIASES = {
    "mindfulness": "journal",
    "discipline": "journal",
    "obsidian": "fleeter",
}

# Template for new notes. The placeholders are the task id, the tag line and the task's URL.
NOTE_TEMPLATE = """\
---
taskid: "%s"
---
%s
[View in Todoist](%s)
# Description / Objective
# Notes"""


@dataclass(frozen=True)
class Rules:
    """Settings shared by all jobs.

    Attributes:
        utc_offset_minutes: Minutes that local time is ahead of UTC. All tables use local time.
        max_idle_days: An orphan note that has been idle for more whole days than this is archived.
        page_limit: The maximum number of completions the task service returns per request.
        vault_root: The root directory of all note paths.
        index_name: The name of the generated note that lists archived notes.
        default_label: The label for unlabeled tasks. It also tags every generated note.
        skipped_labels: Labels ignored when routing a note to a folder.
        label_aliases: A mapping from alias to canonical label.
        note_template: The template for generated notes.
    """

    utc_offset_minutes: int = 330
    max_idle_days: int = 60
    page_limit: int = 200
    vault_root: str = "/vault"
    index_name: str = "Archived Notes"
    default_label: str = "todoist"
    skipped_labels: tuple[str, ...] = ("wait",)
    label_aliases: Mapping[str, str] = field(default_factory=LABEL_ALIASES.copy)
    note_template: str = NOTE_TEMPLATE

    @property
    def marker(self) -> str:
        """The tag that marks a note as generated from a task."""
        return f"#{self.default_label}"

    @property
    def index_path(self) -> str:
        """The path of the archive index in the vault."""
        return f"{self.vault_root}/{self.index_name}.md"


DEFAULT_RULES = Rules()
