"""Names and declared schemas of all stored tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

STRING = StringType()
STRINGS = ArrayType(STRING)
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIME = TimestampNTZType()
VARIANT = VariantType()
VARIANT_MAP = MapType(STRING, VARIANT)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        name: The table name in a state folder.
        schema: The declared schema.
        source: The table name in the input folder, which is read until a job writes the table.
        required: Whether it must exist in the input folder. If not, a missing table reads as empty.
        key: The key column, by which rows can be deleted without rewriting the rest.
        bucketed: Whether files are bucketed by the key, so joins on it do not shuffle this table.
        looked_up_by: The columns that have Bloom filters for point lookups.
        dated_by: The timestamp column by which the table can be partitioned by month.
        sections: The sub-tables that hold the rows, if they are written separately.
    """

    name: str
    schema: StructType
    source: str | None = None
    required: bool = False
    key: str | None = None
    bucketed: bool = False
    looked_up_by: tuple[str, ...] = ()
    dated_by: str | None = None
    sections: tuple["Table", ...] = ()

    def widened(self, fields: StructType) -> "Table":
        """Return a copy of this table with ``fields`` appended to its schema."""
        return replace(self, schema=StructType([*self.schema, *fields]))


def struct(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _input_table(name: str, schema: StructType) -> Table:
    return Table(name, schema, source=name, required=True)


_FILE = dict(path=STRING, text=STRING, ctime=TIME, mtime=TIME)
_SCAN = dict(
    title=STRING, path=STRING, ctime=TIME, mtime=TIME, ids=STRING, tags=STRINGS
)
_EDGE = dict(file=STRING, position=INT, outlinks=STRING)
_EVENT = dict(uid=STRING, task_id=STRING, completed_at=STRING)
_PAGE_POSITION = dict(response_id=LONG, position=INT)
_RAW_TASK = dict(
    id=STRING,
    parent_id=STRING,
    content=STRING,
    created_at=STRING,
    labels=STRINGS,
    url=STRING,
    due=struct(
        date=STRING,
        is_recurring=BOOLEAN,
        string=STRING,
        datetime=STRING,
        timezone=STRING,
    ),
)
_TASK_RECORD = dict(
    id=STRING,
    parent_id=STRING,
    content=STRING,
    created_at=TIME,
    labels=STRINGS,
    url=STRING,
)
_FLAT_TASK = dict(
    **_TASK_RECORD,
    due_date=STRING,
    due_is_recurring=BOOLEAN,
    due_string=STRING,
    due_datetime=TIME,
)
_TASK_ROW = struct(uid=STRING, completed_at=TIME, **_FLAT_TASK, load_timestamp=TIME)

# Input tables from the task service.
COMPLETIONS = _input_table("completions", struct(**_EVENT))
TASK_DETAILS = _input_table("task_details", struct(**_RAW_TASK))
ACTIVE_TASKS = _input_table("active_tasks", struct(**_RAW_TASK))
API_RESPONSES = _input_table(
    "api_responses",
    struct(response_id=LONG, endpoint=STRING, fetched_at=TIME, body=STRING),
)

# The vault and its cold tier. The archive index is stored as one row per line and as Markdown text.
NOTE_FILES = replace(
    _input_table("note_files", struct(**_FILE)), key="path", bucketed=True
)
WIKI_FILES = _input_table("wiki_files", struct(**_FILE))
DIRS = _input_table("dirs", struct(path=STRING))
ARCHIVE_STORE = replace(
    NOTE_FILES, name="archive_store", source="archive_store", required=False
)
ARCHIVE_INDEX = Table("archive_index", struct(position=LONG, fname=STRING, line=STRING))
INDEX_LINKS = Table("index_links", struct(**_EDGE))
INDEX_NOTE = "index_note"

# Folder trees: the last known state of the notes, changes detected on import, and an on-disk entry.
TREE_MANIFEST = Table(
    "tree_manifest",
    struct(
        path=STRING, size_bytes=LONG, sha256=STRING, modified_ns=LONG, note_path=STRING
    ),
)
TREE_CHANGES = Table("tree_changes", struct(path=STRING, change=STRING))
TREE_ENTRY = struct(
    path=STRING, kind=STRING, size_bytes=LONG, sha256=STRING, folder=STRING
)

# State persisted between sync runs.
HISTORY = Table(
    "completed_tasks_history",
    _TASK_ROW,
    source="completed_tasks_history",
    looked_up_by=("uid", "id"),
    dated_by="completed_at",
)
COMPLETED_TASKS = Table("all_tasks", _TASK_ROW, key="content")
OPEN_TASKS = Table("all_tasks_open", _TASK_ROW, key="content")
ALL_TASKS = Table("all_tasks", _TASK_ROW, sections=(COMPLETED_TASKS, OPEN_TASKS))
LISTED_TASKS = Table("listed_tasks", _TASK_ROW, looked_up_by=("id",))
TASK_COUNTS = Table(
    "task_counts",
    struct(title=STRING, **_TASK_RECORD, uid=STRING, copies=LONG),
    looked_up_by=("title",),
)
RENAME_LOG = Table(
    "rename_log", struct(path=STRING, new_path=STRING, renamed_at=TIME, note=STRING)
)
CHECKED_FEED_FILES = Table(
    "checked_feed_files", struct(path=STRING, length=LONG, modified=LONG)
)
VAULT_FOLDERS = Table("vault_folders", struct(folder=STRING, path=STRING))
OUTLINKS = Table("outlinks", struct(**_EDGE))
NOTES = Table("notes", struct(**_SCAN), source="prior_notes")
TOMBSTONES = Table("deleted_notes", struct(**_SCAN), source="deleted_notes")
ARCHIVE_LOG = Table(
    "archived_notes",
    struct(
        file=STRING,
        fname=STRING,
        ctime=TIME,
        mtime=TIME,
        todoist_id=STRING,
        idle_time=LONG,
        archival_timestamp=TIME,
    ),
    source="archived_notes",
)

# Plans and changes from the last run, kept for inspection.
CREATE_PLAN = Table(
    "create_plan",
    struct(
        title=STRING, id=STRING, label=STRING, path=STRING, status=STRING, text=STRING
    ),
)
RENAME_PLAN = Table(
    "rename_plan",
    struct(
        id=STRING,
        path=STRING,
        title=STRING,
        task_modified=TIME,
        new_path=STRING,
        status=STRING,
    ),
)
MOVES = Table(
    "moves",
    struct(tier=STRING, path=STRING, new_tier=STRING, new_path=STRING, action=STRING),
)
CHANGED_NOTES = Table("changed_notes", struct(path=STRING))
RELINKED_NOTES = Table(
    "relinked_notes", struct(**_FILE, former_path=STRING, links_changed=LONG)
)

# Tables parsed from raw API responses.
FETCHED_COMPLETIONS = Table("fetched_completions", struct(**_PAGE_POSITION, **_EVENT))
FETCHED_TASKS = Table("fetched_tasks", struct(**_PAGE_POSITION, **_FLAT_TASK))
TASK_RECORDS = Table(
    "task_records",
    struct(**_RAW_TASK, fetched_at=TIME, **_PAGE_POSITION, action=STRING),
    source="task_details",
)
RESPONSE_FIELDS = struct(reply_fields=VARIANT_MAP, reply_due_fields=VARIANT_MAP)
TASK_FIELDS = Table(
    "task_fields", struct(id=STRING, fetched_at=TIME, **_PAGE_POSITION)
).widened(RESPONSE_FIELDS)
FIELD_DRIFT = Table(
    "field_drift",
    struct(
        endpoint=STRING,
        scope=STRING,
        field=STRING,
        json_type=STRING,
        records=LONG,
        first_seen=TIME,
        last_seen=TIME,
        known=BOOLEAN,
    ),
)
UNKNOWN_VALUES = Table(
    "unknown_values",
    struct(**_PAGE_POSITION, scope=STRING, field=STRING, value=VARIANT),
)

# Quarantine tables.
REJECTED_COMPLETIONS = Table(
    "rejected_completions",
    struct(**_EVENT, reason=STRING),
    key="uid",
    looked_up_by=("uid",),
)
_REJECTED_JSON = struct(**_PAGE_POSITION, json=STRING, reason=STRING)
REJECTED_COMPLETION_PAGES = Table("rejected_completion_pages", _REJECTED_JSON)
REJECTED_DELIVERIES = Table("rejected_deliveries", _REJECTED_JSON)
REJECTED_TASK_PAGES = Table("rejected_task_pages", _REJECTED_JSON)
REJECTED_BODIES = Table("rejected_bodies", _REJECTED_JSON)
REJECTED_EXPORTS = Table("rejected_exports", struct(path=STRING, refusal=STRING))

# Tables with encrypted columns.
ENCRYPTED_SETTINGS = _input_table(
    "sealed_settings",
    struct(profile_id=LONG, changed=BOOLEAN, api=STRING, vault=STRING),
)
ENCRYPTED_TASKS = Table(
    "sealed_tasks", struct(id=STRING, parent_id=STRING, content=STRING, url=STRING)
)

# Tables maintained by streaming queries.
LANDED_EVENTS = Table(
    "landed_events",
    struct(
        uid=STRING,
        task_id=STRING,
        completed_at=TIME,
        first_fetched_at=TIME,
        deliveries=LONG,
        **_PAGE_POSITION,
    ),
)
DAILY_COMPLETIONS = Table(
    "daily_completions", struct(day=DATE, label=STRING, completions=LONG)
)
TASK_PROGRESS = Table(
    "task_progress",
    struct(
        task_id=STRING,
        completions=LONG,
        active_days=LONG,
        first_completed=TIME,
        last_completed=TIME,
    ),
)
ORPHANS = Table(
    "orphans",
    struct(file=STRING, fname=STRING, last_touched=TIME),
    looked_up_by=("fname",),
)
LINKED_NAMES = Table("linked_names", struct(fname=STRING), looked_up_by=("fname",))
RESTORE_REQUESTS = Table(
    "restore_requests",
    struct(fname=STRING, source=STRING, archived_path=STRING, requested_at=TIME),
)
