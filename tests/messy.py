"""Random input tables sampled from small value pools to make ties, conflicts and edge cases common.

All data is synthetic, and the malformed values are intentional.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import NOW

FOLDERS = [
    "",
    "/todoist",
    "/work",
    "/old/work",
    "/+ journal ",
    "/work/sub",
    "/.trash",
    "/fleeter",
]
WORDS = [
    "plan",
    "Plan",
    "gym",
    "why?",
    "why",
    "now!",
    "@home",
    "a/b",
    "émigré",
    "🌱",
    "",
    "\tx",
]
NAMES = [
    *(
        "Plan",
        "plan",
        "Gym",
        "Why",
        "why",
        "Plan Gym",
        "gym plan",
        "Émigré",
        "🌱",
        "a.md b",
        "",
    ),
    *("Archived Notes", "x [draft]", "_x", "C#"),
    *(f"Note {number}" for number in range(45)),
]
LABELS = [
    "work",
    "Work",
    "wait",
    "mindfulness",
    "obsidian",
    "todoist",
    "sub",
    "unfiled",
    None,
]
IDS = [*map(str, range(1, 60)), "6Xa", " 7", ""]
TIMESTAMP_STRINGS = [
    *("2023-11-05T01:30:00Z", "2023-11-05T09:30:00.999999999Z", "2024-01-01T00:00:00"),
    *(
        "2024-01-28T23:59:59-08:00",
        "2024-01-30T00:10:00+14:00",
        "2024-01-30T18:30:00-00:30",
    ),
    *("2024-01-31T18:29:59.5Z", "2024-01-31T18:30:00Z", "2024-03-10T02:30:00+05:30"),
    *("2024-01-29T12:00:00Z", "2024-01-30T12:00:00Z"),
    *(
        "2023-02-30T10:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01 10:00:00",
        "2024-01-01",
        "n/a",
    ),
]
FILE_TIMES = [
    *(
        NOW - timedelta(days=days)
        for days in (-2, 0, 30, 60, 61, 90, 200, 200, 200, 300)
    ),
    NOW - timedelta(days=61, seconds=-1),
    NOW + timedelta(hours=5),
    datetime(2023, 3, 12, 2, 30),
]
BAD_BODIES = [
    None,
    "",
    "<html>502</html>",
    '{"error": 1}',
    '{"items": {}}',
    "{'items': []}",
    "7",
]


class _RandomRecordGenerator(random.Random):
    def some(self, pool, max_count):
        return self.choices(pool, k=self.randint(0, max_count))

    def task(self, task_id):
        due = dict(
            date=self.choice(
                ["2024-01-31", "2024-02-01", "2023-02-30", "2024-1-5", "", None]
            ),
            is_recurring=self.choice([True, False, None]),
            string="soon",
            datetime=self.choice([None, *TIMESTAMP_STRINGS]),
            timezone="UTC",
        )
        return dict(
            id=task_id,
            parent_id=self.choice([None, None, self.choice(IDS)]),
            content=" ".join(self.choices(WORDS, k=self.randint(1, 3))),
            created_at=self.choice(TIMESTAMP_STRINGS),
            labels=self.choice([None, self.some(LABELS, 3), self.some(LABELS, 1)]),
            url=f"https://tasks.example.com/{task_id}?%s",
            due=self.choice([None, due, due]),
        )

    def event(self, uid):
        task_id = self.choice(["1", self.choice(IDS)])
        return dict(
            uid=str(uid), task_id=task_id, completed_at=self.choice(TIMESTAMP_STRINGS)
        )

    def line(self):
        name = self.choice(NAMES[:35])
        ids = ",".join(self.choices(IDS[30:], k=self.randint(1, 2)))
        return self.choice(
            [
                *(
                    f"[[{name}]]",
                    f"[[{name}|alias]] and [[{name}]]",
                    f"[[d/{name}.md#h]] [[open",
                ),
                *(
                    f'taskid: "{ids}"',
                    f"taskid:\xa0{ids}",
                    f" taskid: {ids}",
                    "taskids: a:b",
                ),
                *("#a #b  #a", "see #c now", "# Heading #x", "[[a [[b]]]", "﻿#a "),
            ]
        )

    def text(self):
        lines = [self.line() for _ in range(self.choice([0, 0, 1, 1, 3, 5]))]
        return self.choice(["\n", "\r\n", "\r"]).join(lines) or self.choice(["", None])

    def file(self, path):
        ctime, mtime = self.choices(FILE_TIMES, k=2)
        return dict(path=path, text=self.text(), ctime=ctime, mtime=mtime)

    def paths(self, count):
        sampled_paths = (
            f"/vault{self.choice(FOLDERS)}/{self.choice(NAMES)}.md"
            for _ in range(count)
        )
        return list(dict.fromkeys(sampled_paths))

    def scan_rows(self, files, task_ids):
        return [
            file
            | dict(title=file["path"].rpartition("/")[2], ids=task_id, tags=["old"])
            for file in files
            for task_id in self.choices(task_ids, k=self.randint(1, 2))
        ]

    def body(self, endpoint):
        if endpoint == "tasks":
            records = [self.task(task_id) for task_id in self.some(IDS, 5)]
        else:
            records = [
                self.event(uid) | {"id": str(uid)} for uid in self.some(range(12), 5)
            ]
        page = [
            {key: value for key, value in record.items() if self.random() < 0.9}
            for record in records
        ]
        text = json.dumps(
            page if endpoint == "tasks" else {"items": page},
            indent=self.choice([None, 1]),
        )
        malformed_bodies = [
            text[:-1],
            text[: len(text) // 2],
            text + " x",
            text + text,
            self.choice(BAD_BODIES),
        ]
        return self.choice([text, text, self.choice(malformed_bodies)])


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, with unique keys and identical duplicates where jobs require them."""
    rng = _RandomRecordGenerator(seed)
    task_details = [rng.task(task_id) for task_id in rng.sample(IDS, 54)]
    active_tasks = [
        rng.choice([task, task, rng.task(task["id"])])
        for task in rng.sample(task_details, 30)
    ]
    events = [rng.event(uid) for uid in range(90)]
    history = [
        rng.task(event["task_id"])
        | dict(
            uid=event["uid"],
            completed_at=datetime(2024, 1, rng.randint(20, 29), 17, 30),
            created_at=rng.choice([None, *FILE_TIMES]),
            due_is_recurring=rng.choice([True, False, None]),
            load_timestamp=loaded_at,
        )
        for event in events[:30]
        for loaded_at in rng.sample(FILE_TIMES[:6], rng.randint(1, 2))
    ]
    paths = dict.fromkeys(
        [*rng.paths(110), "/vault/Archived Notes.md", "/vault/a.MD", "/vault/b"]
    )
    files = [rng.file(path) for path in paths]
    archive_store = [
        rng.file(path) for path in dict.fromkeys([*rng.paths(25), *list(paths)[:15]])
    ]
    archive_log = {
        path.rpartition("/")[2][:-3]: rng.file(path) | dict(file=path)
        for path in [*rng.paths(5), *(file["path"] for file in archive_store[5:])]
    }
    deleted_files = [rng.file(f"/vault/gone/{name}.md") for name in NAMES[:14]]
    endpoints = rng.choices(["completed", "completed", "tasks", "tasks", "other"], k=50)
    return dict(
        task_details=task_details,
        active_tasks=active_tasks + active_tasks[:4],
        completions=events + rng.sample(events, 20),
        completed_tasks_history=history,
        note_files=files,
        dirs=[
            dict(path=f"/vault{folder}")
            for folder in [*FOLDERS, "/old", "/empty", "/wor"]
        ],
        archive_store=archive_store,
        archived_notes=[
            row
            | dict(
                fname=name,
                todoist_id=rng.choice([None, None, None, rng.choice(IDS[20:])]),
                idle_time=61,
                archival_timestamp=rng.choice(FILE_TIMES[:3]),
            )
            for name, row in archive_log.items()
        ],
        prior_notes=rng.scan_rows(
            [
                *files[:20],
                *(rng.file(path) for path in list(paths)[20:30]),
                *deleted_files[:8],
            ],
            [None, *IDS[40:]],
        ),
        deleted_notes=rng.scan_rows(deleted_files[6:], IDS[28:]),
        api_responses=[
            dict(
                response_id=response_id,
                endpoint=endpoint,
                fetched_at=rng.choice(FILE_TIMES[:4]),
                body=rng.body(endpoint),
            )
            for response_id, endpoint in enumerate(endpoints)
        ],
    )
