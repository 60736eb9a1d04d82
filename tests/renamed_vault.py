"""Pure-Python reference vault that tracks note rename history and repairs links one at a time."""

import re
from collections import defaultdict
from datetime import datetime

LINK_PATTERN = re.compile(r"\[\[([^\r\n]*?)\]\]")


def get_note_name(path: str) -> str:
    return path.rpartition("/")[2].removesuffix(".md")


class RenamedVault:
    """Notes keyed by path. Each is a file record with a ``names`` history of (name, valid_from) pairs."""

    def __init__(self, files):
        self.notes = {}
        for file in files:
            self.add(file)

    def add(self, file, valid_from=datetime.min):
        folder, _, name = file["path"].rpartition("/")
        if name.endswith(".md") and "." not in folder:
            self.notes[file["path"]] = file | dict(
                names=[(get_note_name(name), valid_from)]
            )

    def rename(self, path, new_path, renamed_at):
        note = self.notes[new_path] = self.notes.pop(path) | dict(path=new_path)
        note["names"].append((get_note_name(new_path), renamed_at))

    def repaired(self) -> list[tuple]:
        """Return (path, changed link count, new text) for each note with links to repair."""
        intervals_by_name = defaultdict(list)
        for note in self.notes.values():
            end_times = [renamed_at for _, renamed_at in note["names"][1:]] + [
                datetime.max
            ]
            for (name, start), end in zip(note["names"], end_times):
                intervals_by_name[name].append(
                    (start, end, get_note_name(note["path"]))
                )

        def resolve_target(target, as_of):
            started = [
                (end, current_name)
                for start, end, current_name in intervals_by_name[target]
                if start <= as_of
            ]
            active_names = [
                current_name for end, current_name in started if end > as_of
            ]
            candidates = active_names or [
                current_name for end, current_name in started if end == max(started)[0]
            ]
            return candidates[0] if len(candidates) == 1 else target

        rows = []
        for path, note in self.notes.items():
            segments = LINK_PATTERN.split(note["text"] or "")
            n_changed = 0
            for i in range(1, len(segments), 2):
                target, separator, alias = segments[i].partition("|")
                new_target = resolve_target(target, note["mtime"])
                segments[i] = f"[[{new_target}{separator}{alias}]]"
                n_changed += new_target != target
            if n_changed:
                rows.append((path, n_changed, "".join(segments)))
        return rows
