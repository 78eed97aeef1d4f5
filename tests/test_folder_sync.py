"""Silver in step with a folder whose files come, change and go. The people in these files are made up."""

from __future__ import annotations

import os

from lakelayers.plans import folder_sync
from lakelayers.sources import snapshots

HEADER = "name,email,phone,age,salary,address,signup_date,status\n"


def line(name: str, email: str) -> str:
    return f"{name},{email},,30,100,x,2024-01-02,active\n"


def test_files_hand_emails_over_and_unchanged_files_are_not_read(spark, tmp_path):
    folder, root = tmp_path / "in", str(tmp_path / "lake")
    (folder / "deep").mkdir(parents=True)

    def put(name: str, *lines: str) -> None:
        (folder / name).write_text(HEADER + "".join(lines))

    def load() -> tuple[dict, dict]:
        changes = {r["file"].rsplit("/", 1)[1]: r["change"] for r in folder_sync.sync(spark, str(folder), root).collect()}
        return changes, {r["email"]: r["name"] for r in snapshots.read(spark, root, "silver", "silver_users").collect()}

    assert load() == ({}, {})
    put("b.csv", line("Bea", "a@x.org"), line("Ben", "b@x.org"), line("Late", "b@x.org"))
    put("c.csv", line("Cid", "a@x.org"), line("Cleo", "c@x.org"))
    assert load() == ({"b.csv": "added", "c.csv": "added"}, {"a@x.org": "Bea", "b@x.org": "Ben", "c@x.org": "Cleo"})

    put("a.csv", line("Ada", "a@x.org"))                     # an earlier file takes an email over
    times = os.stat(folder / "c.csv")
    put("c.csv", line("Xxx", "a@x.org"), line("Xxxx", "c@x.org"))
    os.utime(folder / "c.csv", ns=(times.st_atime_ns, times.st_mtime_ns))     # looks unchanged, so it must not be read
    changes, users = load()
    assert changes == {"a.csv": "added", "b.csv": "kept", "c.csv": "kept"}
    assert users == {"a@x.org": "Ada", "b@x.org": "Ben", "c@x.org": "Cleo"}

    (folder / "a.csv").unlink()
    put("b.csv", line("Bo", "d@x.org"))
    changes, users = load()
    assert changes == {"a.csv": "removed", "b.csv": "changed", "c.csv": "kept"}
    assert users == {"a@x.org": "Cid", "c@x.org": "Cleo", "d@x.org": "Bo"}
