"""A small synthetic dataset with many nulls, ties, duplicates and malformed values, for edge case tests."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from pollhouse import schemas
from tests.support import write_table

INPUT_TABLES = (
    schemas.EVENT_PAGES,
    schemas.STORY_RANKINGS,
    schemas.STORY_ITEMS,
    schemas.EVENT_RECORDS,
    schemas.STORY_RECORDS,
    schemas.EVENT_BATCH,
    schemas.STORY_BATCH,
    *schemas.STORED_TABLES,
)

EVENT_TYPES = ["PushEvent"] * 6 + [
    "PullRequestEvent",
    "IssuesEvent",
    "WatchEvent",
    "pushevent",
    "",
    " ",
    *"ABCDE",
]
LOGINS = [
    None,
    "",
    "Mirza",
    "mirzavel",
    "CAFÉ",
    "cafe\u0301",
    "solo",
    "\uff5e",
    "😀",
    "é" * 255,
]
LOGINS += ["vorlo-sync[bot]"] * 15 + [f"dev{i}" for i in range(25)]
REPO_NAMES = [
    None,
    None,
    "",
    "solo",
    "a/b/c",
    "/x",
    "o/",
    "O/hot",
    "😀/Cache-Kit",
    "\uff5e/z",
]
REPO_NAMES += ["o/hot"] * 30 + [f"org{i % 7}/r{i}" for i in range(60)]
TITLES = [
    "",
    "  ",
    "\t",
    "\u00a0\u3000",
    "\u200b",
    "\x1f padded\u2003",
    "QUERIES",
    "Café 😀",
    "a\nb",
    "plain",
    "plain",
]
URLS = [
    None,
    "",
    "self",
    "/x",
    "HTTP://a.example",
    "https://www.a.example:80?x=1",
    "http://https://b.example/x",
]
REPO_PATHS = ["o/hot", "o/hot/x?y", "o/hot#z", "o", "o/", "/x", "o?q/r", "no/such"]
URLS += [f"https://code.example/{path}" for path in REPO_PATHS]
URLS += [f"https://site{i}.example/" for i in range(15)]
SCORES = [
    None,
    -(2**31),
    2**31 - 1,
    -3,
    -2,
    0,
    1,
    1,
    1,
    2,
    3,
    9,
    10,
    49,
    50,
    99,
    100,
    199,
    200,
    499,
    500,
    500,
]
COUNTS = [None, 0, 0, 1, 3, 16, 23, 80, -7]
STORY_TYPES = ["story"] * 5 + ["show", "ask", "job", "Story", "", None]
NUMBER_TEXTS = [
    None,
    "",
    "7",
    "7",
    " 12 ",
    "12.7",
    "-3.9",
    ".5",
    "+4",
    "1e3",
    "n/a",
    "NaN",
]
NUMBER_TEXTS += ["2147483647.9", "2147483648"]
TIME_TEXTS = [
    None,
    "",
    "junk",
    "2025",
    "2025-02-30",
    "2025-03-09T25:00:00Z",
    "2025-03-09",
    "2025-03-09T02:30:00Z",
]
TIME_TEXTS += [
    "2025-03-09 02:30",
    "2025-03-09T23:59:59.999999-08:00",
    "2025-03-10T00:10:00.5+05:30",
]
UNIX_TIMES = [None, 0, -1, 1_741_487_400, 1_741_487_400, 1_741_487_400_000]
PAYLOADS = [
    None,
    {},
    {"z": [1, None, True], "a": {"b": 'say "é😀"\n'}},
    {"path": "C:\\uD83D"},
]
BROKEN_BODIES = [None, "", "null", "[]", '{"id": "1", "type": "story"}', "<html>"]
BROKEN_BODIES += ['[{"id": "1"}, {"id', "[1, 2] and more"]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    factory = _RecordFactory(seed)
    poll_ids = range(0, 24 * 20_000, 20_000)
    tables = {
        schemas.EVENT_PAGES: factory.saved(
            factory.page(poll_id, i) for poll_id in poll_ids for i in range(5)
        ),
        schemas.STORY_RANKINGS: factory.saved(
            factory.ranking(poll_id) for poll_id in poll_ids
        ),
        schemas.STORY_ITEMS: factory.saved(
            factory.item(poll_id, i) for poll_id in poll_ids for i in range(290, 320)
        ),
        schemas.EVENT_RECORDS: [factory.event_record(seq) for seq in range(300)],
        schemas.STORY_RECORDS: [factory.story_record(seq) for seq in range(300)],
        schemas.EVENT_BATCH: [factory.batch_event(seq) for seq in range(120)],
        schemas.STORY_BATCH: [factory.batch_story(seq) for seq in range(120)],
        schemas.EVENTS: [factory.event(str(event_id)) for event_id in range(1500)],
        schemas.REPOS: [factory.repo(repo_id) for repo_id in range(90)],
        schemas.STORIES: [factory.story(hn_id) for hn_id in range(300)],
        schemas.AUDIT_LOG: [factory.run(run_id) for run_id in range(130)],
    }
    for spec, records in tables.items():
        factory.shuffle(records)
        write_table(data_dir, spec, records[::2])
        write_table(data_dir, spec, records[1::2])


class _RecordFactory(random.Random):
    def pick(self, **choices_by_field) -> dict:
        return {
            name: self.choice(choices) for name, choices in choices_by_field.items()
        }

    def rarely(self, probability: float, rare_value, default):
        return rare_value if self.random() < probability else default

    def time(self) -> datetime | None:
        """Sample a nullable timestamp from a small set to produce ties. Includes New York's DST gap on 9 March."""
        day = self.randrange(33)
        hour = self.choice([0, 2, 2, 2, 23])
        minute = self.choice([0, 5, 30])
        offset = timedelta(days=day, hours=hour, minutes=minute)
        return self.rarely(
            0.05,
            None,
            datetime(2025, 2, 27)
            + offset
            + timedelta(microseconds=self.choice([0, 0, 1])),
        )

    def saved(self, responses) -> list[dict]:
        return [
            copy
            for response in responses
            for copy in [response] * self.choice([0, *[1] * 9, 2, 3])
        ]

    def body(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        return self.rarely(0.15, self.choice(BROKEN_BODIES), text)

    def sparse(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() > 0.05}

    def raw_event(self) -> dict:
        login = self.rarely(0.01, "x" * 256, self.choice(LOGINS))
        return self.pick(
            id=[None, "", "0", " 1", *map(str, range(1470, 1560))],
            type=[None, *EVENT_TYPES],
            actor=[None, {"id": None, "login": login}, {"id": 1, "login": login}],
            repo=[None, *[{"id": 2**40, "name": self.choice(REPO_NAMES)}] * 3],
            public=[None, True, False],
            created_at=TIME_TEXTS,
        )

    def page(self, poll_id: int, page_number: int) -> dict:
        events = [
            self.sparse(self.raw_event() | self.pick(payload=PAYLOADS, extra=[[1]]))
            for _ in range(8)
        ]
        events[3] = self.rarely(
            0.3, self.choice([None, 5, "text", {"id": 1530, "type": "A"}]), events[3]
        )
        return {
            "poll_id": poll_id,
            "page": page_number,
            "fetched_at": datetime(2025, 4, 1),
            "body": self.body(events),
        }

    def ranking(self, poll_id: int) -> dict:
        ids = self.choices(
            [None, "300", 300.5, *range(288, 320)], k=self.choice([5, 40, 40, 260])
        )
        return {
            "poll_id": poll_id,
            "fetched_at": self.time() or datetime(2025, 4, 1),
            "body": self.body(ids),
        }

    def item(self, poll_id: int, item_id: int) -> dict:
        fields = self.pick(
            id=[*[item_id] * 12, str(item_id), None, 0, 300],
            type=STORY_TYPES,
            title=[None, *TITLES],
            url=URLS,
            score=[*[5] * 6, 5.7, "6", None, 99_999_999_999, 12345678.5],
            descendants=[*[1] * 6, "n/a"],
            time=UNIX_TIMES,
            by=[self.rarely(0.02, "x" * 256, self.choice(LOGINS))],
        )
        return {
            "poll_id": poll_id,
            "item_id": item_id,
            "body": self.body(self.sparse(fields)),
        }

    def event_record(self, seq: int) -> dict:
        return self.raw_event() | self.pick(
            seq=[seq], batch_id=[1, 1, 2, 3], payload=[None, "", "{}", '{"a":"😀"}']
        )

    def story_record(self, seq: int) -> dict:
        return self.pick(
            seq=[seq],
            batch_id=[1, 1, 2, 3],
            id=[None, *range(-2, 90)],
            type=STORY_TYPES,
            title=[None, *TITLES],
            url=URLS,
            score=NUMBER_TEXTS,
            by_user=LOGINS,
            descendants=NUMBER_TEXTS,
            unix_time=UNIX_TIMES,
        )

    def event(self, event_id: str | None) -> dict:
        fields = self.pick(
            event_type=EVENT_TYPES,
            actor_login=LOGINS,
            repo_name=REPO_NAMES,
            public=[None, True, False],
        )
        return fields | {
            "event_id": event_id,
            "created_at": self.time(),
            "ingested_at": self.time(),
        }

    def story(self, hn_id: int | None) -> dict:
        fields = self.pick(
            title=TITLES,
            url=URLS,
            score=SCORES,
            author=LOGINS,
            comment_count=COUNTS,
            story_type=STORY_TYPES,
        )
        return fields | {
            "hn_id": hn_id,
            "time_posted": self.time(),
            "ingested_at": self.time(),
        }

    def batch_event(self, seq: int) -> dict:
        bad_field = self.choice(
            [
                {"event_type": None},
                {"event_type": "x" * 65},
                {"actor_login": "é" * 256},
                {"repo_name": "x" * 513},
            ]
        )
        event_id = self.choice(
            [None, "", "😀" * 64, "x" * 65, *map(str, range(1490, 1515))]
        )
        return self.event(event_id) | {"seq": seq} | self.rarely(0.2, bad_field, {})

    def batch_story(self, seq: int) -> dict:
        bad_field = self.choice(
            [{"title": None}, {"author": "é" * 256}, {"story_type": "x" * 33}]
        )
        return (
            self.story(self.choice([None, *range(290, 315)]))
            | {"seq": seq}
            | self.rarely(0.2, bad_field, {})
        )

    def repo(self, repo_id: int) -> dict:
        return self.pick(
            repo_id=[repo_id],
            repo_name=REPO_NAMES[2:],
            language=[None, "", "Python", "python", "python ", "Go"],
            stars=[None, 100, 101, 101, 500],
            updated_at=[None, datetime(2024, 1, 1), datetime(2025, 1, 1)],
        )

    def run(self, run_id: int) -> dict:
        return self.pick(
            id=[run_id],
            pipeline=["github_events", "hn_stories"],
            source=["api"],
            records_fetched=COUNTS,
            records_inserted=COUNTS,
            status=[None, "success", "success", "failed", "running", "Success"],
            error_message=[None, "two\nlines"],
            started_at=[self.time()],
            finished_at=[self.time()],
        )
