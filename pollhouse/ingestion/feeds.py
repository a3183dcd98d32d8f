"""Names, tables and validation rules for the event and story feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pollhouse.functions.text import WHITE_SPACE
from pollhouse.schemas import (
    EVENT_PAGES,
    EVENTS,
    STORIES,
    STORY_ITEMS,
    STORY_RANKINGS,
    TableSpec,
)


@dataclass(frozen=True)
class Feed:
    """Configuration for a feed. Predicates and messages are SQL expressions evaluated on a raw record.

    Attributes:
        name: Feed name used in validation reports and as ``pipeline`` in the audit log.
        origin: Value of ``source`` in the audit log.
        responses: Landing tables of saved responses. The first has a row for every poll.
        table: Target warehouse table.
        mutable: Columns to update when the key already exists. Empty for insert-only feeds.
        lacks_id: Predicate matching records without a usable id.
        defect: Predicate matching records with invalid content.
        defect_reason: Reason code for records that match ``defect``.
        messages: Error message expressions keyed by reason code. Not every reason has one.
    """

    name: str
    origin: str
    responses: tuple[TableSpec, ...]
    table: TableSpec
    mutable: tuple[str, ...]
    lacks_id: str
    defect: str
    defect_reason: str
    messages: Mapping[str, str]


EVENT_FEED = Feed(
    name="github_events",
    origin="github_api",
    responses=(EVENT_PAGES,),
    table=EVENTS,
    mutable=(),
    lacks_id="nvl(id, '') = ''",
    defect="nvl(type, '') = ''",
    defect_reason="missing_type",
    messages={
        "missing_id": "'Missing event id'",
        "missing_type": "'Missing event_type for id=' || id",
    },
)

STORY_FEED = Feed(
    name="hn_stories",
    origin="hackernews_api",
    responses=(STORY_RANKINGS, STORY_ITEMS),
    table=STORIES,
    mutable=("score", "comment_count", "ingested_at"),
    lacks_id="nvl(id, 0) = 0",
    defect=f"nvl(title, '') NOT RLIKE r'[^{WHITE_SPACE}]'",
    defect_reason="empty_title",
    messages={"empty_title": "'Empty title for id=' || string(id)"},
)
