"""Property test: loading polls in batches of any size matches sequential upserts into a dictionary."""

from hypothesis import given, settings
from hypothesis import strategies as st

from pollhouse.ingestion.audit import read_poll_audit
from pollhouse.ingestion.polls import load_story_polls
from pollhouse.schemas import STORIES, STORY_ITEMS, STORY_RANKINGS
from pollhouse.storage.scratch import new_folder
from pollhouse.storage.warehouse import Warehouse
from tests.support import item, ranking, collect_sorted, make_table_df

OVERLONG = "x" * 256

STORY_OBSERVATIONS = st.fixed_dictionaries(
    {
        "id": st.integers(1, 6),
        "title": st.sampled_from(["a", "b", "c", " "]),
        "score": st.integers(-2, 9),
        "by": st.sampled_from([*["ann", None] * 8, OVERLONG]),
    }
)
POLLS = st.lists(
    st.lists(STORY_OBSERVATIONS, min_size=1, max_size=5), min_size=8, max_size=12
)


def simulate_sequential_upserts(polls):
    """Return each story's final title, author and score, and the insert and update counts for each poll."""
    table, counts = {}, []
    for poll in polls:
        deduplicated = {record["id"]: record for record in reversed(poll)}
        loaded = {
            key: record
            for key, record in deduplicated.items()
            if record["title"] != " "
        }
        if OVERLONG in [record["by"] for record in loaded.values()]:
            loaded = {}
        counts.append(
            (len(loaded.keys() - table.keys()), len(loaded.keys() & table.keys()))
        )
        table |= {
            key: table.get(key, record) | {"score": record["score"]}
            for key, record in loaded.items()
        }
    return (
        sorted(
            (key, row["title"], row["by"], row["score"]) for key, row in table.items()
        ),
        counts,
    )


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(polls=POLLS, first_run_ends=st.integers(3, 8), replayed=st.integers(0, 3))
def test_overlapping_loads_match_sequential_upserts(
    spark, polls, first_run_ends, replayed
):
    rankings = [
        ranking(poll_id, list(range(len(poll)))) for poll_id, poll in enumerate(polls)
    ]
    items = [
        item(poll_id, position, **record)
        for poll_id, poll in enumerate(polls)
        for position, record in enumerate(poll)
    ]
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    for batch in (rankings[:first_run_ends], rankings[first_run_ends - replayed :]):
        load_story_polls(
            warehouse,
            make_table_df(spark, STORY_RANKINGS, batch),
            make_table_df(spark, STORY_ITEMS, items),
        )

    expected_stories, expected_counts = simulate_sequential_upserts(polls)
    assert (
        collect_sorted(warehouse.read(STORIES), "hn_id", "title", "author", "score")
        == expected_stories
    )
    audit_rows = collect_sorted(
        read_poll_audit(warehouse), "poll_id", "records_inserted", "records_skipped"
    )
    assert audit_rows == [
        (poll_id, *counts) for poll_id, counts in enumerate(expected_counts)
    ]
