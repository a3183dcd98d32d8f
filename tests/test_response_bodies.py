"""Tests for malformed JSON response bodies and values that must be preserved verbatim. All data is synthetic."""

from pollhouse.schemas import EVENT_PAGES, STORY_ITEMS, STORY_RANKINGS
from pollhouse.sources.event_feed import poll_events
from pollhouse.sources.story_feed import ranked_ids, top_stories
from tests.support import page, ranking, collect_sorted, make_table_df


def test_json_body_with_trailing_content_returns_no_rows(spark):
    bodies = [
        '[1,2],"next":3',
        '[1,2],"complete":true} junk',
        '[1],"value":[9]',
        '[1],"mark":0} junk',
        "[1]}",
    ]
    assert (
        collect_sorted(
            ranked_ids(
                make_table_df(
                    spark, STORY_RANKINGS, map(ranking, range(len(bodies)), bodies)
                )
            )
        )
        == []
    )
    assert (
        collect_sorted(
            poll_events(
                make_table_df(
                    spark, EVENT_PAGES, [page(1, 1, '[{"id":"1","type":"A"}],"next":2')]
                )
            )
        )
        == []
    )
    items = [
        {
            "poll_id": 1,
            "item_id": 1,
            "body": '{"id":1,"type":"story","title":"t"},"score":4',
        }
    ]
    rankings = make_table_df(spark, STORY_RANKINGS, [ranking(1, [1])])
    assert (
        collect_sorted(top_stories(rankings, make_table_df(spark, STORY_ITEMS, items)))
        == []
    )


def test_element_with_duplicate_key_is_skipped_without_affecting_others(spark):
    rankings = [
        ranking(1, '[{"a":1,"a":2},5,"6",7.5,"\\"}",8]'),
        ranking(2, '[{"a":1,"a"},5]'),
    ]
    actual = ranked_ids(make_table_df(spark, STORY_RANKINGS, rankings))
    assert collect_sorted(actual, "poll_id", "position", "item_id") == [
        (1, 2, 5),
        (1, 6, 8),
    ]


def test_payloads_preserve_number_formatting(spark):
    numbers = ["12345678.5", "0.0001", "1705312800.123", "1.50", "1e3", "-2.5E-7", "-0"]
    numbers += ["0.12345678901234567890", "2.5"]
    payloads = [
        f'{{"n":[{number},true,null],"text":"é \\":{number}"}}' for number in numbers
    ] + numbers
    pages = [
        page(poll_id, 1, f'[{{"id": 7, "payload": {payload}}}, null]')
        for poll_id, payload in enumerate(payloads)
    ]
    pages = make_table_df(spark, EVENT_PAGES, pages)
    assert collect_sorted(poll_events(pages), "poll_id", "payload", "id") == [
        (*pair, "7") for pair in enumerate(payloads)
    ]
    sizes = collect_sorted(
        poll_events(pages, keep_payload=False), "poll_id", "payload_size"
    )
    assert sizes == list(enumerate(map(len, payloads)))
