SELECT poll_id, position, item_id, id, type, title, url, by_user FROM $polled_story_records
