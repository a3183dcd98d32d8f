SELECT poll_id, position, item_id FROM $ranking_places WHERE position <= 100
