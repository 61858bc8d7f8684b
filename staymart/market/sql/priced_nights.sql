SELECT city, snapshot_date, listing_id, calendar_date, price FROM calendar WHERE price > 0
