SELECT * FROM {{poll_entries(station_feeds)}}
