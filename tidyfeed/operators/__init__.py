"""``DataFrame -> DataFrame`` operators: cleaning, reshaping, calendars, manifests and incremental loads."""
