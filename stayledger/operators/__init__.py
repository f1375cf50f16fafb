"""DataFrame operators for constraints, table updates, ordering, calendars and graphs."""
