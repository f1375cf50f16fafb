"""Stable row outcome codes for grouping and alerting."""

ACCEPTED = "accepted"

# Checks specific to booking requests, in evaluation order.
INVALID_DATES = "invalid_dates"
USER_NOT_FOUND = "user_not_found"
PROPERTY_NOT_FOUND = "property_not_found"

# A message or dump line cannot be parsed into fields.
MALFORMED = "malformed"
INVALID_ENCODING = "invalid_encoding"
WRONG_FIELD_COUNT = "wrong_field_count"

# Checks on every inserted or updated row, in evaluation order.
INVALID_VALUE = "invalid_value"
TOO_LONG = "too_long"
RATING_OUT_OF_RANGE = "rating_out_of_range"
NOT_NULL = "not_null"
DUPLICATE_KEY = "duplicate_key"
FOREIGN_KEY = "foreign_key"
STILL_REFERENCED = "still_referenced"

# A statement references a table or column that does not exist.
UNKNOWN_TABLE = "unknown_table"
UNKNOWN_COLUMN = "unknown_column"

# The row to update or delete does not exist.
NOT_FOUND = "not_found"
# The row is valid, but another row in the same statement failed validation.
ROLLED_BACK = "rolled_back"
# The row arrived after the rest of its statement was committed or rejected.
STATEMENT_CLOSED = "statement_closed"
# The message is applied by event time, but its ``sent_at`` timestamp is missing.
UNDATED = "undated"
