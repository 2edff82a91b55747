"""Spark reader and writer options for standard CSV that round-trips any string unchanged."""

WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    # An unquoted empty field is always NULL. A sentinel that never occurs in the data preserves "" as an empty string.
    "nullValue": "\0",
}

# Validate each file's header against the declared schema; Spark would otherwise assign columns by position.
DECLARED_READ_OPTIONS = {**READ_OPTIONS, "enforceSchema": False}
