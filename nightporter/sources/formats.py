"""Reader and writer options for lossless CSV and JSON Lines round trips.

The one exception is the NUL character, which Spark drops from a quoted CSV field.
"""

# CSV quoting follows RFC 4180. Null is written as an empty field, and an empty string as "".
_CSV_OPTIONS = {"header": "true", "escape": '"'}
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS
    | _MICROSECOND_TIMESTAMP_OPTIONS
    | {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
    },
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
}

# Text formats carry no schema, so use the declared one and fail on the first malformed record.
READ_OPTIONS = {
    "csv": _CSV_OPTIONS
    | {
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "multiLine": "true",
        # Empty fields are always read as null. This sentinel stops a quoted "" becoming null too.
        "nullValue": "\uffff\uffff",
    },
    "json": {"mode": "FAILFAST"},
}
