"""Names, keys, column limits and declared schemas for all tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOND, SHARE = "bond", "share"
# Listed in the order the daily run merges them.
ASSET_CLASSES = (BOND, SHARE)

BOND_FEEDS = ("bond_main", "bond_evening")
SHARE_FEEDS = ("share_main", "share_morning", "share_evening")
FEEDS = BOND_FEEDS + SHARE_FEEDS
FEEDS_BY_CLASS = {BOND: BOND_FEEDS, SHARE: SHARE_FEEDS}

LISTINGS = "board_listings"
REGISTER = "session_register"
HISTORY = "session_history"
CALENDAR = "trading_calendar"

# Keys are compared exactly, using null-safe equality.
SESSION_KEY = ("securityid", "boardid", "tradingsession", "id_iss")
CLASS_SESSION_KEY = ("asset_class", *SESSION_KEY)
FEED_SESSION_KEY = ("feed", *SESSION_KEY)
LISTING_KEY = ("securityid", "boardid")
JOB_KEY = ("owner", "job_name")
# The history table has no unique key: a session may be archived any number of times.
UNIQUE_KEYS = {REGISTER: SESSION_KEY, HISTORY: ()}

ATTRIBUTES = ("shortname", "typecode", "matdate")
LISTING_ATTRIBUTES = ("is_traded", "listed_from", "listed_till")
SESSION_VALUES = (
    *ATTRIBUTES,
    "begin_session_date",
    "end_session_date",
    "max_lasttradedate",
    "max_dayoftrade",
    *LISTING_ATTRIBUTES,
)
AUDIT_COLUMNS = ("add_date", "update_date")

# Output column order, which keeps the session key columns adjacent.
FEED_COLUMNS = (*SESSION_KEY, *ATTRIBUTES, "dt", "lasttradedate", "loaded_at")
SESSION_COLUMNS = (*SESSION_KEY, *SESSION_VALUES)
REGISTER_COLUMNS = ("id", *SESSION_COLUMNS, *AUDIT_COLUMNS)
HISTORY_COLUMNS = ("id", "register_id", *SESSION_COLUMNS, *AUDIT_COLUMNS, "dt")

# Trading session numbers. Older rows use null for the results session.
MORNING_SESSION = 0
MAIN_SESSION = 1
EVENING_SESSION = 2
RESULTS_SESSION = 3

# Register column limits: length in UTF-8 bytes for strings, absolute value for numbers.
MAX_BYTES = {"securityid": 15, "boardid": 10, "shortname": 200, "typecode": 25}
MAX_MAGNITUDE = {"id_iss": 9_999_999_999, "tradingsession": 9}
MAX_ID = 9_999_999_999
# Limits for the numeric columns that do not come from the feeds.
MAX_STORED_MAGNITUDE = {"id": MAX_ID, "register_id": MAX_ID, "is_traded": 9}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE, _INSTANT = DateType(), TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _required(name: str, data_type: DataType, description: str) -> StructField:
    return StructField(name, data_type, False, {"comment": description})


def _nullable_field(name: str, data_type: DataType, description: str) -> StructField:
    return StructField(name, data_type, True, {"comment": description})


_SESSION_FIELDS = [
    _required(
        "securityid", _TEXT, "Code under which the exchange publishes the security"
    ),
    _required("boardid", _TEXT, "Trading board"),
    _required("id_iss", _LONG, "Issue id of the security on that board"),
    _nullable_field(
        "shortname", _TEXT, "Name of the security on its first published day"
    ),
    _nullable_field(
        "tradingsession", _INT, "0 morning, 1 main, 2 evening, 3 or null day results"
    ),
    _nullable_field(
        "typecode", _TEXT, "Kind of the security on its first published day"
    ),
    _nullable_field("matdate", _DATE, "Maturity; null for shares and perpetual bonds"),
    _nullable_field(
        "begin_session_date", _DATE, "First day on which the session was published"
    ),
    _nullable_field(
        "end_session_date",
        _DATE,
        "Day it ended by maturity or silence; null while open",
    ),
    _nullable_field("max_lasttradedate", _DATE, "Latest day with a deal; bonds only"),
    _nullable_field(
        "max_dayoftrade", _DATE, "Latest day on which the session was published"
    ),
    _nullable_field(
        "is_traded", _INT, "1 if the listing marks the security as traded, else 0"
    ),
    _nullable_field("listed_from", _DATE, "Start of the listing on the board"),
    _nullable_field(
        "listed_till", _DATE, "End of the listing on the board; null if it has none"
    ),
    _required("add_date", _INSTANT, "Time of the run that inserted the register row"),
    _required(
        "update_date", _INSTANT, "Time of the latest run that stamped the register row"
    ),
]

REGISTER_SCHEMA = StructType(
    [_required("id", _LONG, "Row id, never reused"), *_SESSION_FIELDS]
)

HISTORY_SCHEMA = StructType(
    [
        _required("id", _LONG, "Row id of the archived copy, never reused"),
        _required("register_id", _LONG, "Id of the register row that was copied"),
        *_SESSION_FIELDS,
        _required("dt", _INSTANT, "Time of the run that archived the copy"),
    ]
)

BOND_FEED_SCHEMA = StructType(
    [
        _nullable_field(
            "securityid", _TEXT, "Code under which the exchange publishes the security"
        ),
        _nullable_field("boardid", _TEXT, "Trading board"),
        _nullable_field(
            "tradingsession",
            _INT,
            "0 morning, 1 main, 2 evening, 3 or null day results",
        ),
        _nullable_field("id_iss", _LONG, "Issue id of the security on that board"),
        _nullable_field("shortname", _TEXT, "Name of the security on that day"),
        _nullable_field("typecode", _TEXT, "Kind of the security on that day"),
        _nullable_field(
            "matdate", _DATE, "Maturity as known on that day; null for perpetual bonds"
        ),
        _nullable_field("dt", _DATE, "Trading day"),
        _nullable_field("lasttradedate", _DATE, "Day of the latest deal"),
        _nullable_field("loaded_at", _INSTANT, "Time at which the row arrived"),
    ]
)
BOND_ONLY_COLUMNS = ("matdate", "lasttradedate")
SHARE_FEED_SCHEMA = StructType(
    [field for field in BOND_FEED_SCHEMA if field.name not in BOND_ONLY_COLUMNS]
)

SCHEMAS = {
    **dict.fromkeys(BOND_FEEDS, BOND_FEED_SCHEMA),
    **dict.fromkeys(SHARE_FEEDS, SHARE_FEED_SCHEMA),
    LISTINGS: _build_schema(
        secid=_TEXT, boardid=_TEXT, is_traded=_INT, listed_from=_DATE, listed_till=_DATE
    ),
    REGISTER: REGISTER_SCHEMA,
    HISTORY: HISTORY_SCHEMA,
    CALENDAR: _build_schema(calendar_day=_DATE, day_kind=_TEXT, holiday_name=_TEXT),
    "scheduler_jobs": _build_schema(
        job_name=_TEXT,
        owner=_TEXT,
        start_date=_INSTANT,
        repeat_interval=_TEXT,
        last_start_date=_INSTANT,
        next_run_date=_INSTANT,
        enabled=_TEXT,
        run_count=_LONG,
        failure_count=_LONG,
    ),
    "job_log": _build_schema(
        log_id=_LONG,
        owner=_TEXT,
        job_name=_TEXT,
        log_date=_INSTANT,
        status=_TEXT,
        additional_info=_TEXT,
    ),
    "job_run_details": _build_schema(
        log_id=_LONG,
        req_start_date=_INSTANT,
        actual_start_date=_INSTANT,
        run_seconds=_LONG,
        cpu_ms=_LONG,
        error_code=_INT,
        session_id=_TEXT,
    ),
}
