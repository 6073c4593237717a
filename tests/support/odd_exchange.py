"""Generate a small synthetic exchange dataset of edge cases, including invalid values.

Values are sampled from short lists clustered around each limit and deadline, so ties, duplicates,
nulls and keys shared between feeds occur frequently.
"""

from datetime import timedelta
from itertools import product
from random import Random

from sessionbook.schemas import BOND_FEEDS, FEEDS, SESSION_KEY
from tests.support.rows import at, day

# The last two codes sort differently by UTF-8 bytes than by UTF-16 code units.
_CODES = [
    *"ABCDEFGHIJKLMNOPQRSTUVW",
    "a",
    " A",
    "QLUMO",
    "Ж" * 7 + "x",
    "￮",
    "\U0001f4c8",
]
_BOARDS = ["KSNG", "MAIN", "main", "TEN_BYTES_"]
_NAMES = [None, "", "Alfa", "alfa", "Бета", "я" * 100]
_TYPES = [None, "note", "пай"]
_NEAR_DAY_OFFSETS = [None, -30, -5, -4, -3, -2, -1, 0, 1, 30]
_CORRUPTIONS = [
    {"securityid": ""},
    {"securityid": "Ж" * 8},
    {"boardid": ""},
    {"boardid": "ELEVEN_BYTE"},
    {"id_iss": None},
    {"id_iss": 10**10},
    {"id_iss": -(2**63)},
    {"tradingsession": -99},
    {"tradingsession": 10},
    {"shortname": "я" * 101},
    {"typecode": "t" * 26, "id_iss": None},
    {"dt": None},
    {"dt": day(-365)},
    {"dt": day(360)},
]
# Delay from the start of the trading day to the row's load time, as (hours, microseconds).
_ARRIVAL_DELAYS = [
    (10, 0),
    (29, 0),
    (29, 0),
    (29, 0),
    (34, 0),
    (34, 1),
    (53, 0),
    (53, 1),
    (250, 500_000),
]
_HOT_KEY = ("QLUMO", "KSNG", None, 1)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = Random(seed)
    keys = [dict(zip(SESSION_KEY, values)) for values in _random_keys(rng)]
    register = [
        {"id": 3 * index + 1, **_random_register_row(rng, key)}
        for index, key in enumerate([keys[0], *rng.sample(keys[1:], 130)])
    ]
    tables = {
        **_random_feeds(rng, keys[:-10]),
        "board_listings": _random_listings(rng),
        "session_register": register,
        "session_history": _random_history(rng, register),
        **_random_scheduler_tables(rng),
        "trading_calendar": _random_calendar(rng),
    }
    for index, row in enumerate(tables["session_history"][:40]):
        archived_at = at(-1, *rng.choice([(0, -1), (0, 0), (10, 0), (24, -1), (24, 0)]))
        tables["session_history"].append(
            {**row, "id": 10_000 + index, "dt": archived_at}
        )
    return tables


def _random_keys(rng: Random) -> list[tuple]:
    keys = {_HOT_KEY: None}
    while len(keys) < 170:
        code = rng.choice(_CODES)
        issue_id = _CODES.index(code) + rng.choice([0] * 9 + [1, 9_999_999_000])
        keys[code, rng.choice(_BOARDS), rng.choice([None, 0, 1, 2, 3, 7]), issue_id] = (
            None
        )
    return list(keys)


def _random_near_day(rng: Random):
    return day(rng.choice(_NEAR_DAY_OFFSETS))


def _random_attributes(rng: Random) -> dict:
    return {
        "shortname": rng.choice(_NAMES),
        "typecode": rng.choice(_TYPES),
        "matdate": _random_near_day(rng),
    }


def _random_feeds(rng: Random, keys: list[dict]) -> dict[str, list[dict]]:
    feeds = {feed: [] for feed in FEEDS}
    for key in keys:
        latest = rng.choice([-70, -12, -9, -5, -4, -3, -2, -1])
        offsets = [
            latest,
            *(latest - rng.randrange(rng.choice([3, 9, 20])) for _ in range(8)),
        ]
        offsets = offsets[: rng.randint(1, 9)]
        default_attrs = _random_attributes(rng)
        feed_sets = [*([feed] for feed in FEEDS), BOND_FEEDS, rng.sample(FEEDS, 3)]
        for feed in rng.choice(feed_sets):
            feeds[feed] += [
                _random_feed_row(rng, key, default_attrs, offset) for offset in offsets
            ]
    for rows in feeds.values():
        for _ in range(len(rows) // 2):
            row = _random_feed_row(
                rng, keys[0], {}, rng.choice([-14, -13, -13, -13, -7, -2])
            )
            row["loaded_at"] += timedelta(hours=rng.randrange(4))
            rows.append(row)
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return feeds


def _random_feed_row(rng: Random, key: dict, default_attrs: dict, offset: int) -> dict:
    return {
        **key,
        **(default_attrs if rng.random() < 0.7 else _random_attributes(rng)),
        "dt": day(offset),
        "lasttradedate": day(rng.choice([None, None, None, -30, offset])),
        "loaded_at": at(offset, *rng.choice(_ARRIVAL_DELAYS)),
        **(rng.choice(_CORRUPTIONS) if rng.random() < 0.08 else {}),
    }


def _random_listing_attributes(rng: Random) -> dict:
    return {
        "is_traded": rng.choice([None, 0, 1, 1, 2]),
        "listed_from": day(rng.choice([None] * 8 + [-30, -5])),
        "listed_till": day(rng.choice([None] * 8 + [-9, -3])),
    }


def _random_listings(rng: Random) -> list[dict]:
    pairs = [
        (rng.choice([*_CODES, None]), rng.choice([*_BOARDS, None])) for _ in range(110)
    ]
    rows = [
        {"secid": code, "boardid": board, **_random_listing_attributes(rng)}
        for code, board in pairs + [_HOT_KEY[:2]] * 20
    ]
    return rows + rng.sample(rows, 15)


def _random_register_row(rng: Random, key: dict) -> dict:
    timestamps = [
        at(-70),
        at(-2),
        at(-2, 0, 1),
        at(-1),
        at(-1, 10),
        at(-1, 10),
        at(0, 0, -1),
        at(0),
    ]
    return {
        **key,
        **_random_attributes(rng),
        **_random_listing_attributes(rng),
        "begin_session_date": day(rng.choice([None, -200, -30, -30, -4, 1])),
        "end_session_date": day(rng.choice([None, None, None, -30, -5, -4])),
        "max_lasttradedate": day(rng.choice([None, None, -30, -1])),
        "max_dayoftrade": day(rng.choice([None, -30, -5, -4, -3, -2, -1])),
        "add_date": rng.choice([at(-200), at(-59), at(-59, 0, 1), at(-1, 10)]),
        "update_date": rng.choice(timestamps),
    }


def _random_history(rng: Random, register: list[dict]) -> list[dict]:
    source_rows = rng.choices(register, k=90) + register[:1] * 45
    run_times = [
        at(-60),
        at(-59),
        at(-59, 0, 1),
        at(-12, 5),
        at(-12, 10),
        at(-6, 10),
        at(-2, 5),
    ]
    history_rows = [
        {
            **_random_register_row(
                rng, {name: source_row[name] for name in SESSION_KEY}
            ),
            "register_id": source_row["id"] + rng.choice([0] * 20 + [1, 3]),
            "dt": rng.choice(run_times),
        }
        for source_row in source_rows
    ]
    history_rows += rng.sample(history_rows, 10)
    ids = rng.sample(range(1, 10**9), len(history_rows))
    return [{**row, "id": row_id} for row, row_id in zip(history_rows, ids)]


def _random_calendar(rng: Random) -> list[dict]:
    """Return calendar rows with missing, duplicate and conflicting dates."""
    kinds = ["trading"] * 4 + ["weekend", "holiday", "Trading"]
    offsets = rng.choices(range(-35, 5), k=60)
    return [
        {"calendar_day": day(offset), "day_kind": rng.choice(kinds)}
        for offset in offsets
    ]


def _random_scheduler_tables(rng: Random) -> dict[str, list[dict]]:
    def random_timestamp():
        hours = rng.choice([0, 10, 24])
        microseconds = rng.choice([-1, 0, 600_000])
        return (
            at(rng.randint(-12, 1), hours, microseconds) if rng.random() < 0.9 else None
        )

    job_keys = list(product(("DATA", "data"), ("LOAD", "CHECK", "SEND", "IDLE")))
    jobs = [
        {
            "owner": owner,
            "job_name": job,
            "repeat_interval": rng.choice(
                ["FREQ=DAILY; BYHOUR=10"] * 5 + ["FREQ=WEEKLY", None]
            ),
            "enabled": rng.choice(["TRUE"] * 6 + ["FALSE", None]),
            "start_date": random_timestamp(),
            "last_start_date": random_timestamp(),
            "next_run_date": random_timestamp(),
            "run_count": rng.choice([None, 12]),
        }
        for owner, job in job_keys
    ]
    log_keys = (
        [key for key in job_keys if key[1] != "IDLE"]
        + [job_keys[0]] * 3
        + [(None, "LOAD")]
    )
    log = [
        {
            "log_id": log_id,
            **dict(zip(("owner", "job_name"), rng.choice(log_keys))),
            "log_date": random_timestamp(),
            "status": rng.choice(["SUCCEEDED", "SUCCEEDED", "FAILED", "STOPPED", None]),
            "additional_info": rng.choice([None, "first line\nsecond line"]),
        }
        for log_id in range(110)
    ]
    details = [
        {
            "log_id": log_id,
            "req_start_date": random_timestamp(),
            "actual_start_date": random_timestamp(),
            "run_seconds": rng.choice([None, 0, 59, 3_600, 97_389, 400_000, -61]),
            "cpu_ms": rng.choice([None, 999, 1_000, -999, -1_500]),
            "error_code": rng.choice([None, 0, 1]),
        }
        for log_id in range(10, 120)
    ]
    return {"scheduler_jobs": jobs, "job_log": log, "job_run_details": details}
