"""Small tables sampled from pools of edge-case values, so that ties and boundary cases are common.

All data is synthetic, including the deliberately corrupted JSON.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone

TICK = timedelta(microseconds=1)
ABSENT = object()

# "Ａ" sorts before "🎸" by code point but after it in UTF-16.
NAMES = [
    "Alba",
    " Alba ",
    "alba",
    "Zed",
    "abe",
    "Ash, Oak & Elm",
    "Ash",
    ",",
    " ",
    "",
    "Élan",
    "Ａ",
    "🎸",
]
NAMES += ["O'Neil\t", 'Say "hi"', *(f"Band {i}" for i in range(60))]
GENRES = ["pop", "post-orbit folk", "QZ rap", " ébène  jazz", " ", "", None]
GENRES += [f"style {i}" for i in range(9)]
TRACK_IDS = [None, "", "T1", *(f"t{i}" for i in range(90))]
ARTIST_IDS = ["A1", "", None, *(f"a{i}" for i in range(170))]
CONTEXTS = [
    None,
    "",
    "plain",
    "music::1",
    "music:album",
    "music:playlist:1",
    "music:playlist:2",
]

# Year ends, a leap day, hours that daylight saving skips or repeats, and dates used by the queries.
BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(2023, 12, 31, 23, 30),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 10, 2, 0),
    datetime(2024, 10, 15),
    datetime(2024, 11, 3, 1, 0),
    datetime(2024, 12, 1),
    datetime(2024, 12, 15),
    datetime(2025, 1, 15, 18),
]


def generate_edge_case_tables(seed):
    """Generate rows for the five input tables, skewed so that listener 1 has about a third of the activity."""
    rng = random.Random(seed)
    responses = [
        {"response_id": i, **_random_page(rng)}
        for i in [-(2**62), 2**62, *rng.sample(range(999), 70)]
    ]
    return {
        "plays": _plays(rng),
        "snapshots": [
            {"snapshot_id": i, **_random_page(rng, nullable=False)}
            for i in rng.sample(range(999), 160)
        ],
        "poll_responses": responses + rng.choices(responses, k=20),
        "artists": [
            _random_artist(rng, i)
            for i in rng.sample([i for i in ARTIST_IDS if i is not None], 90)
        ],
        "artist_lookups": [_random_lookup(rng, i) for i in rng.sample(range(999), 50)],
    }


def _skewed_choice(rng, pool):
    return pool[int(len(pool) * rng.random() ** 2)]


def _random_listener_id(rng):
    return 1 if rng.random() < 1 / 3 else rng.randrange(2, 12)


def _random_play_time(rng):
    if rng.random() < 0.25:
        days = rng.choice([0, 1, 2, 7, 30, 89, 90, 180, 365])
        return (
            BOUNDARY_TIMESTAMPS[-1]
            - timedelta(days=days)
            - rng.choice([0, 0, 1]) * TICK
        )
    offset = timedelta(
        minutes=rng.choice([0, 1, 30, 60, 90, 120, 240, 270, 1440, rng.randrange(600)])
    )
    return (
        rng.choice(BOUNDARY_TIMESTAMPS[:-1])
        + offset
        + rng.choice([0, 0, 0, 1, -1]) * TICK
    )


def _random_collection_time(rng):
    base = rng.choice(
        [datetime(2025, 1, 15, 18), datetime(2025, 3, 5, 18), datetime(2025, 3, 15, 18)]
    )
    if rng.random() < 0.05:
        base = datetime(1970, 1, 1)
    offset = timedelta(minutes=rng.choice([0, 5, 10, 180, 360, 600, 1440, -60]))
    return base - offset - rng.choice([0, 0, 1]) * TICK


def _random_play(rng):
    return {
        "listener_id": _random_listener_id(rng),
        "played_at": _random_play_time(rng) if rng.random() > 0.03 else None,
        "track_id": _skewed_choice(rng, TRACK_IDS),
        "track_name": rng.choice(["Same", "Same", "Same", "same", "", None]),
        "artist_names": (
            ", ".join(_skewed_choice(rng, NAMES) for _ in range(rng.randint(1, 2)))
            if rng.random() > 0.05
            else None
        ),
        "album_name": rng.choice(["Album", "", None]),
        "album_cover_url": rng.choice(["c1", "c2", None]),
        "duration_ms": rng.choice(
            [60_000, 60_000, 60_300, 0, 1_800_000, 2**31 - 1, -5, None]
        ),
        "explicit": rng.choice([True, False, None]),
        "context_uri": rng.choice(CONTEXTS),
        "ingested_at": min(_random_collection_time(rng), BOUNDARY_TIMESTAMPS[-1]),
    }


def _plays(rng):
    rows = [_random_play(rng) for _ in range(1500)]
    similar_listener_rows = [
        {**row, "listener_id": 20}
        for row in rows
        if row["listener_id"] == 2 and rng.random() < 0.8
    ]
    outliers = [
        {**_random_play(rng), "listener_id": 21, "played_at": None},
        {
            **_random_play(rng),
            "listener_id": 22,
            "track_id": None,
            "artist_names": None,
            "duration_ms": None,
        },
        {
            **_random_play(rng),
            "listener_id": 3,
            "played_at": datetime(2025, 2, 1),
            "track_id": None,
        },
        {
            **_random_play(rng),
            "listener_id": 4,
            "played_at": datetime(2025, 9, 1),
            "artist_names": "",
        },
    ]
    return [
        row
        for row in rows + rng.choices(rows, k=100) + similar_listener_rows + outliers
        if row["listener_id"] != 11
    ]


def _make_json_object(**fields):
    return {key: value for key, value in fields.items() if value is not ABSENT}


def _maybe_corrupt(rng, value, *corrupt_values):
    return value if rng.random() > 0.08 else rng.choice([None, ABSENT, *corrupt_values])


def _random_timestamp_string(rng, timestamp):
    zone = timezone(timedelta(minutes=rng.choice([0, 0, 120, -330])))
    precision = rng.choice(["auto", "microseconds"])
    text = timestamp.replace(tzinfo=UTC).astimezone(zone).isoformat(timespec=precision)
    return text.replace("+00:00", rng.choice(["Z", "+00:00"]))


def _random_images(rng):
    heights = [640, 640, 64, 0, -1, None, ABSENT, "tall", 700.5]
    images = [
        (
            _make_json_object(
                url=_maybe_corrupt(rng, f"u{i}"), height=rng.choice(heights)
            )
            if rng.random() > 0.05
            else None
        )
        for i in range(rng.randrange(4))
    ]
    return _maybe_corrupt(rng, images, {"url": "u"})


def _random_item(rng):
    if rng.random() < 0.01:
        return rng.choice([None, 7, "text", []])
    credits = [
        _make_json_object(
            id=_skewed_choice(rng, ARTIST_IDS),
            name=_maybe_corrupt(rng, _skewed_choice(rng, NAMES)),
        )
        for _ in range(rng.choice([0, *[1] * 16, 2, 3]))
    ]
    track = _make_json_object(
        id=_skewed_choice(rng, TRACK_IDS),
        name=_maybe_corrupt(rng, "Same", "", "Other"),
        duration_ms=_maybe_corrupt(
            rng, rng.choice([60_000, "60300", ""]), "abc", 2**31, 1.5, True, -1
        ),
        explicit=_maybe_corrupt(
            rng, rng.choice([True, False, "true"]), "maybe", 1, "", "True"
        ),
        artists=_maybe_corrupt(rng, credits, [None, *credits], ["Alba"], "Alba"),
        album=_maybe_corrupt(
            rng,
            _make_json_object(
                name=_maybe_corrupt(rng, "Album", ""), images=_random_images(rng)
            ),
            5,
        ),
        external_urls=_maybe_corrupt(rng, {"web": "w"}, {"other": "o"}),
    )
    invalid_timestamps = [
        "",
        "soon",
        "2024-02-30T10:00:00Z",
        "2024-02-01T10:00:00",
        "2024-02-01",
        1700000000,
    ]
    return _make_json_object(
        played_at=_maybe_corrupt(
            rng,
            _random_timestamp_string(rng, _random_play_time(rng)),
            *invalid_timestamps,
        ),
        track=_maybe_corrupt(rng, track, []),
        context=_maybe_corrupt(
            rng, {"uri": rng.choice(CONTEXTS), "extra": [[1], {"deep": None}]}
        ),
    )


def _random_payload(rng, document, nullable):
    text = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    malformed = [
        text[:-1],
        text[: len(text) // 2],
        text + " x",
        text + text,
        text.replace('"', "'"),
        "",
    ]
    wrong_schema = [
        "<html>",
        "null",
        "[]",
        "{}",
        '{"error": {"status": 429}}',
        f"[{text}]",
    ]
    return (
        text
        if rng.random() > 0.15
        else rng.choice(malformed + wrong_schema + [None] * 3 * nullable)
    )


def _random_page(rng, nullable=True):
    cursor = str(int(_random_play_time(rng).replace(tzinfo=UTC).timestamp()) * 1000)
    cursors = [
        cursor,
        cursor,
        cursor,
        int(cursor),
        "",
        "abc",
        "12.5",
        "+7",
        str(2**63),
        str(2**63 - 1),
        None,
    ]
    document = _make_json_object(
        items=_maybe_corrupt(
            rng,
            [_random_item(rng) for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 8, 20]))],
            {"a": 1},
        ),
        cursors=_maybe_corrupt(rng, {"after": rng.choice(cursors)}),
        limit=rng.choice([1, 1, 2, 20, "many", ABSENT]),
    )
    payload = _random_payload(rng, document, nullable)
    return {
        "listener_id": _random_listener_id(rng),
        "collected_at": _random_collection_time(rng),
        "payload": payload,
    }


def _random_genres(rng):
    return (
        [_skewed_choice(rng, GENRES) for _ in range(rng.randrange(4))]
        if rng.random() > 0.1
        else None
    )


def _random_artist(rng, artist_id):
    return {
        "artist_id": artist_id,
        "artist_name": _skewed_choice(rng, NAMES),
        "image_url": rng.choice([f"i/{artist_id}", f"i/{artist_id}", "", None]),
        "profile_url": rng.choice(["p", None]),
        "genres": _random_genres(rng),
        "popularity": rng.choice([50, 50, 0, None]),
        **dict.fromkeys(
            ["first_seen_at", "last_updated_at", "updated_at"],
            rng.choice(BOUNDARY_TIMESTAMPS),
        ),
    }


def _random_lookup(rng, lookup_id):
    documents = [
        (
            _make_json_object(
                id=_skewed_choice(rng, ARTIST_IDS),
                name=_maybe_corrupt(rng, _skewed_choice(rng, NAMES)),
                images=_random_images(rng),
                external_urls=_maybe_corrupt(rng, {"web": f"w{lookup_id}-{i}"}, "w"),
                genres=_maybe_corrupt(rng, _random_genres(rng), "pop"),
                popularity=_maybe_corrupt(rng, rng.randrange(100), "high", 1.5),
            )
            if rng.random() > 0.1
            else None
        )
        for i in range(rng.randrange(1, 12))
    ]
    payload = _random_payload(rng, {"artists": documents}, nullable=True)
    return {
        "lookup_id": lookup_id,
        "fetched_at": _random_collection_time(rng),
        "payload": payload,
    }
