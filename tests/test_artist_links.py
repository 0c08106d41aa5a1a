"""Tests for linking plays to artist IDs by track credit or name."""

import unicodedata
from collections import Counter
from playmart.artists.queries import link_play_artists
from tests.support import artist, item, page, play, collect_sorted, write_tables


def make_credited_item(track_id, *artist_ids):
    return item(None, track_id, [(artist_id, "Any") for artist_id in artist_ids])


def test_latest_valid_credit_takes_precedence_over_name_match(spark, tmp_path):
    snapshots = [
        page(9, "2024-03-01", [make_credited_item("t1", "older")]),
        page(1, "2024-03-02", [make_credited_item("t1", "lower id")]),
        page(
            2,
            "2024-03-02",
            [
                make_credited_item("t1", "winner", "guest"),
                make_credited_item("t1", "further down"),
            ],
            listener_id=2,
        ),
        page(
            3,
            "2024-03-03",
            [
                make_credited_item("t1", "", "guest"),
                make_credited_item("t2"),
                make_credited_item("", "no track"),
            ],
        ),
        page(
            4,
            "2024-03-04",
            '{"items": [{"track": {"id": "t1", "artists": [{"id": "cut off"}]}}',
        ),
    ]
    plays = [play(None, track_id) for track_id in ("t1", "t1", "T1", "t2", "", None)]
    data_dir = write_tables(
        tmp_path, plays=plays, snapshots=snapshots, artists=[artist("a1", "Alba")]
    )
    assert collect_sorted(
        link_play_artists(spark, data_dir), "track_id", "artist_id", "linked_by"
    ) == [
        ("", "a1", "name"),
        ("T1", "a1", "name"),
        *[("t1", "winner", "credit")] * 2,
        ("t2", "a1", "name"),
        (None, "a1", "name"),
    ]


def test_name_matching_normalizes_prefers_full_name_and_rejects_ambiguous_names(
    spark, tmp_path
):
    stored_names = [
        "Zoë",
        "Salt",
        "Salt, Sea",
        "Twin",
        "twin ",
        "Salt, Sky",
        "SALT, SKY",
        " ",
        "",
    ]
    expected_links = {
        "\tZOË ": ("a0", "name"),
        "Ｓalt": ("a1", "name"),
        "Salt, Sea": ("a2", "name"),
        "Salt , Zoë": ("a1", "name"),
        "Salt， Zoë": (None, "none"),
        "Salt\n": (None, "none"),
        "Twin, Salt": (None, "ambiguous"),
        "Salt, Sky": (None, "ambiguous"),
        ", Salt": (None, "none"),
        " ": (None, "none"),
        "": (None, "none"),
        None: (None, "none"),
    }
    artists = [artist(f"a{i}", name) for i, name in enumerate(stored_names)]
    data_dir = write_tables(
        tmp_path,
        plays=[play(None, "t1", names) for names in expected_links],
        artists=artists,
    )
    actual_links = collect_sorted(
        link_play_artists(spark, data_dir), "artist_names", "artist_id", "linked_by"
    )
    assert Counter(actual_links) == Counter(
        (names, *link) for names, link in expected_links.items()
    )


def test_empty_tables_produce_no_links(spark, tmp_path):
    assert link_play_artists(spark, write_tables(tmp_path)).isEmpty()
