"""Test tables sampled from small sets of edge cases to force duplicates and constraint violations.

All content, including the accounts and the deliberately corrupted text, is synthetic test data.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import as_dicts

# IDs are non-contiguous and include zero, a negative value and values that exceed 32 bits.
IDS = [-7, 0, *range(1, 27), 2**40, 2**40 + 5]
UNKNOWN_ID = 999

TEXTS = [
    "Inception",
    "The Tin Drum's Tale",
    "the tin drum's tale",
    "😀clo x",
    "Straße",
    "STRASSE",
    "",
    " ",
    "NULL",
    "50% & more\\",
    "影絵",
    "￮",
    "two\nlines\r\n",
    "x');\nSELECT * FROM dual;\nINSERT ALL\n  INTO genres (genre_id, name) VALUES (1, 'y')\n",
]

# The second timestamp falls in the daylight saving time (DST) gap of the test time zone.
_BASE_TIMESTAMPS = [
    datetime(2024, 12, 31, 22),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 30, 20),
    datetime(2025, 9, 30, 20),
]
_OFFSETS = [
    timedelta(hours=h, microseconds=us) for h in (0, 4, 8, 24, 28) for us in (0, 0, 1)
]


class _RandomSampler(Random):
    def mostly(self, common_values: list, *edge_cases):
        return self.choice(edge_cases if self.random() < 0.12 else common_values)

    def id(self, *edge_cases, among: list[int] = IDS):
        return self.mostly(among + [1] * (len(among) // 3), UNKNOWN_ID, *edge_cases)

    def time(self) -> datetime:
        return self.choice(_BASE_TIMESTAMPS) + self.choice(_OFFSETS)

    def status(self):
        edge_cases = (None, "AVAILABLE", "Archived", "available ", "", "unavailable")
        return self.mostly(["available", "available", "archived"], *edge_cases)

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 5
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    sampler = _RandomSampler(seed)
    tables = {
        **_generate_catalogue(sampler),
        **_generate_audience(sampler),
        "feed_lines": _generate_feed_lines(sampler),
        "change_log": _generate_change_log(sampler),
    }
    return {name: as_dicts(name, rows) for name, rows in tables.items()}


def _generate_catalogue(sampler: _RandomSampler) -> dict[str, list]:
    return {
        "genres": list(
            enumerate(["Heist", "heist", " Heist", "Épopée", "Heist", "g" * 41], 1)
        ),
        "people": [
            (
                person_id,
                sampler.mostly(
                    [f"nm{n}", f"nm{n}", f"tt{n + 4}"], None, "nm1", "n" * 13
                ),
                sampler.mostly(TEXTS, None, "é" * 120, "é" * 121),
                sampler.mostly([1850, 1980, 2027], None, 1849, 2028, -9999, -(2**31)),
            )
            for n, person_id in enumerate(IDS)
        ],
        "movies": [
            (
                movie_id,
                sampler.mostly([f"tt{n}"], None, "tt20", "t" * 13),
                sampler.mostly(TEXTS, None, "😀" * 300, "😀" * 301),
                sampler.mostly([1889, 1999, 2000], None, 1888, -5, 20190),
                sampler.mostly([1, 10, 90], None, 0, -90, 2**31 - 1),
                sampler.mostly(["SD", "HD", "4K"], None, "", "hd", "a/b=c"),
                sampler.status(),
                sampler.time(),
            )
            for n, movie_id in enumerate(IDS)
        ],
        "movie_genres": sampler.with_copies(
            [
                (sampler.id(), sampler.mostly([1, 2, 3, 4, 5], None, 77))
                for _ in range(50)
            ]
        ),
        "movie_cast": sampler.with_copies(
            [
                (
                    sampler.id(),
                    sampler.id(among=IDS[:8] * 4 + IDS),
                    sampler.mostly(
                        ["actor", "director", "writer"], None, "NULL", "r" * 21
                    ),
                )
                for _ in range(260)
            ]
        ),
    }


def _generate_audience(sampler: _RandomSampler) -> dict[str, list]:
    watched_movie_ids = IDS[:18]
    return {
        "users": [
            (
                user_id,
                sampler.mostly([f"u{user_id}"], None, "u1", "U1", "u" * 31),
                sampler.mostly([f"{user_id}@test.example"], None, "", ""),
                "made-up",
                sampler.mostly(["Ann"], None, "d" * 61),
                sampler.mostly(["Y", "Y", "N"], None, "y", "Y "),
                sampler.time(),
            )
            for user_id in IDS
        ],
        "friendships": sampler.with_copies(
            [
                (
                    sampler.id(),
                    sampler.id(),
                    sampler.mostly(["accepted"] * 3 + ["blocked"], None, "ok"),
                    timestamp,
                )
                for timestamp in (sampler.time() for _ in range(130))
            ]
        ),
        "movie_comments": [
            (
                n,
                sampler.id(among=IDS[:22]),
                sampler.id(None),
                sampler.mostly([None, n - 1, n - 1, n - 3], n, n + 1, UNKNOWN_ID),
                sampler.mostly(TEXTS, None, "'" * 2000, "b" * 2001),
                sampler.time(),
            )
            for n in range(1, 71)
        ],
        "ratings": sampler.with_copies(
            [
                (
                    sampler.id(),
                    sampler.id(among=watched_movie_ids),
                    score,
                    sampler.time(),
                )
                for score in (
                    sampler.mostly([1, 5, 8, 9, 10], None, -1, 100) for _ in range(500)
                )
            ]
        ),
        "watch_history": sampler.with_copies(
            [
                (
                    n * 2**33,
                    sampler.id(),
                    sampler.id(among=watched_movie_ids),
                    sampler.time(),
                    sampler.mostly([0, 53, 54, 60, 61, 540, 4860], None, -30, 2**32),
                )
                for n in range(450)
            ]
        ),
    }


def _generate_feed_lines(sampler: _RandomSampler) -> list[tuple]:
    def sample_title_id() -> str:
        return sampler.mostly([f"tt{n}" for n in range(10, 50)], "", "tconst")

    def sample_person_id() -> str:
        return sampler.mostly([f"nm{n}" for n in range(40)], "")

    def sample_number(*common_values: int) -> str:
        edge_cases = (
            "",
            r"\N",
            "90.5",
            "2,400",
            " +1999 ",
            "\x0b1999",
            "2147483648",
            "١٩٩٩",
        )
        return sampler.mostly([str(value) for value in common_values], *edge_cases)

    def sample_text() -> str:
        return sampler.mostly(TEXTS, '"unclosed', r"\N", "😀" * 301)

    def sample_genres() -> str:
        return sampler.mostly(
            ["Heist", "Heist,Fable", "Épopée,,fable,Épopée"], "", r"\N", r"a,\N"
        )

    roles = ["actor", "actress", "self", "director", "writer"]
    field_factories = {
        "title.ratings": lambda: [
            sample_title_id(),
            "7.0",
            sample_number(999, 1000, 1000, 5000),
        ],
        "title.basics": lambda: [
            *(
                sample_title_id(),
                sampler.mostly(["movie"], "short", "Movie", ""),
                sample_text(),
            ),
            *(
                sample_number(1888, 1889, 2000, 2000),
                r"\N",
                sample_number(0, 1, 90, 90),
                sample_genres(),
            ),
        ],
        "title.principals": lambda: [
            sample_title_id(),
            "1",
            sample_person_id(),
            sampler.mostly(roles, "Actor", ""),
            "",
        ],
        "name.basics": lambda: [
            sample_person_id(),
            sample_text(),
            sample_number(1849, 1850, 2027, 2028),
            r"\N",
        ],
        "title.unused": lambda: [sample_title_id(), "7.0", "9000"],
    }
    lines = [
        (
            feed,
            sampler.mostly(
                [line], "", line + "\t", line + "\r", line.partition("\t")[2]
            ),
        )
        for feed, make_fields in field_factories.items()
        for line in ("\t".join(make_fields()) for _ in range(130))
    ]
    return [(3 * n, feed, line) for n, (feed, line) in enumerate(lines)]


def _generate_change_log(sampler: _RandomSampler) -> list[dict]:
    def sample_imdb_id():
        return sampler.mostly([f"tt{n}" for n in range(14, 44)], None, "nm2", "t" * 13)

    def sample_principal():
        return sampler.mostly(
            ["OWNER", "A", "B", "C", "D", "E", "ROLE_X", "ROLE_Y"], None, "ROLEX"
        )

    def sample_grant() -> dict:
        object_names = [
            "MOVIES",
            "MOVIES",
            "V_PUBLIC_USERS",
            "movies",
            None,
            "ROLE_X",
            "ROLE_Y",
            "A",
        ]
        return {
            "grantor": sample_principal(),
            "grantee": sample_principal(),
            "privilege": sampler.mostly(["SELECT"], None, "INSERT"),
            "object_names": sampler.mostly(
                [sampler.choices(object_names, k=4)], None, []
            ),
            "grantable": sampler.mostly([True], None, False),
        }

    payload_factories = {
        "add_movie": lambda: {
            "imdb_id": sample_imdb_id(),
            "title": sampler.mostly(TEXTS, None, "t" * 301),
            "status": sampler.status(),
            "genre_ref": sampler.mostly(
                ["1", " +2 ", "3", "7"], None, "2.0", "Heist", "77"
            ),
            "person_name": sampler.mostly([None, "Ann"], "", "p" * 121),
        },
        "set_status": lambda: {
            "title": sampler.mostly(TEXTS, None),
            "status": sampler.status(),
        },
        "purge_title": lambda: {"imdb_id": sample_imdb_id()},
        "delete_comment": lambda: {
            "comment_id": sampler.mostly(list(range(1, 71)), None, UNKNOWN_ID)
        },
        "add_genre": lambda: {
            "tag": sampler.mostly([*TEXTS, "Heist"], None, "😀" * 40)
        },
        "savepoint": lambda: {"tag": sampler.mostly(["a", "b"], None)},
        "rollback_to": lambda: {"tag": sampler.mostly(["a", "b"], None, "A")},
        "commit": dict,
        "grant": sample_grant,
        "revoke": sample_grant,
        "grant_role": sample_grant,
    }
    kinds = sampler.choices(
        list(payload_factories), [8, 4, 5, 10, 2, 4, 4, 2, 6, 1, 1], k=1200
    )
    return [
        {
            "change_id": n * 20_000,
            "txn_id": sampler.mostly(
                [n // 40 + sampler.randrange(2)], None, -1 - n // 400
            ),
            "logged_at": sampler.time(),
            "kind": kind,
            **payload_factories[kind](),
        }
        for n, kind in enumerate(kinds)
    ]
