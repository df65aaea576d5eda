"""Synthetic input tables with far more invalid values, ties and duplicates than real data.

The malformed CSV and JSON records are intentional.
"""

import json
from random import Random

from tests.builders import (
    timestamp_at,
    to_csv_line,
    make_csv_records,
    make_message,
    make_response,
)

TITLES = [
    "Night",
    "night ",
    " NIGHT",
    "Nigh",
    "Might",
    "Knight",
    "Nïght",
    "Ni ght",
    "N",
    "M",
    "",
    "  ",
    "Episode 1",
    "Episode 2",
    "Episode 12",
    "😀 day",
    "😁 day",
    'Say "hi", Bo',
    "\\",
    None,
    "A very long title that goes on and on",
    "A very long title that goes on and in",
]
TEXTS = [
    "plain",
    " padded ",
    'a "b", c',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\",
    "é😀\t",
    "",
    None,
]
GENRES = [
    "Drama",
    "Drama",
    " Comedy",
    "Sci Fi",
    "War",
    "Adult",
    "adult",
    "",
    "\tNews",
    "3D",
    "Épic",
]
YEARS = ["(2019)", "2020", "(II) (2021)", "(2016–2019)", "0995", "(III)", None]
RELEASE_DATES = [
    "2019-05-01",
    "2020-02-29",
    "2021",
    "2018",
    "2022-01-01",
    "2015",
    "",
    "soon",
    None,
]
DURATIONS = [
    "60 min",
    "61 min",
    "095 min",
    "120 min",
    "121 min",
    "180 min",
    "181 min",
    "2147483647 min",
] * 4 + ["0 min", "95min", " 95 min", "95 min\n", "2147483648 min", "９５ min", "", None]
INCOME_VALUES = [
    "0",
    "0",
    "1,000",
    "1,000",
    "2,500.5",
    " 7 ",
    "-40",
    "+.5e3",
    "5.",
    "1e15",
    "$1.2M",
    "",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "\t5",
    None,
]
GENRE_LIST = [
    (1, "Drama"),
    (2, "Sci Fi"),
    (3, "SciFi"),
    (4, "Animation"),
    (5, None),
    (6, "Drama"),
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "not json",
    "null",
    "[]",
    "{}",
    "5",
    '{"id": 1, "vote_count": 5',
    '{"id": 1, "vote_count": 5} x',
    '[{"id": 1, "vote_count": 5}]',
    "{'id': 1, 'vote_count': 5}",
    '{"id": 1, "genre_ids": [1 2], "vote_count": 5}',
    '{"results": {}, "cast": "x"}',
    '{"results": null, "cast": null}',
    '{"results": [], "cast": []}',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    random = Random(seed)
    movies = [_random_movie(random) for _ in range(500)]
    return {
        "movies_raw": movies + random.choices(movies, k=40),
        "movie_csv_records": [
            record
            for day in (3, 1, 10, 2, 4)
            for record in make_csv_records(
                f"day-{day}.csv",
                *[_random_csv_record(random, movies) for _ in range(90)],
            )
        ],
        "movie_messages": _random_messages(random),
        "playing_pages": [_random_page_response(random, index) for index in range(40)],
        "rated_pages": [_random_page_response(random, index) for index in range(40)],
        "credit_replies": [
            _random_credits_response(random, fetch_id)
            for fetch_id in random.sample(range(900), 150)
        ],
        "genre_dim": [{"id": genre_id, "name": name} for genre_id, name in GENRE_LIST],
    }


def _random_movie(random: Random) -> dict:
    def random_delimited_list(values: list[str], max_items: int) -> str | None:
        sampled = random.choices(values, k=random.randint(0, max_items))
        return (
            None if random.random() < 0.05 else random.choice([",", ", "]).join(sampled)
        )

    person_ids = [f"nm{n}" for n in range(14)] + [
        "nm007",
        "NM1",
        "unknown",
        "",
        "nm 2",
        "nmé",
    ]
    names = ["Ann Lee", "ann lee", "Bo, Jr.", " Çy ", "", "😀", "￮"]
    invalid_ids = ["TT1", " tt1", "tt1 ", "tt", "1", "", None, "tt" + "9" * 19]
    return {
        "id": (
            random.choice(invalid_ids)
            if random.random() < 0.1
            else f"tt{random.randrange(300)}"
        ),
        "name": random.choice(TITLES),
        "year": random.choice(YEARS),
        "rating": random.choice([7.0, 7.0, 8.5, 2.25, 0.0, 10.0, None]),
        "certificate": random.choice(["PG", "R", "r", "PG ", "Not Rated", "", None]),
        "duration": random.choice(DURATIONS),
        "genre": random_delimited_list(GENRES, 3),
        "votes": random.choice(
            [0, 5, 5, 250, 750, 70_000, -250, -7, 2**31 - 1, -(2**31), None]
        ),
        "gross_income": random.choice(INCOME_VALUES),
        "directors_id": random_delimited_list(person_ids, 3),
        "directors_name": random_delimited_list(names, 3),
        "stars_id": random_delimited_list(person_ids, random.choice([4, 4, 4, 25])),
        "stars_name": random_delimited_list(names, 4),
        "description": random.choice([*TEXTS, "long " * 20 + "a", "long " * 20 + "b"]),
    }


def _random_csv_record(random: Random, movies: list[dict]) -> str:
    fields = list(
        (
            random.choice(movies[:60])
            if random.random() < 0.6
            else _random_movie(random)
        ).values()
    )
    if random.random() < 0.3:
        fields[3] = random.choice(["7,5", "n/a", " 6.5 ", "1e1", " ", "NaN", "7", None])
    if random.random() < 0.2:
        fields[7] = random.choice(
            ["1,234", "1234.0", "+5", " 5", "3000000000", "007", None]
        )
    line = to_csv_line(fields)
    misquoted_lines = [line + ',"open', '"tt1"x' + line[3:]]
    malformed_lines = [
        "",
        "  ",
        ",",
        to_csv_line(fields[:9]),
        line + ",x",
        *misquoted_lines,
    ]
    return random.choice(malformed_lines) if random.random() < 0.15 else line


def _sample_fields(random: Random, fields: dict[str, list]) -> dict:
    return {
        name: random.choice(values)
        for name, values in fields.items()
        if random.random() < 0.95
    }


def _random_feed_movie(random: Random) -> dict:
    genre_ids = random.choices(
        [1, 2, 3, 4, 5, 6, 7, 2**40, None], k=random.randint(0, 3)
    )
    return _sample_fields(
        random,
        {
            "id": [*range(95, 135), *[7] * 20, -1, 2**63 - 1, 2**63, "7", 7.0, None],
            "vote_count": [
                *range(0, 900, 90),
                999,
                1000,
                -3,
                2**31 - 1,
                2**31,
                5.0,
                "5",
                "",
                None,
            ],
            "vote_average": [7, 7.0, 8.25, 3.5, "8", None],
            "popularity": [1, 2.5, 1e21, "NaN", True, None],
            "adult": [True, False, "true", 1, None],
            "video": [False],
            "genre_ids": [genre_ids] * 8 + [None, 1, "[1]", {"id": 3}],
            "title": [*TITLES, 1917, True],
            "overview": TEXTS,
            "original_language": ["en", "EN", "", None],
            "release_date": RELEASE_DATES,
            "unknown": [{"id": 1, "vote_count": [2, {"a": None}]}],
        },
    )


def _random_messages(random: Random) -> list[dict]:
    rows = []
    for index in range(900):
        value = (
            random.choice(MALFORMED_JSON)
            if random.random() < 0.08
            else _random_feed_movie(random)
        )
        delay_hours = random.choice([0] * 8 + [1, 6, 24, 25, 70])
        sent_at = timestamp_at(
            hours=index // 9 - delay_hours, microseconds=random.choice([0, 0, 0, 1, -1])
        )
        key = random.choice(
            ["list-1", "list-1", "LIST-1", "líst-1", "list-1 ", "", None]
        )
        row = make_message(2**33 + index * 7, value, key, sent_at)
        if rows and random.random() < 0.1:
            earlier_row = random.choice(rows)
            row.update(key=earlier_row["key"], value=earlier_row["value"])
        rows.append(row)
    return rows


def _random_response(random: Random, fetch_id: int, body: dict, **columns) -> dict:
    payload = (
        random.choice([json.dumps(body)[:-9], *MALFORMED_JSON])
        if random.random() < 0.25
        else body
    )
    status = random.choice([200] * 10 + [201, 399, 400, 503, None])
    return make_response(
        fetch_id,
        payload,
        status,
        fetched_at=timestamp_at(hours=fetch_id % 50),
        **columns,
    )


def _random_items(random: Random, make_item) -> list:
    invalid_items = [None, None, {}, 5, 5.0, [1], "text", '{"id": 1, "vote_count": 1}']
    return [
        random.choice(invalid_items) if random.random() < 0.06 else make_item(random)
        for _ in range(random.randint(0, 12))
    ]


def _random_page_response(random: Random, index: int) -> dict:
    body = _sample_fields(random, {"id": ["list-1", "List-1", "é", "", 12, None]})
    items = _random_items(random, _random_feed_movie)
    return _random_response(
        random, index * 3, {**body, "results": items}, page=index % 9
    )


def _random_cast_member(random: Random) -> dict:
    return _sample_fields(
        random,
        {
            "id": [*range(40), 2**40, "3", None],
            "gender": [0, 1, 2, 3, "1", None],
            "name": TEXTS,
            "character": TEXTS,
            "popularity": [3, 0.1, "1", None],
            "adult": [False, True, 0],
            "order": [0, 0, 1, 2, 0.0, 2**31, None],
        },
    )


def _random_credits_response(random: Random, fetch_id: int) -> dict:
    movie_id = random.choice([*range(90, 125), 7, -1, 2**63 - 1])
    body = {
        "id": movie_id,
        "cast": _random_items(random, _random_cast_member),
        "crew": [{"id": 1}],
    }
    return _random_response(random, fetch_id, body, movie_id=movie_id)
