"""Small test tables covering all known edge cases. All names, tags and replies are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables

LARGE_ID = 2**40
UNKNOWN_MOVIE_ID = 777
HEAVY_USER_ID = LARGE_ID + 1
NEW_YEAR_2025 = 1735689600
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

EDGE_CASE_MOVIES = [
    (1, "Ring (1990)", "Drama"),
    (2, "Spring (1991)", "Drama|Sci-Fi"),
    (3, "Ring (2005)", "Drama"),
    (4, "Ring Road (1999)", "Film-Noir|IMAX"),
    (5, "Ring (1990)", "Drama"),
    (6, "The Blue Gear: Part II (1999)", "Sci-Fi|IMAX|Film-Noir"),
    (7, "Misérables, Les (1995) (2012)", "Drama|Drama"),
    (8, 'Say "When", Then \\ Go  (2001) ', " Comedy |Drama"),
    (9, "東京物語 (1953)", "Drama"),
    (10, "The One (2001)", "Kid's||Comedy"),
    (11, "Only a Format (2010)", "IMAX"),
    (12, "Nothing Listed", "(no genres listed)"),
    (13, "Blank Genres", ""),
    (14, "100% a_b .* (2020)", "Comedy"),
    (15, "Q", "X"),
    (16, "🍿 Night 🍿 " + "ring road " * 60 + "(2019)", "Comedy|(no genres listed)"),
    (17, "", "|Comedy"),
    (18, "Two\nLines (1984)", f"Sci-Fi|{NO_BREAK_SPACE}Drama"),
    (-19, "Below Zero (1970)", "Sci-Fi"),
    (LARGE_ID, "Far Away (2024)", "Comedy|Sci-Fi"),
]
EDGE_CASE_TAGS = [
    None,
    "",
    " \t",
    "DVD",
    f"{NO_BREAK_SPACE}Seen\t",
    "NA",
    "null",
    "Dark",
    " dark ",
    "dark  comedy",
    "Éclair",
    "line\nbreak",
    'a, "b"',
    "🍿",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "x y z",
    "snake_case 007",
    "long " * 500,
]
EDGE_CASE_QUERIES = [
    None,
    "",
    " ",
    "?!",
    "ring",
    "RING (1999)",
    "  Ring,  road ",
    "road ring",
    "rin",
    "ing",
    "g",
    "Misérables",
    "les",
    "東京",
    "%",
    "a_b",
    ".*",
    "🍿 night",
    "two\nlines",
    "ring road " * 40,
    "the blue gear: part ii (1999)",
    "absent",
]
EDGE_CASE_REPLIES = [
    None,
    None,
    "",
    '""',
    f' "Fits." {NO_BREAK_SPACE}',
    "'\"Inner quotes stay.\"'",
    "\"' padded '\"\n",
]
# A mix of valid and deliberately malformed CSV lines.
EDGE_CASE_LINES = {
    "ratings.csv": [
        "userId,movieId,rating,timestamp",
        "1,2,3.5,100",
        "1,2,3.5,100",
        '"1","2","5","100"',
        "",
        "1,2,5.5,100",
        "1,2,0,100",
        "1,2,3.,100",
        "1,2,.5,100",
        "1,2,4e0,100",
        " 1,2,3,100",
        "-1,2,3,100",
        "1,2,3",
        "1,2,3,100,",
        "1,,3,100",
        "one,2,3,100",
        "١,2,3,100",
        f"{'9' * 18},2,3,007",
        f"{'9' * 19},2,3,100",
        " ",
    ],
    "movies.csv": [
        "movieId,title,genres",
        "1,Ring (1990),Drama",
        "2,Spring (1992),Drama|Sci-Fi",
        '900,"Gear, Blue (1999)",Drama',
        '900,"Gear, The ""Blue"" (1999)",Sci-Fi',
        '900,"Unclosed,Drama',
        '901,Stray " Quote,Drama',
        '902,"Tail"x,Drama',
        "903,NA,null",
        '904,"",Drama',
        "905,New Format,IMAX",
        "906,Z,Y",
        '907,"' + 'a,""' * 5000 + '",Comedy',
    ],
    "tags.csv": [
        "userId,movieId,tag,timestamp",
        "1,2,,100",
        '1,2,"",100',
        "1,2, padded ,100",
        '1,2,"""",100',
    ],
    "links.csv": [
        "movieId,imdbId,tmdbId",
        "1,0001234,",
        "2,tt12,5",
        "3,,5",
        "4,12,5.0",
    ],
    "genome-scores.csv": [
        "movieId,tagId,relevance",
        "1,1,0.25",
        "1,2,7",
        "1,3,-0.1",
        "1,4,NaN",
    ],
    "genome-tags.csv": ["tagId,tag", "1,007", "2,", "3"],
    "notes.txt": ["1,2", "tagId,tag"],
}


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    words = "amber gear ring night river stone echo paper".split()
    genres = ["Drama", "Comedy", "Sci-Fi", "Film-Noir", "Kid's"]
    movies = EDGE_CASE_MOVIES + [
        (
            movie_id,
            f"{' '.join(rng.sample(words, 2))} ({rng.randint(1998, 2001)})",
            "|".join(rng.sample(genres, 2)),
        )
        for movie_id in range(20, 50)
    ]
    movie_ids = [movie[0] for movie in movies] + [UNKNOWN_MOVIE_ID]
    ratings = _ratings(rng, movie_ids)
    user_ids = sorted({rating[0] for rating in ratings})
    lines = [
        (file_name, text)
        for file_name, texts in EDGE_CASE_LINES.items()
        for text in texts
    ]
    return write_tables(
        output_dir,
        movies=movies,
        ratings=ratings,
        user_tags=[(1, 1, tag, 1) for tag in EDGE_CASE_TAGS * 2]
        + [
            (
                rng.choice(user_ids),
                rng.choice(movie_ids[15:]),
                rng.choice(EDGE_CASE_TAGS + words),
                1,
            )
            for _ in range(120)
        ],
        movie_links=[
            (movie_id, "0001", movie_id if movie_id % 3 else None)
            for movie_id in movie_ids[2:]
        ],
        genome_tags=list(
            enumerate(
                [" Padded ", "007", "Café", "same", "same", "DVD", " ", *words], 1
            )
        ),
        genome_scores=[
            (
                movie_id,
                tag_id,
                rng.choice([0.1, 0.5, 0.5, 0.75, 1.0]) if movie_id != 4 else 0.49,
            )
            for movie_id in (2, 4, 6, 11, 21, 22, UNKNOWN_MOVIE_ID)
            for tag_id in range(1, 18)
        ],
        csv_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
        rating_feed=_generate_feed_events(rng, ratings, user_ids, movie_ids),
        audience=[
            (user_id,)
            for user_id in sorted({*user_ids[::2], 200, 201, HEAVY_USER_ID, 9000, 9002})
        ],
        api_requests=_generate_requests(rng, user_ids),
        served_cards=_generate_impressions(rng, user_ids, movie_ids),
        model_replies=_generate_calls(rng, user_ids, movie_ids),
    )


def _ratings(rng: random.Random, movie_ids: list[int]) -> list[tuple]:
    rating_counts = {user_id: rng.randint(19, 32) for user_id in range(1, 31)}
    rating_counts |= {user_id: rng.randint(1, 12) for user_id in range(31, 91)}
    rating_counts |= {-5: 4, HEAVY_USER_ID: len(movie_ids) - 3}
    # Includes the seconds on either side of a month boundary and a timestamp before the Unix epoch.
    timestamps = [1706745599, 1706745600, 1600000000, 1500000000, -86401]
    rows = [
        (
            user_id,
            movie_id,
            5.0 if user_id in (3, 40) else rng.randint(1, 10) / 2,
            rng.choice(timestamps),
        )
        for user_id, count in rating_counts.items()
        for movie_id in rng.sample(movie_ids, count)
    ]
    unusable_seed_ratings = [
        (200, 11, 5.0),
        (200, 1, 3.0),
        *((201, movie_id, 4.0) for movie_id in (11, 12, 13, 777, 778)),
    ]
    return rows + [(*row, timestamps[0]) for row in unusable_seed_ratings]


def _generate_feed_events(
    rng: random.Random, ratings: list[tuple], user_ids: list[int], movie_ids: list[int]
) -> list[tuple]:
    ratings_to_update = rng.choices(ratings[:30], k=40)
    events = [
        (user_id, movie_id, 1.5, ts + rng.choice([-1, 0, 1]))
        for user_id, movie_id, _, ts in ratings_to_update
    ]
    events += [
        (
            rng.choice([*user_ids[30:50], 9000, 9000, 9001, None]),
            rng.choice([*movie_ids, 5000, None]),
            rng.choice([0.5, 2.0, 3.3, 4.0, 4.5, 5.0, 5.0, 0.0, 5.01, None]),
            NEW_YEAR_2025 + rng.choice([-1, 0, 0, 3600]),
        )
        for _ in range(160)
    ]
    rows = [
        (event_id, *event, datetime(2024, 12, 31, 23) + timedelta(hours=4 * event_id))
        for event_id, event in enumerate(events)
    ]
    return rows + rng.sample(rows, 30)


def _generate_requests(rng: random.Random, user_ids: list[int]) -> list[tuple]:
    limits = [None, None, 1, 3, 20, 21, 100, 101, 0, -1]
    requests = [
        (request_type, None, query, limit)
        for request_type in ("movie", "search")
        for query in EDGE_CASE_QUERIES
        for limit in (None, rng.choice(limits))
    ]
    requests += [
        ("user", user_id, None, rng.choice(limits))
        for user_id in [*user_ids[::3], None, 9000]
    ]
    requests += [("user", user_id, None, None) for user_id in (200, 201, HEAVY_USER_ID)]
    requests += [
        (request_type, None, None, limit)
        for request_type in ("popular", "Popular")
        for limit in limits
    ]
    rows = [
        (request_id, datetime(2025, 1, 1), *request)
        for request_id, request in enumerate(requests)
    ]
    return rows + rng.sample(rows, 20)


def _generate_impressions(
    rng: random.Random, user_ids: list[int], movie_ids: list[int]
) -> list[tuple]:
    experiment_assignments = [
        (None, None),
        *[("one", "A"), ("one", "B")] * 2,
        ("one", "a"),
        ("lonely", "B"),
        (None, "A"),
    ]
    rows = []
    for list_id in range(LARGE_ID, LARGE_ID + 60):
        served_at = rng.choice(
            [datetime(2023, 1, 31, 23, 59, 59), datetime(2023, 2, 1)]
        )
        user_id = rng.choice([*user_ids[:12], 9000, None, None])
        assignment = rng.choice(experiment_assignments)
        model = rng.choice(
            ["popularity", "content", "collaborative", "hybrid", "Hybrid"]
        )
        for slot in range(1, rng.choice([2, 4, 11, 14])):
            scores = [
                rng.choice([None, 0.0, value])
                for value in (rng.choice([3.0, 4.25, 5.5]), 0.7, 1.5, 0.4, 3.9)
            ]
            movie_id = rng.choice(movie_ids)
            reply = rng.choice(EDGE_CASE_REPLIES)
            rows.append(
                (
                    list_id,
                    slot,
                    served_at,
                    user_id,
                    movie_id,
                    model,
                    *assignment,
                    *scores,
                    reply,
                )
            )
    return rows + rng.sample(rows, 40)


def _generate_calls(
    rng: random.Random, user_ids: list[int], movie_ids: list[int]
) -> list[tuple]:
    caller_ids = [*user_ids[:40], 9000, HEAVY_USER_ID]
    rows = [
        (
            call_id,
            rng.choice(caller_ids),
            rng.choice(movie_ids),
            rng.choice(EDGE_CASE_REPLIES),
        )
        for call_id in range(3000)
    ]
    return rng.sample(rows, len(rows)) + rows[:30]
