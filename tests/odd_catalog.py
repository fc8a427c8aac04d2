"""Generate a small catalog covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately malformed CSV. Keys are skewed: a third of the updates
belong to one movie, a third of the credits to one studio and a third of the visits to one client.
"""

import math
import random
from datetime import datetime, timedelta

from reelscope.sources.tables import MOVIE_SCHEMA, RAW_MOVIE_SCHEMA

NAN, INFINITY = float("nan"), float("inf")
STUDIO = "Studio Collective"
# U+FF21 sorts before U+1F3AC by code point, but after it in UTF-16.
GENRES = ["Drama", "Comedy", "武侠", "Mélo", "Ａrt", "\U0001f3ac"]
EDGE_CASE_GENRES = ["drama", "Me\N{COMBINING ACUTE ACCENT}lo", "????", "未知类型"]
EDGE_CASE_GENRES += ["\tDrama", "Drama\N{IDEOGRAPHIC SPACE}", "\N{NO-BREAK SPACE}"]
COUNTRIES = ["Alia", "Borea, Republic of", "东国"]
EDGE_CASE_COUNTRIES = ["ALIA", "未知国家", "Alia\N{NO-BREAK SPACE}", "Tiny"]
DIRECTORS = [f"Director {i}" for i in range(140)]
EDGE_CASE_DIRECTORS = ["未知导演", "director 1", "Director 2\t"]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "NA",
    "暂无简介",
    " padded ",
    'say "hi", ok',
    "back\\slash\\",
    "a\nb",
    "a\r\n\r\nb",
]
EDGE_CASE_YEARS = [
    None,
    NAN,
    0.0,
    -0.5,
    -15.0,
    9999.0,
    1994.75,
    2147483647.5,
    -2147483648.0,
    1e12,
    INFINITY,
]
EDGE_CASE_SCORES = [None, NAN, 0.0, -1.0, -0.25, 8.075, 10.5, 250.0]
EDGE_CASE_COUNTS = [None, 0, -1, 2**40]
MALFORMED_NUMBERS = [
    "N/A",
    "1994年",
    "8,5",
    "1e3",
    "NaN",
    "7.",
    ".5",
    " ",
    "12\t",
    "７",
    "9" * 25,
]
ROUTES = (
    ["/api/counter"] * 4
    + ["/api/data"] * 2
    + ["/api/counter/", "/API/Counter", "/", "", None]
)
# Daylight saving time starts the following night in much of North America (02:00 jumps to 03:00).
START_TIME = datetime(2025, 3, 8, 20)


def generate_tables(seed, size=1800):
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    ids = [*range(-3, size * 3), *range(2**62, 2**62 + 200), 2**63 - 1, -(2**63)]
    raw = [{"row_no": 2**33 + 3 * i, **_generate_movie(rng, ids)} for i in range(size)]
    raw += [{**rng.choice(raw), "row_no": i} for i in range(size // 30)]
    rng.shuffle(raw)
    return {
        "raw_movies": raw,
        "movie_updates": _generate_updates(rng, raw, size // 2),
        "visits": _generate_visits(rng, size // 2),
        "movie_files": _generate_csv_files(rng, ids, size),
        "movie_lines": _generate_csv_lines(rng, ids, size // 6),
    }


def _maybe_edge_case(rng, default, edge_cases, probability=0.1):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_tag_list(rng, tags, edge_cases, max_tags):
    tokens = [
        _maybe_edge_case(rng, rng.choice(tags), [*edge_cases, "", " "])
        for _ in range(rng.randint(1, max_tags))
    ]
    return _maybe_edge_case(
        rng, rng.choice(["/", "/", " / ", "/  "]).join(tokens), [None, "", " ", "/"]
    )


def _generate_movie(rng, ids):
    title = "".join(rng.choices("ab\U0001f3ac", weights=[8, 2, 1], k=rng.randint(5, 8)))
    directors = _generate_tag_list(
        rng, DIRECTORS, EDGE_CASE_DIRECTORS, _maybe_edge_case(rng, 1, [2, 5], 0.12)
    )
    return {
        "movie_id": _maybe_edge_case(rng, rng.choice(ids), [None, 5, *ids[-4:]], 0.05),
        "title": _maybe_edge_case(
            rng, title, [*EDGE_CASE_TEXTS, title.upper(), f" {title} "]
        ),
        "year": _maybe_edge_case(
            rng,
            float(rng.choice([1979, 1980, 1999, *range(2001, 2025, 3), 2023])),
            EDGE_CASE_YEARS,
        ),
        "rating_score": _maybe_edge_case(
            rng, rng.randint(50, 90) / 10, EDGE_CASE_SCORES, 0.06
        ),
        "rating_count": _maybe_edge_case(
            rng, int(rng.paretovariate(0.5) * 3), EDGE_CASE_COUNTS
        ),
        "collect_count": _maybe_edge_case(rng, rng.randint(0, 40), EDGE_CASE_COUNTS),
        "genres": _generate_tag_list(rng, GENRES, EDGE_CASE_GENRES, 4),
        "countries": _generate_tag_list(rng, COUNTRIES, EDGE_CASE_COUNTRIES, 3),
        "directors": _maybe_edge_case(rng, directors, [STUDIO], 1 / 3),
        "summary": _maybe_edge_case(
            rng,
            " ".join(rng.choices(["sea", "war", "love", "江湖"], k=3)),
            EDGE_CASE_TEXTS,
            0.3,
        ),
    }


def _inject_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def _generate_updates(rng, raw, count):
    updates = []
    for update_id in range(count):
        movie = _maybe_edge_case(rng, _generate_movie(rng, range(400)), raw, 0.2)
        update = {name: movie[name] for name in MOVIE_SCHEMA.names}
        if rng.random() < 1 / 3:
            update.update(
                movie_id=5, rating_score=rng.choice([7.0, 7.0, 7.0, 7.0, 7.1, None])
            )
        fetched_at = START_TIME + timedelta(hours=rng.randrange(24 * 20))
        updates.append({"update_id": update_id, "fetched_at": fetched_at, **update})
    return _inject_duplicates(rng, updates)


def _generate_visits(rng, count):
    visits = [
        {
            "visit_id": 2**40 - i,
            "ts": START_TIME
            + timedelta(
                minutes=rng.randrange(0, 900, 5), microseconds=rng.choice([0, 0, -1])
            ),
            "client_id": _maybe_edge_case(
                rng, rng.choice([None, *range(30)]), [99], 1 / 3
            ),
            "route": rng.choice(ROUTES),
            "hostname": rng.choice(["web-0", "web-1", "WEB-1", None]),
            "status_code": _maybe_edge_case(rng, 200, [None, 404, 500, 502], 0.3),
        }
        for i in range(count)
    ]
    for visit in visits[::2]:
        if visit["client_id"] == 99:
            visit["ts"] = START_TIME + timedelta(
                minutes=rng.choice([358, 359, 360, 361, 363]), seconds=rng.randrange(60)
            )
    return _inject_duplicates(rng, visits)


def _generate_csv_fields(rng, movie):
    def format_field(name, value):
        if value is None or (isinstance(value, float) and not math.isfinite(value)):
            return ""
        if isinstance(value, str) or name == "movie_id":
            return str(value)
        return _maybe_edge_case(
            rng,
            str(value),
            [*MALFORMED_NUMBERS, f" {value} ", f"+{value}", f"{value}.9"],
            0.05,
        )

    fields = [format_field(name, value) for name, value in movie.items()]
    return _maybe_edge_case(
        rng,
        fields,
        [fields[:1], fields[:4], fields[:-1], [*fields, "surplus"], [*fields, ""]],
        0.04,
    )


def _generate_csv_files(rng, ids, count):
    def maybe_quote(field):
        needs_quotes = (
            any(character in field for character in ',"\r\n') or rng.random() < 0.1
        )
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    header = ",".join(RAW_MOVIE_SCHEMA.names)
    records = [
        ",".join(
            [
                str(i),
                *map(maybe_quote, _generate_csv_fields(rng, _generate_movie(rng, ids))),
            ]
        )
        for i in range(count)
    ]
    rng.shuffle(records)
    newlines_by_file = [["\n"], ["\r\n"], ["\n", "\r\n", "\n\n", "\r\n\r\n"]] * 2
    contents = [
        header
        + "".join(
            rng.choice(newlines) + record
            for record in records[i :: len(newlines_by_file)]
        )
        + newlines[0] * (i % 2)
        for i, newlines in enumerate(newlines_by_file)
    ]
    contents += [header, header + "\r\n", contents[0]]
    file_names = ["movies.csv", "_hidden.csv", "a b/100%=é.csv"]
    return [
        {
            "file_id": i - 1,
            "file_name": file_names[i % len(file_names)],
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


def _generate_csv_lines(rng, ids, count):
    def maybe_quote(field):
        needs_quotes = (
            any(character in field for character in ',"\\\n') or rng.random() < 0.1
        )
        return (
            '"' + field.replace("\\", "\\\\").replace('"', '\\"') + '"'
            if needs_quotes
            else field
        )

    records = [
        ",".join(map(maybe_quote, _generate_csv_fields(rng, _generate_movie(rng, ids))))
        for _ in range(count)
    ]
    lines = "\n".join(records).replace("\r\n", "\n").split("\n")
    lines += [",".join(MOVIE_SCHEMA.names)] * 2 + [
        "",
        "   ",
        "\t",
        ",",
        '1,"',
        '2,"a\\',
        '3,"a\\"',
        "#4,b",
        lines[0],
    ]
    rng.shuffle(lines)
    return [{"line_no": i, "line": line} for i, line in enumerate(lines)]
