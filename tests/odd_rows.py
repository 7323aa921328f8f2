"""Synthetic edge-case rows, many deliberately malformed. Their IDs do not collide with the sample data."""

from datetime import datetime, timedelta
from math import inf, nan

USER = 7001
OTHER_USER = 7002
WIDE_USER = 999_999_999_999_999_999
MOVIE = 8001
HUB = 8002
WIDE_MOVIE = 888_888_888_888_888_888
NOON = datetime(2025, 1, 2, 12)
LATE_ID = 10**12


def _seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def _pad_vector(*leading_values):
    return [*map(float, leading_values), *[0.0] * (10 - len(leading_values))]


_FILE_LINES = {
    "ratings": [
        "1,2,3.0,4",
        f"\t {USER},{MOVIE},4.5,100 \r",
        f"{USER},{HUB},1,99",
        f"00{USER},1,0.5,4102444800",
        f"{WIDE_USER},{WIDE_MOVIE},5.000,4102444799",
        f"{WIDE_USER}9,1,3,1",
        "1,1,-0.0,1",
        "1,1,5.01,1",
        "1,1,.5,1",
        "1,1,3.,1",
        "1,1,3e0,1",
        "1,1,3,1\n",
        "١,1,3,1",
        "1,1,3,1,",
        ",,,",
        "",
    ],
    "holdout": [
        f"{MOVIE},{USER},4",
        f" {MOVIE},{USER},4\r",
        f"{USER},{MOVIE},4",
        "1,1,-1",
        "1,1",
        "",
        "1,1,NaN",
    ],
    "similarity": [
        f"{MOVIE},1,0.5",
        f"{MOVIE},1,0.75",
        f"{MOVIE},2,0.75",
        f"{MOVIE},{MOVIE},-1",
        "1,2,1e-3",
        "1,2,",
    ],
    "movies": [
        "﻿movieId,title,genres",
        f'{MOVIE},"A ""quoted"", odd title",',
        f'"{HUB}", padded ,"Drama|War"\r',
        '8010,"",""',
        '8011,"""",x\r\r',
        '8012,half"quoted,Drama',
        '8013,"unclosed,Drama',
        '8014,"closed" early,Drama',
        '8015,"' + 'very "" long, ' * 5000 + '",Drama',
        "8016,first,Drama",
        "8016,second,Drama",
        "8016,too,many,fields",
        " 8017,padded id,Drama",
    ],
    "links": [
        "header",
        f"{MOVIE},0000001,",
        f'{HUB},"",007',
        "8016,tt1,1",
        "8010,1,2",
        "8010,3,4\r",
        "9999,1,1",
    ],
}

_WIRE_LINES = [
    f"{USER} {MOVIE} 4.5",
    f"00{USER} {HUB} -1   ",
    f"{USER} 8999 5",
    f"{OTHER_USER} 8003 5",
    f"0 {MOVIE} 9",
    f"{WIDE_USER} {WIDE_MOVIE} 3",
    f" {USER} {MOVIE} 4",
    f"{USER}\t{MOVIE}\t4",
    f"{USER} {MOVIE} 4\n",
    f"{USER} {MOVIE} 4\t",
    f"{USER}  4",
    f"{USER} {MOVIE} NaN",
    f"Q {USER}",
    f"Query 0{USER} ",
    "Q 0",
    "Q x",
    "q 1",
    "Q",
    "Q 1 2",
    "   ",
    "",
]

EDGE_CASE_ROWS = {
    "ratings": [
        (USER, MOVIE, 4.0, 100),
        (USER, MOVIE, 4.0, 100),
        (USER, MOVIE, 5.0, None),
        (USER, HUB, 2.99, 100),
        (USER, 8003, nan, 1),
        (OTHER_USER, MOVIE, 0.5, None),
        (OTHER_USER, HUB, 5.5, -1),
        (WIDE_USER, WIDE_MOVIE, 3.0, 1_735_689_599),
        (-3, MOVIE, 3.0, 1_700_000_000_000),
        (None, None, None, None),
        (None, None, None, None),
        (USER, None, inf, 0),
    ],
    "holdout_ratings": [
        (8003, USER, 3.0),
        (8003, USER, 3.0),
        (MOVIE, USER, 4.0),
        (8004, USER, 5.0),
        (8999, 7999, 2.0),
        (MOVIE, OTHER_USER, nan),
        (None, USER, 4.0),
    ],
    "movies": [
        (MOVIE, None, None),
        (HUB, " padded ", "Drama|War"),
        (8003, "🎞" * 60, "Drama||drama|Drama| War"),
        (8004, 'line\nbreak, "quote" and \\', "|"),
        (WIDE_MOVIE, "", "(no genres listed)|Drama"),
    ],
    "movie_links": [(MOVIE, "0000001", None), (HUB, None, 5), (8999, "1", 1)],
    "user_factors": [
        (USER, _pad_vector(1, 1)),
        (OTHER_USER, _pad_vector()),
        (7003, [1.0] * 9),
        (7004, [None] + [1.0] * 9),
        (7005, _pad_vector(inf)),
        (7006, []),
        (0, _pad_vector(1e-9)),
        (WIDE_USER, _pad_vector(-1)),
    ],
    "item_factors": [
        (MOVIE, _pad_vector(1)),
        (HUB, _pad_vector(3, 4)),
        (8003, _pad_vector(2)),
        (8004, _pad_vector()),
        (8005, _pad_vector(nan)),
        (8006, [1.0] * 11),
        (8007, _pad_vector(4, 3)),
        (8008, _pad_vector(4, 3)),
        (WIDE_MOVIE, _pad_vector(0, 1)),
    ],
    "item_similarities": [
        (MOVIE, HUB, 1.0),
        (MOVIE, 8003, 0.75),
        (MOVIE, 8004, 0.7),
        (MOVIE, WIDE_MOVIE, 0.9),
        (8003, 8004, 0.6),
        (WIDE_MOVIE, 8004, 0.8),
        (HUB, MOVIE, 0.71),
        *((HUB, 8100 + i, 0.8 + i % 3 / 20) for i in range(130)),
    ],
    "rating_events": [
        (LATE_ID + 1, _seconds_after_noon(0), USER, HUB, 3.0),
        (LATE_ID + 2, _seconds_after_noon(1800), USER, 8003, 2.9999999),
        (LATE_ID + 2, _seconds_after_noon(1800), USER, 8003, 2.9999999),
        (LATE_ID + 3, _seconds_after_noon(1800.000001), USER, 8003, -0.0),
        (LATE_ID + 4, _seconds_after_noon(-90_000), USER, MOVIE, 45.0),
        (LATE_ID + 5, _seconds_after_noon(0), OTHER_USER, MOVIE, -1e-7),
        (LATE_ID + 6, _seconds_after_noon(0), OTHER_USER, MOVIE, 0.0001),
        (LATE_ID + 7, _seconds_after_noon(0), OTHER_USER, 8003, 1e7),
        (LATE_ID + 8, _seconds_after_noon(0), OTHER_USER, 8999, 100.0),
        (LATE_ID + 9, _seconds_after_noon(0), 0, HUB, 4.0),
        (LATE_ID + 10, _seconds_after_noon(0), USER, HUB, inf),
        (LATE_ID + 11, _seconds_after_noon(0), None, HUB, None),
        (LATE_ID + 12, _seconds_after_noon(43_199.999999), WIDE_USER, WIDE_MOVIE, 5.0),
    ],
    "wire_lines": [
        (LATE_ID + i, _seconds_after_noon(i * 2.5), line)
        for i, line in enumerate(_WIRE_LINES)
    ],
    "file_lines": [
        (
            LATE_ID + 100 * feed_index + line_number,
            feed,
            f"odd-{feed}.csv",
            line_number,
            line,
        )
        for feed_index, (feed, lines) in enumerate(_FILE_LINES.items())
        for line_number, line in enumerate(lines, 1)
    ],
    "cache_entries": [
        (
            f"{USER}",
            f"8003,7.5E-4||8003,-2|{HUB},NaN|8004,1e999|8004|undefined,1|8004,1,2| 1,1|0{MOVIE},3e+0|",
        ),
        (
            f"{USER}_offline",
            "|".join(map(str, [8999, 8003, "1,2", HUB, *range(1, 3000)])),
        ),
        (f"{OTHER_USER}", f"{WIDE_MOVIE},4"),
        (f"{OTHER_USER}_offline", ""),
        (f"{WIDE_USER}_offline", "|"),
        (f"0{USER}", "1,1"),
        (f"{USER}_OFFLINE", "1"),
        (f"{USER}\n", "1,1"),
        ("0", f"{HUB},4"),
        ("-3_offline", "1|2"),
    ],
    "page_requests": [
        (LATE_ID + 1, _seconds_after_noon(0), USER, "offline"),
        (LATE_ID + 1, _seconds_after_noon(0), USER, "offline"),
        (LATE_ID + 2, _seconds_after_noon(0), USER, "online"),
        (LATE_ID + 3, _seconds_after_noon(-61), USER, "nearline"),
        (LATE_ID + 4, _seconds_after_noon(1), USER, "Offline"),
        (LATE_ID + 5, _seconds_after_noon(0), OTHER_USER, "offline"),
        (LATE_ID + 6, _seconds_after_noon(43_199), 0, "nearline"),
        (LATE_ID + 7, _seconds_after_noon(0), -3, "offline"),
        (LATE_ID + 8, _seconds_after_noon(0), WIDE_USER, "offline"),
        (LATE_ID + 9, _seconds_after_noon(0), None, None),
    ],
}
