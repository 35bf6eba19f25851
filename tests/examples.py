"""Small shared test datasets. All accounts, posts and feed lines are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

# Eight vertices and 18 edges; D is the only vertex without successors.
SUCCESSORS = {
    "A": ["B", "E", "F", "G"],
    "B": ["C", "E", "F", "G"],
    "C": ["D"],
    "E": ["F", "H"],
    "F": ["D", "G", "H"],
    "G": ["H"],
    "H": ["A", "C", "D"],
}
GRAPH = [(src, dst) for src, successors in SUCCESSORS.items() for dst in successors]

POSTS = [
    (1, "ann", "Mon 2024-01-01", 10, "going live at www.twitch.tv/ann @bob"),
    (2, "ann", "Mon 2024-01-01", 30, "@bob again, cc @dan"),
    (3, "bob", "Tue 2024-01-02", 40, "Going Live www.twitch.tv/bob @cat"),
    (4, "cat", "Tue 2024-01-02", 2, "going live wwwXtwitch @ann"),
    (5, "cat", "Wed 2024-01-03", None, "meet @ noon"),
    (6, "cat", "Wed 2024-01-03", 4, "@ 5pm with @bob"),
    (7, "dan", "Thu 2024-01-04", 1, "thanks @bob."),
    (8, "dan", "Thu 2024-01-04", 1, "mail dan@example.com"),
    (9, "eve", "Fri 2024-01-05", 0, "@eve note to self"),
    (10, "bob", "Fri 2024-01-05", 20, "@ann www.twitch.tv going live"),
    (11, "ann", "Sat 2024-01-06", 20, "hi @cat"),
    (12, "eve", "Sat 2024-01-06", 2, "hi @Bob"),
    (13, "fay", "Sun 2024-01-07", 5, None),
    (14, "eve", "Sun 2024-01-07", 1, "@ann hello"),
    (15, "eve", "Sun 2024-01-07", 1, "@"),
]

# Two hours before the DST transition (02:00 to 03:00) in the test session's time zone.
EPOCH = datetime(2024, 3, 10)


def datetime_at(seconds: int) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def format_post_time(seconds: int) -> str:
    """Return a valid post timestamp string for the given offset from EPOCH."""
    return datetime_at(seconds).strftime("%a %b %d %H:%M:%S +0000 %Y")


def payload(
    post_id, author="ann", likes=1, text="hello", time=format_post_time(0)
) -> str:
    fields = {
        "twitter_username": author,
        "create_time": time,
        "like_num": likes,
        "text": text,
    }
    return json.dumps({"id": post_id, **fields})


def generate_random_edges(
    n_vertices: int, n_edges: int, seed: int, hubs: int = 1
) -> list[tuple]:
    """Generate edges with hubs, duplicates, self-loops, null endpoints and edge-case names."""
    rng = random.Random(seed)
    names = [
        *(f"u{i}" for i in range(n_vertices)),
        "",
        "o'b",
        "U1",
        "u1 ",
        "ž",
        "😀",
        "￮",
        None,
    ]

    def random_vertex() -> str | None:
        return rng.choice(names[:hubs] if hubs and rng.random() < 0.2 else names)

    return [(random_vertex(), random_vertex()) for _ in range(n_edges)]


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all datasets at small scale with many nulls, duplicates, ties and boundary values."""
    rng = random.Random(seed)
    pick = rng.choice
    handles = [
        "A",
        "A",
        "a",
        "bot",
        "bot",
        "bot",
        "Bob",
        "bob",
        "bob.",
        "u10",
        "u2",
        "x-",
        "_",
        ".",
    ]
    names = [*handles, "", "o'b", "bob ", "İz", "😀", "￮", None]
    offsets = [
        0,
        1,
        1800,
        1801,
        3600,
        3601,
        7200,
        9000,
        86399,
        86400,
        86401,
        7 * 86400,
        -21600,
    ]
    invalid_times = [
        None,
        "",
        "Mo",
        format_post_time(0).lower(),
        f" {format_post_time(0)}",
        f"{format_post_time(0)}\n",
        "2024-03-05T14:07:09Z",
    ]
    invalid_times += [
        "Fri Feb 30 10:00:00 +0000 2024",
        "Tue Mar 05 24:00:00 +0000 2024",
    ]
    templates = [
        "@{}",
        "hi @{} cc @bot @BOT",
        "@ then @{}",
        "x@{}",
        "a\n@{}…",
        "RT @{}: 100%_ ž",
        "@",
    ]
    templates += [
        "going live www.twitch.tv/{0} @{0}",
        "www.twitch going live",
        "Going live",
        "",
        None,
    ]

    def generate_post() -> tuple:
        template = pick(templates)
        return (
            pick([*range(90), 2**62, None, None, None]),
            pick(names),
            (
                format_post_time(pick(offsets))
                if rng.random() < 0.85
                else pick(invalid_times)
            ),
            pick([None, -1, 0, 1, 2, 7, 1000]),
            template and template.format(pick(handles)),
        )

    def generate_feed_line() -> str | None:
        post_id, author, time, likes, text = generate_post()
        if rng.random() < 0.2:
            return pick(
                [None, "", "[]", "{}", "7", payload(1)[:-3], payload("1"), payload(1.5)]
            )
        likes = pick([likes, likes, likes, "1.2K", 2.5])
        return payload(
            post_id and post_id + pick([0, 100]),
            pick([author, "new"]),
            likes,
            text,
            time,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 5)

    like_updates = [
        (
            i,
            pick([1, 1, 1, 2, 3, 5, 8, 999]),
            pick([None, -1, 3, 50]),
            datetime_at(pick(offsets[:4])),
        )
        for i in range(40)
    ]
    search_rules = [
        ["going live", "www.twitch"],
        ["%_"],
        ["ž", "", None],
        ["@", "@"],
        [],
        None,
        [""],
        ["."],
    ]
    bfs_requests = [
        ("A", 5),
        ("A", 1),
        ("A", 5),
        ("o'b", 2),
        ("nobody", 3),
        ("bot", 0),
        (None, 2),
    ]
    bfs_requests += [("bob", None), ("bob", -1)]
    cohorts = ["verified", "Verified", "watchlist", "", None]
    return {
        "posts": add_duplicates([generate_post() for _ in range(260)]),
        "post_feed": [
            (i, datetime_at(pick(offsets)), generate_feed_line()) for i in range(120)
        ],
        "like_updates": add_duplicates(like_updates),
        "post_labels": [
            (rng.randrange(95), pick([True, False, None])) for _ in range(80)
        ],
        "graph_edges": add_duplicates([(pick(names), pick(names)) for _ in range(45)]),
        "edge_batches": [
            (pick([-2, 0, 3, 9]), pick(names), pick(names)) for _ in range(60)
        ]
        + [(5, None, None)],
        "cohort_members": add_duplicates(
            [(pick(names), pick(cohorts)) for _ in range(25)]
        )
        + [("nobody", "dormant")],
        "search_rules": list(enumerate(search_rules)),
        "bfs_requests": [(i, *request) for i, request in enumerate(bfs_requests)],
        "reported_posts": [
            (
                None,
                pick(names),
                format_post_time(pick([0, 299, 300, 301, 600, 901])),
                0,
                pick("abcdefgh"),
            )
            for _ in range(110)
        ],
        "account_labels": [(pick(names), pick([True, False, None])) for _ in range(20)],
    }
