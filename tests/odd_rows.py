"""Small edge-case test tables. All pages, URLs and corrupted texts are synthetic."""

import hashlib
import json
import random
from datetime import datetime, timedelta

from pagestrata.schemas import FEATURES

# The next hour is skipped by daylight saving time in the test session's time zone.
START = datetime(2025, 3, 9, 1, 30)
SITE = "https://a.example"
TITLES = [
    "Plain",
    None,
    "",
    ' a, "quoted" \\ title ',
    "two\nlines\r\nand\rmore\n",
    "Ünï 日本 😀 \u2028",
    "#[x]",
    'ends in \\"',
    "null",
]


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def entry(name: object) -> str:
    return f"{SITE}/entry/{name}"


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def document(url: str | None, *features: int | None, **fields) -> dict:
    defaults = {
        "url_hash": url and md5(url),
        "url": url,
        "title": "T",
        "scraped_at": at(0),
    }
    return {**defaults, **dict(zip(FEATURES, features)), **fields}


def with_row_numbers(column: str, rows: list[dict]) -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def article(body: str, *categories: str) -> str:
    items = "".join(f"<li>{name}" for name in categories)
    return (
        f'<main id=content><div id="mw-content-text"><div class="x mw-parser-output">{body}</div>'
        f"</div><div id='mw-normal-catlinks'><ul>{items}</ul></div></main>"
    )


def listing(hrefs: list[str], next_href: str | None = None) -> str:
    items = "".join(
        f'<li><A HREF="{href}">{href[-3:]} &amp; <b>more</b></A>' for href in hrefs
    )
    next_link = (
        "" if next_href is None else f'<a href="{next_href}"> next&nbsp;page </a>'
    )
    return (
        '<a href="/decoy">Next page</a><!-- <a href="/c">next page</a> -->'
        f'<div id="mw-pages"><div class="mw-category-group"><ul>{items}</ul></div>{next_link}</div>'
    )


def centres(name: str, *vectors: tuple) -> list[dict]:
    return [
        {
            "model_name": name,
            "cluster_no": cluster_no,
            **dict(zip(FEATURES, map(float, vector))),
        }
        for cluster_no, vector in enumerate(vectors)
        if vector
    ]


def _random_documents(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        document(
            f"https://{'abbb'[i % 4]}.example/entry/v{i}",
            int(rng.lognormvariate(8, 1.3)),
            *(rng.choice([None, *range(12), 90]) for _ in range(4)),
            3,
            title=TITLES[i % len(TITLES)],
            first_paragraph=TITLES[(i + 3) % len(TITLES)],
            has_infobox=[True, False, None][i % 3],
            scraped_at=[at(0), at(1900.0007), at(0.5), None][i % 4],
        )
        for i in range(count)
    ]


def _random_linked_listings(count: int) -> dict[str, str]:
    """Generate randomly linked listings whose pagination chains merge, cycle or end early."""
    rng = random.Random(6)
    return {
        f"tangle{n}": listing(
            [
                f"/entry/t{rng.randrange(30)}"
                for _ in range(rng.choice([0, *[1, 2, 4] * 6]))
            ],
            rng.choice([None, *[f"/tangle{rng.randrange(count + 2)}"] * 20]),
        )
        for n in range(count)
    }


_LONG_TEXT = "word " * 30
_LISTINGS = {
    "a": listing(
        ["/entry/1", "/entry/2", "/entry/1", "", "//b.example/entry/3"], "/b#mw-pages"
    ),
    "b": listing([entry(2), "/entry/4?x=1&amp;section=2"], f"{SITE}/c"),
    "c": listing(["/entry/5", "entry/6#part"], "/b"),
    "merging": listing(["/entry/5", "/entry/7"], "c"),
    "itself": listing(["/entry/8"], "#top"),
    "gap": listing(["/entry/1"], "/unsaved"),
    "bare": listing([], "/a"),
    "to_bare": listing(["/entry/9"], "/bare"),
    "no_href": listing(["/entry/2"], ""),
    "failed": None,
    **{f"long{n}": listing([f"/entry/n{n // 2}"], f"/long{n + 1}") for n in range(70)},
    **_random_linked_listings(60),
}
_REQUESTS = [
    *((name, None) for name in list(_LISTINGS)[:11]),
    *(("a#top", target) for target in (-1, 0, 1, 3, 4, 6, 7, 2**31 - 1)),
    *(("long3", target) for target in (2, 9)),
    *((f"tangle{n % 60}", n % 23) for n in range(100)),
    ("gap", 1),
    ("unsaved", 5),
    ("unsaved", 0),
]

_INFOBOXES = (
    '<TABLE CLASS="infobox x"><tr><td><table><tr><td>in</td></tr></table></td></tr></TABLE>'
    '<table class="infobox"><tr><td>second</td></tr></table>'
)
_PAGES = [
    (1, entry(1), at(0), article(f"<p>{_LONG_TEXT}</p>", "A", "B", "A", " ")),
    (
        2,
        entry(1),
        at(5000.9),
        article(f"<p>{_LONG_TEXT}<img src='a>b'></p>{_INFOBOXES}", "A"),
    ),
    (
        2,
        entry(1),
        at(5000.9),
        article(f"<p>{_LONG_TEXT}<img src='a>b'></p>{_INFOBOXES}", "A"),
    ),
    (3, entry(1), at(10), "<p>Service unavailable</p>"),
    (4, entry(2), at(0), article(f"<p>{_LONG_TEXT}</p>")),
    (5, entry(2), at(0), None),
    (
        6,
        entry(5),
        at(0),
        article(f"<div><p>deep</p></div><pre>{_LONG_TEXT}</pre><h2>a</h2>", "a", "A"),
    ),
    (
        7,
        entry(7),
        at(1),
        article(f"<p> </p><p>{_LONG_TEXT}</p><ol class=references><li><li></ol>", "B"),
    ),
    (8, entry(8), at(0), article(f"<p>{'😀' * 499} tail</p>")[:-90]),
    (9, entry(9), at(0), ""),
    (10, "no-scheme", at(0), '<div id="content">no text part</div>'),
    (
        11,
        "",
        at(0),
        article("<p>&amp;lt; <span style='display : none'>x</span>\u2009</p>"),
    ),
    (
        12,
        entry("n0"),
        at(0),
        '<div id="contents"><script>"<div id=content>"</script></div>',
    ),
    *(
        (20 + n, entry("hot"), at(n // 2), article("<h3>x</h3>" * (n % 5)))
        for n in range(40)
    ),
]

_LINK_TEXTS = [
    json.dumps(
        [{"title": title, "url": entry(f"f{n % 7}")} for n, title in enumerate(TITLES)]
        * 5
    ),
    json.dumps(
        [{"url": entry(1), "extra": [1]}, {"title": 5, "url": ""}, {}], indent=2
    ),
    f' [null, 7, "text", [1], {{"title": "caf\\u00e9", "url": "{entry("f1")}"}}, {{"URL": "x"}}]\n',
    '[{"title": "cut", "url": "https://a.example/cut"}, {"title": "o',
    '[{"url": "https://a.example/trailing"}] and more',
    '[{"url": "https://a.example/one"}][{"url": "https://a.example/two"}]',
    '{"title": "lone", "url": "https://a.example/lone"}',
    "[]",
    "",
    None,
]
_LINKED_URLS = [
    entry(1),
    entry(1),
    entry(2),
    entry(5),
    entry(9),
    entry("hot"),
    entry("none"),
    None,
    "",
]

_STORE = [
    document(entry(1), 149, 0, 0, 3, 0, 3, scraped_at=None),
    document(entry(1), 5000, 1, 2, 3, 4, 3, url_hash=md5(entry(1)).upper()),
    document(entry(7), 100, 1, 1, 1, 1, 1),
    document(
        entry(8), 101, None, None, None, None, 3, url_hash="other", scraped_at=at(-1)
    ),
    document(None, 101, 0, 0, 0, 0, 3, url_hash="no url"),
    document("", None, 1, 1, 1, 1, 1, url_hash=""),
    document("no-scheme", 900_000, 80, 700, 40, 300, 3),
    document("https://alone.example", 700, 1, 1, 1, 1, 3),
    *(
        document(f"https://twins.example/{n}", 700 + n % 2, 1, 1, 1, 1, 3)
        for n in range(5)
    ),
    *_random_documents(60, seed=1),
]
_SCRAPED = [
    document(entry("new"), 500, 1, 1, 1, 1, 1, scraped_at=at(99)),
    document(entry(1), None, title=None),
    document(None, 300),
    document(entry("new"), 600, 1, 1, 1, 1, None),
    document(None, 300),
    document(entry(7), 2_000_000, -1, 0, 0, 0, 0),
    document(entry("new"), 600, 1, 1, 1, 1, 0),
    document(entry("short"), 100),
    *_random_documents(90, seed=2)[40:],
]

_NUMBERS = [7, -1.5, "12", " +1.5e2 ", ".5"]
_VALUES = [*_NUMBERS, "NaN", "Infinity", "1,000", "1e999", "", True, [1], None]
_LINES = [
    None,
    "",
    "   ",
    "\t",
    "42",
    "null",
    "{}",
    '[{"page_length_chars": 500}]',
    '{"page_length_chars": 500',
    '{"page_length_chars": 500} trailing',
    '{"page_length_chars": 500}{"page_length_chars": 600}',
    '{"page_length_chars": 500},{"page_length_chars": 600}',
    "{'page_length_chars': 500}",
    '{"page_length_chars": 500, "title": "bad \\x escape", "url": "u"}',
    '{"Page_Length_Chars": 500, "extra": {"a": 1}, "odd.name": null}',
    ' {"page_length_chars": 100, "has_infobox": "true", "scraped_at": "2025-02-03"} ',
    '{"page_length_chars": 100.5, "title": 7, "url": null, "scraped_at": "2025-03-09T02:30:00"}',
    '{"page_length_chars": 1e3, "has_infobox": false, "scraped_at": "2025-02-30T00:00:00"}',
    '{"page_length_chars": 2000.0, "url_hash": 5, "scraped_at": "2025-02-03T04:05:06Z"}',
    json.dumps(
        {
            "url_hash": md5(entry(1)),
            "title": "first",
            "num_images": 9,
            "num_sections": 2,
        }
    ),
    json.dumps(
        {"url_hash": md5(entry(1)), "num_images": None, "num_references": "junk"}
    ),
    json.dumps({"url_hash": "fresh", "title": " caf\u00e9 "}),
    *(
        json.dumps({"page_length_chars": "250", "num_images": value})
        for value in _VALUES
    ),
    *(
        json.dumps(row, default=datetime.isoformat)
        for row in _random_documents(50, seed=3)
    ),
]

_RUNS = [
    (1, "waits", at(0), True, False, 0.5, 1.0),
    (2, "waits", at(0), True, True, 0.5, 1.0),
    (3, "waits", at(0), None, None, None, None),
    (4, "browser", at(0), True, True, 0.5, 1.0),
    (5, "browser", at(0), False, True, 0.5, None),
    (6, "rate", at(0), True, True, 0.1, 0.3),
    (7, "rate", at(0), True, True, 1.0, 2.0),
    (8, "rate", at(0), True, True, 0.1, 2.0),
    (99, None, at(0), True, True, 1.0, 2.0),
]


def _attempts(count: int) -> list[dict]:
    rng = random.Random(4)
    urls = [
        *map(entry, range(12)),
        *[entry("hot")] * 6,
        "no-scheme",
        "",
        "https://bare.example",
    ]
    rows = [
        {
            "run_id": rng.randint(1, 9),
            "url": rng.choice(urls),
            "started_at": at(rng.choice([0, 1799.999999, 1800, 4000, 90_000])),
            "elapsed_s": rng.choice([None, 0.0, 0.25, 1.5, rng.random()]),
            "status": rng.choice(["ok", "ok", "timeout", "error"]),
            "paragraph_missing": rng.choice([True, False, None]),
            "error_text": rng.choice([None, "reset"]),
        }
        for _ in range(count)
    ]
    rows = with_row_numbers(
        "attempt_id", [*rows, {**rows[0], "url": entry("dead"), "status": "error"}]
    )
    return rows + rows[::7] + rows[-1:] * 30


_MODELS = [
    *centres(
        "current",
        (900, 2, 2, 2, 2, 0),
        (9e6, 4e3, 2e4, 900, 1e4, 2e3),
        (),
        (6000, 6, 6, 60, 6, 9),
        (6000, 6, 6, 60, 6, 9),
        (800_000, 70, 600, 30, 200, 0),
    ),
    *centres("previous", (500, 1, 1, 1, 1, 1), (5000, 50, 5, 5, 5, 5)),
    *centres("mirrored", (5000, 50, 5, 5, 5, 5), (500, 1, 1, 1, 1, 1)),
    *centres("single", (1, 1, 1, 1, 1, 1)),
]


def _embeddings(count: int) -> list[dict]:
    rng = random.Random(5)
    vectors = [[0.1, *(rng.gauss(n % 3, 1) for _ in range(63))] for n in range(count)]
    suffixes = [[], [None], [float("nan")], [-float("inf")]]
    invalid_vectors = [None, [], *([1.0] * 63 + suffix for suffix in suffixes)]
    return table(
        "vec_id embedding label",
        *(
            (n, vector, [0, 1, -7, None][n % 4])
            for n, vector in enumerate(vectors + vectors[:3])
        ),
        *((-n, vector, 0) for n, vector in enumerate(invalid_vectors, 1)),
        (999, vectors[5], 50),
    )


EDGE_CASE_TABLES = {
    "harvest_requests": with_row_numbers(
        "request_id",
        table("start_url target_count", *((f"{SITE}/{s}", t) for s, t in _REQUESTS)),
    ),
    "listing_pages": table(
        "url fetched_at html",
        *((f"{SITE}/{name}", at(-len(name)), html) for name, html in _LISTINGS.items()),
    ),
    "article_pages": table("page_id url fetched_at html", *_PAGES),
    "link_files": table(
        "file_id written_at json_text",
        *((n, at(-n // 2), t) for n, t in enumerate(_LINK_TEXTS)),
    ),
    "link_store": table(
        "link_id load_id saved_at title url",
        *(
            (3 * n, n % 4, at(-n), TITLES[(n + 1) % len(TITLES)], url)
            for n, url in enumerate(
                [*_LINKED_URLS, *_LINKED_URLS[:4], entry(1).upper(), "no-scheme"]
            )
        ),
    ),
    "feature_store": with_row_numbers("store_id", _STORE),
    "scraped_features": with_row_numbers(
        "doc_seq",
        [{**row, "batch_id": n % 3 + n // 20} for n, row in enumerate(_SCRAPED)],
    ),
    "feature_lines": table(
        "line_id file_name line_text",
        *((n, f"f{n // 6}", line) for n, line in enumerate(_LINES)),
    ),
    "scrape_runs": table(
        "run_id experiment started_at headless strict_waits delay_min delay_max", *_RUNS
    ),
    "fetch_attempts": _attempts(300),
    "model_centres": _MODELS,
    "pages": table(
        "page_id html",
        (
            1,
            "<nav><a>1</a><A>2</A></nav><ARTICLE><h1>t</h1><p><b>one<br><p>two</ARTICLE><p>out",
        ),
        (2, "<article><h2>a</h2></article><article><h3>b</h3><p>late</p></article>"),
        (3, "<!-- <article> --><p>none</p>"),
        (4, None),
    ),
    "embeddings": _embeddings(80),
}

# Zero-variance data: identical article features, a single label, and null attempt durations.
IDENTICAL_FEATURE_TABLES = {
    "feature_store": with_row_numbers(
        "store_id", [document(entry(n), 701, 1, 2, 3) for n in range(7)]
    ),
    "scraped_features": [document(entry(1), 900, 5, doc_seq=1, batch_id=1)],
    "feature_lines": table(
        "line_id file_name line_text",
        *((n, "f", '{"page_length_chars": 200.1}') for n in range(7)),
    ),
    "article_pages": table("page_id url fetched_at html", _PAGES[0]),
    "scrape_runs": EDGE_CASE_TABLES["scrape_runs"],
    "fetch_attempts": [{**row, "elapsed_s": None} for row in _attempts(30)],
    "model_centres": [*centres("current", (1, 1, 1, 1, 1, 1)), *_MODELS[5:]],
    "embeddings": table(
        "vec_id embedding label", *((n, [0.1] * 64, 1) for n in range(5))
    ),
}

EMPTY_TABLES = {"model_centres": _MODELS}
