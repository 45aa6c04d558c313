"""Small input tables that cover edge cases. All names, posts, links and invalid values are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np

BIG_ID = 2**53 + 1
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "?!...",
    'He said, "It\'s \\"ON\\"",\nand left \\',
    "is, IS a a no-break ÉTÉ Привет 😀😀ing",
    "@handle www.example.test HTTP://example.test/a mail@example.test (www.kept)",
    "dancer dancing danced singers sing bed yes users",
    "#first line\r\nsecond\rthird",
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate shuffled rows for every input table."""
    rng = random.Random(7)
    tables = {
        **_make_retail_tables(rng),
        **_make_text_tables(rng),
        **_make_image_tables(rng),
    }
    tables.update(
        access_requests=_make_request_rows(rng),
        station_readings=_make_reading_rows(rng),
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_retail_tables(rng: random.Random) -> dict[str, list[tuple]]:
    shops = [0, 10, 11, 25, 25, 25, 57, 58, 99]
    items = [1, 1, 1, 2, 3, 5, 8, 13, 21, 34]
    sales = []
    for period in (period for period in range(30) if period != 3):
        active_shops = [25, *rng.sample(shops, 6)]
        active_items = [1, *rng.sample(items, 7)]
        for _ in range(50):
            item = rng.choice(active_items)
            sale_date = (
                f"{rng.randint(1, 28):02d}.{period % 12 + 1:02d}.{2013 + period // 12}"
            )
            price = 99.5 if item == 8 else round(item * 10 + rng.uniform(0, 20), 2)
            units = float(rng.choice([1, 1, 1, 2, 3] if item > 1 else [2, 4, 9]))
            sales.append(
                (sale_date, period, rng.choice(active_shops), item, price, units)
            )
    edge_case_dates = [
        None,
        "",
        " 01.09.2014",
        "01.09.2014\n",
        "31.02.2014",
        "2014-09-01",
        "1.9.2014",
        "15.07.2014",
    ]
    edge_case_values = [
        (None, 1.0),
        (5.0, None),
        (None, None),
        (-1.0, 1.0),
        (0.0, 2.0),
        (100000.0, 1.0),
        (7.0, 1001.0),
        (7.0, -3.0),
    ]
    sales += [(sale_date, 20, 25, 2, 25.0, 1.0) for sale_date in edge_case_dates]
    sales += [
        (*row[:4], *value)
        for value in edge_case_values
        for row in rng.sample(sales, 4)
        if row[3] != 1
    ]
    sales += [
        (*sales[0][:4], -2.0, 1.0),
        ("02.06.2015", 29, 77, 55, -1.0, 1.0),
        ("02.06.2015", 29, 25, 89, None, None),
    ]
    sales += rng.choices(sales, k=80)
    scoring_pairs = [
        (shop, item)
        for shop in (10, 11, 25, 0, 404)
        for item in (1, 2, 13, 21, 777)
        if (shop, item) != (0, 2)
    ]
    return {
        "daily_sales": sales,
        "shops": [
            (0, '!Alba Mall "One", 3'),
            (10, "Brio  Centre"),
            (11, "Brio Centre "),
            (25, "Ёлки"),
            (57, "Alba Mall"),
            (58, "alba \\ side"),
            (77, " Nameless"),
            (BIG_ID, "Idle"),
        ],
        "item_categories": [
            (1, "Film - Blu-Ray"),
            (2, "Film -DVD "),
            (3, "Delivery"),
            (4, "Книги - DVD"),
            (5, "-"),
            (6, ""),
        ],
        "catalog_items": [
            (1, 'A, "quoted" \\', 1),
            (2, None, 2),
            (3, "", 3),
            (5, " padded ", None),
            (8, "two\nlines", 4),
            (13, "Ёж", 1),
            (21, "orphan", 404),
            (55, "late", 5),
            (BIG_ID, "unsold", 6),
        ],
        "scoring_keys": [
            (BIG_ID + 2 * n, *pair)
            for n, pair in enumerate(scoring_pairs + scoring_pairs[:3])
        ],
    }


def _make_request_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for n in range(403):
        department = rng.choice([1, 1, 2, 3, None] + [9, 10] * (n > 330))
        approved = (
            None
            if rng.random() < 0.08
            else int(rng.random() < (0.95 if department == 1 else 0.4))
        )
        requested_at = datetime(2015, 9, 14) + timedelta(
            hours=n - rng.choice([0, 0, 50])
        )
        entity_ids = (
            rng.choice([7, 7, BIG_ID, BIG_ID - 1, rng.randrange(90)]),
            rng.choice([None, 1, 2, 3]),
        )
        codes = (
            rng.choice([1, 2, None] + [5] * (n > 330)),
            department,
            rng.randrange(-2, 9),
            rng.choice([None, 4]),
        )
        rows.append(
            (n * n * 10**13 - 10**17, requested_at, approved, *entity_ids, *codes)
        )
    return rows


def _make_reading_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for station, n_days in {1: 2700, 2: 1250, 3: 520, 4: 45, 5: 22, BIG_ID: 1}.items():
        noise = 0.0
        for day in range(n_days):
            noise = 0.6 * noise + rng.gauss(0, 1.5)
            min_temp = round(8 + 6 * np.sin(day / 58.1) + noise, 1)
            for _ in range(rng.choice([1] * 40 + [0, 2, 3]) if day else 1):
                rows.append(
                    (
                        station,
                        date(2006, 1, 1) + timedelta(day),
                        min_temp + rng.choice([0, 0, 0.5]),
                    )
                )
    constant_rows = [
        (6, date(2006, 1, 1) + timedelta(day), 7.1)
        for day in range(2510)
        for _ in range(1 + 2 * (day % 50 == 0))
    ]
    null_rows = [
        (7, date(2010, 5, 5), None),
        (4, date(2006, 3, 1), None),
        (4, date(2006, 1, 2), None),
    ]
    return rows + constant_rows + null_rows


def _make_text_tables(rng: random.Random) -> dict[str, list[tuple]]:
    common_words = "the a is on of it's Was THE cat dog café".split()
    topics = [
        "good great happy liked".split(),
        "bad sad boring hated".split(),
        "goal match team".split(),
    ]

    def make_text(topic: int, n_words: int) -> str:
        pool = [
            *common_words,
            *topics[topic],
            *topics[topic],
            *rng.choice(topics),
            f"rare{rng.randrange(999)}",
        ]
        return "".join(
            rng.choice(pool) + rng.choice([" ", " ", " ", ", ", "-", ". "])
            for _ in range(n_words)
        )

    posts, articles = [], []
    for n in range(150):
        text = (
            EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]
            if n % 8 == 0
            else make_text(n % 2, rng.randint(1, 22))
        )
        polarity = (
            rng.choice(["2", " 4", "", None])
            if n % 13 == 0
            else "40"[(n + (rng.random() < 0.15)) % 2]
        )
        posts.append(
            (
                n * 7 - 300,
                polarity,
                n // 2,
                datetime(2015, 3, 22) + timedelta(hours=3 * n),
                None,
                "someone",
                text,
            )
        )
    for n in range(70):
        category = (
            rng.choice([None, "", " ", " Sport "])
            if n % 9 == 4
            else ["arts", "crime", "sport"][n % 3]
        )
        text = (
            EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]
            if n % 5 == 0
            else make_text(n % 3, rng.choice([10, 60, 190]))
        )
        headline = (
            EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]
            if n % 7 == 0
            else make_text(n % 2, rng.choice([1, 9, 40]))
        )
        articles.append(
            (
                BIG_ID + n * n,
                category,
                text,
                "https://example.test",
                headline,
                None if n % 11 == 0 else n % 2,
            )
        )
    articles.append(
        (5, "arts", " ".join(f"w{n}" for n in range(1100)), None, "unheard words", 0)
    )
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, make_text(0, 300)),
        (-1, " ".join(f"w{n}" for n in range(10_050))),
    ]

    vocabulary = [
        *dict.fromkeys(
            [
                *common_words,
                *topics[0],
                *topics[1],
                *"ra rare re e é 😀 1 ing g go <OOV> , \\".split(),
            ]
        )
    ]
    vectors = [
        (
            word,
            [
                rng.gauss((word in topics[0]) - (word in topics[1]), 1)
                for _ in range(100)
            ],
        )
        for word in vocabulary
    ]
    return {
        "short_posts": posts,
        "news_articles": articles,
        "documents": documents,
        "word_vectors": vectors,
    }


def _make_image_tables(rng: random.Random) -> dict[str, list[tuple]]:
    shapes = [
        (1, 1, 1),
        (1, 9, 3),
        (2, 2, 3),
        (3, 3, 1),
        (28, 28, 3),
        (57, 40, 1),
        *[(11, 14, 3)] * 24,
    ]
    image_files = [
        (
            f"photos/{'cats' if n % 6 else 'Zèbres'}/{n}.jpg",
            *shape,
            rng.randbytes(np.prod(shape)),
        )
        for n, shape in enumerate(shapes)
    ]
    image_files += [
        (f"photos/dogs/{name}", 4, 5, 3, bytes([200]) * 60)
        for name in ("a b%20[1].jpg", "_été.jpg", ".x.jpg", "c.JPG")
    ]
    image_files += [
        ("photos/cats/empty.jpg", None, None, None, b""),
        ("photos/dogs/short.jpg", 9, 9, 3, b"cut"),
        ("photos/dogs/flat.jpg.gz", 1, 2, 2, b"four"),
        ("photos/birds/Thumbs.db", None, None, None, b"stray"),
    ]

    np_rng = np.random.default_rng(3)
    patterns = {label: np_rng.integers(0, 2, 784) * 40 for label in (-1, 2, 7)}
    pixel_rows = []
    for n in range(120):
        label = rng.choice([-1, 2, 2, 7])
        pixels = (
            pixel_rows[n // 3][3]
            if n % 10 == 9
            else (patterns[label] + np_rng.integers(0, 200, 784)).tolist()
        )
        pixel_rows.append(
            (
                n * 3,
                "test" if n % 4 == 1 else "train",
                {5: None, 6: None, 13: 99}.get(n, label),
                pixels,
            )
        )
    edge_cases = [
        [],
        [0] * 783,
        [0] * 785,
        [None] + [0] * 783,
        [256] * 784,
        [-1] + [0] * 783,
        [0] * 784,
        [255] * 784,
    ]
    pixel_rows += [
        (1000 + n, ("train", "test")[n // len(edge_cases)], 2, pixels)
        for n, pixels in enumerate(edge_cases * 2)
    ]

    vectors = np_rng.normal(size=(60, 64)).astype("float32")
    invalid_vectors = [
        None,
        [0.0] * 64,
        [1.0] * 63,
        [None] + [1.0] * 63,
        [float("nan")] + [1.0] * 63,
        [float("inf")] * 64,
    ]
    embeddings = [
        *vectors.tolist(),
        *[vectors[0].tolist()] * 40,
        (vectors[1] * 4).tolist(),
        *invalid_vectors,
    ]
    return {
        "image_files": image_files,
        "pixel_rows": pixel_rows,
        "embeddings": [
            (n * 5, vector, rng.choice([None, 0, 1]))
            for n, vector in enumerate(embeddings)
        ],
    }
