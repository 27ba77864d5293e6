"""A small synthetic shop dataset in which nearly every row is an edge case.

Keys are drawn from small pools to produce collisions, orphaned foreign keys and skew. Amounts lie
on business-rule boundaries, IDs exceed 32 bits, feeds contain duplicate events, and timestamps tie
or fall in a daylight-saving gap.
"""

from __future__ import annotations

from random import Random

from tests.support import Shop

IDS = [-3, 0, 1, 2, 5, 2**40, 2**40 + 1, *range(10, 33)]
STORES = [1, 2, 3, 2**35]
CATEGORIES = [1, 2, 3, 2**33]
PRICES = [
    "-1",
    "0",
    "0.01",
    "0.05",
    "49.99",
    "50",
    "99",
    "99.50",
    "100",
    "299.99",
    "300",
    "800",
]
PRICES += ["800.50", "801", "1500", "2000", "2999.50"]
QUANTITIES = [
    -26,
    -6,
    -5,
    -1,
    0,
    1,
    1,
    1,
    2,
    3,
    4,
    5,
    6,
    9,
    10,
    11,
    20,
    21,
    49,
    50,
    51,
    75,
]
DAYS = [
    "2016-12-31",
    "2017-01-01",
    "2017-12-31",
    "2024-12-31",
    "2025-03-09",
    "2025-09-30",
]
DAYS += ["2025-10-01", "2025-12-31"]
TIMES = [
    "2017-01-01 00:00:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-03-09 02:30:00",
    "2025-07-01 00:00:00",
    "2025-10-01 23:59:59",
    "2026-01-05 10:00:00",
    "2026-01-05 10:59:59",
]
NAMES = ["", "Red tent", "RED TENT", "r\nd été", "ÉTÉ 🌲 kid's", "100% [a-c]"]
NAMES += ["in\\out", "a.b (c)", "zip"]
# Synthetic test values; none is a real address.
EMAILS = [
    "",
    " ",
    "noemail@shop.example",
    "NoEmail@shop.example  ",
    " noemail@shop.example",
]
EMAILS += ["Ö@x.example", "ö@x.example", "ö@x.example\t", "solo@x.example"]
SEARCH_PATTERNS = [
    "",
    "RED",
    "r_d",
    "%",
    "_",
    "t%t",
    "🌲_k",
    "é%🌲",
    "[a-c]",
    "n\\o",
    "\\",
    "a.b_(",
    ".",
    "'",
]
SORTS = ["", "list_price", "PRODUCT_NAME desc"]
SORTS += [" brand_id  DESC ,list_price asc ", "product_id desc"]
SORTS += [
    "category_id desc, product_name, list_price desc",
    "brand_id,brand_id desc",
    "brand_id,",
]
SORTS += [
    "list_price; --",
    "product_name, product_name desc, brand_id desc",
    "list_price up",
]
ASSIGNED_COLUMNS = [
    [],
    ["list_price"],
    ["list_price"],
    ["product_name"],
    ["product_name", "list_price"],
]
ASSIGNED_COLUMNS += [
    ["LIST_PRICE"],
    [None, "brand_id"],
    ["list_price", "list_price", None],
]


def populate_shop(shop: Shop, seed: int) -> Shop:
    """Populate all input tables, splitting each one (including streamed tables) into three files."""
    rng = Random(seed)

    def sample_value(pool: list) -> object:
        """Return a random value from the pool or null, skewed towards the third value."""
        return rng.choices([None, pool[2], rng.choice(pool)], [1, 2, 8])[0]

    def sample_timestamp() -> str:
        return rng.choice(TIMES)

    def generate_events(count: int, *pools: list) -> list[tuple]:
        event_ids = rng.sample(range(2**33, 2**33 + 1000), count)
        return _with_duplicates(
            rng, [(i, *map(sample_value, pools), sample_timestamp()) for i in event_ids]
        )

    order_ids = [*IDS, *range(100, 170)]
    sold_product_ids = IDS[:20]
    stock_keys = rng.sample(
        [(store, product) for store in STORES for product in IDS], 80
    )
    updates = [
        (
            i,
            rng.choice([1, 1, *sold_product_ids]),
            *map(sample_value, [ASSIGNED_COLUMNS, NAMES, NAMES]),
        )
        + (
            sample_value(PRICES[:5]),
            sample_value(PRICES[:5]),
            sample_timestamp(),
            sample_value(["ann", "bo", "cy"]),
        )
        for i in rng.sample(range(1000), 120)
    ]
    tables = {
        "customers": [
            (
                i,
                sample_value(EMAILS),
                sample_value([-25, 999.99, 1000, 5000, 10000]),
                sample_value(["", "gold", "Gold"]),
            )
            + (sample_timestamp(),)
            for i in rng.sample(IDS, 25)
        ],
        "staff": [(i, sample_value(NAMES)) for i in rng.sample(IDS, 25)],
        "categories": [(i, sample_value(NAMES)) for i in [1, 2, 2**33, 8, 9]],
        "products": [
            (
                i,
                *map(
                    sample_value,
                    [NAMES, [4, -(2**63), 5, 2**63 - 1], CATEGORIES, PRICES],
                ),
            )
            for i in rng.sample(IDS, 26) + [40, 41, 42, 43, 44, 45]
        ],
        "stocks": [(*key, sample_value(QUANTITIES)) for key in stock_keys],
        "sales_orders": [
            (
                i,
                *map(
                    sample_value,
                    [IDS, STORES, IDS, DAYS, ["pending", "Completed", "completed"]],
                ),
                sample_timestamp(),
            )
            for i in rng.sample(order_ids, 90)
        ],
        "order_items": _with_duplicates(
            rng,
            [
                (
                    rng.choice(order_ids),
                    *map(
                        sample_value,
                        [sold_product_ids, STORES, QUANTITIES[::-1], PRICES],
                    ),
                )
                for _ in range(220)
            ],
        ),
        "order_requests": generate_events(90, IDS, IDS, QUANTITIES, STORES),
        "restock_requests": generate_events(90, STORES, IDS, QUANTITIES),
        "discontinue_requests": generate_events(
            24, IDS, [None] * 12 + IDS[:20] + [40, 41, 42] * 4
        ),
        "product_updates": _with_duplicates(rng, updates),
        "product_searches": [
            (i, None, None, None, None, sort) for i, sort in enumerate(SORTS)
        ]
        + [(100 + i, pattern) for i, pattern in enumerate(SEARCH_PATTERNS)]
        + [
            (200 + i, None, *map(sample_value, [CATEGORIES, PRICES, PRICES, SORTS]))
            for i in range(20)
        ],
    }
    for file_index in range(3):
        shop.add(**{table: rows[file_index::3] for table, rows in tables.items()})
    return shop


def _with_duplicates(rng: Random, events: list[tuple]) -> list[tuple]:
    delivered = events + rng.choices(events, k=len(events) // 5)
    rng.shuffle(delivered)
    return delivered
