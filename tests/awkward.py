"""Edge-case test data. All rows are synthetic, including the malformed ones."""

import math
from datetime import date
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from newsflow.inputs import INPUT_TABLES
from tests.made_up import article, at, make_wire_message, make_api_response, make_tick

TEXTS = [
    None,
    "",
    "  　\t",
    "<b>Excellent</b>  gold<br\n>and crude oil: QAA QBB",
    "not good, very excellent; NEVER bad. Natural",
    "gas turmoil! Wheat looks weak? QAA <IMG> _QBB QCCé",
    "1 < 2 and 3 > 2 \U0001f4c8 \U00020000QAA İstanbul ΟΔΟΣ",
    "terrible crisis for silver, copper, corn, sugar and cotton QBB QCC",
    "plain words " * 5000 + "excellent coffee QCC",
]
TIMES = [
    None,
    "",
    "yesterday",
    "2024-02-30",
    "2024-03-04",
    " 2024-03-04 16:59:59 ",
    "2024-03-04T23:30:00.1234567-05:00",
    "2024-03-05T01:00:00+09:30",
    "2024-03-10T06:30:00Z",
    "1969-12-31T23:59:59.5Z",
    "2099-01-01T00:00:00Z",
]
URLS = [
    None,
    "",
    "HTTPS://WWW.News.example:80/a?b",
    "a.example/a",
    "http://",
    "https://a.example",
]
TOPICS = ["gold", "Gold", "", "a/b=c 100%", "007", "null", "bitcoin"]
BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    "[]",
    "{}",
    '{"articles": null}',
    '{"articles": {"title": "lone"}}',
    '{"articles": []}',
    '{"articles": [{"title": "cut off"}, {"title"',
    '{"articles": [{"title": "followed"}]} by text',
    '[{"articles": [{"title": "wrapped"}]}]',
    '{"articles": [null, 7, "text", [], {}, {"title": 12, "author": ["a"], "paywalled": "true"}]}',
]


def _articles() -> list[dict]:
    combinations = zip(
        range(1, 150), cycle(TEXTS), cycle(TEXTS[1:]), cycle(TIMES), cycle(URLS)
    )
    edge_cases = [
        article(
            n,
            title,
            n // 3,
            content=text,
            published_at=time,
            url=url,
            topic=TOPICS[n % 7],
        )
        for n, title, text, time, url in combinations
    ]
    # Simulate skew: one URL accounts for a third of the table and keeps reverting to earlier titles.
    hot_key_fields = {"url": "https://hot.example", "published_at": TIMES[4]}
    return edge_cases + [
        article(n, TEXTS[3 + n // 7 % 2], n % 11 * 30, **hot_key_fields)
        for n in range(200, 520)
    ]


def _build_responses() -> list[dict]:
    valid_article = {
        "title": TEXTS[3],
        "publishedAt": TIMES[6],
        "section": "metals",
        "paywalled": True,
    }
    return [
        *(
            make_api_response(n, hour=470 + n, body=body)
            for n, body in enumerate(BODIES)
        ),
        *(
            make_api_response(
                20 + n, valid_article, valid_article, hour=490, topic=topic
            )
            for n, topic in enumerate(TOPICS)
        ),
        make_api_response(30, valid_article, hour=491, http_status=None),
        make_api_response(31, valid_article, hour=492, http_status=429),
    ]


def _build_messages() -> list[dict]:
    tags = {"subjects": [" Gold", "gold", None, " "], "bylines": [None, "A", ""]}
    return [
        *[make_wire_message(1, 2, "good gold", published_ms=-1, **tags)] * 3,
        make_wire_message(1, 1, None, hour=900),
        make_wire_message(2, 1, "bad oil", hour=900),
        make_wire_message(2, 2, None),
        make_wire_message(3, 5, "untagged", subjects=[], bylines=[None]),
        make_wire_message(4, 1, "no story", story=None),
        make_wire_message(5, 1, "shared", story={"link": "https://hot.example"}),
    ]


def _build_ticks() -> list[dict]:
    prices = cycle(
        [100.0, None, 107.0, math.nan, 0.0, 93.5, math.inf, -1.0, 101.25, 99.0, 120.0]
    )
    symbols = cycle(["XQGOL", "QAA", "XQGOL", "QBB", "QCC"])
    ticks = [
        make_tick(n, n // 5 * 2, price, symbol=symbol, quantity=n % 4 or None)
        for n, price, symbol in zip(range(700), prices, symbols)
    ]
    return ticks + ticks[::9]


def _build_edge_case_rows() -> dict[str, list]:
    march_dates = [date(2024, 3, day) for day in range(1, 8)]
    return {
        "raw_articles": _articles(),
        "api_responses": _build_responses(),
        "wire_items": _build_messages(),
        "price_ticks": _build_ticks(),
        "analyst_labels": [
            (n, n // 2, "analyst", label, at(0))
            for n, label in zip(
                range(900), cycle(["positive", "negative", None, "negative", "Bad"])
            )
        ],
        "holdings": [
            (1, 1, "QAA", -5, at(0), at(30)),
            (2, 1, "QBB", 7, at(1), None),
            (3, 2, "QAA", None, at(0), None),
            (4, 3, "QAA", -5, at(30), at(30)),
            (5, 3, "QCC", 5, at(40), at(2)),
        ],
        "listings": [
            (-1, "QAA", "First", None, "west", march_dates[0], march_dates[4]),
            (-2, "QAA", "Second", "metals", "west", march_dates[0], None),
            (-3, "QBB", "Later", None, "west", march_dates[4], None),
        ],
        "market_sessions": [
            (-1, "odd", march_dates[3], at(0), at(0)),
            (-2, "odd", march_dates[4], at(20), at(40)),
            (-3, "odd", march_dates[4], at(0), at(40)),
        ],
        "commodity_keywords": [
            ("--", "nothing"),
            ("Crude-Oil", "oil"),
            ("plain words", "filler"),
        ],
    }


def write_tables(source: Path, target: Path) -> None:
    """Copy the input tables from `source` to `target`, adding the edge-case rows."""
    edge_case_rows = _build_edge_case_rows()
    for name in INPUT_TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = [
            row if isinstance(row, dict) else dict(zip(table.column_names, row))
            for row in edge_case_rows.get(name, [])
        ]
        extended = pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table])
        pq.write_table(extended, target / f"{name}.parquet")
