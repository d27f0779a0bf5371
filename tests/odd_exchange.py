"""Generate a small random exchange dataset dense in ties, boundary values, nulls and bad text.

All data is synthetic, including the corrupted responses and feed messages.
Values are drawn from short lists to force collisions, and timestamps fall on or next to the
relevant boundaries. Some close times fall just after a change to daylight saving time.
"""

import random
from datetime import datetime, timedelta, timezone
from itertools import product

from closecall import schemas
from closecall.functions.times import utc
from closecall.horizons import HORIZON_MINUTES
from closecall.schemas import PRICE_COLUMNS, TableSpec
from tests.building import (
    NOW,
    to_json,
    bar,
    make_candle_page,
    make_feed_frame,
    make_raw_bar,
    listing,
    market,
    make_market_page,
    trade,
)

HOT = "COUNCIL-25JUN14-CHAIR"

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
_EDGE_CASE_TICKERS = [HOT, "m1", "M1 ", "～", "\U0001f600", "é"]
_EVENTS = ["COUNCIL-25JUN14", *[f"E{n}" for n in range(50)]]
_CLOSE_TIMES = [
    *["2025-03-01", "2025-03-09T12:00", "2025-03-10T02:30", "2025-03-29", "2025-05-01"],
    *["2025-05-12", "2025-05-28", "2025-06-14T12:00", "2025-06-15"],
]
_PRICES = [1, 5, 10, 11, 40, 50, 50, 60, 89, 90, 99]
_RESULTS = ["yes", "no", "no"] * 4 + ["", "YES", "scalar", None]
_CHECKPOINT = utc("2025-06-19T03:00")


class EdgeCaseExchange:
    """Seeded test data generator. `tables` holds each input table's rows in arrival order."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.stored = [*_EDGE_CASE_TICKERS, *[f"M{n}" for n in range(130)]]
        self.tickers = [*self.stored, *[f"NEW{n}" for n in range(15)]]
        self.close = {ticker: utc(self.pick(_CLOSE_TIMES)) for ticker in self.tickers}
        self.close[HOT] = utc("2025-06-14T12:00")
        self.siblings = self.stored[:4]
        self.tables: dict[str, list[dict]] = {
            "markets": [self._market(ticker) for ticker in self.stored],
            "candlesticks": self._bars(),
            "sync_metadata": [
                {
                    "sync_key": "markets_last_sync",
                    "sync_value": "7",
                    "updated": _CHECKPOINT,
                },
                {"sync_key": "note"},
            ],
            "market_pages": [self._market_page(page_id) for page_id in range(110)],
            "candle_pages": [self._candle_page(page_id) for page_id in range(140)],
            "market_events": self._repeat([self._event(name) for name in _EVENTS[:-3]]),
            "market_series": [self._series(name) for name in ["ZELDRU", *"ABCDEFGH"]],
            "trades": self._repeat(
                [*map(self._trade, self.random.sample(range(-900, 900), 1500))]
            ),
            "ticker_feed": self._repeat(
                [self._frame(frame_id) for frame_id in range(1200)]
            ),
            "orderbook_snapshots": [
                self._book(snapshot_id) for snapshot_id in range(900)
            ],
        }

    def rows(self, spec: TableSpec) -> list[dict]:
        return self.tables[spec.name]

    def _mostly(self, default, *alternatives, chance: float = 0.15):
        return self.pick(alternatives) if self.random.random() < chance else default

    def _nudge(self, ts: datetime) -> datetime:
        return ts + timedelta(microseconds=self.pick([0, 0, 0, 0, 1, -1]))

    def _busy_ticker(self) -> str:
        return self.pick([HOT, self.pick(self.tickers[:12]), self.pick(self.tickers)])

    def _moment(self, ticker: str) -> datetime:
        minutes = self.pick([*HORIZON_MINUTES, 0, 0, 90, 150, 7200, 43200, -60])
        minutes += self.pick([0, 0, 0, 0, 1, -1, 5, 60])
        return self.close[ticker] - timedelta(minutes=minutes)

    def _price(self) -> int | None:
        return self._mostly(self.pick(_PRICES), None, None, 0, 100, 130, -7)

    def _repeat(self, rows: list[dict]) -> list[dict]:
        """Insert duplicates of random rows, each at a position after its original."""
        for _ in range(len(rows) // 5):
            index = self.random.randrange(len(rows))
            rows.insert(self.random.randint(index + 1, len(rows)), rows[index])
        return rows

    def _spoil(self, text: str) -> str | None:
        malformed = [
            None,
            "",
            "null",
            "ping",
            text[:-1],
            text[: len(text) // 2],
            f"[{text}]",
        ]
        lenient_json = [text + "}", text + text, text.replace('"', "'")]
        return self._mostly(text, "{}", f" {text}\n", *malformed, *lenient_json)

    def _spoil_page(self, page: dict) -> dict:
        return page | {
            "body": self._spoil(page["body"]),
            "http_status": self._mostly(200, 199, 204, 299, 300, 500),
            "fetched_at": self._nudge(NOW - timedelta(days=self.pick([0, 0, 1, 2]))),
        }

    def _market(self, ticker: str) -> dict:
        close = self._nudge(self.close[ticker])
        volume = self.pick([-5, 0, 99, 100, 100, 100, 1000, 10_000, 100_000, 2**40])
        volume_edge_cases = [
            "",
            "1e2",
            f"{volume}.",
            f"{volume}\n",
            f"00{volume}",
            "9" * 45,
            "१००",
            ".5",
        ]
        return market(
            ticker,
            event_ticker=_EVENTS[0] if ticker in self.siblings else self.pick(_EVENTS),
            created_time=self._nudge(
                utc(self.pick(["2025-01-01", "2025-03-01", "2025-05-01"]))
            ),
            updated_time=self.pick([None, self._nudge(utc("2025-04-15"))]),
            open_time=self._mostly(close - timedelta(days=20), close, NOW),
            close_time=self._mostly(close, None, chance=0.05),
            settlement_ts=self._mostly(self._nudge(close), None),
            status=self._mostly(
                "finalized", "settled", "active", "Finalized", "finalized "
            ),
            result=self.pick(_RESULTS),
            volume=volume,
            volume_fp=self._mostly(f"{volume}.90", *volume_edge_cases, chance=0.3),
            open_interest=self.pick([40, 40, 100, 1000, 10_000]),
            category=self._mostly(None, "placeholder"),
            series_ticker=self._mostly(None, "ZELDRU"),
            candles_synced_at=self._mostly(_CHECKPOINT, None, chance=0.35),
        )

    def _bars(self) -> list[dict]:
        bars = {}
        for _ in range(3500):
            ticker = self._mostly(self.pick(self.stored[:-6]), HOT)
            period = self._mostly(self.pick([1, 60, 60, 1440]), 5, 0, chance=0.03)
            key = (ticker, period, self._nudge(self._moment(ticker)))
            overrides = self._mostly(
                {}, {self.pick(PRICE_COLUMNS): self._price()}, {"volume": -1}
            )
            bars[key] = bar(*key, self._price(), **overrides)
        for ticker, hours in product(self.siblings, range(20)):
            key = (ticker, 60, NOW - timedelta(hours=hours))
            bars[key] = bar(*key, 50 if ticker == self.siblings[-1] else self._price())
        return list(bars.values())

    def _listing(self) -> dict | None:
        ticker = self._mostly(self.pick(self.tickers), HOT, chance=0.3)
        bounds = [
            _CHECKPOINT - timedelta(hours=6),
            *[NOW - timedelta(hours=h) for h in (6, 48)],
        ]
        zone = timezone(timedelta(minutes=self.pick([0, -300, 345])))
        settled_at = self._nudge(self.pick([*bounds, self.close[ticker]])).astimezone(
            zone
        )
        record = listing(
            ticker,
            close_time=self._mostly(self.close[ticker], None),
            updated_time=self.pick(
                [None, "2025-06-01T00:00:00Z", "2025-06-01T00:00:00.5Z"]
            ),
            settlement_ts=self._mostly(
                settled_at, None, "", "TBD", "2025-02-30T00:00:00Z"
            ),
            open_time=self._mostly(_CHECKPOINT, "soon", chance=0.03),
            status=self._mostly("finalized", "settled", "active", "Settled"),
            result=self._mostly("yes", "no", "", None, chance=0.3),
            volume=self._mostly(100, 0, -1, 2**40),
            is_mve=self._mostly(None, True, False),
            rules={"nested": ["ignored"]},
        )
        missing_field = self.pick(list(record))
        incomplete = {
            name: value for name, value in record.items() if name != missing_field
        }
        return self._mostly(
            record, incomplete, incomplete, record | {missing_field: None}, None
        )

    def _market_page(self, page_id: int) -> dict:
        listings = self._mostly([self._listing() for _ in range(7)], [], None)
        cursor = self._mostly(f"c{self.random.randrange(70)}", "", None)
        request_cursor = self._mostly(f"c{self.random.randrange(70)}", "", None)
        return self._spoil_page(
            make_market_page(page_id, listings, cursor, request_cursor=request_cursor)
        )

    def _candle_page(self, page_id: int) -> dict:
        def random_bar(ticker: str) -> dict | None:
            valid_bar = make_raw_bar(self._moment(ticker), self._price())
            maybe_unpriced = self._mostly(valid_bar, valid_bar | {"price": {}})
            incomplete = valid_bar | {self.pick(list(valid_bar)): None}
            return self._mostly(maybe_unpriced, incomplete, None, chance=0.002)

        tickers = self.random.sample(self.tickers, 9)
        bars = {
            t: self._mostly([random_bar(t) for _ in range(6)], [], None)
            for t in tickers[1:]
        }
        bars |= self._mostly({}, {None: [random_bar(HOT)]}, chance=0.03)
        period = self._mostly(self.pick([1, 60, 1440]), 5, chance=0.05)
        page = make_candle_page(
            page_id, period, bars, market_tickers=",".join(tickers[:-1])
        )
        return self._spoil_page(page)

    def _event(self, event_ticker: str) -> dict:
        return {
            "event_ticker": event_ticker,
            "series_ticker": self.pick(["ZELDRU", "ZELDRU", *"ABCDEFG", "GONE", None]),
            "title": self.pick([None, "", " Who WINS? ", "雨が降る", "Rain above 5"]),
            "mutually_exclusive": self._mostly(True, False, None),
            "created_time": self._mostly(utc(self.pick(_CLOSE_TIMES)), None),
            "milestones": self.pick([None, [], ["z", None, "a"]]),
        }

    def _series(self, series_ticker: str) -> dict:
        return {
            "series_ticker": series_ticker,
            "title": self.pick([None, series_ticker]),
            "category": self.pick(
                ["Sports"] * 5 + ["sports", "Sports ", "Weather", "", None]
            ),
            "tags": self.pick(
                [None, ["League"], [None, "league"], ["playoffs", "playoffs"]]
            ),
        }

    def _trade(self, base_id: int) -> dict:
        ticker = self._busy_ticker()
        ts = self._nudge(self._moment(ticker))
        return trade(
            base_id * 10**16,
            ts,
            self._price(),
            ticker=ticker,
            qty=self._mostly(self.pick([1, 1, 2, 30, 2**33]), None, 0, -4, chance=0.08),
            taker_side=self._mostly(self.pick(["yes", "no"]), None, "YES"),
            published_at=self._nudge(
                ts + timedelta(minutes=self.pick([0, 0, 10, 10, 5000]))
            ),
        )

    def _frame(self, frame_id: int) -> dict:
        ticker = self._busy_ticker()
        row = make_feed_frame(
            frame_id,
            self._moment(ticker) + timedelta(seconds=self.pick([0, 0, 0, 1, -1])),
            seq=self._mostly(self.random.randrange(-20, 300), None, 2**40, chance=0.03),
            connection=self.pick([1, 1, 2, 3]),
            market_ticker=self._mostly(ticker, None, chance=0.03),
            **{
                name: self._price()
                for name in ("price", "yes_bid", "yes_ask", "volume")
            },
        )
        text = row["message"]
        error_message = to_json(
            {"type": "error", "seq": 400 + frame_id % 9, "msg": "overloaded"}
        )
        variants = [
            text.replace('"ticker"', '"Ticker"'),
            text.replace('"ts"', '"time"'),
            error_message,
        ]
        return row | {
            "message": self._spoil(self._mostly(text, *variants, chance=0.06))
        }

    def _book(self, snapshot_id: int) -> dict:
        def random_levels() -> list | None:
            sizes = [
                self._mostly(self.pick([1, 50, 50, 100, 900]), None, 0, -1)
                for _ in range(4)
            ]
            levels = [
                self._mostly({"price": self._price(), "qty": qty}, None)
                for qty in sizes
            ]
            return self._mostly(levels, [], None)

        ticker = self._mostly(self.pick(self.tickers), HOT)
        return {
            "snapshot_id": snapshot_id,
            "ticker": ticker,
            "captured_at": self._nudge(self._moment(ticker)),
            "yes_bids": random_levels(),
            "no_bids": random_levels(),
        }


TABLE_SPECS = [spec for spec in vars(schemas).values() if isinstance(spec, TableSpec)]
