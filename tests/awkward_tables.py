"""Small synthetic edge-case tables: low-cardinality keys, bad values, nulls, ties and duplicates."""

import random
from datetime import date, datetime, timedelta

from ledgerloom.schemas import AMOUNT_COLUMNS, CORE_VALUES
from tests.builders import make_table_html, page

SYMBOLS = [
    "X:A",
    "X:A",
    "X:A",
    "X:B",
    "Y:A",
    "x:a",
    "X:A ",
    "Z:P:Q&R",
    "LONE",
    "X:NEW",
    "",
    None,
]
CATIDS = ["K:1", "K:2", "K:3", "K:4", "K:5", "k:1", "K:9", "", None]
NAMES = [
    "Alpha Co",
    " ALPHA  co",
    "Élan",
    "éLAN",
    "Beta",
    "Gamma",
    "Delta",
    " ",
    "",
    None,
]
AMOUNTS = [None, 0.0, 1.0, 1.0, 2.0, 2.5, -4.0, 10.0, 10.0, 5000.0]
QUARTER_ENDS = [date(2010, 12, 31) + timedelta(days=91 * n) for n in range(12)]
TRADING_DAYS = [
    date(2012, 10, 1) + timedelta(days=n) for n in range(260) if not 100 < n < 112
]
MONEY = ["$1,200", "($50)", "7"] * 12 + [
    "($1.5)*",
    "-$3",
    "1e3",
    "$",
    "12d",
    "1 2",
    "1e999",
    None,
]
DATES = ["6/30/2013", "03/31/2013", "12/1/2012"] * 6 + ["2/30/2013", "6/30/13", None]
LINE_NAMES = [
    "Net income",
    "Inventory",
    "Total revenue",
    "Cost of Revenue",
    "net income",
    "Quarter",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the label dictionary."""
    generator = _EdgeCaseGenerator(seed)
    return {
        "sectors": generator.rows(12, generator.sector),
        "sector_edges": generator.rows(22, generator.edge),
        "companies": generator.rows(14, generator.company),
        "core_financials": generator.rows(400, generator.core_row),
        "full_financials": generator.rows(60, generator.wide_row),
        "daily_prices": generator.rows(2500, generator.price_row),
        "landed_pages": generator.rows(120, generator.page),
        "raw_statements": generator.rows(200, generator.document),
        "period_statements": generator.rows(150, generator.statement, copies=40),
        "price_lines": generator.rows(400, generator.price_line, copies=100),
        "feed_records": generator.rows(600, generator.feed_record, copies=150),
    }


class _EdgeCaseGenerator(random.Random):
    def rows(self, count: int, row_factory, copies: int = 0) -> list[dict]:
        records = [row_factory(number) for number in range(-2, count - 2)]
        records += self.choices(records, k=copies)
        self.shuffle(records)
        return records

    def one(self, *options):
        return self.choice(options)

    def some(self, keys, values) -> dict:
        return {key: self.choice(values) for key in keys if self.random() < 0.6}

    def company_id(self) -> int:
        return self.one(1, 1, 1, 1, 2, 2, -1, 3, 4, 5, 6, 7, 99)

    def sector_id(self) -> int | None:
        return self.one(*range(-2, 10), None, None, 77)

    def period(self) -> date | None:
        return self.one(*QUARTER_ENDS, date(2012, 7, 7), None)

    def moment(self) -> datetime:
        return datetime(2013, 3, 10, 1) + timedelta(microseconds=self.randrange(10**10))

    def sector(self, number: int) -> dict:
        return {
            "sector_id": number,
            "catid": self.choice(CATIDS),
            "name": self.choice(NAMES),
        }

    def edge(self, number: int) -> dict:
        return {
            "edge_id": number,
            "parent_id": self.sector_id(),
            "child_id": self.sector_id(),
        }

    def company(self, number: int) -> dict:
        return {
            "company_id": number,
            "stock_symbol": "X:A" if number == 1 else self.one(*SYMBOLS[3:9], "", None),
            "name": self.choice(NAMES),
            "sector_id": self.one(1, 1, 2, self.sector_id()),
            "industry_id": self.sector_id(),
        }

    def core_row(self, number: int) -> dict:
        return {
            "row_id": number,
            "company_id": self.company_id(),
            "period_ending": self.period(),
            "duration": self.one(1, 1, 1, 1, 2, 2, 3, None),
            **{name: self.choice(AMOUNTS) for name in CORE_VALUES},
        }

    def wide_dates(self) -> dict:
        end_dates = [None, None, *QUARTER_ENDS[:2]]
        return {
            "period_ending": self.choice(end_dates),
            "quarter_ending": self.choice(end_dates),
        }

    def wide_row(self, number: int) -> dict:
        header = {
            "row_id": number,
            "company_id": self.company_id(),
            "quarter": self.one(1, 4, None),
        }
        return {
            **header,
            **self.wide_dates(),
            **self.some(self.one(AMOUNT_COLUMNS, ()), AMOUNTS),
        }

    def quote(self) -> dict:
        prices = {name: self.choice(AMOUNTS) for name in ("open", "high", "low")}
        close = self.one(*[8.0, 8.5, 9.0, 10.0] * 9, 0.0, -1.0, None)
        return {**prices, "close": close, "volume": self.one(0, 5, 2**40, None)}

    def price_row(self, number: int) -> dict:
        key = {"company_id": self.company_id(), "date": self.choice(TRADING_DAYS)}
        return {"row_id": number, **key, **self.quote()}

    def printed_lines(self) -> dict:
        n_periods = self.one(2, 2, 2, 1, 0)
        lines = {
            "Quarter Ending:": self.choices(DATES, k=n_periods),
            "Period Ending:": ["Trend", *self.choices(DATES, k=n_periods)],
            "Quarter:": [
                "Trend",
                *self.choices(["1st", "4th", "Q1", None], k=n_periods),
            ],
            "Net Income": self.choices(MONEY, k=n_periods),
            "Total Revenue": self.choices(MONEY, k=n_periods),
            "Net Income Applicable to": ["Holders", *self.choices(MONEY, k=n_periods)],
        }
        invalid_lines = [
            {"net income": ["1"] * n_periods},
            {"Inventory": None},
            {"Goodwill": []},
            {"Ünknown": []},
        ]
        sampled_lines = {
            label: values for label, values in lines.items() if self.random() < 0.7
        }
        return sampled_lines | self.one(*invalid_lines, *[{}] * 12)

    def request(self) -> dict:
        return {
            "stock_symbol": self.choice(SYMBOLS),
            "duration": self.one(1, 1, 1, 2, 2, 2, 3, None),
            "doc_type": self.one(1, 2, 3, 1, 2, 3, 4, None, None, None),
        }

    def document(self, number: int) -> dict:
        return {
            "seq": number * 2**50,
            **self.request(),
            "mult": self.one(*[1000.0] * 8, 0.0, None),
            "data": self.one(*[self.printed_lines()] * 8, {}, None),
            "period_ending": self.one(None, *QUARTER_ENDS[:2]),
            "eps": self.choice(AMOUNTS),
        }

    def statement(self, number: int) -> dict:
        return {
            "seq": number // 3,
            "idx": number % 3,
            "stock_symbol": self.choice(SYMBOLS),
            "duration": self.one(1, 2),
            "doc_type": self.one(1, 2, 3),
            "mult": self.one(1.0, 1000.0, None),
            **self.wide_dates(),
            "quarter_label": self.one("1st", "2nd", "2ND", None, None),
            "amounts": self.some(self.one(LINE_NAMES, LINE_NAMES, ()), AMOUNTS),
        }

    def price_line(self, number: int) -> dict:
        valid_dates = [
            "8-Nov-12",
            "08-nov-12",
            "2-JAN-70",
            "29-Feb-00",
            "31-Dec-68",
        ] * 3
        raw_date = self.one(
            *valid_dates, "29-Feb-13", "8-Nov-2012", "8-Xyz-12", "\N{BOM}Date", ""
        )
        raw_prices = ["1.5", "1.50", "-", "", "2", ".5", "+3.", "1e2", "\N{BOM}7"] * 6
        prices = self.choices(
            [*raw_prices, "NaN", " 1", '"1"', "1e999", "0x1p3", "."], k=4
        )
        volume = self.one(*["10", "+10", "-", "", "-4"] * 3, "1.0", "9" * 19)
        line = ",".join([raw_date, *prices, volume])
        return {
            "seq": number // 50,
            "line_no": number % 50 + 1,
            "stock_symbol": self.choice(SYMBOLS),
            "fetched_at": self.moment(),
            "line": self.one(*[line] * 20, line + ",", raw_date, "", None),
        }

    def feed_record(self, number: int) -> dict:
        symbol = {"stock_symbol": self.choice(SYMBOLS)}
        catid = self.one(*CATIDS, "K:NEW")
        period = {
            "duration": self.one(1, 1, 2, None),
            "period_ending": self.one(None, *QUARTER_ENDS[:2]),
        }
        sector_fields = self.some(["name"], NAMES) | self.some(["parent_catid"], CATIDS)
        core_fields = self.some(["sales", "eps", "Sales", "net_income"], AMOUNTS)
        structs = {
            "sector": {
                "catid": catid,
                "fields": self.one(sector_fields, sector_fields, None),
            },
            "company": {**symbol, "name": self.choice(NAMES), "sector_catid": catid},
            "core": {**symbol, **period, "fields": self.one(*[core_fields] * 5, None)},
            "statement": {**self.request(), "mult": self.choice(AMOUNTS)},
            "eps": {**symbol, **period, "eps": self.choice(AMOUNTS)},
            "price": {
                **symbol,
                "date": self.one(None, *TRADING_DAYS[:4]),
                **self.quote(),
            },
        }
        return {
            "seq": number // 4,
            "pos": number % 4,
            "fetched_at": self.moment(),
            "kind": self.one(*structs, *structs, "PRICE", "headline", None),
            **{kind: struct for kind, struct in structs.items() if self.random() < 0.9},
        }

    def page(self, number: int) -> dict:
        kind = self.one(
            "home", "sector", "sector", "sector_next", "statement", "statement", "eps"
        )
        if kind == "statement":
            lines = self.printed_lines().items()
            rows = [
                [label, *(value or "" for value in values or [])]
                for label, values in lines
            ]
            html = make_table_html(
                *rows, *rows[-1:], unit=self.one(*["values in 000's"] * 8, None)
            )
        elif kind == "eps":
            cells = [
                f"{self.one('0.5', '-1', '2', 'n/a')}&nbsp;({raw_date})"
                for raw_date in self.choices(DATES, k=3)
            ]
            html = make_table_html(
                ["EPS", *cells, "1.5"], ["Revenue", *cells], unit=None
            )
        else:
            html = self.listing()
        url = f"https://market.example{self.sector_href()}"
        html = self.one(*[html] * 12, "", None)
        return page(
            number, kind, html, url, page=self.one(1, 2, None), **self.request()
        )

    def sector_href(self) -> str:
        catid = self.one(
            "us-K%3A1", "us-K:2", "K:3", "us-us-K:7", "a+b%zz", "", *"pqrstu"
        )
        return f"/f?catid={catid}"

    def listing(self) -> str:
        title = self.one("<title>Oil - Gas - Site</title>", "<title>Plain</title>", "")
        section = self.one('id="secperf"', 'class="sfe-section"')
        symbol = self.one("X%3AA", "X:B", "X:LISTED", "")
        name = self.one("Alpha &amp; Co", " Beta ", "<b>Bold</b>")
        return (
            f'{title}<div {section}><a href="{self.sector_href()}">x</a><a name="n">y</a></div>'
            f'<table id="main"><tr><td align="right"><a href="/f?q={symbol}">{name}</a>'
            f'<td class="nav_b"><a href="https://market.example{self.sector_href()}">Next</a>'
            "</table>"
        )
