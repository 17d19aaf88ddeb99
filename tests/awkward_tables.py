"""Generate small synthetic test tables with ties, hot keys and malformed input."""

import json
import random
import unicodedata
from decimal import Decimal
from html import escape

from tests.helpers import at

OVERLONG_NAME = "x" * 101
BRANDS = [
    "Lumi",
    "Lumi Kids",
    "LUMI",
    "Pia's Lab",
    "Ôra & Co",
    "50%_off",
    "Dewdrop Garden",
    "Dewdrop Gardens",
    "Dew-drop Harden",
    "(Pro)",
    "Ωμέγας",
    "🙂 Skin",
    "Ｚed",
]
PRODUCTS = [
    "1",
    "2",
    "3",
    "007",
    "0",
    "None",
    "site_b-4",
    "a-b-5",
    "6-",
    "9" * 20,
    *map(str, range(10, 26)),
]
BASE_URLS = {
    "site_a": "https://shop-a.example",
    "site_b": "https://shop-b.example",
    "site_c": "https://c.example",
}
NON_OBJECT_DOCUMENTS = [
    "",
    "null",
    "[]",
    "7",
    '"text"',
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}, 2',
    "{'id': 1}",
    "<html>",
]
MISTYPED_VALUES = [None, "7", 7, 7.5, True, [], {}, "", 2**31, 2**70]
NUMBER_TEXTS = [
    "100",
    "100.0",
    "1e2",
    '"100"',
    '" 100 "',
    '"100.005"',
    "-0.005",
    "200",
    "null",
    '"007"',
    '"+5"',
    '""',
    "true",
    "[1]",
    "2147483648",
    "1e16",
    "9999999999999999.99",
    '"1.2.3"',
    '"NaN"',
    "-0",
    "1e-30",
    '"1E+2"',
]
HOME_DOCUMENTS = [
    '{"a": 1, "b": [1, 2]}',
    '{"b":[1,2.0],"a":10e-1}',
    '{"a": 1, "b": [2, 1]}',
    '{"a": "é"}',
    '{"a": "\\u00e9"}',
    '{"a": "e\\u0301"}',
    '{"a": true}',
    '{"a": 1}',
    '{"a": "1"}',
    '{"a": 1e60}',
    '{"a": 1' + "0" * 60 + "}",
    '{"a": 1' + "0" * 59 + "1}",
    '{"a": null}',
    "{}",
    '{"a": 0}',
    '{"a": -0.0}',
    '{"a": {"y": 0.5, "x": " 1e2"}}',
    '{"a": {"x": " 1e2", "y": 5E-1}}',
    '{"a": {"x": " 100", "y": 5E-1}}',
]
PRICE_LABELS = [
    "120.000₫",
    "120.000₫",
    "99.000₫",
    "150.000₫",
    "",
    "Ask",
    "180k - 260k",
    "-5",
    "1" * 17,
    "9" * 16,
    "0₫",
    "8",
    "3",
]
SOLD_LABELS = [
    "12",
    "12",
    "40",
    " 7 ",
    "3,4k",
    "5.678",
    "1.2.3",
    "2 M",
    ".",
    "90+",
    "none",
    "9" * 11,
    "9" * 20,
    "1<b>2",
    "",
]


class _TableGenerator(random.Random):
    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives)

    def time(self):
        """Return a low-cardinality timestamp, so ties and gaps of exactly 30 days are common."""
        return at(
            self.randrange(0, 2400, 24) + self.mostly(0, -1 / 3.6e9, 1 / 3.6e9, 12)
        )

    def product(self):
        return "1" if self.random() < 0.33 else self.choice(PRODUCTS)

    def source(self):
        return self.mostly(self.choice(["site_a", "site_b"]), "site_c", "site_b")

    def session(self):
        return self.mostly(f"s{self.randrange(8)}", "unknown")

    def name(self):
        words = ["Crème", "rose", "lip", "Balm", "{50ml}", '"new"']
        name = self.choice([" ", " ", "\u00a0"]).join(
            self.sample(words, self.randint(0, 6))
        )
        return self.mostly(name, name.upper(), unicodedata.normalize("NFD", name))

    def barcode(self):
        code = str(2000000000000 + self.randrange(400))
        return self.mostly(
            code, "N/A", f"{code}\n", f" {code}", int(code), "2000000000001"
        )

    def damaged(self, **fields):
        """Return the fields, randomly dropping some and giving others a value of the wrong type."""
        retained_fields = {
            name: value for name, value in fields.items() if self.random() > 0.04
        }
        return {
            name: self.choice(MISTYPED_VALUES) if self.random() < 0.05 else value
            for name, value in retained_fields.items()
        }

    def text(self, document):
        return self.mostly(
            json.dumps(document, ensure_ascii=self.random() < 0.5),
            *NON_OBJECT_DOCUMENTS,
        )

    def listing(self, product_id):
        path = f"/products/p{self.mostly(product_id, '1')}"
        brand = self.mostly(self.choice(BRANDS), "", "lum", " Lumi", "Other")
        url = self.mostly(path, path[1:], "", BASE_URLS["site_b"] + path)
        return self.damaged(
            id=self.randrange(40),
            name=self.name(),
            url=url,
            brand=self.damaged(name=brand),
        )

    def snapshot(self, price, bought):
        variants = [
            self.mostly(
                self.damaged(
                    id=self.randrange(3),
                    title="v",
                    sku="s",
                    barcode=self.barcode(),
                    qty=self.randint(-2, 5),
                    price=self.choice([0, 100, 200]),
                    available=self.random() < 0.5,
                ),
                None,
                5,
            )
            for _ in range(self.choice([0, 0, 2, 4]))
        ]
        return self.damaged(
            name=self.mostly("Balm", self.name()),
            brand=self.damaged(name=self.mostly(" Lumi\u00a0", *BRANDS[:6], "*")),
            category_name=self.mostly("Lips", "", "Face"),
            market_price=self.mostly("1.000 ₫", "2.000 ₫"),
            price=price,
            bought=bought,
            sku=self.barcode(),
            qty=3,
            can_buy=self.random() < 0.7,
            discount_market_percent=self.choice([0, -10]),
            variant={"variants": variants},
        )

    def review_page(self):
        edge_case_times = [
            "2025-02-30T08:30:00Z",
            "2025-03-01 08:30:00",
            "2025-03-01T08:30:00+07:00",
        ]
        ratings = [
            self.damaged(
                id=self.randrange(12),
                rate=self.randint(0, 6),
                content=self.name(),
                author="a",
                created_at=self.mostly("2025-03-09T02:30:00Z", *edge_case_times),
            )
            for _ in range(self.mostly(3, 0, 1))
        ]
        total = self.mostly(
            self.choice([41, 60, 75]), None, "41", 41.5, 0, -15, 20, 1015
        )
        return {**self.damaged(list_ratings=ratings), "total": total}

    def tag(self, name, content, attributes):
        """Render an HTML element with randomized syntax, omitting attributes that are None."""
        parts = []
        for key, value in self.sample(sorted(attributes.items()), len(attributes)):
            if value is not None:
                if key == "class":
                    value = self.mostly(
                        value,
                        f"col {value}",
                        f"{value}\tx",
                        f"{value}-img",
                        value.upper(),
                    )
                minimally_escaped = (
                    escape(value, quote=False)
                    .replace("&gt;", ">")
                    .replace("&lt;", "<")
                    .replace('"', "&#34;")
                )
                syntax_variants = [
                    f"='{escape(value)}'",
                    f' = "{minimally_escaped}"',
                    f"={value}" if value.isalnum() else f'="{minimally_escaped}"',
                ]
                parts.append(
                    self.mostly(key, key.upper())
                    + self.mostly(f'="{escape(value)}"', *syntax_variants)
                )
        noise_attr = self.mostly(
            "",
            ' title="a > b <div class=proLoop>"',
            " data-class='sold-out'",
            " hidden",
        )
        tag_name = self.mostly(name, name.upper())
        end_tag = (
            ""
            if name == "input" or (name == "p" and self.random() < 0.3)
            else f"</{tag_name}>"
        )
        return f"<{tag_name}{noise_attr}\n {' '.join(parts)}>{content}{end_tag}"

    def boxed(self, name, css_class, content):
        element = self.tag(name, content, {"class": css_class})
        return (
            self.mostly(
                element,
                "",
                f"<!-- {element} -->",
                f"<script>x = `{element}`</script>",
                f"<div>{element}</div>",
            )
            if "<!--" not in element and "<script" not in element
            else element
        )

    def shown(self, text):
        text = escape(text)
        return self.mostly(
            text,
            f"\n &nbsp;{text}<!-- c --> <b>&eacute;&#x1F642;&abreve;&amp;lt;&nope;",
            f"{text} < 3 &#150;",
            "",
        )

    def brand_page(self):
        names = [
            self.mostly(name, "", f" {name}) ", f"a={name}")
            for name in self.sample(BRANDS, 6)
        ]
        filters = [
            self.tag(
                "input",
                "",
                {"data-filter": f"({self.mostly('vendor', 'type')}:product={name})"},
            )
            for name in names
        ]
        titles = "".join(
            f"<div>{self.boxed('span', 'brand-title', self.shown(name))}</div>"
            for name in names
        )
        return (
            "".join(filters)
            + self.boxed("div", "boxlistbrand", titles)
            + '<span class="brand-title">Outside</span>'
        )

    def card(self):
        product_id = self.product()
        raw_id = self.mostly(
            product_id, str(self.randrange(60)), "", None, " 8", "0030"
        )
        link = self.mostly(
            self.tag(
                "a",
                self.shown(self.name()),
                {"href": self.mostly(f" /products/p{product_id}", " ", None)},
            ),
            "no link",
        )
        raw_id = raw_id if self.random() < 0.5 else str(self.randrange(26, 90))
        title = self.boxed("h3", "titleproduct", link)
        site_a_card = self.tag(
            "div",
            f'<div><div><a href="/x">x</a></div></div>{title}',
            {"class": "product-inner", "data-proid": raw_id},
        )
        old_price = self.boxed(
            "span",
            "pro-price-del",
            self.boxed("del", "compare-price", self.choice(PRICE_LABELS)),
        )
        parts = [
            self.boxed(
                "div",
                "loopvendor",
                self.boxed("a", "fill-vendor", self.shown(self.choice(BRANDS))),
            ),
            self.boxed("p", "productName", link),
            '<div><a href="/other">Other</a></div>',
            self.boxed(
                "div",
                "proPrice",
                old_price
                + self.boxed(
                    "span", "pro-price", f"<span>{self.choice(PRICE_LABELS)}</span>0"
                ),
            ),
            self.tag("div", "", {"data-product-id": raw_id}),
            self.tag(
                "button",
                "",
                {"class": "js-favorites", "data-id": self.mostly("77", None, "")},
            ),
            self.choice(["", '<img class="sold-out"/>']),
        ]
        return (
            site_a_card
            + self.tag("div", "".join(parts), {"class": "proLoop"})
            + '<i class="sold-out"></i>'
        )

    def product_page(self):
        amounts = [0, 150, 9900000, 12000000, 123450099, -250000]
        variants = [
            self.damaged(
                id=1,
                title="v",
                sku="s",
                barcode="b",
                available=True,
                price=self.choice(amounts),
                compare_at_price=self.choice(amounts),
                inventory_quantity=-1,
                old_inventory_quantity=4,
            )
            for _ in range(self.choice([0, 1, 3]))
        ]
        product = self.damaged(
            id=5,
            title=self.name() + "}\\",
            handle="h",
            vendor=self.choice(BRANDS),
            type="Lips",
            available=True,
            price_min=self.choice(amounts),
            compare_at_price_min=self.choice(amounts),
            options=["Size"],
            variants=variants,
        )
        payloads = [
            *self.sample(["{ }", "{id: 1}", '{"id": 1,', "null"], self.randrange(2)),
            self.mostly(json.dumps(product), "{}"),
        ]
        js_variable = self.mostly("window.F1GENZ_vars", "window.other")
        scripts = [
            f'<script>{js_variable} = {{shop: {{data: {{"id": 0}}}}, '
            f"product: {{data: {payload}, x: 1}}}};</script>"
            for payload in payloads
        ]
        numbers = ["0", "00", "5", "", "-1", None, "9" * 10, " 5"]
        options = [
            self.tag(
                "option",
                "x",
                {
                    "value": self.choice(numbers),
                    "data-title": self.mostly(" A & <B> ", None),
                    "data-sku": self.mostly("s", None),
                    "data-price": self.choice(["12345099", *numbers]),
                    "data-max-order": self.choice(numbers),
                    "data-max": self.choice(numbers),
                },
            )
            for _ in range(self.choice([0, 1, 3]))
        ]
        parts = [
            self.boxed(
                self.choice(["div", "p", "span"]),
                "bottomloopend21",
                f"Sold {self.choice(SOLD_LABELS)}",
            )
            + "<div>5</div>",
            self.boxed("h1", "page-product-info-title", self.shown(self.name())),
            self.boxed("a", "fill-vendor", "by")
            + self.boxed("a", "fill-vendor", f"<span>{self.shown('Lumi')}</span>"),
            self.boxed(
                "div",
                "page-product-info-newprice",
                f"<div></div><span>{self.choice(PRICE_LABELS)}</span><span>1</span>",
            ),
            self.boxed(
                "div",
                "page-product-info-oldprice",
                f"<del><span>{self.choice(PRICE_LABELS)}</span></del>",
            ),
            self.boxed(
                "div",
                "sold-qtt",
                self.mostly(f"<strong>{self.choice(SOLD_LABELS)}</strong>", ""),
            )
            + "<strong>1</strong>",
            self.tag("select", "".join(options), {"id": "product-select"})
            + "<select><option value=1>x</option></select>",
        ]
        return "".join(scripts + parts)

    def log(self, rows):
        """Assign sequential IDs, duplicate some rows to simulate redelivery, and shuffle."""
        records = [(row_id, *row) for row_id, row in enumerate(rows, 1)]
        records += self.choices(records, k=len(rows) // 8)
        return self.sample(records, len(records))

    def fetch(self, content):
        return (
            self.mostly(200, None, 403, 429, 500),
            self.mostly(content, content, None, "", "Blocked"),
            at(self.randrange(2396, 2404)),
        )

    def call(self, snapshots):
        kind = self.mostly(
            self.choice(
                ["home", "listing", "listing_batch", "product", "product", "review"]
            ),
            "HOME",
            "product",
        )
        batch_items = [
            self.mostly(
                {
                    "product_id": self.choice([str, int])(self.randrange(70)),
                    "brand_id": self.mostly("b", None, 3),
                },
                {"product_id": ""},
                {"product_id": 1.0},
                {"product_id": "9", "brand_id": OVERLONG_NAME},
                4,
                None,
            )
            for _ in range(self.randrange(4))
        ]
        numbers = [
            self.mostly(self.choice(["100", "200"]), *NUMBER_TEXTS) for _ in range(3)
        ]
        payload = {
            "home": self.mostly(
                self.choice(HOME_DOCUMENTS), *NON_OBJECT_DOCUMENTS, '{"a": 2, "a": 1}'
            ),
            "listing": self.text(self.listing("1")),
            "listing_batch": self.text(batch_items),
            "product": self.mostly(
                '{"price": %s, "bought": %s, "price": %s}' % tuple(numbers),
                *NON_OBJECT_DOCUMENTS,
                "{}",
            ),
        }.get(kind, self.text(self.review_page()))
        snapshot_id, product_id = self.choice(snapshots)[:2]
        return (
            kind,
            self.mostly(self.session(), None, "s1", "s1"),
            self.mostly(self.source(), None, OVERLONG_NAME, "🙂" * 100),
            self.mostly(product_id, None, OVERLONG_NAME, "new", "2"),
            self.mostly(snapshot_id, None, -1),
            self.mostly(self.randint(0, 7), None),
            self.mostly(payload, payload, None),
            self.time(),
        )


def generate_edge_case_tables(seed=1):
    """Return a mapping from each input table name to its generated rows, as a list of tuples."""
    gen = _TableGenerator(seed)
    source_by_product = {product_id: gen.source() for product_id in PRODUCTS} | {
        "1": "site_b",
        "site_b-4": "site_b",
    }
    snapshots = []
    for row_id in gen.sample(range(1, 900), 400):
        product_id, created_at = gen.product(), gen.time()
        price = gen.mostly(
            gen.choice([100, 100, 100, 200]), None, 0, -5, 20, 500, 10**16 - 1
        )
        bought = gen.mostly(
            gen.choice([100, (created_at - at()).days * 3]),
            None,
            0,
            -(2**31),
            2**31 - 1,
        )
        snapshots.append(
            (
                row_id,
                product_id,
                gen.session(),
                gen.mostly(source_by_product[product_id], "site_a", OVERLONG_NAME),
                gen.text(gen.snapshot(price, bought)),
                None if price is None else Decimal(price),
                bought,
                created_at,
            )
        )
    reviews = [
        (
            row_id,
            gen.text(gen.review_page()),
            gen.mostly(product_id, "2", "gone"),
            gen.mostly(snapshot_id, -1),
            gen.session(),
            gen.mostly(gen.randint(1, 2), -1, 0, 4),
            gen.time(),
        )
        for row_id, (snapshot_id, product_id, *_) in enumerate(
            gen.choices(snapshots, k=70)
        )
    ]
    listing_requests = [
        (
            gen.randint(1, 2),
            gen.source(),
            gen.choice(BRANDS[:7]),
            gen.mostly(gen.choice([1, 1, 2]), 0, 3, 4),
        )
        for _ in range(160)
    ]
    deep_pagination_rows = [
        (
            3,
            "site_a",
            "Lumi",
            page_no,
            200,
            f'<div class="product-inner" data-proid="{gen.mostly(page_no * 100, PRODUCTS[5])}">'
            '<h3 class="titleproduct"><a href="/p">n</a>',
            at(),
        )
        for page_no in range(1, 103)
    ]
    statuses = ["running", "failed", "FAILED", ""]
    return dict(
        brand_lines=gen.sample(
            list(
                enumerate(
                    [
                        "# list",
                        " ",
                        " #Lumi",
                        "Lumi\r",
                        *BRANDS[:9],
                        "\u00a0Pia's Lab\t",
                    ]
                )
            ),
            14,
        ),
        crawl_sessions=[
            (
                f"s{i}",
                OVERLONG_NAME if i == 6 else gen.source(),
                at(i),
                gen.mostly(gen.time(), None),
                ["completed", *statuses][i % 5 if i < 4 else 0],
                at(i),
            )
            for i in range(9)
        ],
        home_api=[
            (
                i,
                gen.session(),
                gen.source(),
                gen.mostly(
                    gen.choice(HOME_DOCUMENTS[::2] + HOME_DOCUMENTS[:2]),
                    *NON_OBJECT_DOCUMENTS,
                ),
                gen.time(),
            )
            for i in range(40)
        ],
        listing_api=[
            (
                i,
                gen.session(),
                source_by_product[product_id],
                product_id,
                gen.mostly(None, "b", OVERLONG_NAME),
                gen.time(),
                gen.choice([None, "/old", f"/products/p{product_id}"]),
                gen.mostly(gen.text(gen.listing(product_id)), None),
            )
            for i, product_id in enumerate([*PRODUCTS[:-2], "1", "site_b-4", "10"])
        ],
        product_api=snapshots,
        review_api=reviews,
        brand_pages=gen.log(
            [(gen.source(), "/brands", *gen.fetch(gen.brand_page())) for _ in range(30)]
        ),
        listing_pages=gen.log(
            [
                (
                    *request,
                    *gen.fetch(
                        "<main>" + "".join(gen.card() for _ in range(gen.mostly(3, 0)))
                    ),
                )
                for request in listing_requests
            ]
            + deep_pagination_rows
        ),
        product_pages=gen.log(
            [
                (
                    source_by_product[product_id],
                    f"{BASE_URLS[source_by_product[product_id]]}{gen.mostly(f'/products/p{product_id}', '')}",
                    *gen.fetch(gen.product_page()),
                )
                for product_id in [gen.product() for _ in range(260)]
            ]
        ),
        review_responses=gen.log(
            [
                (
                    gen.product(),
                    gen.mostly(gen.randint(1, 6), 0, 8, 101),
                    *gen.fetch(gen.text(gen.review_page())),
                )
                for _ in range(400)
            ]
        ),
        store_calls=gen.log([gen.call(snapshots) for _ in range(900)]),
        session_calls=gen.log(
            [
                (
                    gen.mostly(gen.choice(["create", "complete"]), "close"),
                    f"s{gen.randrange(40)}",
                    gen.mostly("site_a", None, OVERLONG_NAME),
                    gen.choice([None, "completed", *statuses]),
                    at(gen.randrange(9)),
                )
                for _ in range(160)
            ]
        ),
    )
