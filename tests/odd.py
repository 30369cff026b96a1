"""Edge-case tables with nulls, ties, duplicates, typos and skew (one farm has 1/3 of the orders).

All data, including the corrupted export lines, is synthetic.
"""

import random
from datetime import datetime

from resow.sources.schemas import CHANNELS, CONTACTS, ORDERS, ExportKind
from tests.rows import export_line, header_line, numbered_lines, upload

HOT_FARM = "NE-hot"
FARMS = [*(f"NE{n}" for n in range(400)), "ne1", "NE1 ", "NE", "", None]
RETAILERS = ["7", "007", "10", "9", "2", "0", "", None]
PRODUCTS = {
    "Alder": 2012,
    "alder": 2012,
    "Birch": 2014,
    "Öland": 2015,
    "Zinnia": 2016,
    "ｚ": 2017,
    "🌽": 2018,
    "": 2013,
    None: 2012,
}
GROUPS = ["Corn"] * 12 + ["corn", "Corn ", "Rye", None]
QUANTITIES = [1, 1, 2, 2, 5, 10, 10, 20, 0.5, 2.25, 65, 100, 2**30, 0, -3, None]
SEASONS = [*range(2013, 2020)] * 4 + [2012, 2020, None]
INVALID_DATES = [
    "31.02.2017",
    "00.00.0000",
    "2017-03-04",
    "04.03.17",
    " 1.1.2017",
    "soon",
    "",
    None,
]
PLACES = {
    "sales_region": ["North"] * 5 + ["South", "south", "Öst", "0", "", None],
    "sales_area": ["N1"] * 5 + ["N2", "S1", "Ö1", "0", None],
    "state_name": ["Upland"] * 4 + ["Up-land", "Up land", "Lowland", "Nowhere", None],
}
ACTIVITY_ENTRIES = [
    "Farm Visit",
    "farm visit",
    "Guided Planting",
    "Free Seed Alllocation",
    "Corn Field Day",
    "Corn silage sampling",
    "Sales Callll",
    "Prüfung v1.2",
    'the "big" day',
    "nullFarm Visit",
    "--none--",
    "? Keine ?",
    "null",
    "",
]


def make_edge_case_tables(seed: int = 1, lines: int = 7000) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    orders = _with_duplicates(rng, [_random_order(rng) for _ in range(lines)])
    contacts = _with_duplicates(rng, [_random_contact(rng) for _ in range(lines // 5)])
    uploads, files = _make_uploads(rng, orders, contacts)
    market = [
        (" N1\t", 900),
        ("N1", 100),
        ("\xa0N2 ", 0),
        ("S1", None),
        ("ö1", 5),
        (None, 7),
    ]
    spellings = {
        "Upland": "Upland",
        "Up-land": "Upland",
        "Up land": "Upland",
        "Lowland": "Lowland",
    }
    return {
        "order_lines": orders,
        "crm_contacts": contacts,
        "market_size": [{"area": area, "total_farms": farms} for area, farms in market],
        "state_spellings": [
            {"spelling": s, "canonical_state": c} for s, c in spellings.items()
        ],
        "uploads": uploads,
        "upload_lines": numbered_lines(files),
    }


def _random_order(rng: random.Random) -> dict:
    season = rng.choice(SEASONS)
    year = season or 2016
    # Squaring skews sampling toward the end of FARMS, so the other farms have gaps between seasons.
    regular_farm = FARMS[-1 - int(len(FARMS) * rng.random() ** 2)]
    return _random_place(rng) | {
        "customer_id": HOT_FARM if rng.random() < 1 / 3 else regular_farm,
        "retailer_id": rng.choice(RETAILERS),
        "outlet_id": rng.choice(RETAILERS),
        "product": rng.choice(
            [name for name, launch in PRODUCTS.items() if launch <= year]
        ),
        "product_group": rng.choice(GROUPS),
        "order_date": _random_date(rng, year - rng.randrange(2)),
        "season": season,
        "qty": rng.choice(QUANTITIES),
        "order_assignment": rng.choice([None, "", 'rush; "now"']),
    }


def _random_contact(rng: random.Random) -> dict:
    def random_activities() -> str | None:
        separator = rng.choice(["; ", "; ", ",", ", ", ";"])
        entries = rng.choices(ACTIVITY_ENTRIES, k=rng.randint(1, 4))
        return separator.join(entries) if rng.random() < 0.3 else None

    return _random_place(rng) | {
        "party_id": rng.choice(FARMS + RETAILERS + [HOT_FARM] * 8),
        "activity_date": _random_date(rng, rng.randint(2012, 2019)),
        **{column: random_activities() for column in (*CHANNELS, "other_notes")},
    }


def _random_date(rng: random.Random, year: int) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(INVALID_DATES)
    return (
        rng.choice(["1.1", "01.01", "29.02", "31.3", "1.04", "31.08", "1.9"])
        + f".{year}"
    )


def _random_place(rng: random.Random) -> dict:
    return {column: rng.choice(values) for column, values in PLACES.items()}


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 20)


def _make_uploads(
    rng: random.Random, orders: list, contacts: list
) -> tuple[list, dict]:
    cases = [
        (ORDERS, {"input_year": "2018"}),
        (ORDERS, {"uploaded_at": datetime(2020, 1, 1)}),
        (ORDERS, {}),
        (ORDERS, {"file_name": "orders.csv\n", "uploaded_at": datetime(2021, 1, 1)}),
        (ORDERS, {"input_year": "2017", "header_line": None}),
        (CONTACTS, {}),
        (CONTACTS, {"file_name": "Contacts.CSV"}),
        (CONTACTS, {"input_year": "２０１９"}),
        (CONTACTS, {"input_year": "2020", "header_line": "SAP ID;Date"}),
        (CONTACTS, {"file_name": None}),
    ]
    uploads, files = [], {}
    for upload_id, (kind, overrides) in enumerate(cases, start=1):
        fields = rng.sample(kind.fields, len(kind.fields))
        header = header_line(fields).replace(" ", rng.choice(" _"))
        uploads.append(
            upload(upload_id, kind.name, **({"header_line": header} | overrides))
        )
        rows = rng.sample(orders if kind is ORDERS else contacts, 120)
        texts = [header, "", *(export_line(row, fields) for row in rows)]
        files[upload_id] = [_encode_with_corruption(rng, text, kind) for text in texts]
    return uploads, files


def _encode_with_corruption(rng: random.Random, text: str, kind: ExportKind) -> bytes:
    corrupt_suffix = rng.choice([b""] * 20 + [b";", b'"', b"\xff", b",5"])
    return text.encode(kind.encoding) + corrupt_suffix
