"""Small market tables covering the edge cases the schema allows.

All data is synthetic, including the deliberately corrupted text. Timestamps are coarse-grained and
values have low cardinality, so ties and exact boundary values are common. The data is skewed: one
coin, one record, one timestamp and one upload each account for a large share of their table.
"""

import csv
import io
import math
import random
import unicodedata
from datetime import datetime, timedelta
from functools import cache

from coinloom.schema import MEASURES, RECORD_COLUMNS
from tests.building import make_record

# The last two sort differently by code point than by UTF-16 code unit.
COINS = ["Aurel", "Brénn", "BRÉNN", "Steady", "Unpriced", chr(0xFF21), chr(0x1FA99)]
EXCHANGES = ["Harbour", "Müller's Desk", 'The "Quay", Ltd', "Back\\slash"]
REGIONS = ["North", "Tolmérie", "Far South"]
HEADQUARTERS = [
    "Port Town, Free Zone",
    "Залмория",
    " padded ",
    "",
    'two\nlines\r\n"\\',
    "x," * 5_000,
]

# The first busy period spans New York's spring-forward DST transition.
_BUSY_DAYS = [datetime(2025, 3, 8), datetime(2025, 9, 29), datetime(2025, 12, 30)]
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.125,
    1.005,
    2.675,
    1_000.0,
]


@cache
def awkward_tables() -> dict[str, list[dict]]:
    """Return shuffled rows for all eight tables, keyed by table name."""
    rng = random.Random(7)
    records = _generate_records(rng)
    tables = {
        "market_records": records + rng.sample(records, 100) + [records[0]] * 700,
        "market_feed": _generate_feed(rng, records),
        "record_changes": _generate_changes(rng),
        "landing_lines": _generate_uploads(rng),
        "exchanges": [
            {
                "exchange": name,
                "founded_year": 2012,
                "hq": HEADQUARTERS[n % 2],
                "regulated": n % 3 == 0,
            }
            for n, name in enumerate([*EXCHANGES, "Never Trades"])
        ],
        "exchange_revisions": _generate_revisions(rng),
        "price_bands": [
            {
                "crypto_type": name,
                "base_price_usd": 100.1,
                "offset_low_usd": -0.7 * n,
                "offset_high_usd": 1.3 * n,
            }
            for n, name in enumerate(["Never Traded", *COINS])
        ],
        "market_regions": [{"region": name} for name in [*REGIONS, "Deserted"]],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _label(rng: random.Random, names: list[str]) -> str | None:
    name = names[0] if rng.random() < 0.3 else rng.choice(names)
    dirty_variants = [
        name.upper(),
        f" {name}\xa0",
        unicodedata.normalize("NFD", name),
        "Other",
        "",
        None,
    ]
    return rng.choice(dirty_variants) if rng.random() < 0.1 else name


def _random_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.3:
        return datetime(2025, 8, 1) + timedelta(hours=6 * rng.randrange(200))
    timestamp = rng.choice(_BUSY_DAYS) + timedelta(minutes=30 * rng.randrange(144))
    return timestamp + timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))


def _generate_record(rng: random.Random, record_id: int) -> dict:
    coin = _label(rng, COINS)
    price = round(100 + rng.gauss(0, 1) * rng.choice([1, 1, 1, 1, 5, 30]), 2)
    row = make_record(
        record_id,
        timestamp=_random_timestamp(rng) if rng.random() < 0.97 else None,
        crypto_type=coin,
        exchange=_label(rng, EXCHANGES),
        region=_label(rng, REGIONS),
        price_usd=price,
        volume_usd=round(rng.lognormvariate(8, 2), 2),
        hash_rate_ths=round(rng.uniform(45, 305), 1),
        blockchain_fees_usd=round(rng.uniform(0.5, 52), 2),
        is_anomaly=rng.choice([True, False, False, False, None]),
        energy_consumption_kw=round(rng.uniform(90, 2_050), 1),
        founded_year=rng.choice([2012, 2012, 0, None]),
        hq=rng.choices([*HEADQUARTERS, None], [30, 10, 2, 2, 2, 0.2, 2])[0],
        regulated=rng.choice([True, False, None]),
    )
    if rng.random() < 0.15:
        row[rng.choice(MEASURES)] = rng.choice(_EDGE_CASE_NUMBERS)
    return row | {"Steady": {"price_usd": 0.1}, "Unpriced": {"price_usd": None}}.get(
        coin, {}
    )


def _generate_records(rng: random.Random) -> list[dict]:
    ids = [n for n in range(1, 1_500) if n % 97 > 2] + [-(2**63), -5, 2**40, 2**63 - 1]
    rows = [make_record(0, timestamp=_BUSY_DAYS[0], volume_usd=7e7)]
    rows += [_generate_record(rng, record_id) for record_id in ids]
    hot_key = {"timestamp": datetime(2025, 3, 9, 2, 30), "crypto_type": COINS[0]}
    rows += [_generate_record(rng, 2_000 + n) | hot_key for n in range(400)]
    rows += [
        make_record(3_000, timestamp=_BUSY_DAYS[1], price_usd=1e15, volume_usd=1e15),
        make_record(3_001, volume_usd=math.nextafter(1_000, 0)),
        make_record(
            3_002,
            volume_usd=0.5,
            crypto_type="Old",
            timestamp=datetime(1969, 12, 31, 23, 58),
        ),
        make_record(
            3_003,
            volume_usd=0.5,
            crypto_type="Old",
            timestamp=datetime(1970, 1, 1, 0, 2),
        ),
    ]
    # Relay chain: consecutive records alternately share the volume and hash rate signatures.
    for step, record_id in enumerate(rng.sample(range(4_000, 4_060), 60)):
        timestamp = _BUSY_DAYS[1] + timedelta(minutes=5 * step)
        signature_values = {
            "volume_usd": 2_000.0 + step // 2,
            "hash_rate_ths": 60.0 + (step + 1) // 2,
        }
        rows.append(
            make_record(
                record_id, timestamp=timestamp, crypto_type=COINS[1], **signature_values
            )
        )
    return rows


def _generate_feed(rng: random.Random, records: list[dict]) -> list[dict]:
    rows = []
    for delivery_id in rng.sample(range(2**33, 2**33 + 400), 400):
        row = records[1] if rng.random() < 0.3 else rng.choice(records[:150])
        if rng.random() < 0.3:
            row = _generate_record(
                rng, rng.choice([row["record_id"], rng.randrange(9_000, 9_030)])
            )
        delay = timedelta(seconds=rng.choice([0, -0.5, 3_600, 3_600.000001, 90_000]))
        received_at = (row["timestamp"] or _random_timestamp(rng)) + delay
        if rng.random() < 0.4:
            received_at = _random_timestamp(rng)
        rows.append(row | {"delivery_id": delivery_id, "received_at": received_at})
    return rows


def _generate_changes(rng: random.Random) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(400), 400):
        record_id = (
            3 if rng.random() < 0.33 else rng.choice([*range(150), 9_001, 9_002])
        )
        op = rng.choice(["upsert"] * 6 + ["delete", "delete", "DELETE", None])
        change = {
            "change_id": change_id,
            "changed_at": _random_timestamp(rng),
            "op": op,
        }
        rows.append(_generate_record(rng, record_id) | change)
    # Delete a record that is the only one for its date.
    rows.append(
        {
            "change_id": 500,
            "changed_at": _BUSY_DAYS[0],
            "op": "delete",
            "record_id": 3_002,
        }
    )
    return rows + rng.sample(rows, 40)


def _generate_revisions(rng: random.Random) -> list[dict]:
    timestamps = [_random_timestamp(rng) for _ in range(8)]
    rows = [
        {
            "revision_id": revision_id,
            "exchange": rng.choice(EXCHANGES[:3]),
            "valid_from": rng.choice(timestamps),
            "hq": rng.choice([HEADQUARTERS[0], None]),
            "regulated": rng.choice([True, None]),
        }
        for revision_id in range(30)
    ]
    return rows + rows[:5]


def _format_csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue().replace("\n", " ").replace("\r", " ")


def _generate_upload(
    rng: random.Random, columns: list[str], num_rows: int
) -> list[str]:
    dirty_values = [
        "oops",
        " 1",
        "1e3",
        "+.5",
        "1d",
        "0x1F",
        "٣",
        str(2**31),
        str(2**63),
        "TRUE",
        "yes",
    ]
    dirty_values += [
        "2025-02-30 00:00:00",
        "2025-03-09 02:30:00",
        "2025-03-09 24:00:00",
        "2025-03-09",
    ]
    lines = [_format_csv_line(columns)]
    for _ in range(num_rows):
        row = _generate_record(rng, rng.randrange(300))
        row["timestamp"] = row["timestamp"] and row["timestamp"].replace(microsecond=0)
        if rng.random() < 0.3:
            row[rng.choice(columns)] = rng.choice(dirty_values)
        line = _format_csv_line(
            [row.get(name, 'see "note", later') for name in columns]
        )
        bad_lines = [
            "",
            lines[0],
            lines[-1],
            f"{line},",
            line[: rng.randrange(len(line) + 1)],
        ]
        lines.append(rng.choice(bad_lines) if rng.random() < 0.15 else line)
    return lines


def _generate_uploads(rng: random.Random) -> list[dict]:
    base_upload = _generate_upload(rng, sorted(RECORD_COLUMNS), 40)
    files = [
        _generate_upload(rng, list(RECORD_COLUMNS), 300),
        base_upload,
        base_upload,
        base_upload,
        [base_upload[0], *reversed(base_upload[1:])],
        _generate_upload(
            rng, ["price_usd", "note", "record_id", "price_usd", "", "a,b"], 30
        ),
        *(_generate_upload(rng, sorted(RECORD_COLUMNS), 2) for _ in range(12)),
        [base_upload[0]],
        ['record_id,price_usd,"crypto_type', "1,2.5,Aurel"],
        ["", "1", ""],
        [
            "record_id,crypto_type,price_usd",
            '77,"",1.5',
            '"78","""","2"',
            "79,Aurel,1e400",
        ],
    ]
    return [
        # Every other file has gaps in its line numbers.
        {
            "file_id": file_id,
            "line_no": file_id - 3 + n * (1 + file_id % 2 * n),
            "line_text": text,
        }
        for file_id, lines in enumerate(files)
        for n, text in enumerate(lines)
    ]
