"""Small synthetic tables with a high proportion of edge cases.

Timestamps cluster around midnight and the Unix epoch, and gaps fall on both sides of every
threshold. RSSI values are drawn from a small set to force ties. The malformed JSON is intentional.
"""

import json
import random
from datetime import datetime, timezone

from tests.builders import START_TIME, at, beacon, listed, add_row_ids, sniffer, stored

_EPOCH_OFFSET_S = (
    datetime(1970, 1, 1, tzinfo=timezone.utc) - START_TIME
).total_seconds()
_DAY_S = 86_400

_BEACONS = [beacon(number) for number in range(8)] + ['18:7a:93:"é\\\n', "18:7a:93:"]
_FOREIGN_BEACONS = [
    "",
    "null",
    "18:7A:93:00:00:01",
    " 18-7a-93-00-00-01",
    "aa:bb:cc:00:00:01",
]
_SNIFFERS = [sniffer(number) for number in range(10)]
_FOREIGN_SNIFFERS = ["", "B8:27:EB:00:00:01", "b8:27:eb"]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    readings = _make_readings(rng)
    return {
        "readings": readings,
        "sniffer_messages": _make_messages(readings),
        "fix_history": _history(rng),
        "position_store": _make_store_entries(),
        "sniffers": _make_sniffers(),
        "beacon_loans": _make_loans(rng),
        "survey_scans": _make_scans(rng),
        "beacon_makers": [("acme", -50), ("Ünrated", None)],
    }


def _make_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        base_s = rng.choice([0, 0, 0, 240, 3_600, 7_230, 30_000, _EPOCH_OFFSET_S])
        offset_s = (
            base_s + 10 * rng.randint(-4, 3) + rng.choice([0, 0, 0.001, 5, 9.999])
        )
        delay_s = rng.choice(
            [0, 0, 0, 0.5, -10, -10.001, 10, 10.001, 19.999, 20, 20.001, 900, None]
        )
        sniffer_addr = rng.choice(_SNIFFERS[:4] * 3 + _SNIFFERS + _FOREIGN_SNIFFERS)
        rows.append(
            (
                rng.choice([-60, -60, -61, -70, -70, -80, -120, -121, -1, 0, 127]),
                rng.choice(_BEACONS[:2] * 6 + _BEACONS + _FOREIGN_BEACONS),
                rng.choice(["acme", "Acme", "Ünrated", ""]),
                sniffer_addr,
                at(offset_s + (37 if sniffer_addr == sniffer(5) else 0)),
                None if delay_s is None else at(offset_s + delay_s),
            )
        )
    rows = add_row_ids(rows)
    rows += rng.choices(rows, k=150)
    rng.shuffle(rows)
    return rows


def _make_messages(readings: list[tuple]) -> list[tuple]:
    edge_case_values = [
        None,
        True,
        False,
        "-70",
        "-70.9",
        -70.9,
        "junk",
        "",
        [1],
        {"a": 1},
    ]
    edge_case_times = [*edge_case_values, 4e250, -62_135_596_800, 253_402_300_799]
    rows = []
    for (
        reading_id,
        rssi,
        adv_addr,
        manufacturer,
        sniffer_addr,
        event_time,
        publish_time,
    ) in readings:
        rng = random.Random(reading_id)
        fields = {
            "rssi": rssi,
            "adv_addr": adv_addr,
            "adv_constructor": manufacturer,
            "sniffer_addr": sniffer_addr,
            "datetime": event_time.timestamp(),
        }
        if rng.random() < 0.15:
            key = rng.choice(list(fields))
            fields[key] = rng.choice(
                edge_case_times if key == "datetime" else edge_case_values
            )
        if rng.random() < 0.03:
            del fields[rng.choice(list(fields))]
        payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        corrupted_payloads = [
            None,
            "",
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            f" {payload}\n",
            "null",
        ]
        corrupted_payloads += [
            payload.replace('"', "'"),
            f'{payload[:-1]}, "rssi": -40}}',
        ]
        rows.append(
            (
                reading_id,
                publish_time or event_time,
                rng.choice([payload] * 80 + corrupted_payloads),
            )
        )
    return rows


def _history(rng: random.Random) -> list[tuple]:
    gaps_s = [10] * 25 + [20, 30, 40, 170, 180, 190, 179.999, 0.001, 30.001]
    rows = []
    for base_s in [-5 * _DAY_S, -2 * _DAY_S, -_DAY_S, 0, 3_600, _EPOCH_OFFSET_S]:
        for _ in range(5):
            beacon_group = rng.sample(
                _BEACONS if base_s == -5 * _DAY_S else _BEACONS[1:], rng.randint(1, 3)
            )
            offset_s, current_sniffer = base_s - 10 * rng.randint(
                0, 40
            ) - 0.001, rng.choice(_SNIFFERS)
            for _ in range(rng.randint(1, 45)):
                rows += [
                    (adv_addr, current_sniffer, at(offset_s))
                    for adv_addr in beacon_group
                    if rng.random() < 0.9
                ]
                offset_s += rng.choice(gaps_s)
                current_sniffer = rng.choice(
                    [current_sniffer] * 14 + _SNIFFERS[:3] * 3 + _SNIFFERS
                )
    rows += [
        (adv_addr, rng.choice([sniffer_addr, sniffer(0)]), fix_time)
        for adv_addr, sniffer_addr, fix_time in rows[::9]
    ]
    rows.sort(
        key=lambda row: row[2].timestamp() + rng.choice([0] * 8 + [25, 400, 3 * _DAY_S])
    )
    for index in range(0, len(rows), 40):
        null_index = rng.randrange(3)
        rows[index] = (*rows[index][:null_index], None, *rows[index][null_index + 1 :])
    rows = [(7 * seq - 500, *row) for seq, *row in add_row_ids(rows)]
    rng.shuffle(rows)
    return rows


def _make_store_entries() -> list[tuple]:
    return [
        stored(0, 1, -9 * _DAY_S),
        stored(1, 2, 9 * _DAY_S),
        (beacon(2), stored(2, 1, 9.999)[1].replace(".", ",")),
        (
            beacon(3),
            '{"sniffer_addr": null, "adv_addr": 7, "datetime": "1.5", "x": {}}',
        ),
        (beacon(4), '{"adv_addr": "x", "datetime": 1}'),
        (beacon(5), '{"sniffer_addr": [], "adv_addr": true, "datetime": 1e300}'),
        ("retired", '{"sniffer_addr": {}, "adv_addr": "[a]", "datetime": null}'),
        ("", "not json"),
    ]


def _make_sniffers() -> list[tuple]:
    return [
        listed(0, kind=" Entrance "),
        listed(1, x=10.0),
        listed(2, kind="RESTRICTED", y=10.0),
        listed(3, zone=1, floor=None, x=10.0, y=10.0),
        (sniffer(4), 1, 1, None, None, 20.0, 0.0),
        listed(5, x=float("nan")),
        listed(6, site=2, kind="restricted", x=-5.0),
        listed(7, site=2, x=-5.0),
        listed(8, site=2, x=None, y=float("inf")),
        listed(20, site=3, kind="entrance"),
        listed(21, x=4.0, y=4.0),
    ]


def _make_loans(rng: random.Random) -> list[tuple]:
    boundaries_s = [
        _EPOCH_OFFSET_S - 60,
        -9 * _DAY_S,
        -3 * _DAY_S,
        -_DAY_S,
        -100.001,
        -0.001,
        0,
        59.999,
        3_600,
        _DAY_S,
    ]
    rows = [
        (
            rng.choice(_BEACONS[:7] + ["18:7A:93:00:00:01", beacon(99)]),
            rng.choice([1, 1, 2, 3, None]),
            rng.choice(["staff", " Staff ", "visitor", "visitor", "trolley", None]),
            at(rng.choice(boundaries_s)),
            rng.choice(
                [None, at(rng.choice(boundaries_s)), at(rng.choice(boundaries_s))]
            ),
        )
        for _ in range(50)
    ]
    return add_row_ids([*rows, (beacon(0), 4, "staff", at(-9 * _DAY_S), None)])


def _make_scans(rng: random.Random) -> list[tuple]:
    def make_sample() -> dict | None:
        rssi = rng.choice([-60, -60, -65, -70, -90, -120, -121, 0, None])
        sample = {"sniffer_addr": rng.choice([*_SNIFFERS, None]), "rssi": rssi}
        return rng.choice([sample] * 20 + [None])

    def make_coordinate() -> float | None:
        return rng.choice([-5.0, -0.1, 0.0, 4.9, 5.0, 12.0] * 3 + [None, float("nan")])

    rows = [
        (
            rng.choice([1, 1, 1, 2]),
            at(0),
            rng.random() < 0.3,
            rng.choice([0, 0, 0, 1, None]),
            rng.choice([0, 1, 2, 6, None]),
            make_coordinate(),
            make_coordinate(),
            rng.choice(
                [[make_sample() for _ in range(rng.randint(0, 9))]] * 9 + [None]
            ),
        )
        for _ in range(200)
    ]
    unknown_sniffer_samples = [{"sniffer_addr": "never heard before", "rssi": -50}]
    rows += [
        (site, at(0), True, 0, 1, 0.0, 0.0, unknown_sniffer_samples) for site in (1, 9)
    ]
    return add_row_ids(rows)
