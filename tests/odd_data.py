"""Generate a complete edge-case dataset. All rows, including the corrupt ones, are synthetic."""

import hashlib
import random
from decimal import Decimal

import pyarrow.parquet as pq

from changefold.sources.tables import SCHEMAS
from tests import model, sample
from tests.support import to_arrow_table

# The declared order is not lexicographic, one ID needs escaping, and one batch is empty.
BATCH_ORDER = ["B9", "it's ${late}", "B10", "unused", "007", "A1"]
PRODUCTS = ["P1"] * 12 + [
    "p1",
    "P1 ",
    "台",
    "𝐏",
    "Ｐ",
    *(f"P{n}" for n in range(2, 30)),
]
NAMES = [
    "Mug",
    " ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "NULL",
    "#1",
    "é",
    "é",
]
EDGE_CASE_PRICES = [
    "+4.10",
    "4.095",
    "410e-2",
    " 7 ",
    ".5",
    "5.",
    "-0.004",
    "0",
    "99999999.994",
]
INVALID_PRICES = [
    "-0.005",
    "99999999.995",
    "NaN",
    "1,5",
    " ",
    "１",
    "1e",
    ".",
    "4.10\n",
    "0x10",
    "1d",
]
INVALID_NUMBERS = ["-1", "+5", "1.0", " 4", "7\n", "１２", "9223372036854775808", "5e3"]


def _random_price(rng):
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_PRICES)
    return f"{rng.uniform(9, 11) * rng.choice([1] * 9 + [100]):.2f}"


def _corrupt_field(rng, row, bad_values):
    """Return the row with one random field set to null or to one of its `bad_values`."""
    index = rng.choice(list(bad_values))
    return (*row[:index], rng.choice([None, *bad_values[index]]), *row[index + 1 :])


def _random_lsn(rng):
    return rng.choice(["00", ""]) + str(2_999_999_995 + rng.randrange(10))


def _generate_baseline(rng):
    product_ids = sorted(set(PRODUCTS))[:26]
    rows = [
        (key, rng.choice(NAMES), _random_price(rng), _random_lsn(rng))
        for key in product_ids
    ]
    bad_values = {0: [""], 1: [""], 2: INVALID_PRICES, 3: INVALID_NUMBERS}
    invalid_rows = [
        _corrupt_field(rng, (f"X{n % 25}", "Mug", "1.00", "5"), bad_values)
        for n in range(30)
    ]
    return [*rows, rows[5], (rows[6][0], "Mug", "bad", "1"), *invalid_rows]


def _generate_log(rng, baseline):
    batch_ids = [batch_id for batch_id in BATCH_ORDER if batch_id != "unused"]
    bad_values = {
        0: [""],
        1: ["", "b9", "B9 "],
        2: [""],
        3: ["", "X", "u", "D", "I"],
        4: INVALID_NUMBERS,
        5: ["2147483648", *INVALID_NUMBERS],
        6: ["", "Mug"],
        7: ["", "1.00", *INVALID_PRICES],
    }
    rows = [
        (f"BASE-{key}", "B9", key, "D", lsn, "0", "", "")
        for key, *_, lsn in baseline[:9]
    ]
    for _ in range(420):
        op = rng.choice("UUUID")
        event_id = f"{rng.choice('AEEEeＥ𝐄')}{rng.randrange(300)}"
        payload = (
            (rng.choice([None, ""]),) * 2
            if op == "D"
            else (rng.choice(NAMES), _random_price(rng))
        )
        position = _random_lsn(rng), rng.choice("001")
        row = (
            event_id,
            rng.choice(batch_ids),
            rng.choice(PRODUCTS),
            op,
            *position,
            *payload,
        )
        rows.append(_corrupt_field(rng, row, bad_values) if rng.random() < 0.2 else row)
        if rng.random() < 0.15:
            rows.append(rng.choice([rows[12], rng.choice(rows)]))
    # Add products updated in every batch, with mostly small price changes and occasional outliers.
    for index, batch_id in enumerate(batch_ids):
        for key in (f"S{n}" for n in range(20)):
            rows.append(
                (
                    f"{key}-{index}",
                    batch_id,
                    key,
                    "U",
                    str(index),
                    "0",
                    "Mug",
                    _random_price(rng),
                )
            )
    log = [(7 * index - 50, *row) for index, row in enumerate(rows)]
    return rng.sample(log, len(log))


def _mirror(rng, state):
    bad_values = {1: ["Mug", ""], 2: [Decimal("0.01")]}
    rows = [("only here", "Mug", Decimal("1.00"), False, 1, 0, "E1")]
    for row in state[3:]:
        behind, ahead = (
            (*row[:4], row[4] + lsn_delta, *row[5:]) for lsn_delta in (-1, 1)
        )
        delete_toggled = (*row[:3], not row[3], *row[4:])
        rows.append(
            rng.choice(
                [
                    row,
                    row,
                    behind,
                    ahead,
                    delete_toggled,
                    _corrupt_field(rng, row, bad_values),
                ]
            )
        )
    return rows


def _corrupt_rows(rng, rows, bad_values):
    """Randomly drop, duplicate or modify rows, or add modified copies. Keys are never null."""
    corrupted_rows = []
    for row in rows:
        modified = _corrupt_field(rng, row, bad_values)
        unexpected = (f"{row[0]}?", *row[1:])
        outcomes = [
            [row],
            [],
            [row] * 5,
            [modified],
            [row, modified],
            [row, unexpected],
        ]
        corrupted_rows += rng.choices(outcomes, [30, 2, 0.4, 4, 0.4, 1])[0]
    return corrupted_rows


def _generate_stored_runs(rng):
    tables = {
        f"stored_{name}": []
        for name in ("base", "events", "state", "ledger", "receipts")
    }
    price = Decimal("2.50")
    bad_values_by_table = (
        {1: [""], 2: [-price], 3: [True, False], 4: [0, 9], 5: [7], 6: ["E1"]},
        dict(
            enumerate(
                [["B3", "B4"], ["P0"], ["APPLY", "apply"], ["E1"], [0], [3], [""]], 1
            )
        ),
        {index: [-1, 2**63 - 1, 0] for index in range(1, 8)},
    )
    for run_id in range(60):
        baseline = [
            (f"P{n}", "Mug", price, rng.randrange(4)) for n in range(rng.randrange(4))
        ]
        events = [
            model.Event(
                event_id=f"E{n}" if n else "BASE-P0",
                batch_id=rng.choices(["B1", "B2", "B3", "B7"], [6, 6, 6, 1])[0],
                product_id=f"P{rng.choice([0, 0, 1, 2, 3, 4]) if n else 0}",
                op=rng.choice("UUIDX"),
                lsn=rng.randrange(5),
                seq=rng.randrange(2),
                name=rng.choice(["Mug", "Mug", "", None]),
                price=price,
                arrival=n,
            )
            for n in range(200 if run_id == 1 else rng.randrange(14))
        ]
        seed = [
            (key, name, price, False, lsn, 0, f"BASE-{key}")
            for key, name, _, lsn in baseline
        ]
        results = model.replay(
            seed, events, ["B1", "B2", "B3"][: rng.choice([0, 1, 2, 3, 3, 3])]
        )
        if run_id % 3:
            results = [
                _corrupt_rows(rng, rows, bad_values)
                for rows, bad_values in zip(results, bad_values_by_table)
            ]
        for table, rows in zip(
            tables.values(), [baseline, [event[:-1] for event in events], *results]
        ):
            table += [(run_id, *row) for row in rows]
    tables["stored_state"].append((90, "P0", None, None, None, None, None, None))
    tables["stored_ledger"].append(
        (91, "E1", "B2", "P0", "APPLY", "E1", None, None, None)
    )
    tables["stored_receipts"].append((92, "B3", 0, 0, 0, 0, 0, 0, 0))
    return tables


def input_folders():
    """Return variants of the sample folder, each paired with its expected validation result."""
    baseline = sample.BASELINE
    log = sample.LOG
    valid_files = sample.files()
    declared = sample.CONTRACT["exact_input_files"]
    contract = valid_files["cdc_contract.json"]

    def without_file(path):
        return {name: content for name, content in valid_files.items() if name != path}

    def with_contract(content):
        return {**valid_files, "cdc_contract.json": content}

    reordered = (
        '"base_lsn",note,price,name,product_id\n\n7,,+1.5," a\\""b"",\r\nc",P1,surplus'
    )
    unescaped_quote_rows = "".join(
        f'R{n % 70},B3,P100,U,{n % 9},0,12" pan,1\n' for n in range(200)
    )
    accepted = [
        valid_files,
        valid_files,
        {
            path: content.replace(b"\n", b"\r\n")
            for path, content in valid_files.items()
        },
        sample.files(
            "\ufeff" + baseline.rstrip(), "\ufeff" + log.replace("\nE9", "\n\r\n\nE9")
        ),
        sample.files(
            reordered, base_headers=["base_lsn", "note", "price", "name", "product_id"]
        ),
        sample.files(
            batch_order=["B3", "quiet", "B1", "B2", "B3"], stale_rule={"any": [1]}
        ),
        sample.files(
            batch_order=["B1", "B2", "B3", "quiet"], contract_id='a "quoted"\nid'
        ),
        sample.files(batch_order=["B1", "", "B2", "B3"], contract_id=""),
        sample.files(log=log + unescaped_quote_rows),
        {**sample.files(exact_input_files=[*declared, "docs/_a"]), "docs/_a": b""},
    ]
    rejected = {
        "CONTRACT": [
            without_file("cdc_contract.json"),
            *map(
                with_contract,
                [b"", b"null", contract[:-9], contract + b"]", b"[%s]" % contract],
            ),
            with_contract(contract.replace(b'"', b"'")),
            with_contract(contract.replace(b"sample", b"\xff")),
            with_contract(contract.replace(b"contract_id", b"Contract_ID")),
            sample.files(contract_id=7),
            sample.files(batch_order="B1"),
            sample.files(batch_order=["B1", 2]),
            sample.files(batch_order=["B1", None]),
            sample.files(batch_order=[None]),
        ],
        "FILE_SET": [
            {**valid_files, ".hidden": b"\xff\r\r\n"},
            {**valid_files, ".hidden": b"\xff\r\n"},
            {**valid_files, ".hidden": b"\xff\n"},
            {**valid_files, ".hidden": b"\xfe\n"},
            without_file("cdc_events.csv"),
            sample.files(exact_input_files=[*declared, declared[0], "gone", "gone"]),
            sample.files(exact_input_files=[]),
        ],
        "HEADERS": [
            sample.files(baseline.replace("name,price", "price,name")),
            sample.files(log=log.replace("batch_id", "Batch_id")),
            sample.files(baseline=""),
            sample.files("product_id\nP1\n", base_headers=["product_id"]),
        ],
        "BASE_KEYS": [
            sample.files(baseline.splitlines()[0]),
            sample.files(baseline + "P100,Kettle,10.00,100\n"),
            sample.files(baseline + ',Cup,1,1\n"",Cup,1,1\n'),
        ],
        "BATCHES": [
            sample.files(log=log.splitlines()[0] + "\r\n\r\n"),
            sample.files(log=log.replace("E13,B3", "E13,B4")),
            sample.files(
                log=log.replace("E13,B3", "E13,"), batch_order=["B1", "B2", "B3", ""]
            ),
            sample.files(batch_order=[]),
        ],
        "POSITION_ORDER": [sample.files(position_order=["source_lsn", "event_seq"])],
        "BASE_FIELDS": [
            sample.files(baseline.replace("Lamp", "")),
            sample.files(baseline + "P9,Cup,1\n"),
        ],
        "EVENT_FIELDS": [
            sample.files(log=log + "E01,B3,P100,X,1,0,Kettle,1.00\n"),
            sample.files(log=log + "E50,B3,P100,D,1,0,\n"),
        ],
    }
    by_verdict = {"ACCEPTED": accepted, **rejected}
    return [
        (folder, verdict)
        for verdict, folders in by_verdict.items()
        for folder in folders
    ]


def _generate_manifest(rng, files):
    rows = [(900, "never came", None), (0, "never came", "00")]
    for handover_id, path, content in files:
        digest = hashlib.sha256(content).hexdigest()
        declared_digests = rng.choices(
            [[digest], [], [None], [digest.upper()]], [12, 1, 1, 1]
        )[0]
        rows += [(handover_id, path, value) for value in declared_digests]
    return rows


def build():
    """Deterministically generate all tables, as a mapping of table names to rows."""
    rng = random.Random(11)
    baseline = _generate_baseline(rng)
    log = _generate_log(rng, baseline)
    events = model.deduplicate_deliveries(model.valid_deliveries(log, BATCH_ORDER))
    state = model.replay(model.seed_state(baseline), events, BATCH_ORDER).state
    files = [
        (handover_id, path, content)
        for handover_id, (folder, _) in enumerate(input_folders())
        for path, content in folder.items()
    ]
    return {
        "base_catalog": baseline,
        "cdc_events": log,
        "batch_plan": sorted(
            (batch_id, 10 * index - 20) for index, batch_id in enumerate(BATCH_ORDER)
        ),
        "mirror_state": _mirror(rng, state),
        "handover_files": files,
        "handover_manifest": _generate_manifest(rng, files),
        **_generate_stored_runs(rng),
    }


def write_folder(folder, tables):
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet")
    return str(folder)
